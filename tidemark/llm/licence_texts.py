"""Wordings by which common licences are granted, with their SPDX identifiers.

Each template is compared with the words of a file that lie around its ``anchor``. ``needs`` are
terms that those words must hold: the name, the version and the variant of the licence.
"""

from __future__ import annotations

from dataclasses import dataclass

# A passage that holds one of these must be compared with a template that holds it too.
VARIANTS = (
    "lesser library affero lgpl agpl nc sa nd noncommercial sharealike noderivatives noderivs endorse".split()
)
# The first of these in a template is its anchor.
ANCHORS = (
    "spdx creativecommons unencumbered apache mozilla eclipse boost unlicense cc0 agpl lgpl gpl gnu mpl isc commons cc "
    "redistribution hereby altered license licensed general"
).split()


@dataclass(frozen=True)
class Template:
    """A wording in lower-case words; versions end without ``.0``."""

    licence: str
    text: str
    needs: tuple[str, ...]

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def anchor(self) -> str:
        return next(a for a in ANCHORS if a in self.words)


_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with "
    "the distribution "
)
_BSD_END = (
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"
)
# Whole short licences, and the titles and openings with which the long ones begin.
_TEXTS = (
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software", "charge person obtaining"),
    (
        "MIT",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the software",
        "sublicense furnished",
    ),
    ("BSD-3-Clause", _BSD[: _BSD.index(" provided")], "redistribution source binary"),
    ("BSD-2-Clause", _BSD + _BSD_END, "redistribution binary disclaimer merchantability"),
    (
        "BSD-3-Clause",
        _BSD + "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission " + _BSD_END,
        "redistribution binary endorse",
    ),
    (
        "ISC",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "fee appear",
    ),
    (
        "Zlib",
        "permission is granted to anyone to use this software for any purpose including commercial applications and to "
        "alter it and redistribute it freely subject to the following restrictions the origin of this software must not "
        "be misrepresented you must not claim that you wrote the original software if you use this software in a product "
        "an acknowledgment in the product documentation would be appreciated but is not required altered source versions "
        "must be plainly marked as such and must not be misrepresented as being the original software",
        "misrepresented altered",
    ),
    ("Unlicense", "this is free and unencumbered software released into the public domain", "unencumbered public domain"),
    ("BSL-1.0", "boost software license version 1 august 17 2003 permission is hereby granted free of charge", "boost 1"),
    ("Apache-2.0", "apache license version 2 january 2004 http www apache org licenses", "apache 2 january"),
    ("GPL-2.0", "gnu general public license version 2 june 1991", "gnu 2 1991"),
    ("GPL-3.0", "gnu general public license version 3 29 june 2007", "gnu 3 2007"),
    ("LGPL-2.1", "gnu lesser general public license version 2.1 february 1999", "lesser 2.1 1999"),
    ("LGPL-3.0", "gnu lesser general public license version 3 29 june 2007", "lesser 3 2007"),
    ("AGPL-3.0", "gnu affero general public license version 3 19 november 2007", "affero 3 2007"),
    ("MPL-2.0", "mozilla public license version 2 definitions contributor means each individual or legal entity", "mozilla 2 definitions"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license version 2", "subject mozilla 2"),
    ("EPL-2.0", "eclipse public license version 2 the accompanying program is provided under the terms of this", "eclipse 2 accompanying"),
    ("CC0-1.0", "creative commons legal code cc0 1 universal", "cc0 1 universal"),
)
# Names that follow "under the".
_NAMES = (
    ("MIT", "mit license", "mit"),
    ("ISC", "isc license", "isc"),
    ("Apache-2.0", "apache license version 2", "apache 2"),
    ("BSD-2-Clause", "bsd 2 clause license", "bsd 2 clause"),
    ("BSD-3-Clause", "bsd 3 clause license", "bsd 3 clause"),
    ("MPL-2.0", "mozilla public license version 2", "mozilla 2"),
    ("EPL-2.0", "eclipse public license version 2", "eclipse 2"),
    ("BSL-1.0", "boost software license version 1", "boost 1"),
    ("CC0-1.0", "cc0 1 universal", "cc0"),
)
_GNU = (
    ("GPL", "", "gpl", ("2", "3")),
    ("LGPL", "lesser ", "lgpl", ("2.1", "3")),
    ("LGPL", "library ", "lgpl", ("2",)),
    ("AGPL", "affero ", "agpl", ("3",)),
)
_CC_VERSIONS = ("1", "2", "2.5", "3", "4")
_CC = {
    "by": "attribution",
    "by nc": "attribution noncommercial",
    "by nc nd": "attribution noncommercial noderivatives",
    "by nc sa": "attribution noncommercial sharealike",
    "by nd": "attribution noderivatives",
    "by sa": "attribution sharealike",
}


def _templates() -> tuple[Template, ...]:
    found = [Template(licence, text.strip(), tuple(needs.split())) for licence, text, needs in _TEXTS]
    for licence, name, needs in _NAMES:
        found.append(Template(licence, f"under the {name}", ("under", *needs.split())))
    for family, variant, short, versions in _GNU:
        for v in versions:
            licence = f"{family}-{v}" if "." in v else f"{family}-{v}.0"
            own = tuple(variant.split())
            found += [
                Template(licence, f"under the gnu {variant}general public license version {v}", ("under", "general", "public", *own, v)),
                Template(licence, f"under the {short} version {v}", ("under", short, v)),
                Template(
                    licence,
                    f"under the terms of the gnu {variant}general public license as published by the free software "
                    f"foundation either version {v} of the license or at your option any later version",
                    ("under", "general", "public", "foundation", *own, v),
                ),
            ]
    for short, long in _CC.items():
        for v in _CC_VERSIONS:
            licence = f"CC-{short.upper().replace(' ', '-')}-{v if '.' in v else v + '.0'}"
            found += [
                Template(licence, f"under cc {short} {v}", ("under", "cc", *short.split(), v)),
                Template(licence, f"creative commons {long} {v} international license", ("commons", *long.split(), v)),
                Template(licence, f"creativecommons org licenses {short} {v}", ("licenses", *short.split(), v)),
            ]
    for licence in sorted({t.licence for t in found}):
        name = licence.lower().replace(".0", "").split("-")
        found.append(Template(licence, " ".join(["spdx license identifier", *name]), ("identifier", *name)))
    return tuple(found)


TEMPLATES = _templates()
