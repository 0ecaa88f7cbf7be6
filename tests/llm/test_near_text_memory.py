"""Memory that comparing the sets of one bucket takes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from tidemark.llm import near_text


def test_comparing_a_bucket_takes_little_more_memory_than_its_sets():
    draw = np.random.default_rng(1)
    common = draw.integers(0, 2**63, 2000, dtype=np.uint64)
    rows = []
    for k in range(100):
        # Made-up sets: from the 50th on, two fifths of the common shingles are others.
        changed = 800 if k >= 50 else 20
        items = np.unique(np.concatenate([common[changed:], draw.integers(0, 2**63, changed, dtype=np.uint64)]))
        rows.append((near_text._node(items), len(items), near_text.sketch(items).tobytes(), items.tobytes(), k))
    frame = pd.DataFrame(rows, columns=["node", "n", "registers", "items", "label"])
    total = int(frame["n"].sum())
    tracemalloc.start()
    links = near_text._link_groups(frame, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 49
    assert peak < 32 * total
