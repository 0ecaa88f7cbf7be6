"""Sending computed payload rows to their targets and reporting each row's outcome.

Delivery runs inside the executors (``mapInPandas``, Arrow batches) with a
caller-supplied transport: a function ``(target, key, payload) -> HTTP-like status``.
Transient statuses and transport errors are retried with back-off; permission and not-found answers are
benign skips; anything else is a failure. Keys are deterministic, so a task retried
by Spark sends the same key again and the receiver can de-duplicate.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions and transports to the Python workers by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRY_STATUSES = (429, 500, 502, 503, 504)
SKIP_STATUSES = (403, 404)
Transport = Callable[[str, str, str], int]

RESULT_SCHEMA = "target string, key string, status string, http_status int, attempts int, error string"


def _send(transport: Transport, target: str, key: str, payload: str, retries: int, backoff: float) -> tuple:
    attempts = 0
    code, error = None, None
    while attempts <= retries:
        attempts += 1
        try:
            code, error = int(transport(target, key, payload)), None
        except Exception as err:  # a transport error is reported on the row, not raised
            code, error = None, f"{type(err).__name__}: {err}"
        if (code is None or code in RETRY_STATUSES) and attempts <= retries:
            time.sleep(backoff * (2 ** (attempts - 1)))
            continue
        break
    if code is not None and 200 <= code < 300:
        status = "sent"
    elif code in SKIP_STATUSES:
        status = "skipped"
    else:
        status = "failed"
    return status, code, attempts, error


def deliver(payloads: DataFrame, transport: Transport, retries: int = 3, backoff: float = 0.05) -> DataFrame:
    """Send every ``(target, key, payload)`` row and return its outcome.

    Returns ``(target, key, status, http_status, attempts, error)`` with status
    ``sent``, ``skipped`` or ``failed``. Every action on the result sends the rows again, so
    write it to a table first and read the outcomes there.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (t, k, *_send(transport, t, k, p, retries, backoff))
                for t, k, p in zip(batch["target"], batch["key"], batch["payload"])
            ]
            yield pd.DataFrame(out, columns=["target", "key", "status", "http_status", "attempts", "error"]).astype(
                {"http_status": "Int32", "attempts": "int32"}
            )

    return payloads.select("target", "key", "payload").mapInPandas(run, RESULT_SCHEMA)


def delivery_summary(results: DataFrame) -> DataFrame:
    return results.groupBy("target", "status").agg(F.count("*").alias("rows"))


class FolderTransport:
    """Delivers payloads as files into a drop folder per target (a folder catalogs ingest).

    Writing the same key twice replaces the file, so repeated sends are harmless.
    """

    def __init__(self, root: str):
        # Any shared file system that Arrow knows by its scheme, or a mounted folder.
        self.root = root if ":/" in root else f"file://{root}"

    def __call__(self, target: str, key: str, payload: str) -> int:
        files, root = fs.FileSystem.from_uri(self.root)
        folder = f"{root}/{quote(target, safe='')}"
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{quote(key, safe='')}.json") as out:
            out.write(payload.encode())
        return 200
