"""Whitening embeddings along their strongest components, found by a Jacobi-Davidson method.

The covariance matrix is never formed. Every product with it is a Spark job over blocks of centred
vectors. The driver keeps a few directions as long as one vector: a small subspace in which it
finds Ritz pairs, each refined by a correction equation that MINRES solves with more such products.
All unfinished components are refined together, so one pass over the blocks serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

COMPONENTS = 4
SCALE = 256
BLOCK_ROWS = 4096
# A pass over the blocks costs about the same for many directions as for few, so the search starts
# with many and solves correction equations in few steps.
START_DIRECTIONS = 32
INNER_STEPS = 3
# Largest residual of an eigenpair, relative to the largest eigenvalue.
TOLERANCE = 1e-14

Solver = Generator[np.ndarray, np.ndarray, np.ndarray]


def _finite(vector: Column) -> Column:
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~wrong, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors of an Arrow list column as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def centred_products(blocks: DataFrame, sums: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies the covariance of all vectors with the columns of a matrix.

    Every vector is centred before it is multiplied. Tasks add up their own blocks, Spark adds up
    the tasks, and the driver gets one number for each entry of the product.
    """
    mean = sums / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(directions)
            for batch in batches:
                for block in batch.column(0):
                    rows = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean)) - mean
                    total += rows.T @ (rows @ directions)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

        out = np.zeros(directions.size)
        for row in blocks.mapInArrow(part, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
            out[row["at"]] = row["value"]
        return out.reshape(directions.shape) / n

    return product


def _correction(value: float, residual: np.ndarray, known: np.ndarray, steps: int) -> Solver:
    """Solve ``(I - QQ')(A - value I)(I - QQ') t = -residual`` roughly, by MINRES.

    Yields the vectors whose product with ``A`` it needs and returns ``t``; ``known`` is ``Q``.
    """

    def project(x: np.ndarray) -> np.ndarray:
        x = x - known @ (known.T @ x)
        return x - known @ (known.T @ x)

    v = project(-residual)
    beta = goal = np.linalg.norm(v)
    solution = np.zeros_like(v)
    if beta == 0:
        return solution
    v, v_old = v / beta, np.zeros_like(v)
    d_old, d_older = np.zeros_like(v), np.zeros_like(v)
    c, s, c_old, s_old = 1.0, 0.0, 1.0, 0.0
    left, beta_old = beta, 0.0
    for _ in range(steps):
        w = project((yield v) - value * v)
        alpha = v @ w
        w = w - alpha * v - beta_old * v_old
        beta = np.linalg.norm(w)
        # Two earlier rotations, then a new one, keep the projected system triangular.
        far, near = s_old * beta_old, c_old * beta_old
        upper, diagonal = c * near + s * alpha, -s * near + c * alpha
        size = np.hypot(diagonal, beta)
        if size == 0:
            break
        c_old, s_old = c, s
        c, s = diagonal / size, beta / size
        direction = (v - upper * d_old - far * d_older) / size
        solution = solution + c * left * direction
        left *= -s
        if abs(left) <= 0.01 * goal or beta <= 1e-15 * abs(alpha):
            break
        v_old, v, d_older, d_old, beta_old = v, w / beta, d_old, direction, beta
    return solution


def _solve_together(solvers: list[Solver], product: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """Run solvers side by side; each round multiplies the vectors that all of them ask for."""
    answers: list[np.ndarray | None] = [None] * len(solvers)
    asked: dict[int, np.ndarray] = {}

    def resume(k: int, value: np.ndarray | None) -> None:
        try:
            asked[k] = solvers[k].send(value)
        except StopIteration as done:
            answers[k] = done.value
            asked.pop(k, None)

    for k in range(len(solvers)):
        resume(k, None)
    while asked:
        turn = list(asked)
        found = product(np.column_stack([asked[k] for k in turn]))
        for k, column in zip(turn, found.T):
            resume(k, column)
    return answers


def _extend(basis: np.ndarray, vectors: list[np.ndarray]) -> np.ndarray:
    """Orthonormal directions that ``vectors`` add to the orthonormal ``basis``."""
    new = np.zeros((len(basis), 0))
    for x in vectors:
        size = np.linalg.norm(x)
        for _ in range(3):
            x = x - basis @ (basis.T @ x) - new @ (new.T @ x)
        if size > 0 and np.linalg.norm(x) > 1e-12 * size:
            new = np.column_stack([new, x / np.linalg.norm(x)])
    return new


def strongest_components(
    product: Callable[[np.ndarray], np.ndarray], dims: int, count: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix given by products.

    A pair is locked once its residual is as small as double precision allows; the others go on.
    Every round adds directions, so the search ends at the latest when the subspace is complete.
    """
    count = min(count, dims)
    start = np.random.default_rng(0).normal(size=(min(max(START_DIRECTIONS, count), dims), dims))
    basis = _extend(np.zeros((dims, 0)), list(start))
    images = product(basis)
    while True:
        small = basis.T @ images
        values, inner = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)[:count]
        values, vectors = values[order], basis @ inner[:, order]
        residuals = images @ inner[:, order] - vectors * values
        open_ = np.flatnonzero(np.linalg.norm(residuals, axis=0) > tolerance * abs(values[0]) * np.sqrt(dims))
        if not len(open_) or basis.shape[1] == dims:
            return values, vectors / np.linalg.norm(vectors, axis=0)
        locked = [k for k in range(count) if k not in open_]
        solvers = [
            _correction(values[k], residuals[:, k], vectors[:, sorted({*locked, k})], INNER_STEPS) for k in open_
        ]
        new = _extend(basis, _solve_together(solvers, product) + [residuals[:, k] for k in open_])
        if not new.shape[1]:
            return values, vectors / np.linalg.norm(vectors, axis=0)
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])


def whiten(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Project every embedding on the strongest components and scale each to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``. Entries become whole numbers,
    ``floor(scale * entry)``; the covariance is that of the distinct whole vectors. Returns one row
    per embedding and component: ``vec_id``, ``component`` from 1, ``n`` distinct vectors,
    ``deviation`` (sum of squares of ``n * x - S``, where S are the sums by dimension), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity, at most).

    * Vectors that are null, empty or hold a null or non-finite entry are left out, and so are
      vectors that are not as long as most others (the longer where two lengths are tied).
    * Repeated rows are returned as often as they come and count once in the covariance.
    * Components without variance cannot be scaled and are left out: with one distinct vector, or
      none, there is no result.
    * ``deviation`` is exact, and null where it exceeds a long.
    """
    vector = F.transform("embedding", lambda c: F.floor(scale * c.cast("double")))
    whole = stored(embeddings.where(_finite(F.col("embedding"))).select("vec_id", vector.alias("x")))
    lengths = whole.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    none = whole.sparkSession.createDataFrame([], _RESULT)
    if lengths is None:
        return none
    dims = lengths["dims"]
    whole = whole.where(F.size("x") == dims)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0))
            for at in range(0, len(rows), BLOCK_ROWS):
                block = rows[at : at + BLOCK_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.tobytes()]), pa.array([len(block)]), pa.array([block.sum(0).tolist()])],
                    ["rows", "n", "sums"],
                )

    blocks = stored(whole.select("x").distinct().mapInArrow(pack, "rows binary, n long, sums array<long>"))
    totals = blocks.agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(dims)]).first()
    n, exact = totals["n"], [totals[f"s{k}"] for k in range(dims)]
    sums = np.array(exact, np.float64)
    blocks = blocks.select("rows")

    values, vectors = strongest_components(centred_products(blocks, sums, n), dims, components)
    kept = values > 1e-12 * max(values[0], 1e-300)
    values, vectors = values[kept], vectors[:, kept]
    if not len(values):
        return none
    axes = vectors / np.sqrt(values)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The whitened vectors' products with each other and the squares of all centred entries."""
        square, spread = np.zeros((len(values), len(values))), 0.0
        for batch in batches:
            for block in batch.column(0):
                rows = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dims) - sums / n
                white = rows @ axes
                square += white.T @ white
                spread += np.square(rows).sum()
        found = np.append(square.ravel(), spread)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["at", "value"])

    checked = blocks.mapInArrow(check, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = np.array([r["value"] for r in checked.orderBy("at").collect()]) / n
    error = float(np.abs(found[:-1].reshape(len(values), -1) - np.eye(len(values))).max())
    explained = values / found[-1]
    steps = np.array(exact, object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            if not len(rows):
                continue
            # Python's own integers stand in where the squares could exceed 64 bits.
            limit = n * float(np.abs(rows).max()) + float(np.abs(sums).max())
            apart = rows * n - np.array(exact) if limit**2 * dims < 2**62 else rows.astype(object) * n - steps
            deviation = [d if d < 2**63 else None for d in (apart * apart).sum(1).tolist()]
            white = (apart.astype(np.float64) / n) @ axes
            for k in range(len(values)):
                size = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(size, k + 1, np.int32)),
                        pa.array(np.full(size, n, np.int64)),
                        pa.array(deviation, pa.int64()),
                        pa.array(white[:, k]),
                        pa.array(np.full(size, explained[k])),
                        pa.array(np.full(size, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return whole.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, _RESULT)


_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, each with unit variance."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
