"""Whitening of embeddings by their leading principal components.

Vectors are rounded down to whole steps of 1/256. The components are the
leading right singular vectors of the centred distinct vectors, found by
Golub-Kahan-Lanczos bidiagonalisation: products of the rows with a vector v
and of their transpose with a vector u take turns, every new vector is made
orthogonal to all before it, and the singular values of the small bidiagonal
matrix are those wanted.

A vector u has an entry for each row, so it is never stored. It is always the
rows' product with a short vector w, which the driver keeps instead; one job
then yields both products of a step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

#: Steps of a vector's entries to one.
STEPS = 256
#: Components by default.
COMPONENTS = 4
#: A block of vectors has about this many bytes.
BLOCK_BYTES = 1 << 20
#: Tasks whose sums the driver adds itself.
SUMS_AT_ONCE = 500
#: A task has about this many bytes of vectors, unless there are fewer than cores would take.
TASK_BYTES = 1 << 26
#: What counts as nothing, or as settled, beside the largest singular value.
TINY = 1e-13
#: Low bits that are summed on their own, so that sums of whole numbers stay exact.
LOW_BITS = 26


@dataclass
class Whitening:
    """Principal components of ``n`` distinct vectors with the per-dimension sums ``total``."""

    n: int
    total: list[int]
    variance: np.ndarray  # of each component, falling
    components: np.ndarray  # a column each, of unit length
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest entry by which the whitened vectors' covariance differs from the identity

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.total])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.components / np.sqrt(self.variance)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sums of the squares of ``n * x - total``, exact; null if a sum is beyond 64 bits."""
        rough = (((x - self.mean) * self.n) ** 2).sum(axis=1)
        # Whole numbers wrap around at 64 bits, which leaves every sum right that fits into them.
        wrap = lambda value: (value + 2**63) % 2**64 - 2**63
        apart = x * np.int64(wrap(self.n)) - np.array([wrap(s) for s in self.total], np.int64)
        return pa.array((apart * apart).sum(axis=1), mask=rough >= 2.0**63)


def whole_steps(vector: Column) -> Column:
    """A vector's entries as whole numbers of steps, null if it is null or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(math.inf)), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _in_blocks(vectors: DataFrame, width: int) -> RDD:
    """Matrices of many vectors of ``width`` whole numbers, kept for repeated passes."""
    rows = max(1, BLOCK_BYTES // (8 * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            blocks = [x[k : k + rows].tobytes() for k in range(0, len(x), rows)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    blocks = vectors.mapInArrow(run, "block binary").rdd
    return blocks.map(lambda r: np.frombuffer(r.block, np.int64).reshape(-1, width)).persist(StorageLevel.MEMORY_AND_DISK)


def _sums(blocks: RDD, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what a function makes of each; tasks add up before the driver gets any.

    Only the sums of many tasks are shuffled to be added further, as a shuffle takes longer than a step's own work.
    """
    return blocks.map(of).treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= SUMS_AT_ONCE else 2)


def singular_vectors(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, count: int,
                     known: np.ndarray | None = None, largest: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a matrix X, up to ``count``, and their right vectors as columns.

    ``product(w)`` gives ``X' X w`` and the squared length of ``X w``. Vectors stay orthogonal to the columns of
    ``known``, singular vectors found before, of which ``largest`` is the largest value. Values of nothing are left out.
    """
    rng = np.random.default_rng(7)
    known = np.zeros((width, 0)) if known is None else known
    right, ways, back = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    diagonal: list[float] = []
    above: list[float] = []  # entry k stands over diagonal k + 1

    def apart(r: np.ndarray) -> np.ndarray:
        for basis in (known, right, known, right):
            r = r - basis @ (basis.T @ r)
        return r

    fresh, start = True, apart(rng.standard_normal(width))
    v, beta = start / np.linalg.norm(start), 0.0
    while True:
        w = v - beta * ways[:, -1] if diagonal else v
        z, squared = product(w)
        overlap = ways.T @ z  # with the vectors u before
        w, z = w - ways @ overlap, z - back @ overlap
        alpha = math.sqrt(max(squared - overlap @ overlap, 0))
        largest = max(largest, alpha, beta)
        if alpha <= TINY * largest or alpha == 0:
            if fresh:
                break  # a vector at random gives nothing, so nothing is left
            alpha, w, z = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, z = w / alpha, z / alpha
        right, ways, back = (np.column_stack(x) for x in ((right, v), (ways, w), (back, z)))
        diagonal.append(alpha)
        r = apart(z - alpha * v)
        beta = float(np.linalg.norm(r))
        left, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        if right.shape[1] + known.shape[1] == width:
            break
        fresh = beta <= TINY * largest
        if fresh:
            # These vectors are closed under both products; others may lie beside them.
            beta, r = 0.0, apart(rng.standard_normal(width))
        elif len(diagonal) > count and (beta * np.abs(left[-1, :count]) <= TINY * largest).all():
            break
        v = r / np.linalg.norm(r)
        above.append(beta)
    if not diagonal:
        return np.zeros(0), np.zeros((width, 0))
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1))
    kept = int((values[:count] > 100 * TINY * largest).sum())
    return values[:kept], right @ turned[:kept].T


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors of whole numbers in the column ``x``; None without any entry.

    Shorter vectors count as having zeros at their end. There are fewer components if the vectors vary in fewer directions.
    """
    distinct = stored(vectors.where("x is not null").select("x").distinct())
    width, rows = distinct.agg(F.max(F.size("x")), F.count("*")).first()
    if not width:
        return None
    # Every step passes over all vectors, so they lie in no more parts than keep the cores busy.
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(8 * width * rows / TASK_BYTES))
    blocks = _in_blocks(distinct.select(padded(F.col("x"), width)).coalesce(parts), width)
    low = (1 << LOW_BITS) - 1
    sums = _sums(blocks, lambda x: np.concatenate([(x >> LOW_BITS).sum(axis=0), (x & low).sum(axis=0), [len(x)]]))
    n = int(sums[-1])
    total = [(int(high) << LOW_BITS) + int(rest) for high, rest in zip(sums[:width], sums[width:-1])]
    out = Whitening(n, total, np.zeros(0), np.zeros((width, 0)), np.zeros(0), 0.0)
    mean = out.mean

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def of(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.append(centred.T @ u, u @ u)

        both = _sums(blocks, of)
        return both[:-1], float(both[-1])

    values, found = singular_vectors(product, width, components)
    while 0 < found.shape[1] < width:
        # Of equal singular values one run finds a single vector; the next run, beside those found, finds the others.
        more, beside = singular_vectors(product, width, 1, found, values[0])
        if not len(more) or (len(values) >= components and more[0] <= values[components - 1] * (1 + TINY)):
            break
        values, found = np.append(values, more), np.column_stack([found, beside])
        order = np.argsort(-values, kind="stable")
        values, found = values[order], found[:, order]
    found = found[:, :components]
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    out.variance, out.components = values[:components] ** 2 / n, found
    if len(out.variance):
        spread = float(_sums(blocks, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
        squares = _sums(blocks, lambda x: (lambda y: (y.T @ y).ravel())(out.whitened(x)))
        out.explained = out.variance / spread
        out.identity_error = float(np.abs(squares.reshape(len(out.variance), -1) / n - np.eye(len(out.variance))).max())
    blocks.unpersist()
    return out


def padded(x: Column, width: int) -> Column:
    """A vector with zeros at its end up to ``width`` entries, or cut to them."""
    return F.when(F.size(x) == width, x).otherwise(F.slice(F.concat(x, F.array_repeat(F.lit(0).cast("long"), width)), 1, width))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows with a usable ``embedding``, whitened by the components of the distinct ones.

    Adds ``n`` (distinct vectors), ``deviation`` (squared distance from the mean, times n squared, exact; null beyond 64
    bits), ``whitened`` and ``explained`` (an entry for each component) and ``identity_error``. Rows whose vector is
    null or has entries that are null or not finite are dropped; repeated rows stay and count once for the fit. Vectors
    that don't vary have no components and empty arrays. Other columns stay; ones named like the new ones are replaced.
    """
    steps = vectors.select(F.struct("*").alias("row"), whole_steps(F.col("embedding")).alias("x")).where("x is not null")
    model = fit(steps, components)
    added = {"n": "long", "deviation": "long", "whitened": "array<double>", "explained": "array<double>", "identity_error": "double"}
    own = [F.col("row")[c].alias(c) for c in vectors.columns if c not in added]
    if model is None:
        return steps.where("false").select(*own, *(F.lit(None).cast(kind).alias(c) for c, kind in added.items()))
    width = len(model.total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            white = model.whitened(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row"), model.deviation(x), lists], ["row", "deviation", "whitened"])

    kind = steps.schema["row"].dataType.simpleString()
    done = steps.select("row", padded(F.col("x"), width).alias("x")).mapInArrow(run, f"row {kind}, deviation long, whitened array<double>")
    return done.select(
        *own, F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def whitening_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every usable embedding and each of the leading components: its whitened value and the fit's figures."""
    white = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    each = white.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")
