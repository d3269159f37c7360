"""Compress vectors to a few bytes each, by product quantisation in exact integers.

Vectors become integers and are cut into parts; each part is replaced by the number of
the nearest entry of its codebook.  The codebooks are learned by k-means over all vectors.
Distances come from matrix products in float64, which are exact only below 2^53, so larger
integers are first split into limbs small enough for it and their products put together in
int64.  Results therefore do not depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import new_work_path
from footfall.sources.tables import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as float64 limbs of at most ``bits`` bits, the lowest first; the last has the sign."""
    limbs = []
    while values.size and max(-int(values.min()), int(values.max())) > 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact wherever the result fits int64."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for (i, x), (j, y) in product(enumerate(split_limbs(a, bits)), enumerate(split_limbs(b, bits))):
        if bits * (i + j) < 64:  # higher products only wrap around to zero
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part`` the first nearest row of ``book`` and its squared distance."""
    apart = (book * book).sum(axis=1) - 2 * exact_products(part, book)
    code = apart.argmin(axis=1)
    return code, apart[np.arange(len(part)), code] + (part * part).sum(axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, unusable), F.lit(False))


def to_integers(vectors: pa.Array, parts: int, width: int | None = None, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of every component, shaped (vector, part, component).

    Fails if lengths differ, cannot be cut into equal parts, or if a component is so large
    that a squared distance would not fit int64.
    """
    lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    size = width * parts if width else int(lengths[0])
    if size % parts or list(lengths) != [size]:
        raise ValueError(f"vectors must have equal lengths, a multiple of {parts}: found {lengths.tolist()}")
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(scaled).max() > isqrt((2 ** 63 - 1) // size) // 2:
        raise ValueError("vector components are too large for exact distances")
    return scaled.astype(np.int64).reshape(len(vectors), parts, size // parts)


def _assigned(batch: pa.RecordBatch, books: np.ndarray, scale: int):
    """Each part of a batch with its integers, codes and squared distances."""
    whole = to_integers(batch.column("embedding"), len(books), books.shape[2], scale)
    for part, book in enumerate(books):
        yield part, whole[:, part], *nearest_entries(whole[:, part], book)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks of ``vectors`` (``vec_id``, ``embedding``), shaped (part, entry, component).

    They start as the vectors with the smallest ids; each round moves every entry to the
    floored mean of the parts nearest to it, over all vectors.  Unused entries stay.  Only
    the codebooks themselves reach the driver.  Vectors that are not ``usable`` take no
    part; without any, the codebooks are empty.
    """
    vectors = vectors.filter(usable(F.col("embedding"))).select("vec_id", "embedding")
    first = [row["embedding"] for row in vectors.orderBy("vec_id", "embedding").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = to_integers(pa.array(first, pa.list_(pa.float64())), parts, scale=scale).transpose(1, 0, 2)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals, used = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                if len(batch):
                    for part, values, code, _ in _assigned(batch, books, scale):
                        np.add.at(totals[part], code, values)
                        used[part] += np.bincount(code, minlength=books.shape[1])
            counts = np.broadcast_to(used[:, :, None], books.shape).ravel()
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(totals.ravel()[cells]), pa.array(counts[cells])], ["cell", "total", "used"])

        books = books.copy()
        means = (vectors.select("embedding").mapInArrow(sums, "cell long, total long, used long")
                 .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("used").alias("used")))
        for row in means.collect():
            books.flat[row["cell"]] = int(row["total"]) // row["used"]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vectors`` with a ``code`` (one byte per part) in place of ``embedding``, and its ``error``.

    ``error`` is the squared distance between the vector's integers and those that the code
    stands for.  Vectors that are not ``usable`` are left out.  All other columns stay, save
    those named ``code`` or ``error``, which are replaced; repeated rows are coded alike.
    """
    if books.shape[1] > 256:
        raise ValueError("a code has one byte per part, for at most 256 entries")
    vectors = vectors.drop("code", "error").filter(usable(F.col("embedding")))
    kept = [name for name in vectors.columns if name != "embedding"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes, error = np.zeros((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
            for part, _, code, apart in _assigned(batch, books, scale):
                codes[:, part] = code
                error += apart
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(error)], [*kept, "code", "error"])

    schema = vectors.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return vectors.mapInArrow(encode, schema)


def decode(code: bytes, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return books[np.arange(len(books)), list(code)].ravel() / scale


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook integers in order, to tell which codebooks made a code."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn codebooks from the ``embeddings`` table and report each vector's code, its error,
    the error summed over its label, and the digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    books = learn_codebooks(vectors)
    coded_path, totals_path = new_work_path(spark, "vector-codes"), new_work_path(spark, "label-errors")
    encode_vectors(vectors, books).write.parquet(coded_path)
    coded = spark.read.parquet(coded_path)
    # As a table the sums have a known size: Spark broadcasts them only if they are small.
    (coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
     .write.parquet(totals_path))
    totals = spark.read.parquet(totals_path)
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(codebook_digest(books)).alias("codebooks_sha256")))
