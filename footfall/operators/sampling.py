"""Seeded, partition-independent sampling: exact-size splits and class oversampling.

Both are defined by a 64-bit hash of (seed, row key), never by row order, so the
same seed and data give the same rows however Spark partitions them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets per refinement level of the exact split (12 bits of the hash).
_LEVEL_BITS = 12
#: A bucket at most this large is sorted directly.
_DIRECT_ROWS = 50_000


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def kth_smallest(df: DataFrame, h: str, key: str, k: int) -> tuple[int, int]:
    """The k-th smallest (h, key) pair (1-based) of a DataFrame of two long columns.

    A radix select: count rows per top-bits bucket of ``h`` (a small aggregate),
    pick the bucket holding rank k, and repeat inside it with the next bits until
    the bucket is small enough to sort.  No step sorts or collects the whole table.
    """
    current = df.select(F.col(h).alias("h"), F.col(key).alias("k"))
    remaining = k
    shift = 64 - _LEVEL_BITS
    while True:
        # Flipping the sign bit maps signed order onto unsigned order.
        unsigned = F.col("h").bitwiseXOR(F.lit(-(2 ** 63)))
        bucket = F.shiftrightunsigned(unsigned, shift) if shift > 0 else F.col("h")
        counts = sorted((r["b"], r["n"]) for r in current.groupBy(bucket.alias("b"))
                        .agg(F.count(F.lit(1)).alias("n")).collect())
        chosen = None
        for b, n in counts:
            if remaining <= n:
                chosen = (b, n)
                break
            remaining -= n
        if chosen is None:
            raise ValueError("k is larger than the number of rows")
        current = current.filter(bucket == F.lit(chosen[0]))
        if chosen[1] <= _DIRECT_ROWS or shift == 0:
            rows = sorted((r["h"], r["k"]) for r in current.collect())
            return rows[remaining - 1]
        shift = max(0, shift - _LEVEL_BITS)


def exact_split(df: DataFrame, key: str, seed: int, test_fraction: float = 0.1,
                out_col: str = "is_test") -> DataFrame:
    """Mark exactly ceil(test_fraction * n) rows as test rows by a seeded shuffle.

    Rows are ordered by (hash(seed, key), key); the first ones are the test rows.
    ``key`` must be unique and non-null.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    n = hashed.count()
    k = math.ceil(test_fraction * n - 1e-9) if n else 0
    if k <= 0:
        return hashed.drop("_h").withColumn(out_col, F.lit(False))
    hashed = hashed.persist()
    try:
        th, tk = kth_smallest(hashed, "_h", key, k)
    finally:
        hashed.unpersist()
    is_test = (F.col("_h") < F.lit(th)) | ((F.col("_h") == F.lit(th)) & (F.col(key) <= F.lit(tk)))
    return hashed.withColumn(out_col, is_test).drop("_h")


#: Sub-buckets per label when numbering rows, so one huge class spans many tasks.
_SUB_BUCKETS = 64
#: Extra copies generated per task-sized chunk.
_CHUNK = 1_000_000


def number_within(df: DataFrame, group: str, key: str, out_col: str = "row_no") -> DataFrame:
    """Number rows 0..n-1 within each group without putting a group in one task.

    Rows are spread over (group, hash(key) % S) sub-buckets; each sub-bucket is
    numbered by a window in key order and shifted by the sizes of the sub-buckets
    before it.  The order is (sub-bucket, key): fixed by the data, not by how it is
    partitioned.
    """
    d = df.withColumn("_sub", F.pmod(F.xxhash64(F.col(key)), F.lit(_SUB_BUCKETS)))
    sizes = d.groupBy(group, "_sub").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    w = Window.partitionBy(group, "_sub").orderBy(key)
    numbered = d.join(offsets, [group, "_sub"]).withColumn(
        out_col, (F.col("_off") + F.row_number().over(w) - 1).cast("long"))
    return numbered.drop("_sub", "_off")


def oversample(df: DataFrame, label: str, key: str, seed: int, copy_col: str = "copy_no") -> DataFrame:
    """Random oversampling: every label topped up to the largest label's row count.

    Each original row appears once with copy number 0.  A label with n rows gets
    m - n extra rows, numbered 1..m-n, each a copy of its row number
    hash(seed, label, copy) mod n.  Nothing is invented and no label changes.
    Extra copies are generated in chunks spread over tasks, and joined back to
    their source rows on (label, row number); adaptive execution splits a join key
    that receives very many copies.
    """
    numbered = number_within(df, label, key, "_row")
    sizes = numbered.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    m = sizes.agg(F.max("_n")).first()[0]
    originals = numbered.select(*df.columns, F.lit(0).alias(copy_col))
    if m is None:
        return originals
    need = sizes.withColumn("_extra", F.lit(int(m)) - F.col("_n")).filter(F.col("_extra") > 0)
    chunks = need.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0), ((F.col("_extra") - 1) / F.lit(_CHUNK)).cast("long"))))
    chunks = chunks.repartition(label, "_chunk")
    first = F.col("_chunk") * F.lit(_CHUNK) + 1
    last = F.least(F.col("_extra"), (F.col("_chunk") + 1) * F.lit(_CHUNK))
    slots = chunks.select(label, "_n", F.explode(F.sequence(first, last)).alias(copy_col))
    slots = slots.withColumn("_row", F.pmod(seeded_hash(seed, label, copy_col), F.col("_n")))
    extras = slots.join(numbered, [label, "_row"])
    return originals.unionByName(extras.select(*df.columns, F.col(copy_col).cast("int")))
