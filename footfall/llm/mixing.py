"""Mixing sources to target shares by raking (iterative proportional fitting).

Documents fall into cells of equal source, language and topic.  Cell weights are scaled
until the weighted tokens match the target share of every source, every language and
every topic at once; then each document is sampled with its cell's probability.  Documents
of cells that are wanted more than they can give may be taken several times.  The sample has
a stated size, so a tiny cell does not shrink it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.session import new_work_path
from footfall.sources.tables import read_table

MARGINS = ["source", "lang", "topic"]

#: Topics by a telling string, first match first; texts without any are prose.
TOPIC_MARKS = [("licensing", "licens"), ("contact", "@"), ("shouting", "!!")]

#: Exponent that moves target shares from proportional (1) towards equal (0).
SMOOTHING = 0.9

#: Tokens of the sample, as a share of all tokens.
TOKEN_SHARE = 0.9

#: Times that the mixed training set may hold one document.
MAX_COPIES = 4


def topic_of(text: Column) -> Column:
    """Topic of a text by the strings of ``TOPIC_MARKS``."""
    topics = [F.when(F.contains(text, F.lit(mark)), topic) for topic, mark in TOPIC_MARKS]
    return F.coalesce(*topics, F.lit("prose"))


def token_estimate(text: Column) -> Column:
    """White-space separated words of a text; 0 for a null or empty one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def smoothed_shares(cells: DataFrame, margin: str, exponent: float = SMOOTHING) -> DataFrame:
    """Target shares of one margin: the observed token shares to the power ``exponent``,
    scaled to sum to 1."""
    tokens = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    raised = F.pow(F.col("tokens"), F.lit(exponent))
    everything = Window.partitionBy(F.lit(0))
    return tokens.select(margin, (raised / F.sum(raised).over(everything)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """Weights of ``cells`` (with ``tokens``) that meet the target shares of all margins.

    ``targets`` maps a column of ``cells`` to a table of its values and their ``target``
    share.  Returns the cells with ``weight`` (1 on token-weighted average) and ``gap``,
    the largest relative miss of a target.  Passes go on until the gap is within
    ``tolerance``, or no longer shrinks because the targets contradict the cells that
    exist.  A value without target gets weight 0.
    """
    spark = cells.sparkSession
    state = cells
    for margin, target in targets.items():
        renamed = target.select(F.col(margin).alias("_value"), F.col("target").alias(f"_{margin}"))
        state = (state.join(renamed, F.col(margin).eqNullSafe(F.col("_value")), "left")
                 .drop("_value").fillna(0.0, [f"_{margin}"]))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    state = state.withColumn("weight", F.lit(1.0))
    gap, last = float("inf"), float("inf")
    while True:
        factors = []
        for margin in targets:
            held = F.sum(F.col("weight") * F.col("tokens")).over(Window.partitionBy(margin))
            factor = F.when(held > 0, F.col(f"_{margin}") * total / held).otherwise(0.0)
            state = state.withColumn(f"_factor_{margin}", factor)
            state = state.withColumn("weight", F.col("weight") * F.col(f"_factor_{margin}"))
            factors.append(F.when(F.col("weight") > 0, F.abs(F.col(f"_factor_{margin}") - 1)))
        # Each pass is written out, so that the plan does not grow and a lost executor
        # costs one pass at most.
        path = new_work_path(spark, "raking")
        state.withColumn("_gap", F.greatest(F.lit(0.0), *factors)).write.parquet(path)
        state = spark.read.parquet(path)
        gap = state.agg(F.max("_gap")).first()[0] or 0.0
        state = state.drop("_gap", *[f"_factor_{m}" for m in targets])
        if gap <= tolerance or gap > 0.99 * last:
            break
        last = gap
    return state.drop(*[f"_{m}" for m in targets]).withColumn("gap", F.lit(float(gap)))


def sampling_scale(cells: DataFrame, token_share: float, max_copies: int = 1) -> float:
    """The factor that turns each ``weight`` of ``cells`` into expected copies, at most
    ``max_copies``, so that ``token_share`` of all ``tokens`` is expected; infinite if the cells
    with a weight cannot give more than that."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    scale, capped = 0.0, F.lit(False)
    while True:
        # Cells at the cap give all they can, the others share the rest by weight.
        # The scale only grows, so each step caps more cells or is the last.
        given, open_weight = cells.filter("weight > 0").agg(
            F.sum(F.when(capped, F.col("tokens") * max_copies).otherwise(0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight") * F.col("tokens")))).first()
        if not open_weight:
            return float("inf")
        last, scale = scale, (token_share * total - given) / open_weight
        if scale <= last * (1 + 1e-12):
            return last or scale
        capped = F.col("weight") * F.lit(scale) >= max_copies


def largest_miss(cells: DataFrame, targets: dict[str, DataFrame]) -> float:
    """The largest relative miss of a target share by the expected tokens of ``cells``
    (``tokens`` times ``expected_copies``)."""
    expected = F.sum(F.col("tokens") * F.col("expected_copies"))
    total = cells.agg(expected).first()[0]
    if not total:
        return 0.0
    misses = []
    for margin, target in targets.items():
        held = cells.groupBy(F.col(margin).alias("_value")).agg(expected.alias("held"))
        share = F.coalesce("held", F.lit(0.0)) / total
        misses.append(target.filter("target > 0").join(held, F.col(margin).eqNullSafe(F.col("_value")), "left")
                      .select(F.abs(share / F.col("target") - 1).alias("miss")))
    return float(reduce(DataFrame.union, misses).agg(F.max("miss")).first()[0] or 0.0)


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None,
                  seed: int = 7, token_share: float = TOKEN_SHARE, max_copies: int = 1) -> DataFrame:
    """Sampling decision for every row of ``docs`` (``doc_id``, ``text``, ``source``, ``lang``).

    Adds ``topic``, ``tokens``, ``weight``, ``expected_copies``, ``probability``, ``gap``,
    ``copies`` and ``kept``; columns of these names are replaced.  The copies expected of a row
    are proportional to its raked weight, but at most ``max_copies``, and scaled so that all
    copies are expected to hold ``token_share`` of the tokens.  ``copies`` is that number
    rounded up or down by chance; rows with a copy are ``kept``, which has ``probability``.
    Cells that cannot give their share give all they can; ``gap`` is the largest relative
    miss of a target that this leaves.  A smaller ``token_share`` or more copies meet the
    targets more closely.  ``targets`` defaults to ``smoothed_shares`` of each margin.
    Null sources and languages are values of their own.  Texts without words carry no
    weight in the mix and are kept as their cell is; repeated rows are decided alike.
    """
    spark = docs.sparkSession
    docs = docs.drop("topic", "tokens", "weight", "expected_copies", "probability", "gap", "copies", "kept")
    labelled = docs.withColumn("topic", topic_of("text")).withColumn("tokens", token_estimate(F.col("text")))
    path = new_work_path(spark, "mixing-cells")
    labelled.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).write.parquet(path)
    cells = spark.read.parquet(path)
    targets = targets or {margin: smoothed_shares(cells, margin) for margin in MARGINS}
    raked = rake(cells, targets)
    scaled = F.least(F.lit(float(max_copies)),
                     F.col("weight") * F.lit(sampling_scale(raked, token_share, max_copies)))
    sampled = raked.withColumn("expected_copies", F.when(F.col("weight") > 0, scaled).otherwise(0.0))
    weights = sampled.select(*[F.col(m).alias(f"_{m}") for m in MARGINS], "weight", "expected_copies",
                             F.least(F.lit(1.0), "expected_copies").alias("probability"),
                             F.lit(largest_miss(sampled, targets)).alias("gap"))
    same_cell = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    return (labelled.join(weights, same_cell, "left").drop(*[f"_{m}" for m in MARGINS])
            .withColumn("copies", F.ceil(F.col("expected_copies") - draw).cast("int"))
            .withColumn("kept", F.col("copies") > 0))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weights and copies that mix ``documents`` to smoothed shares of sources,
    languages and topics."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return mix_documents(docs, max_copies=MAX_COPIES).drop("text")
