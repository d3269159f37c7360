"""License notices in documents, found by voting on offset diagonals.

Every run of three consecutive words of a text is hashed and joined to the same runs
of a small set of license templates.  A hit says "word ``i`` of the document is word
``j`` of the template"; hits of one verbatim quotation share the diagonal ``i - j``.
Counting hits by diagonal therefore finds verbatim quotations, and merging diagonals
that lie close together finds quotations with inserted, dropped or changed words.  Words
that tell licenses apart must be among those found, and of notices that overlap in the
text the one with the most words found counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.llm.license_texts import NOTICES, PHRASES, TELLING
from footfall.llm.words import SEPARATORS, word_array
from footfall.sources.tables import read_table

#: Words per hashed run.
GRAM = 3

#: Columns that describe a template.
TEMPLATE = ["template", "label", "exact", "length", "telling"]

#: Template words above which the templates are refused rather than broadcast.
MAX_TEMPLATE_WORDS = 100_000


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]],
                   notices: list[tuple[str, str]]) -> DataFrame:
    """One row per three-word run of each template: its words, hash and position."""
    rows = []
    templates = [(label, text, True) for label, text in phrases]
    templates += [(label, text, False) for label, text in notices]
    for number, (label, text, exact) in enumerate(templates):
        words = re.sub(SEPARATORS, " ", text.lower()).split()
        if len(words) < GRAM:
            raise ValueError(f"template {text!r} has fewer than {GRAM} words")
        telling = [] if exact else [at for at, word in enumerate(words) if word in TELLING]
        rows += [(number, label, exact, len(words), telling, at, *words[at:at + GRAM])
                 for at in range(len(words) - GRAM + 1)]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates hold {len(rows)} word runs, over {MAX_TEMPLATE_WORDS}")
    grams = spark.createDataFrame(
        rows, "template int, label string, exact boolean, length int, telling array<int>, at int, "
              + ", ".join(f"t{i} string" for i in range(GRAM)))
    return grams.withColumn("gram", F.xxhash64(*[f"t{i}" for i in range(GRAM)]))


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, max_shift: int = 4,
                  min_covered: float = 0.85) -> DataFrame:
    """License phrases and notices of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row with ``doc_id``, ``n_words``, ``places`` (each verbatim phrase) and
    ``spans`` (each quoted notice), both as first word, label, word count, covered share
    and number of covered template words, sorted by position.

    A notice is found when diagonals at most ``max_shift`` words apart together cover
    ``min_covered`` of its words and all of its telling ones; of overlapping notices the
    best covered one is returned.  Null and empty texts have no words and no spans;
    repeated rows give repeated results.  Texts of any length are read to their end.
    """
    grams = template_grams(docs.sparkSession, phrases, notices)

    # Position 0 is an empty word that stands for the document itself, so that documents
    # without a hit stay.  The partition keeps copies of one row from meeting in one group.
    row = ["doc_id", "text_key", "part"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.spark_partition_id().alias("part"),
                        F.array_prepend(word_array(F.col("text")), "").alias("words"))
    placed = texts.select(*row, "words", F.posexplode("words").alias("pos", "word"))
    words = [F.col("word"), *[F.get("words", F.col("pos") + i) for i in range(1, GRAM)]]
    same = F.xxhash64(*words) == F.col("gram")
    for i, word in enumerate(words):
        same = same & (word == F.col(f"t{i}"))
    hits = (placed.join(F.broadcast(grams), same, "left")
            .filter(F.col("template").isNotNull() | (F.col("pos") == 0))
            .select(*row, *TEMPLATE, "at", (F.col("pos") - F.col("at") - 1).alias("diagonal"),
                    F.when(F.col("pos") == 0, F.size("words") - 1).alias("n_words")))

    diagonals = (hits.groupBy(*row, *TEMPLATE, "diagonal")
                 .agg(F.collect_set("at").alias("covered"), F.max("n_words").alias("n_words"),
                      F.count("n_words").alias("rows")))
    found = _merge_diagonals(diagonals, row, max_shift)
    verified = (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(min_covered)) & F.col("tells")
    span = F.struct("first_word", "label", "words", "share", "matched")
    merged = (found.groupBy(*row)
              .agg(F.max("n_words").cast("long").alias("n_words"), F.max("rows").alias("rows"),
                   F.array_sort(F.collect_list(F.when(verified & F.col("exact"), span))).alias("places"),
                   F.array_sort(F.collect_list(F.when(verified & ~F.col("exact"), span))).alias("spans")))
    return merged.select("doc_id", "n_words", "places", _best_of_overlapping(F.col("spans")).alias("spans"),
                         F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy")).drop("copy")


def _merge_diagonals(diagonals: DataFrame, row: list[str], max_shift: int) -> DataFrame:
    """Join neighbouring diagonals of one notice into spans with their covered share;
    each diagonal of a verbatim phrase stays a span of its own."""
    order = Window.partitionBy(*row, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > max_shift
    islands = (diagonals.withColumn("starts", F.when(F.col("exact") | apart, 1).otherwise(0))
               .withColumn("island", F.sum("starts").over(order)))
    grams = F.array_distinct(F.flatten(F.collect_list("covered")))
    words = F.array_distinct(F.flatten(F.transform(grams, lambda g: F.sequence(g, g + (GRAM - 1)))))
    first = F.min(F.col("diagonal") + F.array_min("covered"))
    last = F.max(F.col("diagonal") + F.array_max("covered"))
    return (islands.groupBy(*row, *TEMPLATE, "island")
            .agg(F.max("n_words").alias("n_words"), F.max("rows").alias("rows"),
                 first.cast("long").alias("first_word"), (last - first + GRAM).cast("long").alias("words"),
                 F.size(words).alias("matched"), (F.size(words) / F.first("length")).alias("share"),
                 (F.size(F.array_except("telling", words)) == 0).alias("tells")))


def _best_of_overlapping(spans: Column) -> Column:
    """``spans``, sorted by position, without those that overlap a better covered one."""
    none = F.filter(spans, lambda s: F.lit(False))
    begin = F.struct(none.alias("done"), F.get(spans, F.lit(0)).alias("last"))

    def step(state: Column, span: Column) -> Column:
        last = state["last"]
        apart = span["first_word"] >= last["first_word"] + last["words"]
        better = F.struct(span["matched"], span["share"]) > F.struct(last["matched"], last["share"])
        return F.struct(F.when(apart, F.concat(state["done"], F.array(last))).otherwise(state["done"]).alias("done"),
                        F.when(apart | better, span).otherwise(last).alias("last"))

    kept = F.aggregate(spans, begin, step, lambda state: F.concat(state["done"], F.array(state["last"])))
    return F.when(F.size(spans) > 1, kept).otherwise(spans)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License report of the ``documents`` table: word count, places of verbatim phrases
    and the labels they give, and all labels with a score from 0 to 1."""
    found = scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    starts = F.transform("places", lambda p: p["first_word"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    every = F.concat("places", "spans")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("places")).alias("base_labels"), labels(every).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda s: s["share"])), F.lit(0.0)).alias("score"),
        "spans")
