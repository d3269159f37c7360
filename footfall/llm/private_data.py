"""Personal data in texts, and the words that give it away.

Patterns find addresses, card and phone numbers.  Removing those is not enough where the
words around them reveal what was removed, so the corpus is asked how strongly a word
predicts a protected value: ``p(c|t)`` is the share of documents with value ``c`` among
those with word ``t``, and ``-log2 p(c|t)`` the information about the value that the word
leaves open.  Words that leave less than a threshold are reported as further spans to
generalise or remove, wherever they stand in a document with the value.  The share is
taken at its lower confidence bound, so a few chance meetings prove nothing, however many
other documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.session import new_work_path
from footfall.sources.tables import read_table

_NAME = "[A-Za-z0-9._%+-]"

#: Patterns by kind.  Possessive repeats and the tests for what stands before a match only
#: keep long runs of characters from being tried again from each of their positions.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A character that every match of a kind contains.
MARKS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

#: A word that can reveal a value: three letters or more of any script.
TERM = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"

#: A text in pieces: addresses, whole words, and what lies between them.
PIECES = (rf"(?<!{_NAME}){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
          r"|[\p{L}\p{N}]++|[^\p{L}\p{N}._%+-]++|[._%+-]")

#: Bits of information about a value that a word must leave open; 1 bit is an even chance.
MIN_BITS_LEFT = 1.0

#: Standard deviations between an observed share and its lower bound (95 % on one side).
DEVIATIONS = 1.645

ROW = ["doc_id", "text_key", "part"]


def _is_valid(kind: Column, value: Column) -> Column:
    """The checks that a match must pass beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    byte = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return (F.when(kind == "ip", F.regexp_like(value, F.lit(rf"^{byte}(\.{byte}){{3}}$")))
            .when(kind == "card", F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(True))


def _found_values(docs: DataFrame) -> DataFrame:
    """One row per pattern match with its position, and one row without ``kind`` for each
    document."""
    # The partition keeps copies of one row from meeting in one group.
    staged = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                         F.spark_partition_id().alias("part"),
                         F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        if MARKS[kind]:
            found = F.when(F.contains("text", F.lit(MARKS[kind])), found)
        staged = staged.withColumn(kind, found)
    for kind, pattern in PATTERNS.items():
        staged = staged.withColumn(f"{kind}_gaps", F.when(F.size(kind) > 0, F.split("text", pattern, -1)))

    def described(kind: str) -> Column:
        gaps = F.col(f"{kind}_gaps")
        return F.coalesce(F.transform(kind, lambda value, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), value.alias("value"),
            F.length(F.get(gaps, i)).alias("gap"))), F.array())

    document = F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(0).alias("i"),
                                F.lit("").alias("value"), F.lit(0).alias("gap")))
    matches = staged.select(*ROW, F.inline(F.concat(document, *map(described, PATTERNS)))).repartition(*ROW)
    so_far = (Window.partitionBy(*ROW, "kind", "copy").orderBy("i")
              .rowsBetween(Window.unboundedPreceding, 0))
    copy = F.row_number().over(Window.partitionBy(*ROW, "kind", "i").orderBy("gap"))
    length = F.length("value")
    return (matches.withColumn("copy", copy)
            .withColumn("end", F.sum(F.col("gap") + length).over(so_far))
            .withColumn("start", F.col("end") - length)
            .filter(F.col("kind").isNull() | _is_valid(F.col("kind"), F.col("value"))))


def _terms(text: Column) -> Column:
    """The different words of ``text`` outside addresses, lower-cased."""
    outside = F.when(F.contains(text, F.lit(MARKS["email"])),
                     F.regexp_replace(text, F.lit(PATTERNS["email"]), F.lit(" "))).otherwise(text)
    return F.array_distinct(F.transform(F.regexp_extract_all(outside, F.lit(TERM), F.lit(0)), F.lower))


def _term_spans(text: Column, terms: Column) -> Column:
    """Every place of ``terms`` in ``text``."""
    span = "struct<start:bigint,end:bigint,kind:string>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        place = F.struct(state["at"].alias("start"), end.alias("end"), F.lit("term").alias("kind"))
        return F.struct(end.alias("at"), F.when(F.array_contains(terms, F.lower(piece)), F.concat(
            state["spans"], F.array(place))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), begin, step, lambda state: state["spans"])


def _share_at_least(part: Column, whole: Column) -> Column:
    """Lower bound (Wilson's) of the share that ``part`` of ``whole`` observed cases stand for."""
    z2 = DEVIATIONS ** 2
    spread = DEVIATIONS * F.sqrt(part * (whole - part) / whole + z2 / 4)
    return (part + z2 / 2 - spread) / (whole + z2)


def _revealing_terms(docs: DataFrame, values: DataFrame, min_bits_left: float) -> DataFrame:
    """``text_key`` and ``term_spans``, the places of words that disclose too much of a value
    in the same text.  Copies of a text count once."""
    spark = docs.sparkSession
    path = new_work_path(spark, "cooccurrence")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    copies = values.filter("kind is null").groupBy("text_key").agg(F.count("*").alias("copies"))
    n_texts = copies.count()
    repeated = written(copies.filter("copies > 1").select("text_key"), "repeated")
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    once = (keyed.join(repeated, "text_key", "left_anti")
            .unionByName(keyed.join(repeated, "text_key", "left_semi").distinct()))

    def reveals(together: Column, with_term: Column) -> Column:
        return -F.log2(_share_at_least(together, with_term)) < min_bits_left

    # No word can be proved to reveal a value of one or two texts.
    held = (values.filter("kind is not null")
            .select("text_key", F.xxhash64("kind", F.lower("value")).alias("entity")).distinct())
    with_entity = (held.groupBy("entity").agg(F.count("*").alias("with_entity"))
                   .filter(reveals(F.col("with_entity"), F.col("with_entity"))))
    entities = written(held.join(with_entity, "entity"), "entities")

    # Words too common for the most frequent value are left out before any pairs are made.
    most = F.lit(entities.agg(F.max("with_entity")).first()[0] or 0)
    with_term = (once.select(F.explode(_terms(F.col("text"))).alias("term"))
                 .groupBy("term").agg(F.count("*").alias("with_term"))
                 .filter(reveals(F.least("with_term", most), F.col("with_term"))))
    texts = written(once.join(entities.select("text_key").distinct(), "text_key", "left_semi"), "texts")
    terms = written(texts.select("text_key", F.explode(_terms(F.col("text"))).alias("term"))
                    .join(with_term, "term"), "terms")
    pairs = written(entities.join(terms, "text_key").filter(
        reveals(F.least("with_entity", "with_term"), F.col("with_term"))), "pairs")
    # A value of most texts is no secret: a word must at least double its share.
    known = F.col("with_entity") / F.lit(float(max(n_texts, 1)))
    found = (pairs.groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("together"))
             .filter(reveals(F.col("together"), F.col("with_term"))
                     & (F.col("together") / F.col("with_term") >= 2 * known)).select("entity", "term"))
    in_text = pairs.join(found, ["entity", "term"], "left_semi").select("text_key", "term").distinct()
    by_text = in_text.groupBy("text_key").agg(F.collect_list("term").alias("terms"))
    return written(texts.join(by_text, "text_key")
                   .select("text_key", _term_spans(F.col("text"), F.col("terms")).alias("term_spans")), "spans")


def find_private_data(docs: DataFrame, min_bits_left: float = MIN_BITS_LEFT) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``: ``kind`` (email, ip, card, phone, or term for a
    revealing word), ``start`` and ``end`` (characters from 0, end exclusive), by kind and
    position.  Other columns are ignored.  Null and empty texts have no spans; repeated
    rows have repeated results.  Texts of any length are read to their end.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "private-values")
    _found_values(docs).write.parquet(path)
    values = spark.read.parquet(path)
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct(order.alias("order"), F.col("start").cast("long").alias("start"),
                    F.col("end").cast("long").alias("end"), "kind")
    found = (values.groupBy(*ROW, "copy")
             .agg(F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans")))
    matches = F.transform("spans", lambda s: s.dropFields("order"))
    return (found.join(_revealing_terms(docs, values, min_bits_left), "text_key", "left")
            .select("doc_id", F.when(F.col("term_spans").isNull(), matches)
                    .otherwise(F.concat(matches, "term_spans")).alias("spans")))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] < state["at"], F.struct(
            state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))).otherwise(
            F.struct(F.concat(state["done"], kept, F.lit("["), span["kind"], F.lit("]")).alias("done"),
                     span["end"].alias("at")))

    return F.aggregate(in_order, begin, replace, lambda state: F.concat(
        state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts by kind, a checksum of the pattern
    matches, and all spans."""
    found = find_private_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matches = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(matches), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
