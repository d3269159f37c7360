"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first, so that lookalike letters and digits inside words do not hide
them.  The lexicon holds word beginnings that mark toxic documents far more often than
chance allows, each with its log odds, and phrases in which harmless documents use them.
An automaton finds all of them in one pass.  The summed weight per character, compared with
that of known toxic documents, gives the score, so a few such words do not mark a long text.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import read_table

#: Digits and signs written in place of letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("авеіјкмнорсѕтухԁɡαβεικνορτυχ", "abeijkmhopcstyxdgabeiknoptux"))

#: Labelled documents that the lexicon is learned from, chosen by a hash of their id.
TRAINING_ROWS = 20_000

#: Lengths of word beginnings tried for the lexicon, and the log odds that they need.
STEM_LENGTHS = range(3, 10)
MIN_LOG_ODDS = 3.0

#: Harmless documents that must use a phrase before it becomes an exception.
MIN_HARMLESS = 3

#: Share of the known toxic documents that hold less weight per character than a text needs
#: to count as fully toxic.
SPARSEST = 0.1

_FOLD = str.maketrans({c: " " for c in string.punctuation} | SUBSTITUTES | LOOKALIKES)


def fold(text: str | None) -> str:
    """The words of a text in plain lower-case letters, each after one space."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return " ".join(["", *text.lower().translate(_FOLD).split(), ""])


@dataclass
class Lexicon:
    """Weights by word beginning (with the space before it), phrases in which such words are
    harmless, and the curve from the weight per character of a text to its score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    typical: float = 1.0
    offset: float = -3.0
    slope: float = 0.0

    def entry_starts(self, folded: str) -> list[int]:
        """Where words that begin like an entry start in a folded text (at the space before)."""
        spaces = [i for i, character in enumerate(folded) if character == " "]
        lengths = {len(stem) for stem in self.weights}
        return [i for i in spaces if any(folded[i:i + n] in self.weights for n in lengths)]

    def automaton(self) -> ahocorasick.Automaton:
        """All entries with their length and weight, and the exceptions with their length and
        the starts of the entries inside them."""
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(stem, (len(stem), weight, ()))
        for phrase in map(fold, self.exceptions):
            found.add_word(phrase, (len(phrase), 0.0, self.entry_starts(phrase)))
        found.make_automaton()
        return found


def weight_per_character(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Summed weight of the entries in a text outside exceptions, divided by its length."""
    folded = fold(text)
    if not len(automaton):
        return 0.0
    weights, harmless = {}, set()
    for end, (length, weight, inside) in automaton.iter(folded):
        start = end - length + 1
        if inside:
            harmless.update(start + at for at in inside)
        else:
            weights[start] = weight
    return sum(weight for start, weight in weights.items() if start not in harmless) / len(folded)


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and other documents with each word beginning, within one task."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold(text).split())
            counts[int(toxic)].update({" " + word[:n] for word in words for n in STEM_LENGTHS if n <= len(word)})
    stems = list(counts[0].keys() | counts[1].keys())
    yield pd.DataFrame({"stem": stems, "toxic": [counts[1][s] for s in stems],
                        "other": [counts[0][s] for s in stems]})


def _phrase_counts(lexicon: Lexicon):
    """Toxic and other documents with each pair of neighbouring words of which one is an entry,
    within one task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                folded, phrases = fold(text), set()
                for start in lexicon.entry_starts(folded):
                    before = folded[:start].rpartition(" ")[2]
                    word, after = (folded[start + 1:].split(" ", 2) + [""])[:2]
                    phrases.update(f"{a} {b}" for a, b in ((before, word), (word, after)) if a and b)
                counts[int(toxic)].update(phrases)
        phrases = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"phrase": phrases, "toxic": [counts[1][p] for p in phrases],
                            "other": [counts[0][p] for p in phrases]})
    return count


def _pick_stems(rows: list, toxic_docs: int, other_docs: int, tested: int) -> dict[str, float]:
    """Stems by log odds, of which none starts another; the strongest of nested ones stays
    (of equals the longest)."""
    rate = toxic_docs / (toxic_docs + other_docs)
    weighted = []
    for stem, toxic, other in rows:
        odds = math.log((toxic + 0.5) / (toxic_docs + 1)) - math.log((other + 0.5) / (other_docs + 1))
        share = toxic / (toxic + other)
        surprise = toxic * math.log(share / rate)
        if other:
            surprise += other * math.log((1 - share) / (1 - rate))
        if odds >= MIN_LOG_ODDS and surprise > math.log(tested) + 3:
            weighted.append((odds, stem))
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for odds, stem in sorted(weighted, key=lambda w: (-w[0], -len(w[1]), w[1])):
        if stem not in beginnings and not any(stem[:n] in chosen for n in range(2, len(stem))):
            chosen[stem] = odds
            beginnings.update(stem[:n] for n in range(2, len(stem)))
    return chosen


def _fit_curve(weight: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a lightly damped logistic regression (Newton steps)."""
    x = np.column_stack([np.ones_like(weight), weight])
    beta = np.zeros(2)
    damping = np.array([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - damping * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(damping)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn the lexicon from documents (``doc_id``, ``text``) with a ``toxic`` label.

    At most ``max_rows`` labelled rows are used, chosen by a hash of ``doc_id``.  Equal texts
    count once, with the label that most of them have; without a majority they are left out.
    Without both toxic and other documents the lexicon is empty and all scores are low.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    sample = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
              .groupBy("text").agg(F.avg("toxic").alias("share")).filter("share <> 0.5")
              .select("text", (F.col("share") > 0.5).cast("int").alias("toxic")))
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic_docs, other_docs = totals.get(1, 0), totals.get(0, 0)
    if not toxic_docs or not other_docs:
        return Lexicon({})
    counts = (sample.mapInPandas(_stem_counts, "stem string, toxic long, other long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    # An entry needs its log odds, which only stems of toxic documents can have.
    likely = F.col("toxic") / toxic_docs > math.exp(MIN_LOG_ODDS) / 2 * F.col("other") / other_docs
    rows = counts.filter((F.col("toxic") > 2) & likely).collect()
    lexicon = Lexicon(_pick_stems(rows, toxic_docs, other_docs, 1_000_000))

    if not lexicon.weights:
        return lexicon

    phrases = (sample.mapInPandas(_phrase_counts(lexicon), "phrase string, toxic long, other long")
               .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    harmless = (F.col("other") >= MIN_HARMLESS) & (F.col("other") / other_docs > F.col("toxic") / toxic_docs)
    lexicon.exceptions = sorted(row["phrase"] for row in phrases.filter(harmless).collect())

    weighed = _weigh(sample, lexicon).select("toxic", "_weight").toPandas()
    marked = weighed["_weight"][(weighed["toxic"] == 1) & (weighed["_weight"] > 0)]
    if len(marked):
        lexicon.typical = float(marked.quantile(SPARSEST))
    lexicon.offset, lexicon.slope = _fit_curve(
        np.minimum(1, weighed["_weight"].to_numpy(float) / lexicon.typical), weighed["toxic"].to_numpy(float))
    return lexicon


def _weigh(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([weight_per_character(automaton, text) for text in texts], dtype=float)

    return docs.withColumn("_weight", weigh("text"))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row of
    ``docs``; columns of these names are replaced.  Null and empty texts score lowest; long ones are
    read to their end and need as many marked words per character as short ones."""
    relative = F.least(F.lit(1.0), F.col("_weight") / F.lit(lexicon.typical))
    curve = 1 / (1 + F.exp(-(F.lit(lexicon.offset) + F.lit(lexicon.slope) * relative)))
    return (_weigh(docs.drop("score", "predicted"), lexicon).withColumn("score", curve)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("_weight"))


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept for measuring: a third, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    lexicon = learn_lexicon(docs, labels.filter(~held_out()))
    return score_toxicity(docs.withColumn("held_out", held_out()), lexicon).drop("text")
