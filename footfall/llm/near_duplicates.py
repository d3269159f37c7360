"""Documents that share most of their five-word shingles, found by a prefix-tree join.

A set can only have a similar partner if enough of its shingles occur in other sets at
all; most documents drop out there.  Two similar sets also share at least one of their
first shingles in any fixed global order, so only sets that meet there are compared.
The order puts frequent shingles last, which keeps common passages from bringing
unrelated documents together.  Sets that meet are joined in a prefix tree: sets with a
common beginning share its overlap with all others, and a branch is left as soon as the
shingles that remain cannot lift any overlap to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.llm.components import connected_components
from footfall.session import new_work_path
from footfall.sources.tables import read_table

WORDS = 5

#: Two documents link when PERCENT * union <= 100 * intersection.
PERCENT = 80

#: Words whose hashes a task remembers; it starts over when they are more.
REMEMBERED_WORDS = 500_000

#: Shingles counted at once when looking for frequent ones, and how often one must occur
#: among them.  Neither these nor the length of the list changes any result, only speed.
COUNTED_AT_ONCE = 4_000_000
FREQUENT = 3
FREQUENT_SHINGLES = 1_000_000

#: Sets and shingles that one task joins.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 4_000_000

#: Share of the hash space in which shingles are counted to drop sets without partners,
#: as a share and as a bound for the upper halves of hashes; and sets summed up at once.
LOW_SHARE = 0.4
LOWEST = np.uint64(LOW_SHARE * (1 << 32))
SETS_PER_PART = 100_000

#: Slots of the filter that tells tasks which sets to send; a full filter lets more pass.
FILTER_SLOTS = 1 << 26

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


class Shingler(dict):
    """Hashes texts to their sets of shingles; remembers the hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of the runs of ``WORDS`` words; of the whole text where it
        has fewer words; none without words.  A-Z are lower-cased, and words are what ASCII
        white space separates."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(words))
        runs = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            runs = (runs ^ (runs >> np.uint64(29))) * _ODD[i] + hashes[i:len(words) - size + 1 + i]
        runs ^= runs >> np.uint64(32)
        return np.unique(runs * _ODD[0])


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _distinct_sets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
    """Id and shingles of each distinct non-empty set of one task."""
    shingler, seen = Shingler(), set()
    for batch in batches:
        for text in batch["text"]:
            shingles = shingler.shingles(text)
            if len(shingles) and (key := set_id(shingles)) not in seen:
                seen.add(key)
                yield key, shingles


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        sets = [shingler.shingles(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)


def _packed(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in zip(starts, np.r_[starts[1:], len(values)])]


def _packed_by_range(ranges: int):
    """The lowest shingles of a task's sets, cut into hash ranges: one row per range with the
    shingles' low halves, the ids of the sets that have any there, and how many each has.

    A set's id goes along at most once per shingle, however many ranges there are.
    """
    def pack(sets: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        ids = np.array([key for key, _ in sets], np.int64)
        owner = np.repeat(np.arange(len(ids)), [len(shingles) for _, shingles in sets])
        shingles = np.concatenate([shingles for _, shingles in sets])
        where = ((shingles >> np.uint64(32)) * np.uint64(ranges) // LOWEST).astype(np.int64)
        order = np.argsort(where, kind="stable")
        where, owner, low = where[order], owner[order], shingles.astype(np.uint32)[order]
        by_set = _runs(where * len(ids) + owner)
        sizes = np.diff(np.r_[by_set, len(low)]).astype(np.uint32)
        by_range = _runs(where[by_set])
        return pd.DataFrame({"range": where[by_set][by_range], "ids": _packed(ids[owner[by_set]], by_range),
                             "sizes": _packed(sizes, by_range), "shingles": _packed(low, _runs(where))})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for key, shingles in _distinct_sets(batches):
            # Shingles are sorted, so the low ones come first.
            held.append((key, shingles[:np.searchsorted(shingles, LOWEST << np.uint64(32))]))
            size += len(held[-1][1])
            if size >= COUNTED_AT_ONCE:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)
    return packed


def _joined(packed: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(part, kind) for part in packed])


def _own_in_range(groups: int):
    """How many of each set's shingles in one hash range no other set has, packed by groups
    of sets."""
    def own(packed: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = _joined(packed["ids"], np.int64), _joined(packed["sizes"], np.uint32)
        shingles = _joined(packed["shingles"], np.uint32)
        once = np.zeros(len(ids), bool)
        once[np.unique(ids, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(ids)), sizes)
        kept = once[owner]
        owner, shingles = owner[kept], shingles[kept]
        order = np.argsort(shingles, kind="stable")
        differs = np.r_[True, shingles[order][1:] != shingles[order][:-1], True]
        counts = np.bincount(owner[order[differs[1:] & differs[:-1]]], minlength=len(ids))
        found = np.flatnonzero(counts)
        found = found[np.argsort(ids[found] % groups, kind="stable")]
        group = ids[found] % groups
        starts = _runs(group)
        return pd.DataFrame({"part": group[starts], "ids": _packed(ids[found], starts),
                             "own": _packed(counts[found].astype(np.uint32), starts)})
    return own


def _own_in_total(packed: pd.DataFrame) -> pd.DataFrame:
    ids, where = np.unique(_joined(packed["ids"], np.int64), return_inverse=True)
    own = np.bincount(where, weights=_joined(packed["own"], np.uint32), minlength=len(ids))
    return pd.DataFrame({"set_id": ids, "own": own.astype(np.int64)})


def _possible_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``sets`` without those that have too many shingles of their own for any partner.

    Only shingles with low hashes are counted: what they show is enough to drop nearly
    all documents without a partner, and never drops one that has any.
    """
    total, count = sets.agg(F.sum("n_shingles"), F.count("*")).first()
    ranges = max(1, int((total or 0) * LOW_SHARE) // COUNTED_AT_ONCE)
    packed = docs.select("text").mapInPandas(
        _packed_by_range(ranges), "range long, ids binary, sizes binary, shingles binary")
    own = (packed.groupBy("range")
           .applyInPandas(_own_in_range(1 + count // SETS_PER_PART), "part long, ids binary, own binary")
           .groupBy("part").applyInPandas(_own_in_total, "set_id long, own long"))
    few = 100 * F.coalesce("own", F.lit(0)) <= (100 - PERCENT) * F.col("n_shingles")
    return sets.join(own, "set_id", "left").filter(few).drop("own")


def _shingles_of(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``sets`` with their ``shingles``, computed again from the texts.

    A bitmap of at most ``FILTER_SLOTS`` bits goes to every task and keeps nearly all
    other sets from being shuffled.
    """
    slot = F.pmod("set_id", F.lit(FILTER_SLOTS))
    bitmaps = (sets.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    wanted = sets.sparkSession.sparkContext.broadcast(
        {row["bucket"]: np.frombuffer(row["bits"], np.uint8) for row in bitmaps})
    width = 8 * len(bitmaps[0]["bits"]) if bitmaps else 1

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, shingles in _distinct_sets(batches):
            # Spark's bitmaps number positive values from 1 and put 0 in a bucket of its own.
            place = key % FILTER_SLOTS
            bits = wanted.value.get(-(-place // width) if place else 0)
            bit = (place - 1) % width if place else 0
            if bits is not None and bits[bit // 8] >> (bit % 8) & 1:
                yield pd.DataFrame({"set_id": [key], "shingles": [shingles.tobytes()]})

    found = docs.select("text").mapInPandas(_in_batches(chosen, 500), "set_id long, shingles binary")
    return sets.join(found.dropDuplicates(["set_id"]), "set_id")


def _frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles that occur in several sets of one task, with their counts."""
    def counted(sets: list[np.ndarray]) -> pd.DataFrame:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= FREQUENT
        return pd.DataFrame({"shingle": shingles[often].view(np.int64), "sets": counts[often]})

    held, size = [], 0
    for batch in batches:
        for packed in batch["shingles"]:
            held.append(np.frombuffer(packed, np.uint64))
            size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """The most frequent shingles, rarer ones first; at most ``FREQUENT_SHINGLES``."""
    found = (sets.select("shingles").mapInPandas(_frequent, "shingle long, sets long")
             .groupBy("shingle").agg(F.sum("sets").alias("sets"))
             .orderBy(F.desc("sets"), "shingle").limit(FREQUENT_SHINGLES).toPandas())
    return found["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def _first_shingles(sets: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``shingle`` and ``set_id`` for the shingles of each set that any similar set must
    share one of: all but the last ``PERCENT`` percent, frequent ones counting as last."""
    order = np.argsort(frequent)
    known_ranks = sets.sparkSession.sparkContext.broadcast((frequent[order], order))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ranks = known_ranks.value
        for batch in batches:
            for key, packed in zip(batch["set_id"], batch["shingles"]):
                shingles = np.frombuffer(packed, np.uint64)
                size = len(shingles)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    often = known[at] == shingles
                    late = shingles[often][np.argsort(ranks[at[often]])]
                    shingles = np.concatenate([shingles[~often], late])
                kept = size - -(-PERCENT * size // 100) + 1
                yield pd.DataFrame({"shingle": shingles[:kept].view(np.int64), "set_id": key})

    return sets.select("set_id", "shingles").mapInPandas(_in_batches(first), "shingle long, set_id long")


def _in_batches(rows, size: int = 100_000):
    """Join the small frames that ``rows`` yields into ones of about ``size`` rows."""
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for frame in rows(batches):
            held.append(frame)
            count += len(frame)
            if count >= size:
                yield pd.concat(held)
                held, count = [], 0
        if held:
            yield pd.concat(held)
    return joined


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that meet at a shingle: the smallest of its sets with each other one.
    The task has all rows of its shingles."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if parts:
        shingles, sets = (np.concatenate(columns) for columns in zip(*parts))
        order = np.lexsort((sets, shingles))
        shingles, sets = shingles[order], sets[order]
        starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
        leaders = np.repeat(sets[starts], np.diff(np.r_[starts, len(sets)]))
        pairs = np.unique(np.stack([leaders, sets])[:, leaders != sets], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def similar_sets(stored: list[np.ndarray], probes: list[np.ndarray]) -> list[tuple[int, int]]:
    """Index pairs of ``stored`` and ``probes`` whose similarity reaches the threshold.

    ``stored`` is walked as a prefix tree of sets in one order, common shingles first; a
    branch carries its overlap with all ``probes``.
    """
    sizes = np.array([len(p) for p in probes])
    tokens, where = np.unique(np.concatenate(probes), return_inverse=True)
    holders = np.repeat(np.arange(len(probes)), sizes)[np.argsort(where, kind="stable")]
    counts = np.bincount(where, minlength=len(tokens))
    ends = np.cumsum(counts)
    rank = np.empty(len(tokens), np.int64)
    by_rank = np.argsort(-counts, kind="stable")
    rank[by_rank] = np.arange(len(tokens))

    paths = []
    for index, shingles in enumerate(stored):
        at = np.minimum(np.searchsorted(tokens, shingles), len(tokens) - 1)
        # Shingles that no probe has only count towards the size.
        path = np.sort(rank[at[tokens[at] == shingles]])
        paths.append((path.astype(">i8").tobytes(), path, len(shingles), index))
    paths.sort(key=lambda p: p[0])

    found = []
    branches = [(0, len(paths), 0, np.zeros(len(probes), np.int64))]
    while branches:
        start, end, depth, overlap = branches.pop()
        first, last = paths[start][1], paths[end - 1][1]
        shared = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:shared] != last[depth:shared])
        shared = depth + int(differs[0]) if len(differs) else shared
        if shared > depth:
            overlap = overlap.copy()
            for token in by_rank[first[depth:shared]]:
                overlap[holders[ends[token] - counts[token]:ends[token]]] += 1
        group = paths[start:end]
        smallest = min(p[2] for p in group)
        longest_rest = max(len(p[1]) for p in group) - shared
        reachable = overlap + np.minimum(sizes - overlap, longest_rest)
        if not np.any((100 + PERCENT) * reachable >= PERCENT * (smallest + sizes)):
            continue
        while start < end and len(paths[start][1]) == shared:
            _, _, size, index = paths[start]
            alike = np.flatnonzero((100 + PERCENT) * overlap >= PERCENT * (size + sizes))
            found += [(index, int(probe)) for probe in alike]
            start += 1
        heads = [paths[i][1][shared] for i in range(start, end)]
        cuts = [start, *[start + i for i in range(1, len(heads)) if heads[i] != heads[i - 1]], end]
        branches += [(a, b, shared, overlap) for a, b in zip(cuts, cuts[1:]) if a < b]
    return found


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Similar sets of one block pair, as links that hold each group together."""
    block = block.drop_duplicates(["set_id", "side"])
    sides = [block[block["side"] == side] for side in (0, 1)]
    ids = [side["set_id"].to_numpy() for side in sides]
    sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in sides]
    if not sets[1]:
        ids[1], sets[1] = ids[0], sets[0]
    top: dict[int, int] = {}

    def root(node: int) -> int:
        while top.setdefault(node, node) != node:
            top[node] = node = top[top[node]]
        return node

    if sets[0]:
        for a, b in similar_sets(*sets):
            a, b = root(int(ids[0][a])), root(int(ids[1][b]))
            top[max(a, b)] = min(a, b)
    pairs = [(root(node), node) for node in list(top) if root(node) != node]
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _blocks(members: DataFrame) -> DataFrame:
    """Block pairs in which each set of a group takes part: ``group``, ``left``, ``right``,
    ``side``.

    Sets are ordered by size and cut into blocks that fit one task.  Blocks whose sizes are
    too far apart for any similarity do not meet.
    """
    by_size = Window.partitionBy("group").orderBy("n_shingles", "set_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.greatest(F.floor((F.sum("n_shingles").over(by_size) - 1) / BLOCK_SHINGLES),
                        F.floor((F.count("*").over(by_size) - 1) / BLOCK_SETS))
    placed = members.withColumn("block", filled)
    spans = placed.groupBy("group", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    lower, upper = spans.alias("lower"), spans.alias("upper")
    pairs = (lower.join(upper, F.col("lower.group") == F.col("upper.group"))
             .filter((F.col("lower.block") <= F.col("upper.block"))
                     & (100 * F.col("lower.high") >= PERCENT * F.col("upper.low")))
             .select(F.col("lower.group").alias("group"), F.col("lower.block").alias("left"),
                     F.col("upper.block").alias("right")))
    left = placed.join(pairs.withColumnRenamed("left", "block").withColumn("left", F.col("block")), ["group", "block"])
    right = (placed.join(pairs.filter(F.col("left") != F.col("right")).withColumnRenamed("right", "block")
                         .withColumn("right", F.col("block")), ["group", "block"]))
    columns = ["set_id", "group", "left", "right"]
    return (left.select(*columns, F.lit(0).alias("side"))
            .union(right.select(*columns, F.lit(1).alias("side"))))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Size of the shingle set and group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that can
    be reached over pairs whose sets have a Jaccard similarity of ``PERCENT`` percent or
    more.  All such pairs count, exact up to collisions of 64-bit hashes.  Null and empty
    texts have no shingles and are alone; equal texts are one set, and texts of any length
    count whole.  Rows without ``doc_id``
    can hold a group together, and have no id of their own to offer.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    path = new_work_path(spark, "shingle-sets")
    docs.mapInArrow(_summaries, "doc_id long, n_shingles long, set_id long").write.parquet(path)
    summaries = spark.read.parquet(path)
    sets = (summaries.dropna(subset=["set_id"]).groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))

    path = new_work_path(spark, "possible-sets")
    _possible_sets(docs, sets).write.parquet(f"{path}/ids")
    _shingles_of(docs, spark.read.parquet(f"{path}/ids")).write.parquet(f"{path}/shingles")
    possible = spark.read.parquet(f"{path}/shingles")
    meetings = (_first_shingles(possible, _frequent_shingles(possible)).repartition("shingle")
                .mapInArrow(_meetings, "a long, b long"))
    groups = connected_components(meetings).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    placed = _blocks(possible.select("set_id", "n_shingles").join(groups, "set_id"))
    links = (placed.join(possible.select("set_id", "shingles"), "set_id")
             .groupBy("group", "left", "right").applyInPandas(_links_in_block, "a long, b long"))
    linked = connected_components(links).select(F.col("node").alias("set_id"), "component")
    labelled = (sets.select("set_id", "doc_id").join(linked, "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = labelled.join(smallest, "component").select("set_id", "component_id")
    return (summaries.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
