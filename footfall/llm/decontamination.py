"""Benchmark passages in documents, found in spite of small edits.

A passage with at most ``e`` edits, cut into ``e + 1`` pieces, keeps one piece intact
wherever it is quoted.  One automaton looks for all pieces of all benchmark items at
once; around each piece found, Myers' bit-parallel algorithm measures the smallest edit
distance between the whole item and the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import read_table

#: Edits allowed per character of an item.
ERROR_RATE = 0.1

#: Length of the blocks counted before an edit distance is worth measuring.
BLOCK = 5

#: Characters of benchmark items that one scan of the documents looks for.
CHARACTERS_PER_SCAN = 8_000_000

TYPES = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())


def normalise(text: str | None) -> str:
    """Lower-cased text with single spaces between its words."""
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    ``masks`` has for each character the set of its positions in the pattern, as bits.
    """
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, character in enumerate(text, 1):
        equal = masks.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises = down | ~(diagonal | up) & full
        falls = up & diagonal
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
            if distance < best:
                best, end = distance, at
        rises, falls = rises << 1 & full, falls << 1 & full
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
    return best, end


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a part of ``text`` begins and ends between words."""
    return not any(text[max(0, edge - 1):edge].isalnum() and text[edge:edge + 1].isalnum() for edge in (start, end))


def character_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for at, character in enumerate(pattern):
        masks[character] |= 1 << at
    return dict(masks)


class PassageFinder:
    """Finds benchmark items (id, normalised text) with up to ``error_rate`` edits."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item_id, text, int(error_rate * len(text)), character_masks(text))
                      for item_id, text in items]
        self.blocks = [[text[i:i + BLOCK] for i in range(0, len(text) - BLOCK + 1, BLOCK)]
                       for _, text in items]
        pieces = defaultdict(list)
        for number, (_, text, errors, _) in enumerate(self.items):
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item id, edit distance, item length and end position of each item quoted in ``text``."""
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for at, places in self.pieces.iter(text):
            for number, piece_end in places:
                _, item, errors, _ = self.items[number]
                if not errors and not stands_alone(text, at + 1 - len(item), at + 1):
                    continue
                start = max(0, at + 1 - piece_end - errors)
                end = at + 1 - piece_end + len(item) + errors
                known = windows[number]
                if known and start <= known[-1][1]:
                    known[-1][0] = min(known[-1][0], start)
                    known[-1][1] = max(known[-1][1], end)
                else:
                    known.append([start, end])
        for number, known in windows.items():
            item_id, item, errors, masks = self.items[number]
            blocks, found = self.blocks[number], []
            for start, end in known:
                window = text[start:end]
                # An edit destroys one block at most, so most blocks must be there.
                if len(blocks) - sum(map(window.__contains__, blocks)) > errors:
                    continue
                distance, length = edit_distance_within(item, masks, window)
                if distance <= errors:
                    found.append((distance, start + length))
            if found:
                distance, end = min(found)
                yield item_id, distance, len(item), end


def find_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Benchmark items quoted in documents: ``doc_id``, ``item_id``, ``distance`` in edits,
    ``item_length``, and ``ends_at``, the end of the best match in the normalised text.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored.  Case and white space do not count.  Documents without a
    passage have no row; repeated documents have repeated rows.  Null and empty texts and
    items match nothing.  An item too short for edits must stand there as whole words.  An
    item with several texts has a row for each text quoted.  Texts of any length are searched
    whole.  A benchmark of over ``CHARACTERS_PER_SCAN`` is looked for in
    several scans.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").dropna().distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    scans = -(-size // CHARACTERS_PER_SCAN)
    schema = "doc_id long, item_id long, distance int, item_length int, ends_at int"
    found = spark.createDataFrame([], schema)
    for scan in range(scans):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan)
        texts = [(item_id, normalise(text)) for item_id, text in part.collect()]
        wanted = spark.sparkContext.broadcast([item for item in texts if item[1]])

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(wanted.value, error_rate)
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in zip(*(column.to_pylist() for column in batch.columns))
                        for found in finder.find(normalise(text))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 5, TYPES)],
                    ["doc_id", "item_id", "distance", "item_length", "ends_at"])

        if texts:
            found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in ``documents``, one row per document and item."""
    return find_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                         read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
