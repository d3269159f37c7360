"""Word-piece token counts without building the pieces.

A word is cut greedily: always the longest vocabulary piece that starts where the last
one ended.  Trying lengths costs quadratic time per word; here one pass over the bytes
suffices.  The vocabulary is a trie, and each node knows where matching goes on when no
longer piece fits (its failure link) and how many pieces are complete by then.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import read_table

#: Words whose counts a task remembers; it starts over when they are more.
REMEMBERED_WORDS = 500_000


def read_rank_file(path: str) -> list[bytes]:
    """The pieces of a ``.tiktoken`` rank file (base64 piece and rank per line)."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Greedy longest-match piece counts of words: ``counter[word]``.

    Pieces that start with a space begin a word; the others continue one.  A word with a
    byte that no piece covers counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self._next: list[dict[int, int]] = [{}]
        self._fail: list[int | None] = [None]
        self._popped = [0]
        ends = self._grow(pieces)
        self._link(ends)

    def _grow(self, pieces: Iterable[bytes]) -> set[int]:
        ends = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                child = self._next[node].get(byte)
                if child is None:
                    child = self._next[node][byte] = len(self._next)
                    self._next.append({})
                node = child
            if node:
                ends.add(node)
        return ends

    def _link(self, ends: set[int]) -> None:
        """Failure links, shallow nodes first, with the pieces completed on the way."""
        self._fail = [None] * len(self._next)
        self._popped = [0] * len(self._next)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for byte, node in self._next[parent].items():
                    deeper.append(node)
                    if node in ends:
                        self._fail[node], self._popped[node] = 0, 1
                        continue
                    popped, back = self._popped[parent], self._fail[parent]
                    while back is not None and byte not in self._next[back]:
                        popped, back = popped + self._popped[back], self._fail[back]
                    if back is not None:
                        self._fail[node], self._popped[node] = self._next[back][byte], popped
            level = deeper

    def count(self, word: bytes) -> int:
        node, pieces = 0, 0
        for byte in b" " + word:
            while byte not in self._next[node]:
                pieces += self._popped[node]
                node = self._fail[node]
                if node is None:
                    return 1
            node = self._next[node][byte]
        while node:
            pieces += self._popped[node]
            node = self._fail[node]
            if node is None:
                return 1
        return pieces

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        pieces = self[word] = self.count(word)
        return pieces


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to ``docs`` (columns of these names are replaced).

    Words are separated by white space.  A null or empty text has none; every row stays.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)
    schema = "n_words long, n_tokens long"

    @F.pandas_udf(schema)
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(vocabulary.value)
        for texts in batches:
            words = [(text or "").encode().split() for text in texts]
            yield pd.DataFrame({"n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(counter.__getitem__, w)) for w in words]})

    counted = docs.drop("n_words", "n_tokens").withColumn("_counts", counts("text"))
    return counted.select("*", "_counts.*").drop("_counts")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every row of ``documents``.  ``vocabulary`` is a rank file; by
    default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs, read_rank_file(path)).drop("text")
