"""The mixed training set of a whole table meets its targets, by a plain count of its rows."""

from __future__ import annotations

from collections import Counter

import pytest

from footfall.llm import mixing


def test_copies_meet_the_targets(spark, sf001):
    rows = mixing.mixed_documents(spark, sf001).collect()
    total = sum(r["tokens"] for r in rows)
    taken = sum(r["tokens"] * r["expected_copies"] for r in rows)
    assert taken / total == pytest.approx(mixing.TOKEN_SHARE, abs=1e-6)
    assert sum(r["tokens"] * r["copies"] for r in rows) / total == pytest.approx(mixing.TOKEN_SHARE, abs=0.05)
    for margin in mixing.MARGINS:
        held, wanted = Counter(), Counter()
        for r in rows:
            held[r[margin]] += r["tokens"] * r["expected_copies"] / taken
            wanted[r[margin]] += r["tokens"]
        scale = sum(tokens ** mixing.SMOOTHING for tokens in wanted.values())
        for value, tokens in wanted.items():
            assert held[value] == pytest.approx(tokens ** mixing.SMOOTHING / scale, rel=0.05)
    for r in rows:
        assert 0 <= r["copies"] - r["expected_copies"] + 1 <= 2 and r["copies"] <= mixing.MAX_COPIES
        assert r["kept"] == (r["copies"] > 0)
