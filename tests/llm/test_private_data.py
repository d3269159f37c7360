"""Pattern matches of whole tables against a plain search."""

from __future__ import annotations

import hashlib
import re

import pytest

from footfall.llm import private_data

KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_of_all_documents_equal_a_plain_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        spans = [(kind, m.start(), m.end()) for kind, pattern in KINDS.items()
                 for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append((doc_id, *(sum(s[0] == kind for s in spans) for kind in KINDS),
                         hashlib.sha256(joined.encode()).hexdigest()))
    got = private_data.document_private_data(spark, data_dir).collect()
    assert sorted((tuple(r[:6]) for r in got), key=str) == sorted(expected, key=str)
