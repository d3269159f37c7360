"""License notices: one right label each, and phrases as a plain search finds them."""

from __future__ import annotations

import re

import pytest

from footfall.llm import licenses
from footfall.llm.license_texts import NOTICES, PHRASES

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
FSF = "as published by the Free Software Foundation, either version"
CC = "This work is licensed under a Creative Commons Attribution"

QUOTED = [
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-2", GNU + f"General Public License {FSF} 2 of the License, or any later version."),
    ("gpl-3", GNU + f"General Public License {FSF} 3 of the License, or any later version."),
    ("gpl", GNU + "General Public License."),
    ("lgpl-3", GNU + f"Lesser General Public License {FSF} 3 of the License, or any later version."),
    ("agpl-3", "Licensed under the GNU Affero General Public License v3."),
    ("cc-by", CC + " 4.0 International License."),
    ("cc-by-sa", CC + "-ShareAlike 4.0 International License."),
    ("cc-by-nd", CC + "-NoDerivatives 4.0 International License."),
    ("cc-by-nc", CC + "-NonCommercial 4.0 International License."),
    ("cc-by-nc-sa", CC + "-NonCommercial-ShareAlike 3.0 Unported License."),
    ("cc-by-nc-nd", CC + "-NonCommercial-NoDerivs 3.0 Unported License."),
    ("cc-by-nd", "Photos: CC BY-ND 4.0"),
    ("cc-by", "Photos: CC BY 4.0"),
    ("", "The GNU project and creative people share alike."),
]


def _labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: [s["label"] for s in r["spans"]] for r in licenses.scan_licenses(docs).collect()}


def test_similar_licenses_get_one_right_label_each(spark):
    got = _labels(spark, [text for _, text in QUOTED])
    assert [",".join(got[i]) for i in range(len(QUOTED))] == [label for label, _ in QUOTED]


def test_whole_texts_and_several_notices_in_one_document(spark):
    got = _labels(spark, [text for _, text in NOTICES] + [" and ".join(text for _, text in QUOTED[:8])])
    assert [got[i] for i in range(len(NOTICES))] == [[label] for label, _ in NOTICES]
    assert got[len(NOTICES)] == [label for label, _ in QUOTED[:8]]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_phrases_of_all_documents_equal_a_plain_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((at, label) for label, phrase in PHRASES for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        starts = [at for at, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    got = licenses.document_licenses(spark, data_dir).collect()
    assert sorted((tuple(r[:6]) for r in got), key=str) == sorted(expected, key=str)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in got)
