"""Corpus jobs against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.llm import (decontamination, licenses, mixing, near_duplicates, private_data, sharding,
                          token_counts, topk, toxicity, warc)

DOCS = "doc_id long, text string, label string"


def _words(rnd, n):
    return " ".join(rnd.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(n))


def test_licenses_with_changed_words_nulls_and_repeats(spark):
    notice = dict((label, text) for label, text in licenses.NOTICES)["mit"]
    changed = notice.replace("free", "entirely free")
    rows = [(1, "Released under the MIT License. CC-BY-NC", "x"), (2, changed, "x"), (3, None, "x"),
            (4, "", None), (4, "", None), (None, "apache license, version 2.0", "x")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert [(p["first_word"], p["label"]) for p in by_id[1]["places"]] == [(1, "mit"), (5, "cc-by-nc")]
    assert [s["label"] for s in by_id[2]["spans"]] == ["mit"]
    assert by_id[3]["n_words"] == 0 and by_id[4]["places"] == []
    assert [p["label"] for p in by_id[None]["places"]] == ["apache-2"]


def test_token_counts_equal_greedy_matching(spark):
    pieces = [b" a", b" ab", b"b", b"bc", b"abc", b"c", b" abcd", b" "]
    counter, rnd = token_counts.PieceCounter(pieces), random.Random(3)

    def greedy(word):
        rest, n = b" " + word, 0
        while rest:
            fits = [p for p in pieces if rest.startswith(p)]
            if not fits:
                return 1
            rest, n = rest[len(max(fits, key=len)):], n + 1
        return n

    for _ in range(3000):
        word = bytes(rnd.choice(b"abcd") for _ in range(rnd.randint(1, 9)))
        assert counter[word] == greedy(word), word
    rows = [(1, "ab abc", "x"), (2, None, None), (3, "", "x")]
    got = token_counts.count_tokens(spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit("old")), pieces)
    assert sorted((r["doc_id"], r["n_words"], r["n_tokens"]) for r in got.collect()) == [(1, 2, 3), (2, 0, 0), (3, 0, 0)]


def test_top_products_with_ties_and_unusable_vectors(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.normal(size=(300, 6)).round(1)
    vectors[10] = vectors[11] = vectors[12]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] + [0.0] * 4),
                                                              (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table = table.select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    got = topk.top_inner_products(table.filter("vec_id % 20 = 0"), table, 7).collect()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    assert topk.top_inner_products(table.limit(0), table).count() == 0


def test_private_values_at_their_places(spark):
    # Addresses and numbers made up for this test.
    text = "mail \U0001f600 a.b_c@x.org and 10.0.0.256 10.0.0.25 card 4111-1111 1111 1111, +1 (555) 010-9999"
    rows = [(1, text, "x"), (2, None, "x"), (3, "9" * 30_000 + "@", "x"), (1, text, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = private_data.find_private_data(docs)
    spans = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert found.count() == 4 and spans[2] == [] and spans[3] == []
    assert spans[1] == [("email", "a.b_c@x.org"), ("ip", "10.0.0.25"), ("card", "4111-1111 1111 1111"),
                        ("phone", "+1 (555) 010-9999")]
    clean = docs.join(found.distinct(), "doc_id").filter("doc_id = 1").select(
        private_data.sanitised(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "mail \U0001f600 [email] and 10.0.0.256 [ip] card [card], [phone]"


def test_words_that_reveal_a_value_are_spans(spark):
    # The name and address are made up for this test.
    rnd = random.Random(1)
    rows = [(i, f"{_words(rnd, 20)} write to Zebulon at zeb@x.org {_words(rnd, 20)}", "x") for i in range(5)]
    rows += [(i, _words(rnd, 40) + " write to me at once", "x") for i in range(5, 200)]
    found = private_data.find_private_data(spark.createDataFrame(rows, DOCS)).collect()
    texts = {i: text for i, text, _ in rows}
    terms = {texts[r["doc_id"]][s["start"]:s["end"]] for r in found for s in r["spans"] if s["kind"] == "term"}
    assert "Zebulon" in terms and not terms & {"write", "alpha", "beta"}


def _revealed(spark, rows):
    texts = {i: text for i, text, _ in rows}
    found = private_data.find_private_data(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    return {(r["doc_id"], texts[r["doc_id"]][s["start"]:s["end"]], s["start"])
            for r in found for s in r["spans"] if s["kind"] == "term"}


def test_revealing_words_count_anywhere_in_the_document(spark):
    # The name and address are made up for this test.
    rnd = random.Random(9)
    texts = [f"Zebulon {_words(rnd, 40)} zeb@x.org {_words(rnd, 40)} zebulon" for _ in range(4)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(0, texts[0], "x")]
    rows += [(i, _words(rnd, 60), "x") for i in range(4, 200)]
    assert _revealed(spark, rows) == {place for i, text in enumerate(texts)
                                      for place in ((i, "Zebulon", 0), (i, "zebulon", len(text) - 7))}


def test_chance_meetings_reveal_nothing_in_a_corpus_of_any_size(spark):
    # The name and addresses are made up for this test.
    rnd = random.Random(12)
    rows = [(i, f"Zebulon zeb@x.org {_words(rnd, 30)}", "x") for i in range(4)]
    rows += [(i, f"sometimes{' a@x.org' if i == 4 else ''} {_words(rnd, 30)}", "x") for i in range(4, 10)]
    rows += [(10, f"onlyhere b@x.org {_words(rnd, 30)}", "x")] * 5
    more = [(i, _words(rnd, 30), "x") for i in range(11, 2000)]
    for others in (more[:190], more):
        assert {word for _, word, _ in _revealed(spark, rows + others)} == {"Zebulon"}


def test_revealing_words_of_any_script(spark):
    # The names and addresses are made up for this test.
    rnd = random.Random(10)
    names = ["\u0417\u0435\u0431\u0443\u043b\u043e\u043d", "\u00c9lodine", "\u0396\u03ae\u03bd\u03c9\u03bd"]
    rows = [(i, f"{_words(rnd, 20)} \u00c9tat \u201c{names[i % 3]}\u201d a{i % 3}@x.org {_words(rnd, 20)}", "x")
            for i in range(12)]
    rows += [(i, f"{_words(rnd, 40)} \u201c\u00c9tat\u201d", "x") for i in range(12, 200)]
    assert {(i, word) for i, word, _ in _revealed(spark, rows)} == {(i, names[i % 3]) for i in range(12)}


def test_edited_passages_are_found(spark):
    rnd = random.Random(2)
    item = " ".join("".join(rnd.choice("abcdefghij") for _ in range(5)) for _ in range(20))
    edited = item[:30] + "#" + item[31:60] + item[62:]
    far = "".join(c if i % 4 else "#" for i, c in enumerate(item))
    rows = [(1, f"before {item.upper()} after", "x"), (2, f"before  {edited}\nafter", "x"), (3, far, "x"),
            (4, None, "x"), (5, "", "x")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = decontamination.find_passages(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in got) == [(1, 7, 0), (2, 7, 3)]


def test_short_items_match_whole_words_and_ids_keep_all_digits(spark):
    big = 2 ** 53 + 1
    benchmark = spark.createDataFrame([(big, "yes"), (4, "how many legs has a spider"), (4, "eight")], "item_id long, text string")
    rows = [(big, "her eyesight", None), (big + 2, "He said: yes!", None), (None, "Yes", None), (3, "eighty", None),
            (5, "How many legs has a spider? Eight", None), (6, "yes " + "no " * 99_999, None)]
    got = decontamination.find_passages(spark.createDataFrame(rows, DOCS).coalesce(1), benchmark).collect()
    assert sorted(((r["doc_id"], r["item_id"], r["item_length"], r["ends_at"]) for r in got), key=str) == sorted(
        [(big + 2, big, 3, 12), (None, big, 3, 3), (5, 4, 26, 26), (5, 4, 5, 33), (6, big, 3, 3)], key=str)


def test_edit_distance_equals_the_table_method():
    rnd = random.Random(4)
    for _ in range(300):
        a, b = ("".join(rnd.choice("abc") for _ in range(rnd.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row = row, [i] + [0] * len(b)
            for j, y in enumerate(b, 1):
                row[j] = min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1)
        assert decontamination.edit_distance_within(a, decontamination.character_masks(a), b)[0] == min(row)


def test_toxicity_is_learned_and_seen_through_disguises(spark):
    rnd = random.Random(6)
    rows = [(i, _words(rnd, 30) + (" grumblor" + rnd.choice(["", "s", "ing"]) if i % 4 == 0 else ""), "x")
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, DOCS), labels)
    trial = [(1, "you GRUMBL0R alpha", "x"), (2, "alpha beta", "x"), (3, None, "x"), (4, "", "x")]
    got = {r["doc_id"]: r["predicted"] for r in
           toxicity.score_toxicity(spark.createDataFrame(trial, DOCS), lexicon).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}
    empty = toxicity.learn_lexicon(spark.createDataFrame(rows, DOCS), labels.limit(0))
    assert toxicity.score_toxicity(spark.createDataFrame(trial, DOCS), empty).filter("predicted = 1").count() == 0


def test_raked_weights_meet_all_targets(spark):
    cells = [(s, l, 10 + 7 * i) for i, (s, l) in enumerate(itertools.product(["a", "b", None], ["en", "de"]))]
    table = spark.createDataFrame(cells, "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.3), (None, 0.2)], "source string, target double"),
               "lang": spark.createDataFrame([("en", 0.6), ("de", 0.4)], "lang string, target double")}
    raked = mixing.rake(table, targets, 1e-6).collect()
    total = sum(r["weight"] * r["tokens"] for r in raked)
    for margin, target in targets.items():
        for value, share in target.collect():
            held = sum(r["weight"] * r["tokens"] for r in raked if r[margin] == value)
            assert abs(held / total - share) < 1e-4
    docs = spark.createDataFrame([(1, None, None, "en"), (2, "a b", "a", None)],
                                 "doc_id long, text string, source string, lang string")
    assert mixing.mix_documents(docs).count() == 2 and mixing.mix_documents(docs.limit(0)).count() == 0


def test_a_tiny_source_does_not_shrink_the_sample(spark):
    rows = [(i, "word " * 50, "ab"[i % 4 == 0], "en") for i in range(2000)] + [(-1, "one two three four five", "new", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": spark.createDataFrame([("a", 0.6), ("b", 0.3), ("new", 0.1)], "source string, target double")}
    for share in (0.5, 0.8):
        mixed = mixing.mix_documents(docs, targets, token_share=share).collect()
        total = sum(r["tokens"] for r in mixed)
        assert abs(sum(r["tokens"] * r["probability"] for r in mixed) / total - share) < 1e-6
        assert abs(sum(r["tokens"] for r in mixed if r["kept"]) / total - share) < 0.05
        assert max(r["probability"] for r in mixed) == 1 and mixed[0]["gap"] > 0.9
    assert all(r["kept"] for r in mixing.mix_documents(docs, targets, token_share=1.0).collect())


def test_shards_hold_every_record_once(spark, tmp_path):
    rows = [(i % 500, f"text {i}", "x") for i in range(600)] + [(None, "same", None)] * 50
    docs = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("old"))
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, shards=5, bucket_bytes=1000)
    got = sharding.read_shards(spark, path).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted((str(a), b) for a, b, _ in rows)
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    for a, b in spark.range(1000).select(sharding.shard_of(F.col("id"), 5), sharding.shard_of(F.col("id"), 6)).collect():
        assert b in (a, 5)


def test_what_is_sent_per_set_does_not_grow_with_the_ranges():
    rnd = random.Random(5)
    texts = pd.DataFrame({"text": [_words(rnd, 8) + f" {n} " + _words(rnd, rnd.randrange(90)) for n in range(300)] + [None]})
    sent = {}
    for ranges in (1, 7, 1000, 100_000):
        rows = pd.concat(near_duplicates._packed_by_range(ranges)(iter([texts])))
        shingles = sum(map(len, rows["shingles"])) // 4
        assert sum(map(len, rows["ids"])) // 8 == sum(map(len, rows["sizes"])) // 4 <= shingles
        assert len(rows) <= min(ranges, shingles)
        sent[ranges] = shingles
    assert len(set(sent.values())) == 1


@pytest.mark.parametrize("at_once", [near_duplicates.COUNTED_AT_ONCE, 50])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(near_duplicates, "COUNTED_AT_ONCE", at_once)
    monkeypatch.setattr(near_duplicates, "SETS_PER_PART", at_once)
    rnd = random.Random(8)
    base = [_words(rnd, 1).join(["", " "]) + " ".join(str(rnd.randrange(10_000)) for _ in range(n)) for n in (60, 90, 12, 5)]
    rows = []
    for text in base:
        for _ in range(15):
            words = text.split()
            for _ in range(rnd.choice([0, 1, 1, 2])):
                words[rnd.randrange(len(words))] = str(rnd.randrange(10_000))
            rows.append((2 ** 53 + len(rows), "  ".join(words), "x"))
    rows += [(1, None, "x"), (2, "", "x"), (3, "One two", "x"), (4, "one TWO", "x"), (None, "one two", None)]
    sets = {}
    for i, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a, b in itertools.combinations(group, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == \
        {i: (len(sets[i]), g) for i, g in group.items()}


def test_archive_restores_every_page(spark, tmp_path):
    page = "<html>" + "x" * 200
    rows = [(3, "http://a/", page), (1, "http://b/\r\nX: y", page), (2, None, "short"), (5, "http://c/", "short"),
            (4, "http://d/", None), (None, "http://e/", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    got = warc.read_archive(spark, str(tmp_path / "archive")).withColumn("type", warc.header_field("WARC-Type")).collect()
    assert sorted((str(r["page_id"]), bytes(r["payload"]).decode()) for r in got) == \
        sorted((str(i), html or "") for i, _, html in rows)
    assert {r["page_id"]: r["type"] for r in got} == {1: "response", 2: "response", 3: "revisit", 4: "response",
                                                      5: "response", None: "revisit"}
    assert not any("\r\nX: y" in r["header"] for r in got)
