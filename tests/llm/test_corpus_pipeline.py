"""The corpus pipeline, and its stages on rows without ids."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string"


def test_rows_without_id_are_decided_like_others(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog near the old river bank"
    other = "seven small boats sail slowly past the quiet harbour wall at dawn"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"so {item} it says"), (None, other), (None, other), (5, "a b c d e f"), (3, "a b c d e f"),
            (None, "a b c d e f"), (7, ""), (7, ""), (None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, clean)) == sorted(map(str, docs.collect()[1:]))
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, once))) == sorted(map(str, [rows[0], rows[1], rows[4], rows[6], rows[8]]))


def test_whole_pipeline_keeps_clean_documents_and_their_other_columns(spark, tmp_path):
    rnd = random.Random(3)
    item = "a benchmark question about the seven hills that nobody else would ever ask in these words"
    used_names = ["score", "predicted", "row_key", "topic", "tokens", "weight", "probability", "gap", "kept"]

    def prose(n):
        return " ".join(rnd.choice("river stone cloud window paper garden ladder") + str(rnd.randrange(900)) for _ in range(n))

    texts = [prose(40) for _ in range(300)]
    for i in range(0, 90, 3):
        texts[i] += " grumblor"  # a made-up insult, labelled below
    texts += [texts[100], texts[101] + " again", f"so {item} it says"]
    rows = [(i, text, "en", "web", *[f"{name} {i}" for name in used_names]) for i, text in enumerate(texts)]
    schema = ", ".join(["doc_id long", "text string", "lang string", "source string", *[f"{n} string" for n in used_names]])
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 90 and i % 3 == 0)) for i in range(300)], "doc_id long, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = {i for i in range(300) if not (i < 90 and i % 3 == 0)}
    assert {r["doc_id"] for r in kept} <= clean and len(kept) >= 0.8 * len(clean)
    assert sorted(kept[0].asDict()) == sorted(["doc_id", "text", "lang", "source", *used_names, "shard", "slot"])
    for r in kept:
        assert tuple(r[name] for name in ["doc_id", "text", "lang", "source", *used_names]) == rows[r["doc_id"]]
    for shard in {r["shard"] for r in kept}:
        slots = sorted(r["slot"] for r in kept if r["shard"] == shard)
        assert slots == list(range(len(slots)))
