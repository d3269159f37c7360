"""The live offer job equals the batch job however the log is split and restarted."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from footfall.operators import decode
from footfall.operators.scoring import OFFER_COLUMNS, band_predictor
from footfall.plans import live, offers, sightings
from footfall.sources import tables
from footfall.sources.messages import stream_log_folder
from footfall.streaming import batches
from footfall.streaming import offers as live_offers
from footfall.streaming import policies
from tests.conftest import data_root


def _split_log(spark, data_dir, folder, parts):
    log = tables.sighting_log(spark, data_dir)
    bounds = log.approxQuantile("kafka_offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("kafka_offset") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("kafka_offset") <= edges[i + 1])
        tmp = os.path.join(folder, f"_write{i:02d}")
        log.filter(cond).coalesce(1).write.parquet(tmp)
        written = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        p = os.path.join(folder, f"part{i:02d}.parquet")
        os.rename(os.path.join(tmp, written[0]), p)
        paths.append(p)
    return paths


def _run(spark, data_dir, source, outputs):
    messages = stream_log_folder(spark, source, glob="part*.parquet", files_per_batch=1)
    q = live_offers.start_offer_stream(spark, messages, band_predictor(tables.spend_bands(spark, data_dir)),
                                       tables.segment_centres(spark, data_dir), outputs, available_now=True)
    q.awaitTermination()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_stream_with_restart_equals_batch(spark, odd_dir, tmp_path):
    staged = _split_log(spark, odd_dir, str(tmp_path / "staged"), 4)
    source = tmp_path / "source"
    source.mkdir()
    outputs = live_offers.OfferStreamOutputs(str(tmp_path / "out"))
    for p in staged[:2]:
        os.rename(p, source / os.path.basename(p))
    _run(spark, odd_dir, str(source), outputs)
    for p in staged[2:]:
        os.rename(p, source / os.path.basename(p))
    _run(spark, odd_dir, str(source), outputs)  # restart from the checkpoint
    got = live_offers.read_offer_rows(spark, outputs)
    want = offers.nearby_offers(spark, odd_dir).select(*OFFER_COLUMNS)
    assert _rows(got) == _rows(want)
    assert _rows(live_offers.read_rejects(spark, outputs)) == \
        _rows(sightings.sighting_rejects(spark, odd_dir))
    counts = live_offers.read_batch_counts(spark, outputs).collect()
    distinct = tables.sighting_log(spark, odd_dir).select(*decode.KEY).distinct().count()
    assert sum(r["records"] for r in counts) == distinct
    assert all(r["line"] == f"Records in this batch B1: {r['records']}" for r in counts)
    assert len([r for r in counts if r["records"] > 0]) >= 4


def _run_policy(spark, data_dir, source, groups, path):
    messages = stream_log_folder(spark, source, glob="part*.parquet", files_per_batch=1)
    policies.start_policy(messages, band_predictor(tables.spend_bands(spark, data_dir)),
                          tables.segment_centres(spark, data_dir), groups, path, available_now=True).awaitTermination()


def test_resent_messages_give_one_offer_also_after_merging(spark, sf001, tmp_path):
    _split_log(spark, sf001, str(tmp_path / "src"), 3)
    path, keys = str(tmp_path / "dedup"), offers.SIGHTING_IDENTITY
    _run_policy(spark, sf001, str(tmp_path / "src"), policies.resent_groups, path)
    expected = _rows(offers.dedup_offers_batch(spark, sf001))
    assert _rows(policies.resent_result(policies.read_groups(spark, path, keys))) == expected
    assert policies.merge_parts(spark, path, keys) == 1 and policies.merge_parts(spark, path, keys) is None
    assert _rows(policies.resent_result(policies.read_groups(spark, path, keys))) == expected


def test_first_offer_policy_stream(spark, sf001, tmp_path):
    _split_log(spark, sf001, str(tmp_path / "src"), 3)
    path = str(tmp_path / "first")
    _run_policy(spark, sf001, str(tmp_path / "src"), policies.first_offer_groups, path)
    got = policies.first_offer_result(policies.read_groups(spark, path, policies.CUSTOMER_DAY))
    assert _rows(got) == _rows(offers.first_offer_per_customer_day(spark, sf001))


def test_messages_that_come_again_are_set_aside(spark, sf001, tmp_path):
    staged = _split_log(spark, sf001, str(tmp_path / "staged"), 2)
    source = tmp_path / "source"
    source.mkdir()
    outputs = live_offers.OfferStreamOutputs(str(tmp_path / "out"))
    for at, path in enumerate((staged[0], staged[1], staged[0], staged[1])):
        shutil.copy(path, source / f"part{at}.parquet")
        _run(spark, sf001, str(source), outputs)
    assert _rows(live_offers.read_offer_rows(spark, outputs)) == \
        _rows(offers.nearby_offers(spark, sf001).select(*OFFER_COLUMNS))
    log = tables.sighting_log(spark, sf001)
    repeats = batches.read_batches(spark, str(tmp_path / "out" / "repeats"))
    assert _rows(repeats.select(*log.columns)) == _rows(log)
    # All that is stored about past messages is a row per topic partition.
    offsets = spark.read.parquet(str(tmp_path / "out" / "offsets" / "batch=3"))
    assert _rows(offsets) == _rows(log.groupBy("kafka_partition").agg(F.max("kafka_offset")))
    assert not (tmp_path / "out" / "checkpoint" / "state").exists()


def test_finding_new_messages_does_not_move_them(spark, tmp_path):
    messages = spark.range(8).selectExpr("cast(id % 2 as int) AS kafka_partition", "id AS kafka_offset")
    seen = []

    def handle(batch, batch_id):
        plan = batch._jdf.queryExecution().executedPlan().toString()
        seen.append((batch_id, batch.count(), "hashpartitioning(kafka_partition" in plan))

    run = batches.once_per_offset(handle, str(tmp_path))
    run(messages.filter("id < 6"), 0)
    run(messages, 1)
    assert seen == [(0, 6, False), (1, 2, False)]


def test_small_batches_write_one_file_each_and_can_be_merged(spark, sf001, tmp_path):
    _split_log(spark, sf001, str(tmp_path / "src"), 3)
    outputs = live_offers.OfferStreamOutputs(str(tmp_path / "out"))
    _run(spark, sf001, str(tmp_path / "src"), outputs)
    for folder in (outputs.offer_rows, outputs.rejects, outputs.batch_counts, outputs.offer_topic):
        for batch in range(3):
            assert sum(f.startswith("part-") for f in os.listdir(os.path.join(folder, f"batch={batch}"))) == 1
    before = _rows(live_offers.read_offer_rows(spark, outputs))
    assert batches.merge_batches(spark, outputs.offer_rows) == 1
    for batch in range(2):  # merged batches are no longer needed
        shutil.rmtree(os.path.join(outputs.offer_rows, f"batch={batch}"))
    assert _rows(live_offers.read_offer_rows(spark, outputs)) == before
    assert batches.merge_batches(spark, outputs.offer_rows) is None


def test_a_lagging_partition_loses_nothing(spark, sf001, tmp_path):
    log = tables.sighting_log(spark, sf001)
    source = tmp_path / "source"
    source.mkdir()
    outputs = live_offers.OfferStreamOutputs(str(tmp_path / "out"))
    partitions = sorted(r[0] for r in log.select("kafka_partition").distinct().collect())
    for at, partition in enumerate(partitions):
        written = tmp_path / f"write{at}"
        log.filter(F.col("kafka_partition") == partition).coalesce(1).write.parquet(str(written))
        next(written.glob("*.parquet")).rename(source / f"part{at:02d}.parquet")
        if at == 0:
            _run(spark, sf001, str(source), outputs)
    _run(spark, sf001, str(source), outputs)
    got = live_offers.read_offer_rows(spark, outputs)
    assert _rows(got) == _rows(offers.nearby_offers(spark, sf001).select(*OFFER_COLUMNS))
    assert live_offers.read_rejects(spark, outputs).count() == sightings.sighting_rejects(spark, sf001).count()


@pytest.fixture(scope="module")
def spread_dir(spark, tmp_path_factory):
    """Tables that are folders of three files each, with the log's messages in no order."""
    source, folder = os.path.join(data_root(), "sf0.001"), str(tmp_path_factory.mktemp("spread"))
    for name in ("sighting_log", "segment_centres", "spend_bands", "shoppers"):
        tables.read_table(spark, source, name).repartition(3).write.parquet(tables.table_path(folder, name))
    return folder


def test_batch_counts_cover_a_log_of_several_files(spark, spread_dir):
    messages = tables.sighting_log(spark, spread_dir).select(*decode.KEY).distinct().count()
    assert sum(row["records"] for row in live.batch_record_counts(spark, spread_dir).collect()) == messages


def test_resent_messages_in_a_log_of_several_files(spark, spread_dir):
    assert _rows(live.dedup_offers_stream(spark, spread_dir)) == _rows(offers.dedup_offers_batch(spark, spread_dir))


def test_first_offers_from_a_log_of_several_files(spark, spread_dir):
    assert _rows(live.first_offer_per_customer_day_stream(spark, spread_dir)) == \
        _rows(offers.first_offer_per_customer_day(spark, spread_dir))


def test_preview_shows_each_file_of_a_log(spark, spread_dir):
    shown = live.preview_stream(spark, spread_dir, rows=2)
    assert _rows(shown.groupBy("batch_id").count()) == [(0, 2), (1, 2), (2, 2)]


def test_offers_from_a_log_of_several_files_are_read_back(spark, spread_dir):
    assert _rows(live.read_offers_back(spark, spread_dir)) == \
        _rows(offers.nearby_offers(spark, spread_dir).select(*live.OFFER_BACK_COLUMNS))


def test_live_offers_from_a_log_of_several_files(spark, spread_dir):
    assert _rows(live.stream_nearby_offers(spark, spread_dir)) == \
        _rows(offers.nearby_offers(spark, spread_dir).select(*OFFER_COLUMNS))
