"""The stored sightings equal decoding the whole log, however it arrives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.operators import decode
from footfall.plans import monitoring, offers, sightings
from footfall.plans.sighting_store import load_messages, load_sighting_store, store_state, stored_rejects, stored_sightings
from footfall.sources import tables


def _rows(df):
    return sorted(map(str, map(tuple, df.collect())))


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    return tables.sighting_log(spark, odd_dir).persist()


def test_loads_in_any_cut_give_the_same_tables(spark, odd_dir, log, tmp_path):
    middle = log.approxQuantile("kafka_offset", [0.4, 0.7], 0.0)
    lagging = F.col("kafka_partition") == log.agg(F.min("kafka_partition")).first()[0]
    store = str(tmp_path / "cut")
    load_messages(spark, log.filter(F.lit(False)), store)
    assert store_state(spark, store).isEmpty()
    for part in (log.filter((F.col("kafka_offset") <= middle[0]) & ~lagging),
                 log.filter((F.col("kafka_offset") <= middle[1]) & ~lagging),  # holds what is loaded already
                 log.filter((F.col("kafka_offset") <= middle[0]) & lagging), log, log):
        load_messages(spark, part, store)
    assert spark.read.parquet(f"{store}/loads").select("load").distinct().count() == 4

    whole = load_sighting_store(spark, odd_dir, str(tmp_path / "whole"))
    assert _rows(store_state(spark, store)) == _rows(whole)
    assert _rows(stored_sightings(spark, store)) == _rows(sightings.decode_sightings(spark, odd_dir))
    assert _rows(stored_rejects(spark, store).drop("ingest_time")) == _rows(sightings.sighting_rejects(spark, odd_dir))
    for r in whole.collect():
        held = log.filter(F.col("kafka_partition") == r["kafka_partition"]).select("kafka_offset").distinct()
        assert (r["messages"], r["sightings"] + r["rejects"]) == (held.count(),) * 2
        assert r["messages"] + r["missing"] == r["last_offset"] - r["first_offset"] + 1


def test_a_load_that_was_never_listed_does_not_count(spark, odd_dir, log, tmp_path):
    store = str(tmp_path / "store")
    decode.decode_messages(log).limit(50).withColumn("table", F.lit("sightings")).withColumn("load", F.lit("lost")) \
        .write.partitionBy("table", "load").parquet(f"{store}/tables")
    load_sighting_store(spark, odd_dir, store)
    assert _rows(stored_sightings(spark, store)) == _rows(sightings.decode_sightings(spark, odd_dir))


def test_reports_read_the_store_instead_of_the_log(spark, odd_dir, tmp_path):
    store = str(tmp_path / "store")
    load_sighting_store(spark, odd_dir, store)
    for report in (offers.nearby_offers, monitoring.reject_rate_hourly, monitoring.zone_footfall,
                   offers.offers_by_sensor, sightings.sighting_rejects):
        stored = report(spark, odd_dir, store=store)
        assert not any("sighting_log" in f for f in stored.inputFiles())
        assert _rows(stored) == _rows(report(spark, odd_dir))
