"""Export ingestion and merges: reruns and batch order do not change the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from footfall.plans import exports, history, live

LINES = "file_name string, exported_at timestamp, line_no int, line string"
HEADER = "CustomerID,Gender,Age,Annual Income (k$),Spending Score (1-100)"


def _t(day):
    return dt.datetime(2026, 3, day, 12, 0, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_parsing_rules(spark):
    # Made-up export lines, including malformed ones.
    lines = [HEADER + "\r", "﻿" + HEADER, "", "1,Male,30,40,50\r", '2,"Female",31, 41 ,\t51',
             "3,,32,42,52", "4,Male,34.0,44,54", "5,Male,forty,45,55", "6,Male,36,46",
             "7,Male,37,47,57,extra", '8,"Fe,male",38,48,58', "9,Male,+39,49,59", "#N/A",
             "10,Male,,50,60", "11,Male,99999999999,50,60"]
    df = spark.createDataFrame([("f.csv", _t(1), i + 1, s) for i, s in enumerate(lines)], LINES)
    valid = {r["customer_id"]: r for r in exports.valid_export_rows(df).collect()}
    assert sorted(valid) == [1, 2, 3, 8, 9]
    assert valid[2]["gender"] == "Female" and valid[3]["gender"] is None
    assert valid[8]["gender"] == "Fe,male" and valid[9]["age"] == 39
    rejects = {r["line_no"]: r["reason"] for r in exports.export_rejects(df).collect()}
    assert rejects == {7: "bad_integer", 8: "bad_integer", 9: "field_count", 10: "field_count",
                       13: "field_count", 14: "bad_integer", 15: "bad_integer"}


def test_ingest_rerun_adds_nothing(spark, tmp_path):
    df = spark.createDataFrame([("a.csv", _t(1), 1, "1,Male,30,40,50"), ("a.csv", _t(1), 2, "x"),
                                ("b.csv", _t(2), 1, "2,Female,31,41,51")], LINES)
    out = str(tmp_path / "ingest")
    first = _rows(exports.ingest_exports(spark, df, out)[0])
    assert len(first) == 2
    profiles, quarantine = exports.ingest_exports(spark, df, out)
    assert _rows(profiles) == first
    assert quarantine.count() == 1
    more = spark.createDataFrame([("c.csv", _t(3), 1, "3,Male,33,43,53")], LINES)
    assert exports.ingest_exports(spark, df.unionByName(more), out)[0].count() == 3


def test_a_failed_ingestion_leaves_nothing_behind(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([("a.csv", _t(1), 1, "1,Male,30,40,50"), ("a.csv", _t(1), 2, "x")], LINES)
    more = spark.createDataFrame([("b.csv", _t(2), 1, "2,Female,31,41,51")], LINES)
    out = str(tmp_path / "ingest")

    def fail():
        raise RuntimeError("stopped before the commit")

    for first_run in (True, False):
        with monkeypatch.context() as broken:
            broken.setattr(exports.F, "current_timestamp", fail)
            with pytest.raises(RuntimeError):
                exports.ingest_exports(spark, df if first_run else df.unionByName(more), out)
        if first_run:
            assert exports.ingest_exports(spark, df, out)[0].count() == 1
    profiles, quarantine = exports.ingest_exports(spark, df.unionByName(more), out)
    assert sorted(r["customer_id"] for r in profiles.collect()) == [1, 2]
    assert quarantine.count() == 1


def test_ingesting_no_lines_gives_empty_tables(spark, tmp_path):
    profiles, quarantine = exports.ingest_exports(spark, spark.createDataFrame([], LINES), str(tmp_path / "ingest"))
    assert profiles.columns == exports.EXPORT_COLUMNS and profiles.isEmpty()
    assert quarantine.columns == exports.REJECT_COLUMNS and quarantine.isEmpty()


def test_merge_is_idempotent_and_order_free(spark):
    master = spark.createDataFrame([(1, "Male", 30, 40, 50), (1, "Male", 30, 40, 50), (2, "Female", 20, 20, 20)],
                                   "customer_id long, gender string, age int, annual_income_k int, "
                                   "spending_score int")
    cols = "file_name string, line_no int, exported_at timestamp, customer_id long, gender string, " \
           "age int, annual_income_k int, spending_score int"
    early = spark.createDataFrame([("a.csv", 1, _t(1), 1, "Male", 31, 41, 51),
                                   ("a.csv", 2, _t(1), 3, None, 33, 43, 53)], cols)
    late = spark.createDataFrame([("b.csv", 1, _t(2), 1, "Male", 32, 42, 52),
                                  ("c.csv", 1, _t(2), 1, "Male", 39, 49, 59)], cols)
    both = exports.merge_profile_updates(master, early.unionByName(late))
    one_by_one = exports.merge_profile_updates(exports.merge_profile_updates(master, late), early)
    other_order = exports.merge_profile_updates(exports.merge_profile_updates(master, early), late)
    twice = exports.merge_profile_updates(both, early.unionByName(late))
    assert _rows(both) == _rows(one_by_one) == _rows(other_order) == _rows(twice)
    got = {r["customer_id"]: r for r in both.collect()}
    assert got[1]["age"] == 39 and got[1]["source"] == "export"
    assert got[2]["source"] == "master" and got[2]["updated_at"] is None
    assert got[3]["gender"] is None


def test_day_partitions_are_replaced_only_where_written(spark, sf001, tmp_path):
    path = str(tmp_path / "offers_by_day")
    full = live.export_offers_by_day(spark, sf001, path)
    days = sorted(r[0] for r in full.select("day").distinct().collect() if r[0] is not None)
    before = _rows(full)
    again = live.export_offers_by_day(spark, sf001, path, days=days[:2])
    assert _rows(again) == before
    assert _rows(live.export_offers_by_day(spark, sf001, path)) == before
    assert any(r[0] == days[0] for r in before)


def test_rewritten_days_change_and_others_do_not(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "offers_by_day")
    schema = ("event_time timestamp, kafka_partition int, kafka_offset long, customer_id long, segment int, "
              "offer string")

    def export(times, days=None):
        rows = [(t, 0, i, 1, 0, "offer1") for i, t in enumerate(times)]
        monkeypatch.setattr(live, "nearby_offers", lambda *_, **__: spark.createDataFrame(rows, schema))
        written = live.export_offers_by_day(spark, "", path, days)
        return {(r["day"].day if r["day"] else None): r["count"] for r in written.groupBy("day").count().collect()}

    assert export([_t(1), _t(1), _t(2), _t(3), None]) == {1: 2, 2: 1, 3: 1, None: 1}
    # Day 1 loses an offer, day 2 all of them; day 3 would too, but is not rewritten.
    assert export([_t(1)], [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]) == {1: 1, 3: 1, None: 1}
    assert export([None, None], [None]) == {1: 1, 3: 1, None: 2}
    assert export([_t(1)], [None]) == {1: 1, 3: 1}


def test_undecodable_offer_messages_go_to_the_rejects(spark, tmp_path):
    topic, rejects = str(tmp_path / "topic"), str(tmp_path / "rejects")
    # Made-up messages, the last one cut off.
    good = ('{"Gender":0,"Age":30,"Annual Income (k$)":40,"customerid":7,"Distance":5,"timestamp":null,'
            '"sensorid":"Sid_1","Spending Score (1-100)":50,"segment":2,"offer":"offer3"}')
    spark.createDataFrame([(good,), (good[:40],)], "value string").write.text(topic)
    offers = live.read_offers_back(spark, "", topic, rejects).collect()
    assert [(r["customer_id"], r["offer"]) for r in offers] == [(7, "offer3")]
    assert [r["value"] for r in spark.read.parquet(rejects).collect()] == [good[:40]]


def test_offer_messages_are_decoded_once_for_offers_and_rejects(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # Made up for the test: an offer, and text that is none.
    message = ('{"Gender":0,"Age":30,"Annual Income (k$)":50,"customerid":7,"Distance":5,"timestamp":null,'
               '"sensorid":null,"Spending Score (1-100)":40,"segment":1,"offer":"offer2"}')
    spark.createDataFrame([(message,), ("broken",)], "value string").write.text(topic)
    offers, rejects = live.read_offers(spark, topic)
    assert [tuple(r) for r in offers.collect()] == [(7, 0, 30, 50, 5, None, None, 40, 1, "offer2")]
    assert [tuple(r) for r in rejects.collect()] == [("broken",)]
    for rows in (offers, rejects):
        assert "parseJson" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_lines_of_profile_files_are_numbered_across_blocks(spark, tmp_path):
    from footfall.sources.profiles_csv import read_profile_lines
    lines = [f"{i},Male,30,40,50" for i in range(1, 60)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    settings = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {r["line_no"]: r["line"] for r in read_profile_lines(spark, str(tmp_path)).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == dict(enumerate(lines, 1))


def test_upsert_rewrites_the_master_as_a_new_version(spark, sf001, tmp_path):
    path = str(tmp_path / "master")
    first = _rows(exports.upsert_profiles(spark, sf001, path))
    second = _rows(exports.upsert_profiles(spark, sf001, path))
    assert first == second
    assert exports.read_latest_version(spark, path)[1] == 2


def test_upsert_adds_customers_that_come_later(spark, tmp_path):
    path, data = str(tmp_path / "master"), str(tmp_path / "data")
    profile = "customer_id long, gender string, age int, annual_income_k int, spending_score int"
    spark.createDataFrame([("a.csv", _t(1), 1, "1,Male,30,40,50")], LINES).write.parquet(f"{data}/profile_export_lines.parquet")
    shoppers = [(1, "Male", 20, 20, 20), (2, "Female", 21, 21, 21)]
    spark.createDataFrame(shoppers, profile).write.parquet(f"{data}/shoppers.parquet")
    exports.upsert_profiles(spark, data, path)
    spark.createDataFrame([(3, None, 22, 22, 22)], profile).write.mode("append").parquet(f"{data}/shoppers.parquet")
    got = {r["customer_id"]: (r["age"], r["source"]) for r in exports.upsert_profiles(spark, data, path).collect()}
    assert got == {1: (30, "export"), 2: (21, "master"), 3: (22, "master")}


def test_history_does_not_depend_on_the_order_of_loads(spark, tmp_path):
    rows = [("a.csv", _t(1), 1, "1,Male,30,40,50"), ("b.csv", _t(2), 1, "1,Male,31,40,50"),
            ("c.csv", _t(3), 1, "1,Male,30,40,50"), ("c.csv", _t(3), 2, "2,,30,40,50"), ("d.csv", _t(3), 1, "2,,31,40,50")]
    shoppers = spark.createDataFrame([(1, "Male", 30, 40, 50)] * 2, "customer_id long, gender string, age int, "
                                     "annual_income_k int, spending_score int")
    loads = [exports.valid_export_rows(spark.createDataFrame([r], LINES)) for r in rows]
    results = []
    for order in ([0, 1, 2, 3, 4], [4, 2, 0, 3, 1, 1]):
        states = None
        for i in order:
            states = history.merge_profile_states(states, shoppers, loads[i])
        results.append(_rows(history.profile_versions(states).select("customer_id", "version", "valid_from", "valid_to", "age")))
    assert results[0] == results[1]
    assert [(r[0], r[1], r[4]) for r in results[0]] == [(1, 1, 30), (1, 2, 31), (1, 3, 30), (2, 1, 31)]


def test_profile_csv_round_trip(spark, odd_dir, tmp_path):
    from footfall.plans.profiles import unique_shoppers
    from footfall.sources.profiles_csv import read_profile_csv, write_profile_csv
    profiles = unique_shoppers(spark, odd_dir)
    path = str(tmp_path / "profiles_csv")
    write_profile_csv(profiles, path)
    assert _rows(read_profile_csv(spark, path)) == _rows(profiles.select(
        "customer_id", "gender", "age", "annual_income_k", "spending_score"))
