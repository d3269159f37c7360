"""Message formats: decoding edge cases, wire times, sensor ids, and round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from footfall.functions.wire import (escape_non_ascii, format_wire_time, parse_wire_time,
                                     sensor_label, sensor_number, utc_date, utc_hour)
from footfall.operators import decode
from footfall.plans import live, offers, sightings

LOG_SCHEMA = "kafka_partition int, kafka_offset long, ingest_time timestamp, msg_key string, value string"


def _log(spark, values):
    rows = [(0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA).withColumn("ingest_time", F.current_timestamp())


def _msg(**fields):
    base = {"Gender": "Female", "Age": 41, "Annual Income (k$)": 66, "customerid": 7,
            "Distance": 10, "timestamp": "2026-03-04 Time:09:05:07", "sensorid": "Sid_7"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not _MISSING})


_MISSING = object()


def test_decode_edge_cases(spark):
    # Made-up sensor messages covering loose numbers and broken input.
    values = [
        _msg(Distance="42"), _msg(Distance=100.9), _msg(Distance=-1), _msg(Distance=101),
        _msg(Distance="far"), '{"Gender": "Male", "Age": 3', _msg(Age=_MISSING),
        _msg(Distance=None), "null", "[]", "ping", "", None, _msg(Age=" 33 "),
        _msg(customerid="880000000001"), _msg(Age=-2.7), _msg(Age=3e9), _msg(Gender=1),
        _msg(timestamp="2026-03-04T09:05:07"), _msg(distance=5, Distance=_MISSING),
        _msg(Age=True), _msg(extra={"x": 1}),
    ]
    parsed = decode.parse_messages(_log(spark, values)).orderBy("kafka_offset").collect()
    by = {r["kafka_offset"]: r for r in parsed}
    assert [by[i]["distance"] for i in range(4)] == [42, 100, -1, 101]
    assert all(by[i]["reason"] is None for i in range(4))
    assert by[4]["reason"] == "bad_number"
    assert by[5]["reason"] == "not_json"
    assert by[6]["reason"] == "missing_field"
    assert by[7]["reason"] == "missing_field"
    assert [by[i]["reason"] for i in (8, 9, 10, 11, 12)] == ["not_json"] * 5
    assert by[13]["age"] == 33 and by[14]["customer_id"] == 880000000001
    assert by[15]["age"] == -2
    assert by[16]["reason"] == "bad_number"
    assert by[17]["gender"] is None and by[17]["reason"] is None
    assert by[18]["event_time"] is None and by[18]["reason"] is None
    assert by[19]["reason"] == "missing_field"
    assert by[20]["reason"] == "bad_number"
    assert by[21]["reason"] is None
    assert by[0]["event_time"].strftime("%Y-%m-%d %H:%M:%S") == "2026-03-04 09:05:07"


def test_anything_behind_the_object_makes_a_message_invalid(spark):
    # Made-up messages: whole objects with something behind them.
    behind = ["]", "] x", ",null", ",1", " x", "}", ",", "],[1", "]]", _msg(), "," + _msg(), " // end", "\x00"]
    parsed = decode.parse_messages(_log(spark, [_msg() + rest for rest in [*behind, "", " \n"]])).collect()
    assert [r["reason"] for r in sorted(parsed, key=lambda r: r["kafka_offset"])] == ["not_json"] * len(behind) + [None] * 2


def test_filter_keeps_the_boundary(spark):
    values = [_msg(Distance=d) for d in (-1, 0, 100, 101)]
    s = decode.decode_sightings(_log(spark, values))
    assert sorted(r["distance"] for r in sightings.nearby(s).collect()) == [-1, 0, 100]


def test_wire_time_round_trip(spark):
    df = spark.createDataFrame([("2026-03-04 Time:09:05:07",), ("2026-3-4 Time:9:5:7",),
                                ("2026-02-30 Time:10:00:00",), (None,)], "t string")
    out = df.select(parse_wire_time("t").alias("ts")).select(format_wire_time("ts").alias("t")).collect()
    assert [r["t"] for r in out] == ["2026-03-04 Time:09:05:07", None, None, None]


def test_sensor_numbers_and_labels(spark):
    df = spark.createDataFrame([("Sid_7",), ("Sid_007",), ("sid_7",), ("Sid_",), ("Sid_7a",),
                                ("Sid_99999999999999999999",), ("Sid_-1",)], "s string")
    out = df.select(sensor_number("s").alias("n")).select("n", sensor_label("n").alias("l")).collect()
    assert [(r["n"], r["l"]) for r in out] == [(7, "Sid_7"), (7, "Sid_7"), (None, None), (None, None),
                                                (None, None), (None, None), (None, None)]


def test_non_ascii_is_escaped(spark):
    df = spark.createDataFrame([("Ｆｅｍａｌｅ",), ("Male​",), ("plain",), ("x😀",)], "s string")
    out = [r[0] for r in df.select(escape_non_ascii("s")).collect()]
    assert out == ["\\uff26\\uff45\\uff4d\\uff41\\uff4c\\uff45", "Male\\u200b", "plain",
                   "x\\ud83d\\ude00"]
    assert [json.loads('"' + o + '"') for o in out] == ["Ｆｅｍａｌｅ", "Male​", "plain", "x😀"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_published_sightings_decode_back(spark, odd_dir):
    msgs = live.publish_sightings(spark, odd_dir)
    assert all(m.isascii() for m in (r["message"] for r in msgs.select("message").collect()))
    log = msgs.select("kafka_partition", "kafka_offset", F.current_timestamp().alias("ingest_time"),
                      F.lit(None).cast("string").alias("msg_key"), F.col("message").alias("value"))
    cols = ["kafka_partition", "kafka_offset", "customer_id", "gender", "age", "annual_income_k",
            "distance", "event_time", "sensor_id"]
    back = decode.decode_sightings(log).select(*cols)
    assert _rows(back) == _rows(sightings.decode_sightings(spark, odd_dir).select(*cols))


def test_offer_messages_parse_back(spark, odd_dir):
    rows = offers.nearby_offers(spark, odd_dir)
    msgs = offers.offer_message(rows).select(F.col("message").alias("value"))
    decoded = live.decode_offer_messages(msgs)
    assert decoded.filter("not ok").count() == 0
    keys = json.loads(msgs.first()["value"]).keys()
    assert set(keys) == {"Gender", "Age", "Annual Income (k$)", "customerid", "Distance",
                         "Spending Score (1-100)", "segment", "timestamp", "sensorid", "offer"}
    assert _rows(decoded.select(*live.OFFER_BACK_COLUMNS)) == _rows(rows.select(*live.OFFER_BACK_COLUMNS))


def test_offer_rules(spark):
    from footfall.functions.offers import offer_for_segment
    df = spark.createDataFrame([(0,), (4,), (5,), (-1,), (None,)], "s int")
    assert [r[0] for r in df.select(offer_for_segment("s")).collect()] == \
        ["offer1", "offer5", "offer6", "offer6", "offer6"]


def test_gender_codes(spark):
    from footfall.functions.gender import gender_code_default, gender_code_strict
    df = spark.createDataFrame([("Male",), ("Female",), ("male",), (None,)], "g string")
    out = df.select(gender_code_strict("g"), gender_code_default("g")).collect()
    assert [tuple(r) for r in out] == [(0, 0), (1, 1), (None, 1), (None, 1)]


def test_times_do_not_depend_on_the_session_zone(spark):
    # 02:41 UTC on 2026-03-08 is inside the Los Angeles daylight-saving gap.
    df = spark.createDataFrame([("2026-03-08 Time:02:41:48",), ("2026-11-01 Time:01:30:00",),
                                ("2026-03-04 Time:24:00:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    out = {}
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = parse_wire_time("t")
            out[zone] = [tuple(r) for r in df.select(
                F.unix_micros(ts), format_wire_time(ts), utc_date(ts).cast("string"),
                F.unix_micros(utc_hour(ts))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["UTC"] == out["America/Los_Angeles"]
    assert out["UTC"][0][1] == "2026-03-08 Time:02:41:48" and out["UTC"][0][2] == "2026-03-08"
    assert out["UTC"][2] == (None, None, None, None)


def test_decoding_accepts_one_whole_object_only(spark):
    good = '{"customerid": 1, "Age": 2, "Annual Income (k$)": 3, "Distance": %s, "timestamp": "%s", "sensorid": "%s"}'
    time = "2026-03-04 Time:09:05:07"
    values = [good % (7, time, "Sid_7") + " x", good % (7, time, "Sid_7") * 2,
              good % (7, time, "Sid_7") + "," + good % (8, time, "Sid_7"),
              '{"Distance": 5, ' + (good % (7, time, "Sid_7"))[1:],
              good % ('"100.9999999999999999999999"', time, "Sid_7"),
              good % (7, time + "\\n", "Sid_7")]
    log = spark.createDataFrame(list(enumerate(values)), "i int, value string")
    rows = {r["i"]: r for r in decode.parse_messages(log).collect()}
    assert [rows[i]["reason"] for i in range(6)] == ["not_json"] * 3 + [None] * 3
    assert rows[3]["distance"] == 7
    assert rows[4]["distance"] == 100
    assert rows[5]["event_time"] is None
    labels = spark.createDataFrame([("Sid_7\n",), ("Sid_7",)], "s string")
    assert [r[0] for r in labels.select(sensor_number("s")).collect()] == [None, 7]
