"""Decoding of raw sensor messages into typed sightings, with a rejects side.

A message is one JSON object.  It becomes a sighting when ``customerid``, ``Age``,
``Annual Income (k$)`` and ``Distance`` (keys are case-sensitive) each hold a number,
either as a JSON number or as a string holding one; fractions are truncated toward
zero, and values must fit their types.  Other keys are ignored.  Anything else is a
reject with a reason, so a bad message never stops a job.

The message is parsed once into a ``VARIANT`` (JVM side, no Python), and fields are
read from it by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.wire import loose_bigint, loose_int, parse_wire_time, trim_space

#: Wire keys of a sensor message, as the sensors send them.
WIRE_GENDER = "Gender"
WIRE_AGE = "Age"
WIRE_INCOME = "Annual Income (k$)"
WIRE_CUSTOMER = "customerid"
WIRE_DISTANCE = "Distance"
WIRE_TIME = "timestamp"
WIRE_SENSOR = "sensorid"

#: Reject reasons, in the order they are checked.
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"

KEY = ["kafka_partition", "kafka_offset"]

SIGHTING_COLUMNS = ["kafka_partition", "kafka_offset", "ingest_time", "customer_id", "gender",
                    "age", "annual_income_k", "distance", "event_time", "sensor_id"]


def json_path(key: str) -> str:
    """A variant path selecting one top-level key, whatever characters it holds."""
    return '$["' + key.replace('"', '\\"') + '"]'


def _text(v: Column, key: str) -> Column:
    """A field as text: strings as they are, numbers and other values as JSON text."""
    return F.try_variant_get(v, json_path(key), "string")


def parse_messages(log: DataFrame, value_col: str = "value", carry: list[str] | None = None) -> DataFrame:
    """Add the decoded fields and a ``reason`` (null for a good message) to each row.

    ``carry`` names the input columns to keep (all by default; pass only what the
    caller needs so that the scan reads nothing more).  Used by both the sightings
    and the rejects outputs so that the two always partition the messages exactly.
    The work is split into three projections (parse, extract, convert) so that each
    field is extracted from the parsed message once, however often later
    expressions refer to it.
    """
    keep = [F.col(c) for c in (carry if carry is not None else log.columns)]
    value = F.col(value_col)
    # The parser stops at the end of the first JSON value, whatever follows.  It has read all of
    # the message only if it also finds the mark behind it, which no message can hold itself.
    mark = F.xxhash64(value)
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = log.select(*keep, listed.alias("_list"), mark.alias("_mark"), value.rlike(r"^\s*\{").alias("_brace"))
    whole = F.try_variant_get("_list", "$[1]", "long") == F.col("_mark")
    parsed = parsed.select(*keep, F.when(whole, F.variant_get("_list", "$[0]", "variant")).alias("_v"), "_brace")
    v = F.col("_v")
    gender_type = F.schema_of_variant(F.variant_get(v, json_path(WIRE_GENDER), "variant"))
    extracted = parsed.select(
        *keep,
        trim_space(_text(v, WIRE_CUSTOMER)).alias("_cid"),
        trim_space(_text(v, WIRE_AGE)).alias("_age"),
        trim_space(_text(v, WIRE_INCOME)).alias("_inc"),
        trim_space(_text(v, WIRE_DISTANCE)).alias("_dist"),
        F.when(gender_type == F.lit("STRING"), _text(v, WIRE_GENDER)).alias("gender"),
        _text(v, WIRE_TIME).alias("_time"),
        _text(v, WIRE_SENSOR).alias("sensor_id"),
        (v.isNotNull() & F.col("_brace")).alias("_is_object"),
    )
    texts = ["_cid", "_age", "_inc", "_dist"]
    converted = extracted.select(
        *keep,
        loose_bigint("_cid", trimmed=True).alias("customer_id"),
        "gender",
        loose_int("_age", trimmed=True).alias("age"),
        loose_int("_inc", trimmed=True).alias("annual_income_k"),
        loose_int("_dist", trimmed=True).alias("distance"),
        parse_wire_time("_time").alias("event_time"),
        "sensor_id",
        "_is_object",
        F.greatest(*[F.col(c).isNull().cast("int") for c in texts]).alias("_missing"),
    )
    numbers = ["customer_id", "age", "annual_income_k", "distance"]
    reason = (F.when(~F.col("_is_object"), F.lit(NOT_JSON))
              .when(F.col("_missing") == 1, F.lit(MISSING_FIELD))
              .when(F.greatest(*[F.col(c).isNull().cast("int") for c in numbers]) == 1,
                    F.lit(BAD_NUMBER)))
    out = converted.withColumn("reason", reason).drop("_is_object", "_missing")
    # Fence: filters on the decoded columns must run on the computed values.  Without
    # it, the optimizer copies the whole extraction tree into each filter conjunct
    # (a deterministic projection looks free to inline), parsing each message many
    # times.  Spark does not push filters below a generator's output.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def decode_messages(log: DataFrame) -> DataFrame:
    """Every distinct message with its decoded fields, and ``reason`` and ``value`` if it is a reject.

    Only rejects keep their text, so removing copies moves little more than typed columns.
    """
    parsed = parse_messages(log, carry=[*KEY, "ingest_time", "value"])
    return parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).distinct()


def decode_sightings(log: DataFrame) -> DataFrame:
    """Typed sightings: one row per distinct (kafka_partition, kafka_offset) that decodes.

    Re-deliveries of a message at the same offset are whole-row copies and count
    once; a message the producer re-sent lands at another offset and stays a
    separate row.  Because copies are identical, removing them is a distinct over
    the narrow typed columns: a hash aggregation, combined map-side, with no sort.
    Messages are decoded in the partitions they come in; repartition a log that has
    too few of them before passing it here.
    """
    parsed = parse_messages(log, carry=[*KEY, "ingest_time"])
    good = parsed.filter(F.col("reason").isNull()).select(*SIGHTING_COLUMNS)
    return good.distinct()


def reject_messages(log: DataFrame) -> DataFrame:
    """Messages that cannot become sightings, with the original value and a reason."""
    parsed = parse_messages(log, carry=[*KEY, "value"])
    bad = parsed.filter(F.col("reason").isNotNull()).select(*KEY, "value", "reason")
    return bad.distinct()
