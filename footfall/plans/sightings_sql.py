"""Reference SQL (DuckDB dialect) stating what the sighting jobs return.

The tests run these over the same tables registered as views and compare them
with the Spark jobs.  Times are UTC.
"""

#: A JSON number, and an integer, as whole-string regexes.
_NUM = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_INT = r"-?(0|[1-9][0-9]*)"


def _loose(path: str, lo: str, hi: str) -> str:
    t = f"regexp_replace(json_extract_string(j, '{path}'), '^\\s+|\\s+$', '', 'g')"
    v = (f"CASE WHEN regexp_full_match({t}, '{_INT}') THEN TRY_CAST({t} AS HUGEINT) "
         f"WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,18))) AS HUGEINT) END")
    return f"CASE WHEN ({v}) BETWEEN {lo} AND {hi} THEN ({v}) END"


_BIG = ("-9223372036854775808", "9223372036854775807")
_I32 = ("-2147483648", "2147483647")

#: One row per distinct message with its decoded fields and reject reason.
PARSED_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, ingest_time, value,
       CAST({_loose('$.customerid', *_BIG)} AS BIGINT) AS customer_id,
       CASE WHEN json_type(j, '$.Gender') = 'VARCHAR'
            THEN json_extract_string(j, '$.Gender') END AS gender,
       CAST({_loose('$.Age', *_I32)} AS INTEGER) AS age,
       CAST({_loose('$."Annual Income (k$)"', *_I32)} AS INTEGER) AS annual_income_k,
       CAST({_loose('$.Distance', *_I32)} AS INTEGER) AS distance,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} Time:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%d Time:%H:%M:%S')
                      AS TIMESTAMPTZ) END AS event_time,
       json_extract_string(j, '$.sensorid') AS sensor_id,
       COALESCE(json_type(j) = 'OBJECT', false) AS is_object,
       json_extract_string(j, '$.customerid') IS NULL
         OR json_extract_string(j, '$.Age') IS NULL
         OR json_extract_string(j, '$."Annual Income (k$)"') IS NULL
         OR json_extract_string(j, '$.Distance') IS NULL AS missing
FROM (SELECT kafka_partition, kafka_offset, ingest_time, value,
             CASE WHEN json_valid(value) THEN value END AS j
      FROM (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time, value FROM sighting_log) m) v
"""

_REASON = """CASE WHEN NOT is_object THEN 'not_json'
            WHEN missing THEN 'missing_field'
            WHEN customer_id IS NULL OR age IS NULL OR annual_income_k IS NULL OR distance IS NULL
              THEN 'bad_number' END"""

DECODE_SIGHTINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, ingest_time, customer_id, gender, age, annual_income_k,
       distance, event_time, sensor_id
FROM ({PARSED_MESSAGES_SQL}) p
WHERE ({_REASON}) IS NULL
"""

SIGHTING_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, value, reason
FROM (SELECT *, {_REASON} AS reason FROM ({PARSED_MESSAGES_SQL}) p) r
WHERE reason IS NOT NULL
"""

_D = f"({DECODE_SIGHTINGS_SQL})"

FILTER_NEARBY_SQL = f"SELECT * FROM {_D} d WHERE distance <= 100"

ENCODE_GENDER_DEFAULT_SQL = f"""
SELECT kafka_partition, kafka_offset, gender,
       CAST(CASE WHEN gender = 'Male' THEN 0 ELSE 1 END AS INTEGER) AS gender_code
FROM {_D} d
"""

PREDICT_SPEND_BANDS_SQL = f"""
SELECT d.kafka_partition, d.kafka_offset, d.age, d.annual_income_k, b.band_id, b.predicted_score
FROM {_D} d LEFT JOIN spend_bands b
  ON (b.age_min IS NULL OR d.age >= b.age_min) AND (b.age_max IS NULL OR d.age <= b.age_max)
 AND (b.income_min IS NULL OR d.annual_income_k >= b.income_min)
 AND (b.income_max IS NULL OR d.annual_income_k <= b.income_max)
"""

FORMAT_EVENT_TIME_SQL = f"""
SELECT kafka_partition, kafka_offset, event_time,
       strftime(event_time, '%Y-%m-%d Time:%H:%M:%S') AS wire_time
FROM {_D} d
"""

SENSOR_LABELS_SQL = f"""
SELECT sensor_id, sensor_no, CASE WHEN sensor_no IS NOT NULL THEN 'Sid_' || sensor_no END AS label
FROM (SELECT sensor_id,
             CASE WHEN regexp_full_match(sensor_id, 'Sid_[0-9]+')
                  THEN TRY_CAST(substr(sensor_id, 5) AS BIGINT) END AS sensor_no
      FROM (SELECT DISTINCT sensor_id FROM {_D} d WHERE sensor_id IS NOT NULL) s) t
"""

NULL_COUNTS_SQL = f"""
WITH d AS {_D}
SELECT column_name, null_count, (SELECT count(*) FROM d) AS rows FROM (
  SELECT 'kafka_partition' AS column_name, count(*) FILTER (WHERE kafka_partition IS NULL) AS null_count FROM d
  UNION ALL SELECT 'kafka_offset', count(*) FILTER (WHERE kafka_offset IS NULL) FROM d
  UNION ALL SELECT 'ingest_time', count(*) FILTER (WHERE ingest_time IS NULL) FROM d
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM d
  UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL) FROM d
  UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL) FROM d
  UNION ALL SELECT 'annual_income_k', count(*) FILTER (WHERE annual_income_k IS NULL) FROM d
  UNION ALL SELECT 'distance', count(*) FILTER (WHERE distance IS NULL) FROM d
  UNION ALL SELECT 'event_time', count(*) FILTER (WHERE event_time IS NULL) FROM d
  UNION ALL SELECT 'sensor_id', count(*) FILTER (WHERE sensor_id IS NULL) FROM d) c
"""
