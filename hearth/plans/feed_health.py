"""Jobs over raw topic records: slices, retries, decoding and input health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.time import parse_event_time
from hearth.plans import inputs
from hearth.plans.inputs import DEFAULT_AS_OF
from hearth.operators.orders import before
from hearth.session import new_run_folder
from hearth.sources import decode, feeds

EVENT_FEEDS = (feeds.ORDER_FEED, feeds.STATUS_FEED, feeds.PING_FEED)


def topic_slice(spark: SparkSession, source: str, partition: int = 0, offset: int = 0, n: int = 10) -> DataFrame:
    return feeds.topic_slice(inputs.feed(spark, source, feeds.ORDER_FEED), partition, offset, n)


def feed_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Status records without producer retries (first arrival of each message)."""
    return feeds.first_arrivals(inputs.feed(spark, source, feeds.STATUS_FEED))


def json_decode_statuses(spark: SparkSession, source: str, mode: str = "reject") -> DataFrame:
    """Typed status records.  Those that cannot be decoded are also written to a
    new quarantine table, with their reason; ``mode='fail'`` stops at the first."""
    records = inputs.feed(spark, source, feeds.STATUS_FEED)
    if mode == "reject":
        decode.quarantine(decode.decode_statuses(records)).where("reason in ('malformed', 'no_id')").write.parquet(
            new_run_folder(spark, "rejected-statuses"))
    return decode.status_records(records, mode)


def event_time_parse(spark: SparkSession, source: str) -> DataFrame:
    """Status event times parsed to UTC instants; junk gives null."""
    d = decode.decode_statuses(inputs.feed(spark, source, feeds.STATUS_FEED))
    return d.where(F.col("is_object")).select("partition", "offset", "updatedAt",
                                              parse_event_time(F.col("updatedAt")).alias("ts"))


def visible_statuses(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return before(inputs.statuses(spark, source), as_of).select("partition", "offset", "id", "status", "ts")


def _reasons(spark: SparkSession, source: str, name: str) -> DataFrame:
    d = decode.decode_events(inputs.feed(spark, source, name), name)
    return d.withColumn("feed", F.lit(name))


def feed_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Records per feed and reason: null_value, malformed, no_id, bad_time, repeat, valid.

    Copies share their value, hence their validity; among valid records the
    first arrival of each (key, value) is ``valid`` and the others are
    ``repeat``.  So the report needs only counts per message, which a hash
    aggregation pre-combines on every executor.
    """
    parts = []
    for name in EVENT_FEEDS:
        per_msg = (_reasons(spark, source, name)
                   .groupBy("feed", "reason", "key", "value").agg(F.count(F.lit(1)).alias("n")))
        parts.append(per_msg)
    per_msg = reduce(DataFrame.unionByName, parts)
    valid = F.col("reason") == "valid"
    split = per_msg.select("feed", F.explode(F.array(
        F.struct(F.col("reason").alias("reason"), F.when(valid, F.lit(1)).otherwise(F.col("n")).alias("n")),
        F.struct(F.lit("repeat").alias("reason"), F.when(valid, F.col("n") - 1).otherwise(F.lit(0)).alias("n")),
    )).alias("r"))
    report = (split.groupBy("feed", F.col("r.reason").alias("reason"))
              .agg(F.sum("r.n").cast("bigint").alias("records")))
    return report.where(F.col("records") > 0)


def late_arrival_stats(spark: SparkSession, source: str, grace_s: float = 60.0) -> DataFrame:
    """How far arrival lags event time, per feed, and how many records exceed ``grace_s``."""
    parts = []
    for name in EVENT_FEEDS:
        d = _reasons(spark, source, name).where(F.col("reason") == "valid")
        lag = (F.unix_millis(F.col("timestamp")) - F.unix_millis(F.col("ts"))) / F.lit(1000.0)
        parts.append(d.select("feed", lag.alias("lag")))
    lags = reduce(DataFrame.unionByName, parts)
    return lags.groupBy("feed").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > F.lit(grace_s)).alias("late_records"),
        F.max("lag").alias("max_lag_seconds"))


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
_REF = inputs.REFERENCE_CTES
_AS_OF = "TIMESTAMP '2026-03-03 15:00:00'"

TOPIC_SLICE_SQL = """
SELECT key, value, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp" FROM order_feed
WHERE "partition" = 0 AND "offset" >= 0 AND "offset" < 10"""

FEED_DEDUP_SQL = """
SELECT key, value, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp" FROM status_feed
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1"""

JSON_DECODE_STATUSES_SQL = _REF + """
, d AS (SELECT "partition", "offset", value, j,
               CASE WHEN value IS NOT NULL THEN j IS NOT NULL AND coalesce(json_extract_string(j, '$.id'), '') <> '' END
                 AS valid
        FROM status_raw)
SELECT "partition", "offset", valid,
       CASE WHEN valid THEN json_extract_string(j, '$.id') END AS id,
       CASE WHEN valid THEN json_extract_string(j, '$.updatedAt') END AS updatedAt,
       CASE WHEN valid THEN json_extract_string(j, '$.status') END AS status,
       CASE WHEN NOT valid THEN value END AS raw
FROM d"""

EVENT_TIME_PARSE_SQL = _REF + 'SELECT "partition", "offset", updatedAt, ts FROM status_dec'

VISIBLE_STATUSES_SQL = _REF + f'SELECT "partition", "offset", id, status, ts FROM statuses WHERE ts < {_AS_OF}'

_REASONS = """
SELECT '{feed}' AS feed, key, value, arrival, "partition", "offset",
       {ts} AS ts,
       CASE WHEN value IS NULL THEN 'null_value' WHEN j IS NULL THEN 'malformed'
            WHEN coalesce(json_extract_string(j, '$.id'), '') = '' THEN 'no_id'
            WHEN {ts} IS NULL THEN 'bad_time' ELSE 'valid' END AS reason
FROM {raw}"""

_ALL_REASONS = " UNION ALL ".join(
    _REASONS.format(feed=f, raw=r, ts=inputs.sql_instant(f"json_extract_string(j, '$.{t}')"))
    for f, r, t in (("order_feed", "order_raw", "createdAt"), ("status_feed", "status_raw", "updatedAt"),
                    ("ping_feed", "ping_raw", "updatedAt")))

FEED_QUALITY_REPORT_SQL = _REF + f"""
, q AS ({_ALL_REASONS}),
r AS (SELECT feed, CASE WHEN reason = 'valid' AND row_number() OVER (
                          PARTITION BY feed, key, value ORDER BY arrival, "partition", "offset") > 1
                        THEN 'repeat' ELSE reason END AS reason
      FROM q)
SELECT feed, reason, count(*) AS records FROM r GROUP BY feed, reason"""

LATE_ARRIVAL_STATS_SQL = _REF + f"""
, q AS ({_ALL_REASONS}),
v AS (SELECT feed, (epoch_ms(arrival) - epoch_ms(ts)) / 1000.0 AS lag FROM q WHERE reason = 'valid')
SELECT feed, count(*) AS records, count(*) FILTER (WHERE lag > 60) AS late_records, max(lag) AS max_lag_seconds
FROM v GROUP BY feed"""
