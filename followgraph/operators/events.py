"""The follow/unfollow event log: exactly-once views and state reconstruction.

Events can be delivered more than once (same ``event_id`` and content, later
``ingest_time``), late, or with a skewed clock. Every operator here treats the
rows of one ``event_id`` as one event whose arrival is its earliest
``ingest_time``. An event is *valid* when its followee is present and its
action, trimmed of white space and compared without case, is ``follow`` or
``unfollow``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "follower", "followee", "action", "event_time", "ingest_time"]
LATE_AFTER_SECONDS = 3600


def normalized_action(col: Column | None = None) -> Column:
    """``follow`` / ``unfollow`` (trimmed, lower case) or null for anything else."""
    col = F.col("action") if col is None else col
    a = F.lower(F.regexp_replace(col, "^\\s+|\\s+\\z", ""))
    return F.when(a.isin("follow", "unfollow"), a)


def arrival_order() -> list[Column]:
    """Earliest ``ingest_time`` first; the other columns only break exact ties."""
    return [
        F.col("ingest_time").asc(),
        F.col("follower").asc_nulls_first(),
        F.col("followee").asc_nulls_first(),
        F.col("action").asc_nulls_first(),
        F.col("event_time").asc_nulls_first(),
    ]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest arrival; nothing else filtered.

    The top-1 per id is a window group limit, so each task keeps only its first
    copy of an id before the shuffle and redeliveries never cross the network.
    """
    win = Window.partitionBy("event_id").orderBy(*arrival_order())
    return (
        events.withColumn("__rn", F.row_number().over(win))
        .where(F.col("__rn") == 1)
        .select(*EVENT_COLUMNS)
    )


def validate(first: DataFrame) -> DataFrame:
    """Keep valid events of a deduplicated log, with ``action`` normalised."""
    return (
        first.where(F.col("followee").isNotNull())
        .withColumn("action", normalized_action())
        .where(F.col("action").isNotNull())
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Valid first arrivals with ``action`` normalised."""
    return validate(dedup_events(events))


def late_events(events: DataFrame, seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``(event_id, event_time, ingest_time, lateness_seconds)`` for late first arrivals."""
    first = dedup_events(events)
    gap = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return first.where(gap > F.lit(seconds * 1_000_000)).select(
        "event_id",
        "event_time",
        "ingest_time",
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_churn(events: DataFrame) -> DataFrame:
    """``(event_day, follows, unfollows, active_users)`` per UTC day of event time."""
    v = valid_events(events)
    return v.groupBy(utc_day(F.col("event_time")).alias("event_day")).agg(
        F.count_if(F.col("action") == "follow").alias("follows"),
        F.count_if(F.col("action") == "unfollow").alias("unfollows"),
        F.count_distinct("follower").alias("active_users"),
    )


def follower_growth_by_day(events: DataFrame) -> DataFrame:
    """``(event_day, followee, follows, unfollows, net)`` per UTC day and followee.

    Counts valid first arrivals by the day they happened; a celebrity followee
    costs one partial count per task, not a skewed shuffle.
    """
    v = valid_events(events)
    return (
        v.groupBy(utc_day(F.col("event_time")).alias("event_day"), "followee")
        .agg(
            F.count_if(F.col("action") == "follow").alias("follows"),
            F.count_if(F.col("action") == "unfollow").alias("unfollows"),
        )
        .withColumn("net", F.col("follows") - F.col("unfollows"))
    )


def follow_state(
    snapshot_edges: DataFrame, events: DataFrame, as_of: _dt.datetime | None = None
) -> DataFrame:
    """``(follower, followee)`` pairs present after applying the events to the snapshot.

    The snapshot's distinct pairs enter as the oldest possible "follow"; for each
    pair the valid event with the latest ``event_time`` (larger ``event_id`` on a
    tie) decides. The per-pair top-1 is a window group limit: each task keeps
    only its best row per pair before the shuffle. With ``as_of`` only events at
    or before that instant count; the bound applies to each event's first
    arrival, since copies of one id are not promised to agree.
    """
    v = valid_events(events)
    if as_of is not None:
        v = v.where(F.col("event_time") <= F.lit(as_of))
    v = v.select(
        "follower",
        "followee",
        F.col("event_time"),
        F.col("event_id"),
        (F.col("action") == "follow").alias("present"),
    )
    base = snapshot_edges.select(
        F.col("src").alias("follower"),
        F.col("dst").alias("followee"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.lit(True).alias("present"),
    ).distinct()
    win = Window.partitionBy("follower", "followee").orderBy(
        F.col("event_time").desc_nulls_last(), F.col("event_id").desc_nulls_last()
    )
    latest = (
        v.unionByName(base)
        .withColumn("__rn", F.row_number().over(win))
        .where(F.col("__rn") == 1)
    )
    return latest.where(F.col("present")).select("follower", "followee")


# Reference SQL (DuckDB dialect) for the event queries; the tests compare with it.
FIRST_ARRIVALS_SQL = """
(SELECT event_id, follower, followee, action, event_time, ingest_time FROM follow_events
 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, follower NULLS FIRST,
         followee NULLS FIRST, action NULLS FIRST, event_time NULLS FIRST) = 1)
"""

VALID_EVENTS_SQL = f"""
(SELECT event_id, follower, followee, lower(trim(action, ' \t\n\r\x0b\x0c')) AS action, event_time, ingest_time
 FROM {FIRST_ARRIVALS_SQL} f WHERE followee IS NOT NULL
   AND lower(trim(action, ' \t\n\r\x0b\x0c')) IN ('follow', 'unfollow'))
"""

DEDUP_FOLLOW_EVENTS_SQL = f"SELECT * FROM {FIRST_ARRIVALS_SQL} f"

LATE_FOLLOW_EVENTS_SQL = f"""
SELECT event_id, event_time, ingest_time,
       CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM {FIRST_ARRIVALS_SQL} f
WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000
"""

DAILY_FOLLOW_CHURN_SQL = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_day,
       count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows,
       count(DISTINCT follower) AS active_users
FROM {VALID_EVENTS_SQL} v GROUP BY 1
"""


def follow_state_sql(as_of: str | None = None) -> str:
    cond = f"WHERE event_time <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return f"""
WITH v AS (SELECT * FROM {VALID_EVENTS_SQL} x {cond}),
     last AS (SELECT follower, followee, arg_max(action, (event_time, event_id)) AS action
              FROM v GROUP BY follower, followee),
     base AS (SELECT DISTINCT follower, followee FROM follows WHERE followee IS NOT NULL)
SELECT follower, followee FROM base
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.follower = base.follower AND l.followee = base.followee)
UNION
SELECT follower, followee FROM last WHERE action = 'follow'
"""

STREAM_FOLLOWER_COUNTS_SQL = f"""
SELECT followee, count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows,
       count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow') AS net
FROM {VALID_EVENTS_SQL} v GROUP BY followee
"""

STREAM_TOP_FOLLOWED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net DESC, followee) AS INTEGER) AS rank, followee, net
FROM ({STREAM_FOLLOWER_COUNTS_SQL}) ORDER BY net DESC, followee LIMIT 10
"""

HOURLY_FOLLOW_GAINS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows
FROM {VALID_EVENTS_SQL} v
WHERE epoch_us(ingest_time) - epoch_us(event_time) <= 3600000000
GROUP BY 1
"""

FOLLOWER_GROWTH_BY_DAY_SQL = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_day, followee,
       count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows,
       count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow') AS net
FROM {VALID_EVENTS_SQL} v GROUP BY 1, 2
"""
