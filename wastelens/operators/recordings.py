"""Who recorded waste when: double entries, and employees' sessions at the scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.timestamps import parse_record_timestamp


def _timed(records: DataFrame, *columns: str) -> DataFrame:
    """`columns` and recordedAt, the moment that the timestamp names, its clock time taken as UTC.

    Rows with an invalid timestamp are left out.
    """
    # The day is null unless all of the text is valid, so the clock needs no test of its own.
    clock = F.split(F.substring("timestamp", 12, 8), ":")
    hour, minute, second = (F.get(clock, n).try_cast("int") for n in map(F.lit, range(3)))
    moment = F.timestamp_seconds(F.unix_date(parse_record_timestamp()["day"]) * 86_400 + hour * 3600 + minute * 60 + second)
    # As a generated column, so that the filter on it doesn't parse the text again.
    rows = records.select(*columns, F.inline(F.array(F.struct(moment.alias("recordedAt")))))
    return rows.where("recordedAt IS NOT NULL")


def _in_spans(rows: DataFrame, look_back: int) -> tuple[DataFrame, F.Column]:
    """Append `span`, the number of a row's span of time, and tell how that follows from recordedAt.

    A span takes twelve times `look_back` seconds. Rows of its last `look_back` seconds are in the next one too.
    """
    span, following = (F.floor((F.unix_seconds("recordedAt") + ahead) / (12 * look_back)) for ahead in (0, look_back))
    return rows.withColumn("span", F.explode(F.array_distinct(F.array(span, following)))), span


def double_entries(records: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Records that repeat what somebody else recorded in the same store shortly before.

    Store, food category and quantity are equal, the two lie at most `within_minutes` apart,
    and the names differ beyond case and spaces around them. Each such record comes with the last one it repeats.
    Rows equal in all of these values count once; rows with a null or an invalid timestamp take no part.

    Records meet in spans of twelve times `within_minutes`, so that a busy store's commonest disposal is
    spread over as many groups as it has spans. The last records of a span are in the next one too, for a look back.
    """
    if within_minutes <= 0:
        raise ValueError("within_minutes must be positive")
    what = ["storeId", "foodCategory", "quantity"]
    rows = _timed(records.dropna(subset=[*what, "recordedBy"]), *what, "recordedBy").distinct()
    rows, span = _in_spans(rows, 60 * within_minutes)
    in_order = Window.partitionBy(*what, "span").orderBy("recordedAt", "recordedBy")
    rows = rows.withColumn("before", F.lag(F.struct("recordedBy", "recordedAt")).over(in_order))
    # Where another person takes over, the record before is the last of somebody else, and stays so until the next change.
    person, person_before = (F.lower(F.trim(name)) for name in (F.col("recordedBy"), F.col("before")["recordedBy"]))
    taken_over = F.when(~person_before.eqNullSafe(person), F.struct("before"))
    rows = rows.withColumn("earlier", F.last(taken_over, ignorenulls=True).over(in_order)["before"])
    gap = F.unix_seconds("recordedAt") - F.unix_seconds(F.col("earlier")["recordedAt"])
    return rows.where((F.col("span") == span) & (gap <= 60 * within_minutes)).select(
        *what,
        "recordedBy",
        "recordedAt",
        F.col("earlier")["recordedBy"].alias("earlierRecordedBy"),
        F.col("earlier")["recordedAt"].alias("earlierRecordedAt"),
    )


def recording_sessions(records: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each employee's stretches of weighing waste in a store, parted by pauses of over `pause_minutes`.

    Rows with a null store or employee or an invalid timestamp take no part; names count as
    exact text. Records are first added up by second, so that an employee's sessions are cut from
    at most one row a second, however many records there are.
    """
    who = ["storeId", "recordedBy"]
    rows = _timed(records.dropna(subset=who), *who, "quantity")
    seconds = rows.groupBy(*who, "recordedAt").agg(F.count("*").alias("records"), F.sum("quantity").alias("ounces"))
    # Sessions that touch are one, so a pause of exactly this length still belongs to it.
    sessions = seconds.groupBy(*who, F.session_window("recordedAt", f"{pause_minutes} minutes"))
    return sessions.agg(
        F.min("recordedAt").alias("startedAt"),
        F.max("recordedAt").alias("endedAt"),
        F.sum("records").alias("records"),
        F.sum("ounces").alias("totalOunces"),
    ).drop("session_window")


# Reference SQL (DuckDB, over a view named waste_records): records with a valid time, taken as UTC.
_TIMED_RECORDS_SQL = r"""
WITH t AS (SELECT *, try_strptime(CASE WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                                       THEN timestamp END, '%m/%d/%Y %H:%M:%S')::TIMESTAMPTZ AS moment FROM waste_records),
"""

DOUBLE_ENTRIES_SQL = _TIMED_RECORDS_SQL + """
r AS (SELECT DISTINCT storeId, foodCategory, quantity, recordedBy, moment, lower(trim(recordedBy)) AS person FROM t
      WHERE storeId + quantity IS NOT NULL AND foodCategory IS NOT NULL AND recordedBy IS NOT NULL AND moment IS NOT NULL)
SELECT a.storeId, a.foodCategory, a.quantity, a.recordedBy, a.moment AS recordedAt,
       arg_max(b.recordedBy, (b.moment, b.recordedBy)) AS earlierRecordedBy, max(b.moment) AS earlierRecordedAt
FROM r a JOIN r b ON a.storeId = b.storeId AND a.foodCategory = b.foodCategory AND a.quantity = b.quantity
  AND a.person <> b.person AND (b.moment, b.recordedBy) < (a.moment, a.recordedBy) AND b.moment >= a.moment - INTERVAL 10 MINUTE
GROUP BY ALL
"""

RECORDING_SESSIONS_SQL = _TIMED_RECORDS_SQL + """
g AS (SELECT *, lag(moment) OVER w IS NULL OR moment > lag(moment) OVER w + INTERVAL 30 MINUTE AS first FROM t
      WHERE storeId IS NOT NULL AND recordedBy IS NOT NULL AND moment IS NOT NULL
      WINDOW w AS (PARTITION BY storeId, recordedBy ORDER BY moment)),
s AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY storeId, recordedBy ORDER BY moment) AS session FROM g)
SELECT storeId, recordedBy, min(moment) AS startedAt, max(moment) AS endedAt, count(*) AS records,
       CAST(sum(quantity) AS BIGINT) AS totalOunces
FROM s GROUP BY storeId, recordedBy, session
"""
