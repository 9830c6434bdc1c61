"""Data-quality views: label problems and repeated records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.timestamps import parse_record_timestamp
from wastelens.operators.sizing import DEFAULT_BROADCAST_MAX_BYTES, broadcast_if_small
from wastelens.schema import CUSTOMER_MEAL_DISPOSAL, POST_CONSUMER, PRE_CONSUMER, PREPARED_MEAL, RECORD_COLUMNS

_TEXT_LABELS = ("recordedBy", "foodCategory", "wasteType", "lossReason")


def _issue_checks() -> list[tuple[str, str, Column]]:
    t = parse_record_timestamp("timestamp")
    ts = F.col("timestamp")
    checks: list[tuple[str, str, Column]] = [
        ("timestamp", "null", ts.isNull()),
        ("timestamp", "bad_shape", ts.isNotNull() & ~t["shape_ok"]),
        ("timestamp", "impossible_date", t["shape_ok"] & ~t["valid"]),
        ("storeId", "null", F.col("storeId").isNull()),
        ("quantity", "null", F.col("quantity").isNull()),
        ("quantity", "negative", F.col("quantity") < 0),
        ("quantity", "zero", F.col("quantity") == 0),
    ]
    for name in _TEXT_LABELS:
        c = F.col(name)
        trimmed = F.btrim(c)
        checks += [
            (name, "null", c.isNull()),
            (name, "padded", c != trimmed),
            (name, "empty", trimmed == ""),
        ]
    wt, fc, lr = F.col("wasteType"), F.col("foodCategory"), F.col("lossReason")
    is_pre, is_post = wt.eqNullSafe(PRE_CONSUMER), wt.eqNullSafe(POST_CONSUMER)
    is_meal = fc.eqNullSafe(PREPARED_MEAL)
    checks += [
        ("wasteType", "unknown", wt.isNotNull() & ~is_pre & ~is_post),
        ("wasteType", "mismatch", (is_post & ~is_meal) | (is_pre & is_meal)),
        ("lossReason", "mismatch", is_post & ~lr.eqNullSafe(CUSTOMER_MEAL_DISPOSAL)),
    ]
    return checks


def label_issues() -> tuple[tuple[str, str], ...]:
    """The (column, issue) pairs counted, in report order (needs an active Spark session)."""
    return tuple((column, issue) for column, issue, _ in _issue_checks())


def label_quality_audit(records: DataFrame) -> DataFrame:
    """Rows with each (column, issue), zero included, from one pass over the records.

    All counts are conditional sums of a single global aggregation (partial
    counts per task, one tiny final merge), unfolded into rows with `stack`.
    """
    checks = _issue_checks()
    counts = records.agg(
        *[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    )
    stacked = ", ".join(f"'{col}', '{issue}', c{i}" for i, (col, issue, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stacked}) as (columnName, issue, rows)").select(
        "columnName", "issue", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def _any_issue(columns: tuple[str, ...]) -> Column:
    """True when the row has any issue of the given columns (nulls in a test count as no issue)."""
    conds = [F.coalesce(cond, F.lit(False)) for column, _, cond in _issue_checks() if column in columns]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def recorder_data_quality(records: DataFrame) -> DataFrame:
    """Per (storeId, recordedBy): records, and how many have timestamp, label or quantity issues.

    Issues are those of label_quality_audit: a timestamp that is null,
    misshapen or names no real date and time; a food category, waste type or
    loss reason that is null, padded or empty, an unknown waste type, or a
    waste type or loss reason that disagrees with the category; a null,
    negative or zero quantity. recordsWithIssues counts rows with any of them.
    Names are compared as exact text, so 'ANA ' and 'Ana' are two recorders,
    which is itself worth seeing. One partial-then-final aggregation.
    """
    ts_bad = _any_issue(("timestamp",))
    label_bad = _any_issue(("foodCategory", "wasteType", "lossReason"))
    qty_bad = _any_issue(("quantity",))

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return records.groupBy("storeId", "recordedBy").agg(
        F.count(F.lit(1)).alias("records"),
        rows_where(ts_bad).alias("timestampIssues"),
        rows_where(label_bad).alias("labelIssues"),
        rows_where(qty_bad).alias("quantityIssues"),
        rows_where(ts_bad | label_bad | qty_bad).alias("recordsWithIssues"),
    )


def _row_hash() -> Column:
    # xxhash64 skips null inputs, so null flags keep (null, 'x') apart from ('x', null).
    return F.xxhash64(*[F.col(c) for c in RECORD_COLUMNS], *[F.col(c).isNull() for c in RECORD_COLUMNS])


def duplicate_records_report(records: DataFrame) -> DataFrame:
    """Every record occurring more than once, with its number of copies (nulls equal).

    Most records are unique, so grouping all of them by seven text columns
    would shuffle the whole table. Instead the rows are first counted by a
    64-bit hash of the record (a one-long-key aggregation); only rows whose
    hash occurs more than once, which includes every true repeat, are then
    grouped exactly by their seven values. A hash collision can only add
    candidates, never lose or merge records, so the result is exact.

    The repeated hashes go to every task, so that other rows need no shuffle, unless
    they take more than the usual size of a broadcast table.
    """
    hashed = records.select(*RECORD_COLUMNS, _row_hash().alias("row_hash"))
    repeated_hashes = (
        hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("row_hash")
    )
    # A hash has 8 bytes.
    repeated_hashes = broadcast_if_small(repeated_hashes, max_rows=DEFAULT_BROADCAST_MAX_BYTES // 8)
    return (
        hashed.join(repeated_hashes, "row_hash", "left_semi")
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


# Reference SQL (DuckDB, over a view named waste_records) of the quality views.
REPEATED_RECORDS_SQL = """
SELECT timestamp, recordedBy, storeId, foodCategory, wasteType, lossReason, quantity, count(*) AS copies
FROM waste_records GROUP BY ALL HAVING count(*) > 1
"""

_LABEL_ISSUE_COUNTS = [
    ("timestamp", "null", "timestamp IS NULL"),
    ("timestamp", "bad_shape", "timestamp IS NOT NULL AND NOT shape_ok"),
    ("timestamp", "impossible_date", "shape_ok AND NOT valid"),
    ("storeId", "null", "storeId IS NULL"),
    ("quantity", "null", "quantity IS NULL"),
    ("quantity", "negative", "quantity < 0"),
    ("quantity", "zero", "quantity = 0"),
    *[
        (c, issue, cond.format(c=c))
        for c in ("recordedBy", "foodCategory", "wasteType", "lossReason")
        for issue, cond in (
            ("null", "{c} IS NULL"),
            ("padded", "{c} <> trim({c})"),
            ("empty", "trim({c}) = ''"),
        )
    ],
    ("wasteType", "unknown", "wasteType IS NOT NULL AND wasteType NOT IN ('Pre-consumer', 'Post-consumer')"),
    (
        "wasteType",
        "mismatch",
        "(wasteType = 'Post-consumer' AND foodCategory IS DISTINCT FROM 'Prepared Meal')"
        " OR (wasteType = 'Pre-consumer' AND foodCategory IS NOT DISTINCT FROM 'Prepared Meal')",
    ),
    ("lossReason", "mismatch", "wasteType = 'Post-consumer' AND lossReason IS DISTINCT FROM 'Customer Meal Disposal'"),
]

# Record rows with the timestamp tests as columns (shape_ok, valid).
_CHECKED_RECORDS = r"""
WITH f AS (
  SELECT *,
    coalesce(regexp_matches(timestamp, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$'), false) AS shape_ok,
    coalesce(regexp_matches(timestamp, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
      AND try_strptime(substring(timestamp, 1, 10), '%m/%d/%Y') IS NOT NULL
      AND TRY_CAST(regexp_extract(timestamp, ' ([0-9]{1,2}):', 1) AS INTEGER) <= 23
      AND TRY_CAST(regexp_extract(timestamp, ':([0-9]{1,2}):', 1) AS INTEGER) <= 59
      AND TRY_CAST(regexp_extract(timestamp, ':([0-9]{1,2})$', 1) AS INTEGER) <= 59, false) AS valid
  FROM waste_records)
"""

LABEL_ISSUE_COUNTS_SQL = _CHECKED_RECORDS + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columnName, '{i}' AS issue, count(*) FILTER (WHERE coalesce({cond}, false)) AS rows FROM f"
    for c, i, cond in _LABEL_ISSUE_COUNTS
)


def _any_issue_sql(columns: tuple[str, ...]) -> str:
    return " OR ".join(f"coalesce({cond}, false)" for c, _, cond in _LABEL_ISSUE_COUNTS if c in columns)


_TIMESTAMP_ISSUE = _any_issue_sql(("timestamp",))
_LABEL_ISSUE = _any_issue_sql(("foodCategory", "wasteType", "lossReason"))
_QUANTITY_ISSUE = _any_issue_sql(("quantity",))

RECORDER_ISSUE_COUNTS_SQL = (
    _CHECKED_RECORDS
    + f"""
SELECT storeId, recordedBy, count(*) AS records,
  count(*) FILTER (WHERE {_TIMESTAMP_ISSUE}) AS timestampIssues,
  count(*) FILTER (WHERE {_LABEL_ISSUE}) AS labelIssues,
  count(*) FILTER (WHERE {_QUANTITY_ISSUE}) AS quantityIssues,
  count(*) FILTER (WHERE {_TIMESTAMP_ISSUE} OR {_LABEL_ISSUE} OR {_QUANTITY_ISSUE}) AS recordsWithIssues
FROM f GROUP BY storeId, recordedBy
"""
)
