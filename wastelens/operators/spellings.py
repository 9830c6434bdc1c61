"""One spelling for every label, so that reports that match labels exactly miss none."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.operators.sizing import broadcast_if_small
from wastelens.schema import CUSTOMER_MEAL_DISPOSAL, POST_CONSUMER, PRE_CONSUMER, PREPARED_MEAL

# Labels that report rules name, which keep their spelling whatever the records hold.
FIXED_LABELS = {
    "foodCategory": (PREPARED_MEAL,),
    "wasteType": (PRE_CONSUMER, POST_CONSUMER),
    "lossReason": (CUSTOMER_MEAL_DISPOSAL,),
}


def _plain(label: Column) -> Column:
    """The label without spaces and hyphens and with A-Z in lower case."""
    return F.translate(label, ascii_uppercase + " -", ascii_lowercase)


def repair_label_spellings(records: DataFrame) -> DataFrame:
    """The records with each label in its standard spelling; blank labels become null.

    The standard is the fixed label, else the spelling on most rows, else the first in
    code-point order. Only labels that change are joined to the records.
    """
    named = [F.struct(F.lit(name).alias("column"), F.col(name).alias("label")) for name in FIXED_LABELS]
    spellings = (
        records.select(F.inline(F.array(*named)))
        .filter(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("plain", _plain(F.col("label")))
    )
    most_used = F.min(F.struct(-F.col("rows"), "label")).over(Window.partitionBy("column", "plain"))["label"]
    standard = F.when(F.col("plain") == "", F.lit(None))
    for name, labels in FIXED_LABELS.items():
        for label in labels:
            standard = standard.when((F.col("column") == name) & (F.col("plain") == _plain(F.lit(label))), F.lit(label))
    changes = spellings.select("column", "label", standard.otherwise(most_used).alias("standard"))
    changes = broadcast_if_small(changes.filter(~F.col("label").eqNullSafe(F.col("standard"))))
    repaired = records
    for name in FIXED_LABELS:
        own = changes.filter(F.col("column") == name).select(
            F.col("label").alias(name), F.struct("standard").alias("change")
        )
        label = F.when(F.col("change").isNull(), F.col(name)).otherwise(F.col("change")["standard"])
        repaired = repaired.join(own, name, "left").withColumn(name, label).drop("change")
    return repaired.select(*records.columns)


# Most characters by which a label may differ from the one that was meant.
_MOST_EDITS = 2


def _cut(length: Column, part: Column) -> Column:
    """Where part 0, 1 or 2 of a label begins. Labels of less than three characters are one part."""
    return F.when(length >= 3, F.floor(length * part / 3)).when(part == 0, 0).otherwise(length).cast("int")


def misspelt_labels(records: DataFrame) -> DataFrame:
    """Labels that differ in one or two characters from one on more rows, with that label.

    The distance counts inserted, deleted and replaced characters, ASCII case aside, and must
    be less than a third of the longer label. Of several such labels, the one on most rows is
    suggested, then the closest, then the first in code-point order. Null labels take no part.

    Two edits leave at least one of a label's three parts as it is, at most two places
    away. So labels are compared only if they share such a part, however many labels and however long they are.
    """
    named = [F.struct(F.lit(name).alias("columnName"), F.col(name).alias("label")) for name in FIXED_LABELS]
    labels = records.select(F.inline(F.array(*named))).where("label IS NOT NULL").groupBy("columnName", "label")
    labels = labels.agg(F.count("*").alias("records")).withColumn("plain", F.translate("label", ascii_uppercase, ascii_lowercase))
    labels = labels.withColumn("length", F.length("plain")).checkpoint()

    each_part, near = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))), F.explode(F.sequence(F.lit(-_MOST_EDITS), F.lit(_MOST_EDITS)))
    part, length = F.col("part"), F.col("length")

    def key(start: Column, end: Column) -> Column:
        return F.xxhash64(F.substring("plain", start + 1, end - start))

    whole = labels.withColumn("part", each_part).where(_cut(length, part) < _cut(length, part + 1))
    whole = whole.select(
        "columnName",
        length.alias("meant_length"),
        "part",
        key(_cut(length, part), _cut(length, part + 1)).alias("key"),
        F.struct("label", "plain", "records").alias("meant"),
    )
    # Where the parts of labels of about the same length may stand in this one.
    meant_length = F.col("meant_length")
    start, end = _cut(meant_length, part) + F.col("shift"), _cut(meant_length, part + 1) + F.col("shift")
    places = labels.withColumn("difference", near).withColumn("part", each_part).withColumn("shift", near)
    places = places.withColumn("meant_length", length + F.col("difference")).where((start >= 0) & (start < end) & (end <= length))
    pairs = places.withColumn("key", key(start, end)).join(whole, ["columnName", "meant_length", "part", "key"])

    distance = F.levenshtein("plain", F.col("meant")["plain"], _MOST_EDITS)
    pairs = pairs.where(F.col("records") < F.col("meant")["records"]).withColumn("distance", distance)
    close = (F.col("distance") >= 0) & (3 * F.col("distance") < F.greatest(length, meant_length))
    best = F.min(F.struct(-F.col("meant")["records"], "distance", F.col("meant")["label"].alias("label"), F.col("meant")["records"].alias("records")))
    return (
        pairs.where(close)
        .groupBy("columnName", "label", "records")
        .agg(best.alias("best"))
        .select(
            "columnName",
            "label",
            "records",
            F.col("best")["label"].alias("suggestion"),
            F.col("best")["records"].alias("suggestionRecords"),
            F.col("best")["distance"].alias("distance"),
        )
    )


# Reference SQL (DuckDB, over a view named waste_records).
ONE_SPELLING_SQL = """
WITH f AS (SELECT * FROM (VALUES ('foodCategory', 'Prepared Meal'), ('wasteType', 'Pre-consumer'),
                                 ('wasteType', 'Post-consumer'), ('lossReason', 'Customer Meal Disposal')) t(col, fixed)),
l AS (SELECT 'foodCategory' AS col, foodCategory AS label FROM waste_records
      UNION ALL SELECT 'wasteType', wasteType FROM waste_records
      UNION ALL SELECT 'lossReason', lossReason FROM waste_records),
n AS (SELECT col, label, translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz') AS plain,
             count(*) AS n FROM l WHERE label IS NOT NULL GROUP BY ALL),
s AS (SELECT col, label, plain, first_value(label) OVER (PARTITION BY col, plain ORDER BY n DESC, label) AS used FROM n),
r AS (SELECT s.col, label, CASE WHEN plain <> '' THEN coalesce(fixed, used) END AS standard
      FROM s LEFT JOIN f ON s.col = f.col AND plain = lower(replace(replace(fixed, ' ', ''), '-', '')))
SELECT timestamp, recordedBy, storeId, a.standard AS foodCategory, b.standard AS wasteType, c.standard AS lossReason, quantity
FROM waste_records w LEFT JOIN r a ON a.col = 'foodCategory' AND a.label = foodCategory
LEFT JOIN r b ON b.col = 'wasteType' AND b.label = wasteType
LEFT JOIN r c ON c.col = 'lossReason' AND c.label = lossReason
"""
