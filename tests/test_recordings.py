"""Double entries, sessions and misspelt labels against reference SQL and brute force."""

import datetime as dt
import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from wastelens import jobs
from wastelens.operators import recordings, spellings
from wastelens.schema import RECORD_SCHEMA


def utc(value):
    if isinstance(value, dt.datetime):
        return (value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value).isoformat()
    return value


def bag(rows):
    return Counter(tuple(map(utc, row)) for row in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.double_entries, recordings.DOUBLE_ENTRIES_SQL),
        (jobs.recording_sessions, recordings.RECORDING_SESSIONS_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, test_data_dir, folder, job, sql):
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    db.execute(f"CREATE VIEW waste_records AS SELECT * FROM '{test_data_dir}/{folder}/waste_records.parquet'")
    want = db.sql(sql)
    got = job(spark, os.path.join(test_data_dir, folder)).select(*want.columns)
    assert bag(got.toLocalIterator()) == bag(want.fetchall())


def record(time, who, quantity=5, store=1, food="Deli"):
    return (f"03/01/2021 {time}", who, store, food, None, None, quantity)


def test_double_entries_by_hand(spark):
    rows = [
        record("9:59:59", "Ann"),
        record("10:0:0", "ann "),  # the same person
        record("10:9:59", "Bo"),  # repeats the latest one before it, in another span
        record("10:9:59", "Bo"),
        record("10:19:59", "Ann"),  # exactly ten minutes later
        record("10:30:0", "Bo"),  # a second too late
        record("23:59:0", "Cy", 7),
        ("03/02/2021 0:1:0", "Di", 1, "Deli", None, None, 7),
        record("23:59:0", "Di", 7, store=2),
        record("23:59:0", None, 7),
        record("24:0:0", "Di", 7),
    ]
    found = recordings.double_entries(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    times = sorted((str(r.recordedAt)[5:], r.recordedBy, str(r.earlierRecordedAt)[5:], r.earlierRecordedBy) for r in found)
    assert times == [
        ("03-01 10:09:59", "Bo", "03-01 10:00:00", "ann "),
        ("03-01 10:19:59", "Ann", "03-01 10:09:59", "Bo"),
        ("03-02 00:01:00", "Di", "03-01 23:59:00", "Cy"),
    ]


def test_sessions_by_hand(spark):
    rows = [record("9:0:0", "Ann", None), record("9:30:0", "Ann", 3), record("9:30:0", "Ann", -1), record("10:0:1", "Ann", None)]
    found = recordings.recording_sessions(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    sessions = sorted((str(r.startedAt)[11:], str(r.endedAt)[11:], r.records, r.totalOunces) for r in found)
    assert sessions == [("09:00:00", "09:30:00", 3, 2), ("10:00:01", "10:00:01", 1, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_misspelt_labels_are_those_of_brute_force(spark):
    draw = random.Random(3)
    # Made up for the test: short labels, accents, and a long note, each with random edits.
    bases = ["", "a", "Oil", "Deli", "Spoiled", "Dairy", "Café & Bar", "Contamination", "Überschuß", "ein langer Vermerk über Abfall " * 9]
    labels = Counter()
    for base in bases:
        labels[base] += draw.randint(5, 40)
        for _ in range(25):
            text = list(base)
            for _ in range(draw.randint(1, 3)):
                at = draw.randint(0, len(text))
                text[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "É", "D", "i"])
            labels["".join(text)] += draw.randint(1, 12)
    rows = [(None, None, None, label, None, None, None) for label, count in labels.items() for _ in range(count)]
    rows += [(None, None, None, None, "Spoiled", "Spoild", None)] * 3 + [(None, None, None, None, None, "spoiled", None)] * 4
    want = {("lossReason", "Spoild", 3, "spoiled", 4, 1)}
    for label, count in labels.items():
        close = []
        for other, more in labels.items():
            distance = edits(lower(label), lower(other)) if more > count and abs(len(label) - len(other)) < 3 else 9
            if distance <= 2 and 3 * distance < max(len(label), len(other)):
                close.append((-more, distance, other))
        if close:
            more, distance, other = min(close)
            want.add(("foodCategory", label, count, other, -more, distance))
    found = spellings.misspelt_labels(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert {tuple(row) for row in found.collect()} == want
    assert len(want) > 100
    assert spellings.misspelt_labels(spark.createDataFrame([], RECORD_SCHEMA)).count() == 0


def test_few_records_are_looked_at_in_two_spans(spark):
    rows = spark.range(0, 72_000, 10).select(F.timestamp_seconds("id").alias("recordedAt"))
    spans, own = recordings._in_spans(rows, 600)
    assert spans.where(F.col("span") == own).count() == 7_200
    assert spans.where(F.col("span") == own + 1).count() == 600
