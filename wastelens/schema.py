"""Record model: schemas, labels and report output names."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns of a waste record, in the order a delivered CSV line holds them.
RECORD_COLUMNS = (
    "timestamp",
    "recordedBy",
    "storeId",
    "foodCategory",
    "wasteType",
    "lossReason",
    "quantity",
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("recordedBy", T.StringType(), True),
        T.StructField("storeId", T.IntegerType(), True),
        T.StructField("foodCategory", T.StringType(), True),
        T.StructField("wasteType", T.StringType(), True),
        T.StructField("lossReason", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
    ]
)

# The same seven fields before integer conversion, as text split from a CSV line.
RECORD_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RECORD_COLUMNS]
)

PERIOD_COLUMNS = ("year", "month")

# Records with the period text appended: year is characters 7-10 of timestamp,
# month characters 1-2.
DATED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
    ]
)

# One row per line of a delivered CSV file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Parsed feed rows kept in the partitioned record store.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
    + DATED_SCHEMA.fields
)

# Every feed line after validation: the line, its quarantine reason (null when
# accepted), its typed fields, and the status partition ('accepted' or 'quarantined').
VALIDATED_FEED_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [T.StructField("reason", T.StringType(), True)]
    + RECORD_SCHEMA.fields
    + [T.StructField("status", T.StringType(), True)]
)

# Answers typed at the report prompts, one row per requested report.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("requested_by", T.StringType(), True),
        T.StructField("filter_by_year", T.StringType(), True),
        T.StructField("year_text", T.StringType(), True),
        T.StructField("filter_by_month", T.StringType(), True),
        T.StructField("month_text", T.StringType(), True),
    ]
)

# Waste type labels as recorded; reports match them as exact text.
PRE_CONSUMER = "Pre-consumer"
POST_CONSUMER = "Post-consumer"

# The one category that is post-consumer waste, and the reason it always carries.
PREPARED_MEAL = "Prepared Meal"
CUSTOMER_MEAL_DISPOSAL = "Customer Meal Disposal"

# Report dimensions: the column a total is grouped by.
DIMENSIONS = ("wasteType", "foodCategory", "lossReason")

# The five tables of a report, in the order the report job writes them.
AGGREGATE_QUANTITY = "aggregateQuantity"
PRE_CONSUMER_RECORDS = "preConsumerWasteRecords"
POST_CONSUMER_RECORDS = "postConsumerWasteRecords"
AGGREGATE_BY_FOOD = "aggregateQuantityByFood"
AGGREGATE_BY_LOSS = "aggregateQuantityByLoss"
REPORT_TABLES = (
    AGGREGATE_QUANTITY,
    PRE_CONSUMER_RECORDS,
    POST_CONSUMER_RECORDS,
    AGGREGATE_BY_FOOD,
    AGGREGATE_BY_LOSS,
)
# Which dimension each totals table is grouped by.
TOTALS_TABLE_DIMENSION = {
    AGGREGATE_QUANTITY: "wasteType",
    AGGREGATE_BY_FOOD: "foodCategory",
    AGGREGATE_BY_LOSS: "lossReason",
}

# Domains of the synthetic record generator, spelt as the record model spells
# them (including the two misspelt category labels, which are group keys in
# existing data).
GENERATOR_EMPLOYEES = ("Bryan", "Emma", "Joe", "Christy", "Steve", "Danielle")
GENERATOR_FOOD_CATEGORIES = (
    "Beer, Wine & Spirits",
    "Beverages",
    "Bread & Bakery",
    "Breafast & Cereal",
    "Canned Good & Soups",
    "Condiments/Spices & Bake",
    "Cookies, Snacks & Candy",
    "Dairy, Eggs & Cheese",
    "Deli",
    "Frozen Foods",
    "Produce: Fruits and Vegetables",
    "Grains & Pasta",
    "Meat",
    "Seafood",
    "Prepared Meal",
)
GENERATOR_PRE_CONSUMER_REASONS = (
    "Excess/over-order",
    "Expiration",
    "Improper Storage",
    "Storage Failure",
    "Contamination",
)
GENERATOR_FIRST_STORE = 100
GENERATOR_STORES = 6
GENERATOR_YEARS = (2020, 2021)
GENERATOR_MAX_QUANTITY = 320
