"""wastelens: food-waste analytics on Spark DataFrames.

Reads disposal records (typed tables, delivered CSV files or raw feed lines),
narrows them to a year or a month by the text of their timestamp, separates
pre-consumer from post-consumer waste, totals ounces by waste type, food
category and loss reason, and writes the results as CSV or Parquet. Every
operator is a plain function over DataFrames built from Spark's own column
expressions, so the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
