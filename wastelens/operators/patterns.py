"""Patterns in stores' days: lasting changes of their waste, and loss reasons that strike together."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.timestamps import parse_record_timestamp
from wastelens.operators.spellings import repair_label_spellings
from wastelens.operators.timeline import daily_waste_totals

# How likely chance alone may be to bring about a change that counts as lasting.
CHANCE = 0.001


def steady_stretches(values: np.ndarray, chance: float = CHANCE) -> list[tuple[int, int]]:
    """Start and end of the stretches without a lasting change of level, by Pettitt's test on ranks.

    A stretch is cut where its ranks so far differ most from their mean, if chance explains that
    badly enough; both sides are then examined alike. Ties share their mean rank.
    """
    found, open_stretches = [], [(0, len(values))]
    while open_stretches:
        start, end = open_stretches.pop()
        size = end - start
        # Twice the ranks, to stay with whole numbers.
        ranks = (2 * pd.Series(values[start:end]).rank()).to_numpy().astype(np.int64)
        distance = np.abs(np.cumsum(ranks) - np.arange(1, size + 1) * (size + 1))[:-1]
        most = int(distance.max()) if size > 1 else 0
        if size > 1 and 2 * math.exp(-6 * most**2 / (size**3 + size**2)) < chance:
            cut = start + 1 + int(distance.argmax())
            open_stretches += [(cut, end), (start, cut)]
        else:
            found.append((start, end))
    return found


def waste_level_periods(records: DataFrame) -> DataFrame:
    """Each store's periods of steady waste: first and last day, recorded days, and median ounces a day.

    A store's series has one row per calendar day at most, however many records there are.
    Days with nothing to add up are skipped.
    """

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        ounces = days["totalOunces"].to_numpy(np.int64)
        rows = [
            (days["storeId"][0], days["day"][start], days["day"][end - 1], end - start, float(np.median(ounces[start:end])))
            for start, end in steady_stretches(ounces)
        ]
        return pd.DataFrame(rows, columns=["storeId", "firstDay", "lastDay", "days", "medianOunces"])

    daily = daily_waste_totals(records).where("totalOunces IS NOT NULL").select("storeId", "day", "totalOunces")
    return daily.groupBy("storeId").applyInPandas(
        periods, "storeId int, firstDay date, lastDay date, days long, medianOunces double"
    )


def loss_reasons_together(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of loss reasons that all occur on at least `min_share` of the store-days, whatever else does.

    reasons (in code-point order), storeDays, and lift: how many times more often they meet than if each
    struck by chance. Labels are repaired first. Rows with a null store or reason or an
    invalid timestamp take no part.
    """
    rows = repair_label_spellings(records).select("storeId", parse_record_timestamp()["day"].alias("day"), "lossReason")
    struck = rows.dropna().distinct().checkpoint()
    store_days = struck.select("storeId", "day").distinct().count()
    least = max(1, math.ceil(Fraction(str(min_share)) * store_days))
    # Only reasons that are frequent by themselves can belong to a set. There are few, unlike notes typed as reasons.
    frequent = struck.groupBy("lossReason").count().where(F.col("count") >= least)
    share = {reason: count / store_days for reason, count in frequent.collect()}
    baskets = struck.where(F.col("lossReason").isin(list(share))).groupBy("storeId", "day").agg(F.collect_set("lossReason").alias("items"))
    baskets = baskets.select("items").checkpoint()
    number = baskets.count()
    if not number:
        return records.sparkSession.createDataFrame([], "reasons array<string>, storeDays long, lift double")
    # Half a day less, so that rounding can't lose a set that is just frequent enough.
    sets = FPGrowth(minSupport=(least - 0.5) / number).fit(baskets).freqItemsets.where(F.size("items") > 1)
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, reason: product * shares[reason])
    return sets.select(
        F.array_sort("items").alias("reasons"), F.col("freq").alias("storeDays"), (F.col("freq") / store_days / by_chance).alias("lift")
    )
