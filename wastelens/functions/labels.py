"""Label rules of the record model, as column expressions over whole tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastelens.schema import CUSTOMER_MEAL_DISPOSAL, POST_CONSUMER, PRE_CONSUMER, PREPARED_MEAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derived_waste_type(food_category: Column | str = "foodCategory") -> Column:
    """'Post-consumer' for exactly 'Prepared Meal', 'Pre-consumer' for anything else, null included."""
    return F.when(_col(food_category).eqNullSafe(PREPARED_MEAL), F.lit(POST_CONSUMER)).otherwise(
        F.lit(PRE_CONSUMER)
    )


def assigned_loss_reason(
    waste_type: Column | str = "wasteType", recorded_reason: Column | str = "lossReason"
) -> Column:
    """'Customer Meal Disposal' for exactly 'Post-consumer' waste, else the recorded reason as it is."""
    return F.when(_col(waste_type).eqNullSafe(POST_CONSUMER), F.lit(CUSTOMER_MEAL_DISPOSAL)).otherwise(
        _col(recorded_reason)
    )
