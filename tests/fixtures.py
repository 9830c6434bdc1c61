"""Small record tables built by the tests, including malformed rows."""

from wastelens.schema import RECORD_SCHEMA

# Made up for the tests. Tells the three report modes apart: a repeated row, a quoted label, unpadded
# times, March in two years, and the impossible date 02/29/2021.
CORE_CSV = """03/05/2021 9:7:3,Ana,100,Meat,Pre-consumer,Expiration,40
03/18/2021 14:30:59,Ben,101,"Dairy, Eggs & Cheese",Pre-consumer,Storage Failure,25
03/18/2021 14:30:59,Ben,101,"Dairy, Eggs & Cheese",Pre-consumer,Storage Failure,25
03/31/2021 23:59:59,Cy,102,Prepared Meal,Post-consumer,Customer Meal Disposal,100
03/01/2021 0:0:0,Dee,103,Meat,Pre-consumer,Contamination,1
10/12/2021 6:45:0,Eli,104,Seafood,Pre-consumer,Improper Storage,320
02/29/2021 12:0:0,Fay,105,Deli,Pre-consumer,Excess/over-order,16
12/31/2021 8:8:8,Ana,100,Prepared Meal,Post-consumer,Customer Meal Disposal,60
03/08/2020 2:30:0,Ben,101,Meat,Pre-consumer,Expiration,7
02/29/2020 18:5:41,Cy,102,Prepared Meal,Post-consumer,Customer Meal Disposal,11
"""

# Deliberately malformed delivered lines, made up for the tests: a header,
# bad integers, odd labels and dates.
DIRTY_CSV = """timestamp,recordedBy,storeId,foodCategory,wasteType,lossReason,quantity
04/01/2021 1:1:1,Ana,100,Meat,Pre-consumer,Expiration,abc
04/02/2021 1:1:1,Ana,x,Deli,Pre-consumer,Expiration,5
04/03/2021 1:1:1,Ana,100,Deli,pre-consumer,Expiration,6
04/04/2021 1:1:1,Ana,100,,,,7
04/05/2021 1:1:1,Ana,100,Seafood,Pre-consumer
04/06/2021 1:1:1,Ana,100,Deli,Pre-consumer,Expiration,8,extra
4/7/2021 1:1:1,Ana,100,Deli,Pre-consumer,Expiration,9
2021-04-08 01:01:01,Ana,100,Deli,Pre-consumer,Expiration,10
,Ana,100,Deli,Pre-consumer,Expiration,-3
04/10/2021 1:1:1,Ana,100,Meat,Pre-consumer,Expiration,1.5
04/11/2021 1:1:1,Ana,100,Meat,Pre-consumer,Expiration,2147483648
04/12/2021 1:1:1,Ana,100,Deli, Pre-consumer,Expiration,11
"""

# Typed rows with nulls, repeats, padded and mis-cased labels, long notes and
# non-ASCII text (all made up for the tests).
ODD_ROWS = [
    ("03/05/2021 9:7:3", "Ana", 100, "Meat", "Pre-consumer", "Expiration", 40),
    ("03/05/2021 9:7:3", "Ana", 100, "Meat", "Pre-consumer", "Expiration", 40),
    ("03/05/2021 9:7:3", "Ana", 100, "Meat", "Pre-consumer", "Expiration", 40),
    ("03/06/2021 10:0:0", "ANA ", 100, "Meat ", " Pre-consumer", "expiration", -5),
    ("03/07/2021 11:0:0", "Zoë", 101, "Prepared meal", "Post-consumer", None, 0),
    ("03/07/2021 11:0:0", "Zoë", 101, "Prepared Meal", "Post-consumer", "Customer Meal Disposal", 2000000000),
    ("03/07/2021 11:0:0", "Zoë", 101, "Prepared Meal", "Post-consumer", "Customer Meal Disposal", 2000000000),
    ("02/29/2021 24:0:0", None, 102, "Deli", "Pre-consumer", "Contamination", 3),
    ("4/7/2021 1:1:1", "Bo", 102, "Deli", "PRE CONSUMER", "Contamination", 9),
    ("2021-04-08 01:01:01", "Bo", None, "Crème & Pâtisserie", "Pre-consumer", "Expiration", 10),
    (None, "Bo", 103, None, None, None, None),
    ("", "", 103, "", "", "", 12),
    (" 03/05/2021 9:7:3", "Cy", 103, "Fruit, Vegetables & Herbs", "Pre-consumer", "Over-production", 7),
    ("01/15/2020 8:30:0", "Cy", 103, "Fruit, Vegetables & Herbs", "Pre-consumer", "Over-production", None),
    ("01/15/2020 8:30:00", "Cy", 103, "a note, with commas, " + "x" * 300, "Pre-consumer", "Pest Damage", 5),
    ("05/15/2020 8:30:0", "Cy", 103, "Frozen", "Post-consumer", "Expiration", 6),
    ("12/31/2020 23:59:59", "Dee", 104, "Frozen", "Pre-consumer", "Expiration", 8),
    ("01/01/2021 0:0:0", "Dee", 104, "Frozen", "Pre-consumer", "Expiration", 9),
    ("06/01/2021 0:0:0", "Dee", 104, "Frozen", "Pre-consumer", "Expiration", None),
]


def odd_records(spark):
    return spark.createDataFrame(ODD_ROWS, RECORD_SCHEMA)


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path
