"""A small hand-made data set with the nulls, repeats and boundaries the analyses must handle.

Dates are in 2020. The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from creditlens import schemas

USERS = [
    ("u1", 20, "01", dt.date(2020, 1, 31), D("5")),
    ("u2", 20, "02", dt.date(2020, 2, 29), D("6")),
    ("u3", 30, "01", dt.date(2020, 3, 10), D("7")),
    ("u4", 30, "02", dt.date(2020, 3, 10), D("4")),
    ("u5", 30, "01", None, D("3")),
    ("u6", 40, None, dt.date(2020, 3, 10), D("2")),
]

LOANS = [
    ("u1", dt.datetime(2020, 2, 3, 23, 59, 59), D("15"), 1),
    ("u1", dt.datetime(2020, 2, 9, 12, 0, 0), D("10"), 3),
    ("u2", dt.datetime(2020, 3, 31, 8, 0, 0), D("20"), 6),
    ("u3", dt.datetime(2020, 3, 1, 0, 0, 0), D("0"), 0),
    ("u5", None, D("30"), 1),
    ("u6", dt.datetime(2020, 3, 17, 10, 0, 0), D("21"), 1),
    ("u9", dt.datetime(2020, 3, 2, 9, 0, 0), D("25"), 1),
]

PURCHASES = [
    ("u1", dt.date(2020, 4, 1), D("3"), 10, "a", D("0.6")),
    ("u1", dt.date(2020, 4, 1), D("2"), -1, "b", D("0.6")),
    ("u2", dt.date(2020, 4, 1), D("5"), 10, "a", D("0")),
    ("u3", dt.date(2020, 4, 2), D("2.675"), 1, "a", D("0")),
    ("u5", dt.date(2020, 4, 2), D("3"), 10, "b", None),
    ("u6", dt.date(2020, 4, 2), D("9"), 0, "a", D("0")),
    ("u9", dt.date(2020, 4, 1), D("9"), 3, "a", D("0")),
]


def frames(spark):
    return (
        spark.createDataFrame(USERS, schemas.USERS),
        spark.createDataFrame(PURCHASES, schemas.PURCHASES),
        spark.createDataFrame(LOANS, schemas.LOANS),
    )
