"""Small bar tables built by the tests; ``GOLDEN_BARS`` and ``GOLDEN_REPORT`` are known input and output of the report."""

from pyspark.sql import SparkSession

from dailybars.columns import BARS_DDL

# Nine one-security bars over five days; each row was one hourly file.
GOLDEN_BARS = [
    ("AT0000A0E9W5", "SANT", "2021-04-15", "12:00", 20.19, 18.45, 18.20, 20.33, 877),
    ("AT0000A0E9W5", "SANT", "2021-04-16", "15:00", 18.27, 21.19, 18.27, 21.34, 987),
    ("AT0000A0E9W5", "SANT", "2021-04-17", "13:00", 20.21, 18.27, 18.21, 20.42, 633),
    ("AT0000A0E9W5", "SANT", "2021-04-17", "14:00", 18.27, 21.19, 18.27, 21.34, 455),
    ("AT0000A0E9W5", "SANT", "2021-04-18", "07:00", 20.58, 19.27, 18.89, 20.58, 9066),
    ("AT0000A0E9W5", "SANT", "2021-04-18", "08:00", 19.27, 21.14, 19.27, 21.14, 1220),
    ("AT0000A0E9W5", "SANT", "2021-04-19", "07:00", 23.58, 23.58, 23.58, 23.58, 1035),
    ("AT0000A0E9W5", "SANT", "2021-04-19", "08:00", 23.58, 24.22, 23.31, 24.34, 1028),
    ("AT0000A0E9W5", "SANT", "2021-04-19", "09:00", 24.22, 22.21, 22.21, 25.01, 1523),
]

GOLDEN_REPORT = [
    ("AT0000A0E9W5", "2021-04-17", 20.21, 18.27, 18.21, 21.34, 1088, 10.62),
    ("AT0000A0E9W5", "2021-04-18", 20.58, 19.27, 18.89, 21.14, 10286, 1.83),
    ("AT0000A0E9W5", "2021-04-19", 23.58, 24.22, 22.21, 25.01, 3586, 14.58),
]

# Edge cases: gaps, missing values, zero prices, rounding ties, duplicates, unpadded times.
EDGE_BARS = [
    ("GAP", "G", "2021-04-16", "09:00", 10.0, 10.0, 10.0, 10.0, 1),
    ("GAP", "G", "2021-04-19", "09:00", 11.0, 11.0, 11.0, 11.0, 1),
    ("NUL", None, "2021-04-19", "08:00", 1.0, 1.0, 1.0, 1.0, 100),
    ("NUL", "N", "2021-04-19", "09:00", 2.0, 2.0, 2.0, 2.0, 5),
    ("NUL", "N", "2021-04-19", "10:00", 3.0, None, 3.0, 3.0, 100),
    ("ZERO", "Z", "2021-04-16", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
    ("ZERO", "Z", "2021-04-17", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
    ("ZERO", "Z", "2021-04-18", "09:00", 5.0, 5.0, 5.0, 5.0, 1),
    ("RND", "R", "2021-04-17", "09:00", 0.125, 1.0, 0.125, 1.015, 1),
    ("RND", "R", "2021-04-18", "09:00", 0.545, 1.0, 0.545, 1.015, 1),
    ("DUP", "D", "2021-04-19", "09:00", 4.0, 4.0, 4.0, 4.0, 7),
    ("DUP", "D", "2021-04-19", "09:00", 4.0, 4.0, 4.0, 4.0, 7),
    ("PAD", "P", "2021-04-19", "9:00", 1.0, 1.0, 1.0, 1.0, 1),
    ("PAD", "P", "2021-04-19", "10:00", 2.0, 2.0, 2.0, 2.0, 1),
    ("NAN", "X", "2021-04-19", "09:00", float("nan"), 1.0, 1.0, 1.0, 1),
    ("TIE", "T", "2021-04-19", "09:00", 7.0, 1.0, 1.0, 9.0, 1),
    ("TIE", "T", "2021-04-19", "09:00", 6.0, 1.0, 1.0, 9.0, 1),
    ("TIE", "T", "2021-04-19", "11:00", 8.0, 1.0, 1.0, 9.0, 1),
    ("TIE", "T", "2021-04-19", "11:00", 9.0, 1.0, 1.0, 9.0, 1),
]

INF = float("inf")
EDGE_REPORT = {
    ("DUP", "2021-04-19"): (4.0, 4.0, 4.0, 4.0, 14, None),
    ("GAP", "2021-04-19"): (11.0, 11.0, 11.0, 11.0, 1, 10.0),
    ("NUL", "2021-04-19"): (2.0, 2.0, 2.0, 2.0, 5, None),
    ("PAD", "2021-04-19"): (2.0, 1.0, 1.0, 2.0, 2, None),
    ("RND", "2021-04-17"): (0.12, 0.12, 0.12, 1.01, 1, None),
    ("RND", "2021-04-18"): (0.55, 0.55, 0.55, 1.01, 1, 336.0),
    ("ZERO", "2021-04-17"): (0.0, 0.0, 0.0, 0.0, 1, None),
    ("ZERO", "2021-04-18"): (5.0, 5.0, 5.0, 5.0, 1, INF),
    ("TIE", "2021-04-19"): (6.0, 9.0, 1.0, 9.0, 4, None),
}


def bars_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, BARS_DDL)
