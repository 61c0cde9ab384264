"""Source-object monitoring on a small listing built here (keys and sizes invented)."""

import datetime as dt

from dailybars.operators import objects as O

UTC = dt.timezone.utc
LISTING = [
    ("2025-03-10/2025-03-10_BARS_H09_000.csv", 100, dt.datetime(2025, 3, 10, 10, 5, tzinfo=UTC), "e1"),
    ("2025-03-10/2025-03-10_BARS_H09_000_corr.csv", 50, dt.datetime(2025, 3, 12, 8, 0, tzinfo=UTC), "e2"),
    ("2025-03-10/2025-03-10_BARS_H10_000.csv", 0, dt.datetime(2025, 3, 10, 11, 0, tzinfo=UTC), "e3"),
    ("2025-03-10/_manifest.json", 10, dt.datetime(2025, 3, 10, 18, 0, tzinfo=UTC), "e4"),
    ("2025-03-10/2025-03-10_BARS_H11_000.csv.tmp", 7, dt.datetime(2025, 3, 10, 12, 0, tzinfo=UTC), "e5"),
    ("archive/2025-03-10/2025-03-10_BARS_H09_000.csv", 100, dt.datetime(2025, 3, 20, 0, 0, tzinfo=UTC), "e6"),
    ("2025-02-30/bad_date.csv", 5, dt.datetime(2025, 3, 1, 0, 0, tzinfo=UTC), "e7"),
    ("README.txt", 3, dt.datetime(2025, 1, 1, 0, 0, tzinfo=UTC), "e8"),
]
SCHEMA = "key string, size_bytes bigint, last_modified timestamp, etag string"


def test_orphans_and_inventory(spark):
    listing = spark.createDataFrame(LISTING, SCHEMA)
    bars = spark.createDataFrame([("2025-03-10/2025-03-10_BARS_H09_000.csv",),
                                  ("2025-03-10/2025-03-10_BARS_H09_000_corr.csv",)], "source_key string")
    kinds = {r["key"]: r["kind"] for r in O.orphan_objects(listing, bars).collect()}
    assert kinds == {
        "2025-03-10/2025-03-10_BARS_H10_000.csv": "empty",
        "2025-03-10/_manifest.json": "not_csv",
        "2025-03-10/2025-03-10_BARS_H11_000.csv.tmp": "not_csv",
        "archive/2025-03-10/2025-03-10_BARS_H09_000.csv": "misplaced",
        "2025-02-30/bad_date.csv": "unread",
        "README.txt": "not_csv",
    }
    inv = [r.asDict() for r in O.object_inventory_by_date(listing).collect()]
    assert len(inv) == 1 and inv[0]["source_date"] == dt.date(2025, 3, 10)
    assert (inv[0]["n_objects"], inv[0]["n_empty"], inv[0]["n_corrections"], inv[0]["n_late"]) == (5, 1, 1, 1)
    assert len(O.list_by_prefix(listing, "2025-03-10").collect()) == 5


def test_days_without_files(spark):
    listing = spark.createDataFrame(LISTING, SCHEMA)
    out = {r["source_date"]: (r["is_weekend"], r["n_empty_objects"])
           for r in O.dates_without_files(spark, listing, "2025-03-08", "2025-03-11").collect()}
    assert out == {dt.date(2025, 3, 8): (True, 0), dt.date(2025, 3, 9): (True, 0), dt.date(2025, 3, 11): (False, 0)}
