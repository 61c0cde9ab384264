"""Reference data and coverage on small built rows (values invented)."""

from dailybars.operators import quality as Q

SCHEMA = ("ISIN string, Mnemonic string, SecurityDesc string, SecurityType string, Currency string, "
          "SecurityID bigint, Date string")


def test_security_reference_modes_and_ties(spark):
    rows = [
        ("A", "AAA", "Name ", "ETF", None, 10, "d"),
        ("A", "AAA", "Name", "ETF", None, 9, "d"),
        ("A", "AAB", "Name ", "ETF", None, 9, "d"),
        ("A", "AAB", "Name", None, None, 10, "d"),
        ("B", None, None, None, None, None, "d"),
    ]
    out = {r["ISIN"]: r.asDict() for r in Q.security_reference(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Ties go to the smallest value: "AAA" before "AAB", "Name" before "Name ", 9 before 10.
    assert out["A"] == {"ISIN": "A", "Mnemonic": "AAA", "SecurityDesc": "Name", "SecurityType": "ETF",
                        "Currency": None, "SecurityID": 9, "n_variants": 2}
    assert out["B"] == {"ISIN": "B", "Mnemonic": None, "SecurityDesc": None, "SecurityType": None,
                        "Currency": None, "SecurityID": None, "n_variants": 0}


def test_security_day_coverage(spark):
    days = spark.createDataFrame(
        [("A", "2025-02-03"), ("A", "2025-02-06"), ("B", "2025-02-04"), ("B", "2025-02-05"), ("B", "2025-02-05")],
        "ISIN string, Date string")
    out = {r["ISIN"]: (r["first_date"], r["last_date"], r["n_days"], r["n_missed"])
           for r in Q.security_day_coverage(days).collect()}
    assert out == {"A": ("2025-02-03", "2025-02-06", 2, 2), "B": ("2025-02-04", "2025-02-05", 2, 0)}
