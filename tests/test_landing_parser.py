"""Landing-line parsing on invented lines: quotes, byte-order marks, carriage returns, drift."""

from dailybars.sources import landing

HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"


def lines_df(spark, files):
    rows = []
    for key, lines in files.items():
        rows += [(key, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "source_key string, line_no int, line string")


def test_fields_quotes_tokens_and_drift(spark):
    # Invented landing files.
    lines = lines_df(spark, {
        "a.csv": ["\ufeff" + HEADER + "\r", 'X1,"M, ""x""", 2025-02-03 ,9:05,1.5,NA,1,2,877.0\r', "", "\r"],
        "b.csv": ["Date,Time,ISIN,Mnemonic,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume,Venue",
                  "2025-02-03,10:00,X2,M,abc,1,1,2,5,XETR", "2025-02-03,10:01,X3"],
    })
    scanned = {r["line_no"] + (0 if r["source_key"] == "a.csv" else 100): r
               for r in landing.csv_scan(lines).collect()}
    assert set(scanned) == {2, 102, 103}
    a = scanned[2]
    assert (a["ISIN"], a["Mnemonic"], a["Date"], a["Time"], a["EndPrice"], a["TradedVolume"]) == (
        "X1", 'M, "x"', "2025-02-03", "9:05", None, "877.0")
    assert scanned[102]["Venue"] == "XETR" and scanned[103]["Mnemonic"] is None
    status = {(r["source_key"], r["line_no"]): r["status"]
              for r in landing.validate_landing_lines(lines).collect()}
    assert status == {("a.csv", 2): "missing", ("b.csv", 2): "bad_number", ("b.csv", 3): "short"}


def test_typing_and_validation(spark):
    lines = lines_df(spark, {"c.csv": [HEADER, "X,M,2025-02-03,09:00,1e2,-.5,+3.,4,12",
                                       "X,M,2025-02-03,9:0,1,1,1,1,1", "X,M,2025-02-03,09:00,1,1,1,1,1.5"]})
    typed = landing.union_files_by_name(lines).orderBy("line_no").collect()
    assert (typed[0]["StartPrice"], typed[0]["EndPrice"], typed[0]["MinPrice"], typed[0]["TradedVolume"]) == (
        100.0, -0.5, 3.0, 12)
    assert typed[2]["TradedVolume"] is None
    status = [r["status"] for r in landing.validate_landing_lines(lines).orderBy("line_no").collect()]
    assert status == ["ok", "bad_time", "bad_number"]


def test_header_layouts(spark):
    lines = lines_df(spark, {"a": ["\ufeff" + HEADER + "\r"], "b": [HEADER], "c": ["ISIN,Date"]})
    out = {r["columns"]: r for r in landing.header_layouts(lines).collect()}
    assert out[HEADER]["n_files"] == 2 and out[HEADER]["has_report_columns"]
    assert out["ISIN,Date"]["n_columns"] == 2 and not out["ISIN,Date"]["has_report_columns"]


def test_shuffled_header_join_gives_the_same_rows(spark):
    lines = lines_df(spark, {"a.csv": [HEADER, "X,M,2025-02-03,09:00,1,1,1,1,1", "Y,M,2025-02-03,09:01,2,2,2,2,2"],
                             "b.csv": ["Time,ISIN", "10:00,Z"]})
    broadcast = sorted(map(tuple, landing.parse_landing_lines(lines).collect()))
    shuffled = sorted(map(tuple, landing.parse_landing_lines(lines, header_broadcast_bytes=0).collect()))
    assert broadcast == shuffled and len(broadcast) == 3
