"""Parsing raw CSV landing files held as one row per line.

A landing table has ``(source_key, line_no, line)`` rows; line 1 of each
file is its header.  Parsing stays in the JVM: fields are split by a
quote-aware regular expression, mapped to columns by the header's names
with ``array_position`` and then unquoted and trimmed, so a
reordered or extended header yields the same values.  Each file's header
row is joined back to its data lines by key.  The header side has one row
per file; it is measured first and broadcast when small, so the data lines
are never shuffled, and otherwise joined by a shuffle in which adaptive
execution splits a hot file's lines across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.columns import FULL_BAR_COLUMNS, BarColumns

BARS = BarColumns()

KEY, LINE_NO, LINE = "source_key", "line_no", "line"

# Field texts read as missing values (compared exactly, case as written).
MISSING_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Columns a parsed landing line exposes, as text: the delivered bar columns and a venue.
SCAN_COLUMNS = FULL_BAR_COLUMNS + ["Venue"]

# A comma, then a double-quoted part if there is one (doubled quotes inside,
# optionally padded by spaces), then anything up to the next comma.  Matched
# against the line with a comma in front, so every field is one match.  The
# possessive repeats never step back, so fields of any length parse.
FIELD_PATTERN = r',((?: *"(?:[^"]++|"")*+")?+[^,]*+)'

# A plain decimal number, optionally signed or with an exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A whole number, possibly written with a zero fraction such as 877.0.
WHOLE_PATTERN = r"^[+-]?\d+(\.0*)?$"
# One or two hour digits, a colon and two minute digits.
TIME_PATTERN = r"^\d{1,2}:\d{2}$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def split_fields(line: Column) -> Column:
    """Raw field texts of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquoted(raw: Column) -> Column:
    """A field's text: quotes removed (a doubled quote is one quote), unquoted text trimmed."""
    t = F.trim(raw)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(t)


def field_value(raw: Column) -> Column:
    """A field's value: its unquoted text, or null where that is empty or stands for a missing value."""
    value = unquoted(raw)
    return F.when((value == "") | value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def header_names(line: Column) -> Column:
    """A header line's column names in file order."""
    return F.transform(split_fields(clean_line(line)), lambda n: F.trim(unquoted(n)))


def _data_lines(lines: DataFrame) -> DataFrame:
    text = clean_line(F.col(LINE))
    return lines.where((F.col(LINE_NO) > 1) & (F.trim(text) != "")).withColumn("_text", text)


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(LINE_NO) == 1).select(KEY, header_names(F.col(LINE)).alias("_names"))


# Header tables up to this many bytes are broadcast to the data lines.
HEADER_BROADCAST_BYTES = 64 * 1024 * 1024


def _headers_for_join(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Each file's header names, broadcast when their measured size allows.

    One aggregate over the header lines measures them first.  Beyond
    ``max_bytes`` they are joined by a shuffle instead, where adaptive
    execution splits an oversized file's lines across tasks.
    """
    headers = _headers(lines)
    size = (lines.where(F.col(LINE_NO) == 1)
            .agg(F.sum(F.octet_length(LINE) + F.octet_length(KEY) + F.lit(64))).first()[0] or 0)
    return F.broadcast(headers) if size <= max_bytes else headers


def parse_landing_lines(lines: DataFrame, columns: list[str] | None = None,
                        header_broadcast_bytes: int = HEADER_BROADCAST_BYTES) -> DataFrame:
    """Every non-blank data line with its fields mapped to ``columns`` by header name, as text.

    Also keeps ``_n_fields`` and ``_n_names`` (field and header counts) for validation.
    """
    columns = columns or SCAN_COLUMNS
    data = _data_lines(lines).join(_headers_for_join(lines, header_broadcast_bytes), KEY, "left")
    raw = split_fields(F.col("_text"))
    # The parsed fields come out of a one-row generator: later filters on
    # columns derived from them (such as a validation status) then stay above
    # it, instead of being rewritten into one copy of the parse per reference.
    parsed = data.select(KEY, LINE_NO, LINE, "_names", F.inline(F.array(F.struct(
        raw.alias("_fields"), F.size(raw).alias("_n_fields")))))
    mapped = []
    for c in columns:
        pos = F.array_position(F.col("_names"), c)
        mapped.append(field_value(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))).alias(c))
    return parsed.select(KEY, LINE_NO, LINE, *mapped, "_n_fields",
                         F.coalesce(F.size("_names"), F.lit(0)).alias("_n_names"))


def csv_scan(lines: DataFrame) -> DataFrame:
    """Landing lines as text columns aligned by header name; missing-value tokens become null."""
    return parse_landing_lines(lines).select(KEY, LINE_NO, *SCAN_COLUMNS)


def typed_price(text: Column) -> Column:
    """A double for plain decimal text, otherwise null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def typed_volume(text: Column) -> Column:
    """A bigint for whole-number text (``877.0`` counts), otherwise null."""
    return F.when(text.rlike(WHOLE_PATTERN),
                  F.regexp_extract(text, r"^([+-]?\d+)", 1).try_cast("bigint"))


def _typed_columns(cols: BarColumns) -> list[Column]:
    out = []
    for c in cols.source_columns:
        if c in cols.price_columns:
            out.append(typed_price(F.col(c)).alias(c))
        elif c == cols.volume:
            out.append(typed_volume(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def typed_bars(scanned: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """The nine report columns of scanned lines, prices as doubles and volume as bigint."""
    return scanned.select(KEY, LINE_NO, *_typed_columns(cols))


def union_files_by_name(lines: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Landing files with differing headers as one typed bar table, aligned by column name."""
    return typed_bars(csv_scan(lines), cols)


def validate_landing_lines(lines: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Each non-blank data line with a status, its raw text and its typed bar values.

    The status is the first that applies: ``short`` (fewer fields than the
    header), ``missing`` (a report column is null), ``bad_number`` (a price
    is not a plain decimal or the volume not a whole number), ``bad_time``
    (not ``H:mm`` or ``HH:mm``), else ``ok``.
    """
    parsed = parse_landing_lines(lines, cols.source_columns)
    any_missing = None
    for c in cols.source_columns:
        m = F.col(c).isNull()
        any_missing = m if any_missing is None else any_missing | m
    bad_number = None
    for c in cols.price_columns:
        b = ~F.col(c).rlike(DECIMAL_PATTERN)
        bad_number = b if bad_number is None else bad_number | b
    bad_number = bad_number | typed_volume(F.col(cols.volume)).isNull()
    status = (
        F.when(F.col("_n_fields") < F.col("_n_names"), F.lit("short"))
        .when(any_missing, F.lit("missing"))
        .when(bad_number, F.lit("bad_number"))
        .when(~F.col(cols.time).rlike(TIME_PATTERN), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    # Status and typed values come out of a generator too, so a filter on the
    # status compares one column instead of re-running every check.
    return parsed.select(KEY, LINE_NO, LINE, F.inline(F.array(F.struct(
        status.alias("status"), *_typed_columns(cols)))))


def header_layouts(lines: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Distinct header layouts among landing files, with file counts, to spot schema drift."""
    header = clean_line(F.col(LINE))
    required = F.array(*[F.lit(c) for c in cols.source_columns])
    return (
        lines.where(F.col(LINE_NO) == 1)
        .groupBy(header.alias("columns"))
        .agg(F.count(F.lit(1)).alias("n_files"))
        .select("columns",
                F.size(F.split("columns", ",", -1)).alias("n_columns"),
                "n_files",
                (F.size(F.array_except(required, F.split("columns", ",", -1))) == 0)
                .alias("has_report_columns"))
    )


def reconcile_with_bars(accepted: DataFrame, bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security and date found in either: row counts and volume sums on both sides.

    Both sides are aggregated before the full outer join, so the join sees
    one row per security and date from each.
    """
    keys = [cols.isin, cols.date]
    landing = accepted.groupBy(*keys).agg(F.count(F.lit(1)).alias("landing_rows"),
                                          F.sum(cols.volume).alias("landing_volume"))
    table = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("bar_rows"),
                                    F.sum(cols.volume).alias("bar_volume"))
    return landing.join(table, keys, "full_outer").select(
        *keys,
        F.coalesce("landing_rows", F.lit(0)).alias("landing_rows"),
        F.coalesce("bar_rows", F.lit(0)).alias("bar_rows"),
        "landing_volume", "bar_volume",
    )
