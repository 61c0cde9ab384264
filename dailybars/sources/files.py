"""Reading bar files from a storage root: listing, CSV scans and date scans.

Source objects live under one folder per trading date (``<root>/<yyyy-MM-dd>/...``).
A run reads only its pending dates, so the scan is given one glob over
those date folders rather than the whole root: the file listing itself is
pruned.  Files are read by Spark's CSV source with every column as text,
then typed by the same rules as landing lines.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dailybars.columns import BarColumns
from dailybars.errors import SourceRootError
from dailybars.sources.landing import HEADER_BROADCAST_BYTES, MISSING_TOKENS, typed_price, typed_volume
from dailybars.workspace import materialize

BARS = BarColumns()

# Encoding names the CSV source accepts, for common aliases it rejects.
ENCODING_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "cp1252": "windows-1252",
                    "utf8": "UTF-8", "utf_8": "UTF-8"}


def _condition(e: AnalysisException) -> str:
    getter = getattr(e, "getCondition", None) or getattr(e, "getErrorClass")
    return getter() or ""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system behind it."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def _file_system(spark: SparkSession, path: str):
    """A Hadoop path and its file system, under the session's settings (a root's endpoint and credentials among them).

    A new instance: the one that Hadoop keeps per bucket may have been made under other settings.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    hpath = hadoop.Path(path)
    return hpath, hadoop.FileSystem.newInstance(hpath.toUri(), spark._jsparkSession.sessionState().newHadoopConf())


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a glob."""
    hpath, fs = _file_system(spark, pattern)
    return bool(fs.globStatus(hpath))


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob. For a few files, such as markers; data files are listed by :func:`list_by_prefix`."""
    hpath, fs = _file_system(spark, pattern)
    return [f.getPath().toString() for f in fs.globStatus(hpath) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a single file rather than a folder."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_by_prefix(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Every file whose path under ``root`` starts with ``prefix``, at any depth; none gives no rows.

    Only file metadata is read (the binary source skips file contents when
    the content column is not selected).
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(f"{root.rstrip('/')}/{prefix}*"))
        return files.select("path", "length", "modificationTime")
    except AnalysisException as e:
        if _condition(e) != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")


def read_csv(spark: SparkSession, path, sep: str = ",", encoding: str = "utf-8",
             schema: StructType | str | None = None, infer_schema: bool = False,
             multi_line: bool = False, check_header: bool = True, header: bool = True) -> DataFrame:
    """Read CSV, by default with a header: doubled quotes escape, values are not trimmed.

    Without a schema every column is text, unless ``infer_schema`` is set.
    With a schema and ``check_header``, each file's header must name the
    schema's columns in order, so a reordered file fails instead of
    silently binding values to the wrong columns.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("recursiveFileLookup", True)
              .option("encoding", ENCODING_ALIASES.get(encoding.lower(), encoding))
              .option("escape", '"').option("multiLine", multi_line))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", not check_header)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def text_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def null_tokens(df: DataFrame) -> DataFrame:
    """Trim text values and read empty texts and missing-value tokens as null."""
    out = []
    for c in df.columns:
        t = F.trim(F.col(c))
        out.append(F.when((t == "") | t.isin(MISSING_TOKENS), F.lit(None).cast("string"))
                   .otherwise(t).alias(c))
    return df.select(*out)


# Whole-number delivered columns besides the volume, and their types.
WHOLE_COLUMNS = {"SecurityID": "bigint", "NumberOfTrades": "int"}


def type_bars(text_bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Type text bars: prices to double, volume and ids to whole numbers where the text is clean."""
    prices = set(cols.price_columns)
    out = []
    for c in text_bars.columns:
        if c in prices:
            out.append(typed_price(F.col(c)).alias(c))
        elif c == cols.volume:
            out.append(typed_volume(F.col(c)).alias(c))
        elif c in WHOLE_COLUMNS:
            out.append(typed_volume(F.col(c)).cast(WHOLE_COLUMNS[c]).alias(c))
        else:
            out.append(F.col(c))
    return text_bars.select(*out)


def date_glob(root: str, dates: list[str], folder: str = "{date}") -> str:
    """One glob matching every object under the given date prefixes.

    ``folder`` names a date's prefix: ``{date}`` for ``<root>/<yyyy-MM-dd>...``
    or, say, ``day={date}`` for partition-style folders.
    """
    return f"{root.rstrip('/')}/" + folder.format(date="{" + ",".join(dates) + "}") + "*"


def first_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """``file, header``: the first line of every file that has one.

    It is the line with the smallest row id among those of the file's first
    block.  All lines are read, so a hash stands for each of them: Spark then
    keeps one pair of numbers per file and task, and need not sort the lines.
    The few texts behind the hashes are read from one file each.
    """
    def lines(path) -> DataFrame:
        text = spark.read.option("recursiveFileLookup", True).text(path)
        return text.where(F.col("_metadata.file_block_start") == 0).select(
            "value", F.xxhash64("value").alias("line"), F.col("_metadata.file_path").alias("file"))

    first = materialize(lines(pattern).withColumn("rid", F.monotonically_increasing_id())
                        .groupBy("file").agg(F.min_by("line", "rid").alias("line")))
    example = {r["line"]: r["file"] for r in first.groupBy("line").agg(F.min("file").alias("file")).collect()}
    if not example:
        return spark.createDataFrame([], "file string, header string")
    texts = (lines([literal_path(f) for f in example.values()]).where(F.col("line").isin(list(example)))
             .select("line", F.rtrim("value", F.lit("\r")).alias("header")).dropDuplicates(["line"]).collect())
    return first.join(F.broadcast(spark.createDataFrame(texts, "line long, header string")), "line").select("file", "header")


def header_names(header: str, sep: str) -> list[str]:
    """Column names of a header line."""
    return [n.strip() for n in next(csv.reader([header.lstrip("\ufeff")], delimiter=sep, skipinitialspace=True), [""])]


def _read_mixed(spark: SparkSession, pattern: str, headers: DataFrame, layouts: dict[str, list[str]], columns: list[str],
                sep: str, encoding: str, multi_line: bool) -> DataFrame:
    """Text ``columns`` of files with differing headers: each record finds its file's column names by a join."""
    fields = [f"_{i}" for i in range(max(map(len, layouts.values())))]
    scan = read_csv(spark, pattern, sep=sep, encoding=encoding, multi_line=multi_line, schema=text_schema(fields), header=False)
    names = spark.createDataFrame(list(layouts.items()), "header string, names array<string>")
    by_file = headers.join(F.broadcast(names), "header").select("file", "names")
    size = headers.agg(F.sum(F.octet_length("file") + 2 * F.octet_length("header") + 64)).first()[0]
    if size <= HEADER_BROADCAST_BYTES:
        by_file = F.broadcast(by_file)
    records = scan.select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("file")).join(by_file, "file")
    plain = lambda c: F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), '["\ufeff]', ""))
    is_header = F.transform(F.slice("fields", 1, F.size("names")), plain) == F.transform("names", plain)
    place = lambda c: F.array_position("names", F.lit(c)).cast("int")
    return records.where(~is_header).select(*[F.when(place(c) > 0, F.try_element_at("fields", place(c))).alias(c) for c in columns])


def literal_path(uri: str) -> str:
    """The path to read for a listed file: its URI decoded, and the characters that globs use escaped."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def read_bar_files(spark: SparkSession, pattern: str, header: list[str] | None = None,
                   cols: BarColumns = BARS, encoding: str = "utf-8",
                   columns: list[str] | None = None, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read bar CSV files into ``columns`` (default: the report's nine), typed.

    With a declared ``header`` every file must carry it (a differing header
    fails the scan instead of silently shifting values).  Without one, the
    distinct header lines are looked up first, and columns are aligned by
    name.  A report column that no file carries is an error, not a column
    of nulls.
    """
    wanted = columns or cols.source_columns
    headers = None
    if header is not None:
        layouts = {sep.join(header): header_names(sep.join(header), sep)}
    else:
        headers = first_lines(spark, pattern)
        layouts = {r["header"]: header_names(r["header"], sep) for r in headers.select("header").distinct().collect()}
    if not layouts:
        return empty_bars(spark, cols, wanted)
    present = {n for names in layouts.values() for n in names}
    absent = [c for c in cols.source_columns if c in wanted and c not in present]
    if absent:
        raise SourceRootError(f"no file matching {pattern} has the columns {', '.join(absent)}")
    found = [c for c in wanted if c in present]
    if len(layouts) == 1:
        names = next(iter(layouts.values()))
        text = read_csv(spark, pattern, sep=sep, encoding=encoding, multi_line=multi_line, schema=text_schema(names),
                        check_header=header is not None).select(*found)
    else:
        text = _read_mixed(spark, pattern, headers, layouts, found, sep, encoding, multi_line)
    text = null_tokens(text)
    return type_bars(text.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in wanted]), cols)


def empty_bars(spark: SparkSession, cols: BarColumns = BARS, columns: list[str] | None = None) -> DataFrame:
    """An empty bar table with the typed schema of ``columns`` (default: the report's nine)."""
    def kind(c):
        if c in cols.price_columns:
            return "double"
        if c == cols.volume:
            return "bigint"
        return WHOLE_COLUMNS.get(c, "string")
    return spark.createDataFrame([], ", ".join(f"`{c}` {kind(c)}" for c in columns or cols.source_columns))


def read_dated_bars(spark: SparkSession, root: str, dates: list[str], header: list[str] | None = None,
                    cols: BarColumns = BARS, encoding: str = "utf-8", folder: str = "{date}",
                    columns: list[str] | None = None, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """All bars of the given dates as one typed table.

    Dates without files are skipped; no files at all gives an empty table
    with the bar schema.  A missing root is an error, so a mistyped location
    can never make a run record its dates as done.
    """
    if not path_exists(spark, root):
        raise SourceRootError(f"source root {root} does not exist")
    if not dates or not any_match(spark, pattern := date_glob(root, dates, folder)):
        return empty_bars(spark, cols, columns)
    return read_bar_files(spark, pattern, header, cols, encoding, columns, sep, multi_line)


def read_dated_table(spark: SparkSession, path: str, dates: list[str], cols: BarColumns = BARS,
                     fmt: str = "parquet") -> DataFrame:
    """The bars of the given dates from a columnar bar table.

    When the table is partitioned by the date column only those partitions
    are listed and read; otherwise the date filter reaches the scan and skips
    row groups by their statistics.
    """
    if not path_exists(spark, path):
        raise SourceRootError(f"source table {path} does not exist")
    table = spark.read.format(fmt).load(path)
    # Partition discovery may read the day as a date; the report keeps it as text.
    table = table.withColumn(cols.date, F.col(cols.date).cast("string"))
    return table.where(F.col(cols.date).isin(dates)) if dates else table.limit(0)
