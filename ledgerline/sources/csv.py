"""Delivered CSV files: scanning and conforming to a declared schema.

Files are read as text with the header's column names, then bound to the
declared schema **by name** and cast with ANSI semantics, so a reordered
header still binds correctly, a missing column becomes NULL, an unknown
column is rejected and a value that does not convert fails the load rather
than silently turning into NULL.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files whose headers are read at the same time.
HEADERS_AT_ONCE = 16

# Field values read as NULL by default: the NA tokens of the common
# spreadsheet/data-frame CSV readers (the empty field included).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class SchemaMismatch(ValueError):
    """A delivered file has a column the declared schema does not know."""


def csv_scan(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Scan quoted CSV with a header; every column is text.

    Quotes inside fields are doubled (``""``) and quoted fields may contain
    commas and line breaks. ``multi_line`` files cannot be split inside a
    file; callers with single-line data may turn it off for parallel reads of
    large files. Records with fewer fields than the header fail the scan.

    Spark takes the header of one file for all. Files whose headers differ are
    therefore scanned apart and put together by column name; a column that a
    file lacks is NULL in its rows.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
    )
    rows = reader.csv(path)
    files = [unquote(f) for f in rows.inputFiles()]
    if len(files) < 2:
        return rows
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: tuple(reader.csv(f).columns), files))
    by_header = defaultdict(list)
    for header, file in zip(headers, files, strict=True):
        if header:  # an empty file has none
            by_header[header].append(file)
    if len(by_header) < 2:
        return rows
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), (reader.csv(same) for same in by_header.values())
    )


def _to_null(col: Column, na_tokens: tuple[str, ...]) -> Column:
    return F.when(col.isNull() | col.isin(*na_tokens), F.lit(None)).otherwise(col)


def _reject(col: Column, kind: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"not a {kind}: "), col))


def _convert(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        # Text such as "4.0" or "4.5" is a number: round half up, then narrow.
        return F.round(col.cast(T.DecimalType(38, 10)), 0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        # a cast would also take "yes" or "1"
        word = F.lower(F.trim(col))
        return F.when(word.isin("true", "false") | col.isNull(), word == "true").otherwise(_reject(col, "boolean"))
    if isinstance(dtype, T.DateType):
        # a cast would also take a bare year, or a date with anything behind it
        day = F.trim(col)
        return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$") | col.isNull(), day.cast(dtype)).otherwise(_reject(col, "date"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # a cast would also take a bare year or month
        time = F.trim(col)
        whole = time.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$")
        return F.when(whole | col.isNull(), time.cast(dtype)).otherwise(_reject(col, "date and time"))
    return col.cast(dtype)


def schema_conform(rows: DataFrame, schema: T.StructType, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Bind text columns to ``schema`` by name and cast them.

    Typed (non-text) inputs such as Parquet deliveries are cast the same way.
    """
    known = {f.name for f in schema.fields}
    unknown = [c for c in rows.columns if c not in known]
    if unknown:
        raise SchemaMismatch(f"columns not in the schema: {unknown}")
    present = set(rows.columns)
    out = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if isinstance(rows.schema[field.name].dataType, T.StringType):
                col = _to_null(col, na_tokens)
            out.append(_convert(col, field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*out)


def read_delivery(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    fmt: str = "csv",
    na_tokens: tuple[str, ...] = NA_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read one delivered file or folder and conform it to ``schema``."""
    if fmt == "csv":
        rows = csv_scan(spark, path, multi_line)
    else:
        rows = spark.read.format(fmt).load(path)
    return schema_conform(rows, schema, na_tokens)
