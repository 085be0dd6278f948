"""Readers for the raw marketplace and ERP feeds.

Each feed is read with its declared schema (no inference): columns are cast to
the declared types, text is left byte for byte, NaN in double columns becomes
null, and a missing optional feed becomes an empty table of the full schema.
A missing required feed, or a file without one of the declared columns, fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import session
from martlake.sources.schemas import RAW_FEEDS, REPORT_FEEDS, Feed

ORDER_FILE = "_file"
STANDARD_CHARSETS = {"utf-8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}
ORDER_ROW = "_row"


class MissingFeedError(FileNotFoundError):
    """A required raw feed is absent."""


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    return session.join(root, f"{name}.{fmt}")


class MissingColumnError(ValueError):
    """A file lacks columns that its schema declares."""


def _require_columns(df: DataFrame, schema: T.StructType, path: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnError(f"{path} has no column {', '.join(missing)}")


def _typed(field: T.StructField, tolerant: bool) -> Column:
    """A column in its declared type, NaN as null.  A value that doesn't fit is null if ``tolerant``, else an error."""
    c = F.col(field.name)
    c = c.try_cast(field.dataType) if tolerant else c.cast(field.dataType)
    if isinstance(field.dataType, T.DoubleType):
        c = F.nanvl(c, F.lit(None).cast(T.DoubleType()))
    return c.alias(field.name)


def read_csv_text(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null: str = "",
    encoding: str = "UTF-8",
    line_breaks: bool = True,
) -> DataFrame:
    """The declared columns of a headered CSV file, found by name and still as text.

    ``null`` is the text that means null.  Files whose cells hold no
    ``line_breaks`` can be split over many tasks.
    """
    if encoding.lower().replace("_", "-") not in STANDARD_CHARSETS:
        # Spark 4 accepts other Java charsets (such as windows-1252) only behind this switch.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null)
        .option("encoding", encoding)
        .csv(path)
    )
    _require_columns(raw, schema, path)
    return raw


def load_typed_csv(
    spark: SparkSession, path: str, schema: T.StructType, null: str = "", encoding: str = "UTF-8"
) -> DataFrame:
    """A CSV file in declared types, with ``bad_cells``: how many of a row's cells didn't fit and became null."""
    raw = read_csv_text(spark, path, schema, null, encoding)
    bad = F.lit(0)
    for field in schema.fields:
        bad = bad + (F.col(field.name).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull()).cast("int")
    return raw.select(*[_typed(f, tolerant=True) for f in schema.fields], bad.alias("bad_cells"))


def read_feed(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    keep_order: bool = False,
    csv_null: str = "",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read one raw feed with its declared schema.

    ``keep_order`` adds the file and row position of every row, for jobs whose
    rule is "the first row in stored order".  For CSV, ``csv_null`` is the
    text that means null (by default an empty field) and ``encoding`` the
    file's character set (for example ``windows-1252``).
    """
    feed: Feed = (RAW_FEEDS | REPORT_FEEDS)[name]
    path = feed_path(root, name, fmt)
    if not session.exists(spark, path):
        if feed.optional:
            empty = spark.createDataFrame([], feed.schema)
            if keep_order:
                empty = empty.withColumn(ORDER_FILE, F.lit(None).cast("string")).withColumn(
                    ORDER_ROW, F.lit(None).cast("long")
                )
            return empty
        raise MissingFeedError(f"required feed {name} not found at {path}")
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        _require_columns(raw, feed.schema, path)
    elif fmt == "csv":
        raw = read_csv_text(spark, path, feed.schema, csv_null, encoding, feed.line_breaks)
    else:
        raise ValueError(f"unsupported format {fmt}")
    cols = [_typed(f, tolerant=fmt == "csv") for f in feed.schema.fields]
    if keep_order:
        if fmt == "parquet":
            cols += [
                F.col("_metadata.file_path").alias(ORDER_FILE),
                F.col("_metadata.row_index").alias(ORDER_ROW),
            ]
        else:
            cols += [
                F.col("_metadata.file_path").alias(ORDER_FILE),
                F.monotonically_increasing_id().alias(ORDER_ROW),
            ]
    return raw.select(*cols)


def read_raw(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All twelve raw feeds, keyed by name."""
    return {name: read_feed(spark, root, name, fmt) for name in RAW_FEEDS}
