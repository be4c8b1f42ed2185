"""File-based sources and sinks.

Writers never read from the path they write to; callers pass a fresh output path. Aggregated
reports are written as a single file; fact-sized outputs keep Spark's parallel file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUPPORTED_FEED_FORMATS = ("csv", "parquet")

# CSV options that make a write/read round trip lossless: NULL is an empty unquoted field, the
# empty string is a quoted empty field (Spark's default on write), white space is kept, quotes
# are doubled (RFC 4180).
CSV_EXCHANGE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
# On read Spark compares every parsed field with ``nullValue``; the parser hands back
# ``nullValue`` for an unquoted empty field and ``emptyValue`` for a quoted one. A NUL marker
# keeps the two apart, so only the unquoted empty field becomes NULL.
CSV_READ_NULL_MARKER = "\u0000"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet file or folder with the schema it carries."""
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Read CSV with a declared schema (preferred), with inferred types (an extra pass over the
    files), or, by default, every column as text."""
    reader = (
        spark.read.options(**CSV_EXCHANGE_OPTIONS)
        .option("header", str(header).lower())
        .option("nullValue", CSV_READ_NULL_MARKER)
        .option("emptyValue", "")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Latest state of a table in an explicit format (``parquet`` here; ``delta`` where installed)."""
    return spark.read.format(fmt).load(path)


def read_feed(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read a delivered reference feed; only CSV with a header and Parquet are accepted."""
    fmt = fmt.lower()
    if fmt not in SUPPORTED_FEED_FORMATS:
        raise ValueError(f"unsupported feed format {fmt!r}; expected one of {SUPPORTED_FEED_FORMATS}")
    if fmt == "csv":
        return read_csv(spark, path)
    return read_parquet(spark, path)


def read_first_available(
    spark: SparkSession, candidates: Sequence[tuple[str, str]], fmt: str = "parquet"
) -> tuple[DataFrame, str]:
    """Read the first readable ``(label, path)``; only a missing path moves on to the next."""
    last_error: Exception | None = None
    for label, path in candidates:
        try:
            df = read_table(spark, path, fmt)
            df.schema  # resolves the file listing now, so a missing path fails here
            return df, label
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            last_error = err
    raise FileNotFoundError(f"none of the inputs exists: {[p for _, p in candidates]}") from last_error


# Upper bound on rows per written file, so a hot partition value becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite a whole table, one folder per partition value.

    Rows are gathered by partition value first, so that a value has few files. Adaptive execution
    splits values with many rows over several tasks and joins small ones in one.
    """
    (
        df.hint("rebalance", *by).write.format(fmt)
        .mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
        .save(path)
    )


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; every other partition stays as it is."""
    (
        df.hint("rebalance", *by).write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
        .save(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a table in one declared format and return that format, which readers must use too."""
    df.write.format(fmt).mode(mode).save(path)
    return fmt


def write_json_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A small report as a single JSON-lines file (aggregates only: this funnels into one task)."""
    df.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_csv_report(df: DataFrame, path: str, mode: str = "append", single_file: bool = True) -> None:
    """CSV with a header; scorecards and logs append, queues and dashboards overwrite.

    ``single_file`` is for aggregated reports; leave it off for fact-sized outputs.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_EXCHANGE_OPTIONS).csv(path)
