"""Stored tables: scans, whole-table replacement, schema growth and export.

Tables are addressed by location.  A warehouse folder holds one table per
``<name>.parquet`` entry (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import SALES_COLUMNS, SALES_SCHEMA
from tillroll.session import run_folder


def table_location(folder: str, name: str) -> str:
    """Location of table ``name`` inside a warehouse folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored table; with a schema, no inference pass runs over the files."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of a warehouse folder."""
    return read_table(spark, table_location(folder, name))


def load_sales(spark: SparkSession, folder: str, name: str = "sale_records") -> DataFrame:
    """The sales table with its 13 columns in stored order."""
    return load(spark, folder, name).select(*SALES_COLUMNS)


def is_missing_table(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing exists at the location."""
    return error.getCondition() == "PATH_NOT_FOUND"


def optional_scan(
    spark: SparkSession, path: str, schema: T.StructType = SALES_SCHEMA, fmt: str = "parquet"
) -> DataFrame:
    """Scan a table, or return zero rows of ``schema`` when the location is empty.

    Only a missing location is turned into an empty result; unreadable files and
    every other failure are raised.
    """
    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if is_missing_table(error):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table can be found at ``path`` (no data is read)."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if is_missing_table(error):
            return False
        raise
    return True


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a table whole, so running a job twice never doubles its rows."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh run folder and read back: later steps and retries start from its files."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_with_new_columns(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows that may carry columns the table does not have yet.

    Parquet files keep their own schemas; the new files carry the new columns
    and readers merge the schemas (see :func:`read_evolving`).
    """
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose files differ in columns; missing ones read as NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_partitioned_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a sales table written partitioned by ``sale_date``, with its stored types."""
    return spark.read.format(fmt).schema(SALES_SCHEMA).load(path).select(*SALES_COLUMNS)


# CSV options that make the export round-trip exactly: text with separators,
# quotes and line breaks stays quoted, leading and trailing spaces are kept,
# and an empty string is told apart from NULL.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def export_csv(sales: DataFrame, path: str, n: int = 10_000) -> None:
    """Write the ``n`` sales with the lowest sale ids as CSV files with a header.

    The top-n selection runs as a bounded top-k in every task, so only ``n``
    rows ever reach the single writer.  An existing ``path`` is never
    replaced: the write fails instead.
    """
    chosen = sales.orderBy(F.col("sale_id").asc_nulls_last()).limit(n)
    chosen.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# The CSV reader compares a field with ``nullValue`` after unquoting, so a
# quoted empty string is read as this private-use marker first and mapped back
# to an empty string.
EMPTY_MARKER = "\ue000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = SALES_SCHEMA) -> DataFrame:
    """Read an export written by :func:`export_csv` back with the sales schema.

    Unquoted empty fields are NULL; quoted empty fields are empty strings.
    """
    options = dict(CSV_OPTIONS)
    options["emptyValue"] = EMPTY_MARKER
    df = spark.read.schema(schema).options(**options).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a temporary view so users can query it with SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def _is_directory(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(path).isDirectory()


def stream_table(spark: SparkSession, location: str, schema: T.StructType = SALES_SCHEMA, fmt: str = "parquet", **options) -> DataFrame:
    """Read a stored table as a stream: files already there form the backlog, new files follow.

    A table kept as a single file is streamed from its parent folder with a
    file-name filter, since the file stream source watches folders.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**{k: str(v) for k, v in options.items()})
    if _is_directory(spark, location):
        return reader.load(location)
    parent, _, name = location.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(parent)


def table_counts(spark: SparkSession, locations: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Row count of each named table; missing tables are marked ``present = false``.

    The counts of all present tables run as one job (a union of single-row
    aggregates); only the existence checks touch storage metadata.
    """
    schema = "table_name string, present boolean, row_count bigint"
    parts = []
    for name, path in locations.items():
        if table_exists(spark, path, fmt):
            counted = spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"))
        else:
            parts.append(spark.createDataFrame([(name, False, None)], schema))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_sales_by_day(sales: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write sales partitioned by ``sale_date``, clustered so each task writes few days.

    Rows are range-partitioned on (sale_date, event_time): Spark samples the
    keys so ranges are balanced, which keeps a day's rows in one or a few
    tasks (few files per day) while a very large day is still split across
    several tasks.
    """
    clustered = sales.repartitionByRange(F.col("sale_date"), F.col("event_time"))
    clustered.write.format(fmt).mode(mode).partitionBy("sale_date").save(path)
