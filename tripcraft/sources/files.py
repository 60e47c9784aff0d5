"""Monthly CSV feeds and the zone seed.

Feeds arrive as one gzip CSV per service and month, named
``{service}_tripdata_YYYY-MM.csv.gz``.  A gzip file cannot be split, so each
file is one read task; loads convert them once to day-partitioned Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.schemas import ZONE_SEED
from tripcraft.sources.sinks import sink_day_partitioned, sink_table

FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType, time_format: str = FEED_TIME_FORMAT) -> DataFrame:
    """Read feed CSV files with a fixed schema checked against each header.

    ``enforceSchema=false`` makes the reader compare every file's header with
    the schema's names, so a file with renamed or reordered columns fails
    instead of loading values into the wrong columns.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", time_format)
        .csv(path)
    )


def load_feed_files(spark: SparkSession, path: str, schema: T.StructType, target: str, ts_col: str,
                    keep_file_name: bool = False) -> tuple[DataFrame, int]:
    """Replace the raw table at ``target`` with all files at ``path``.

    The table is partitioned by the calendar day of ``ts_col``; with ``keep_file_name`` it also has the column
    source_file.  The number of rows loaded is observed during the write itself (no second pass).
    """
    obs = Observation("rows_loaded")
    df = read_feed_csv(spark, path, schema).observe(obs, F.count(F.lit(1)).alias("rows"))
    if keep_file_name:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    stored, rows = sink_day_partitioned(df, target, ts_col), int(obs.get["rows"])
    if stored.count() != rows:
        raise RuntimeError(f"{rows} rows were read, but {target} does not hold as many")
    return stored, rows


def delivered_rows(spark: SparkSession, path: str) -> DataFrame:
    """Data rows of each file at ``path``, counted as lines after the header, without parsing them: source_file, file_rows."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("source_file"))
    return lines.groupBy("source_file").agg((F.count_if(F.col("value") != "") - 1).alias("file_rows"))


def typed(text: Column, data_type: T.DataType) -> Column:
    """A text as a value of ``data_type``, null if it is none; a whole number may be written with a decimal point."""
    if isinstance(data_type, T.LongType):
        number = text.try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), number).try_cast("long")
    return text.try_cast(data_type)


def read_as_text(spark: SparkSession, path: str) -> list[tuple[tuple[str, ...], DataFrame]]:
    """The CSV files at ``path`` by header: its names in lower case, and the rows of all files that have it, as text.

    The rows also have ``unparsed`` (the line, if its number of values does not fit the header) and source_file.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for row in spark.read.format("binaryFile").load(path).select("path").collect():
        header = spark.read.option("header", True).csv(row["path"]).columns
        by_header.setdefault(tuple(name.lower() for name in header), []).append(row["path"])
    if not by_header:
        raise FileNotFoundError(f"no files at {path}")
    groups = []
    for header, paths in by_header.items():
        as_text = T.StructType([T.StructField(name, T.StringType()) for name in (*header, "unparsed")])
        lines = spark.read.schema(as_text).option("header", True).option("columnNameOfCorruptRecord", "unparsed").csv(paths)
        groups.append((header, lines.select("*", F.col("_metadata.file_name").alias("source_file"))))
    return groups


def read_uneven_files(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of CSV files whose headers differ in order, case and columns: the readable ones, typed, and the others as text.

    Columns are matched by name; one that a file lacks is null.  A row is unreadable if a value does not fit its column's
    type or its number of values does not fit the header.  Both results carry source_file.  Files with the same header
    are read together.
    """
    texts = None
    for header, lines in read_as_text(spark, path):
        named = lines.select(
            *[F.col(f.name) if f.name in header else F.lit(None).cast("string").alias(f.name) for f in schema.fields], "unparsed", "source_file")
        texts = named if texts is None else texts.union(named)
    fits = F.col("unparsed").isNull()
    for f in schema.fields:
        fits = fits & (F.col(f.name).isNull() | typed(F.col(f.name), f.dataType).isNotNull())
    readable = texts.where(fits).select(*[typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields], "source_file")
    return readable, texts.where(~fits)


def load_uneven_files(spark: SparkSession, path: str, schema: T.StructType, target: str, quarantine: str) -> DataFrame:
    """Store the readable rows of uneven files at ``target`` and the others, as text, at ``quarantine``."""
    readable, unreadable = read_uneven_files(spark, path, schema)
    sink_table(unreadable, quarantine)
    return sink_table(readable, target)


def month_file_name(service: str, year: int, month: int) -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}.csv.gz"


def month_range_inventory(spark: SparkSession, folder: str, services: list[str], years: list[int]) -> DataFrame:
    """What each requested month delivered, chosen by file name only.

    Files are listed with the ``binaryFile`` source (only path and length are
    read) and rows are counted per file from the CSV scan of the selected
    names; a month without a file reports ``file_found = false`` and 0 rows.
    """
    year_glob = "{" + ",".join(str(y) for y in years) + "}"
    rows = None
    for service in services:
        pattern = f"{folder.rstrip('/')}/{service}_tripdata_{year_glob}-[0-9][0-9].csv.gz"
        months = (
            spark.range(0, 12 * len(years))
            .select(
                F.lit(service).alias("service"),
                F.make_date(
                    F.element_at(F.array(*[F.lit(y) for y in years]), (F.col("id") / 12).cast("int") + 1),
                    (F.col("id") % 12 + 1).cast("int"),
                    F.lit(1),
                ).alias("file_month"),
            )
        )
        try:
            listing = spark.read.format("binaryFile").load(pattern).select(
                F.regexp_extract("path", r"(\d{4}-\d{2})\.csv\.gz$", 1).alias("ym")
            )
            counts = (
                spark.read.option("header", True).csv(pattern)
                .select(F.regexp_extract(F.col("_metadata.file_name"), r"(\d{4}-\d{2})\.csv\.gz$", 1).alias("ym"))
                .groupBy("ym").agg(F.count(F.lit(1)).alias("rows_read"))
            )
            found = listing.join(counts, "ym", "left").select(
                F.to_date(F.concat("ym", F.lit("-01"))).alias("file_month"),
                F.lit(True).alias("file_found"),
                F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
            )
        except Exception as e:  # no file of the requested years at all
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            found = spark.createDataFrame([], "file_month date, file_found boolean, rows_read long")
        one = months.join(found, "file_month", "left").select(
            F.initcap("service").alias("service_type"),
            "file_month",
            F.coalesce("file_found", F.lit(False)).alias("file_found"),
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def infer_csv_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV files with type inference and report the schema they get.

    One row per column: position, name and the inferred Spark type.  At
    scale pass a ``sampling_ratio`` below 1 to infer from a sample.
    """
    df = spark.read.option("header", True).option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path)
    fields = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(fields, "position int, column_name string, data_type string, nullable boolean")


def load_seed(spark: SparkSession, path: str, target: str, schema: T.StructType = ZONE_SEED) -> DataFrame:
    """Load a lookup seed CSV into a typed table; text is kept exactly.  A quote within quotes is written twice."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return sink_table(df, target)
