"""Landed run snapshots: CSV payload files kept per company and run.

Two layouts carry the same information:

* a table of files with ``symbol, run_ts, file_name, content, size_bytes``;
* a folder tree ``<root>/company=<symbol>/run_ts=<epoch ms>/...`` of text
  files, one payload per file, as the landing sink writes it.

Lines are parsed with built-in column expressions (split, regex checks and
try-casts), so parsing stays inside whole-stage code generation and needs no
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..functions.payload import bar_is_complete, parse_bar, payload_lines, with_bar
from ..schema import BAR_FIELDS

# The text reader takes string columns only; run_ts is cast after reading.
LANDED_TEXT_SCHEMA = StructType(
    [
        StructField("value", StringType(), True),
        StructField("company", StringType(), True),
        StructField("run_ts", StringType(), True),
    ]
)

# Folder levels below run_ts where the landing of ingested runs keeps each slice.
LANDED_SLICE = StructType([StructField("ingest", LongType(), True), StructField("slice_no", IntegerType(), True)])


def file_lines(files: DataFrame, content: str = "content", keep=()) -> DataFrame:
    """One row per line of every file: ``keep`` columns, LINE_NO (from 1) and LINE.

    Lines split at LF with a trailing CR removed; empty lines are kept here
    so that line numbers match the file.
    """
    lines = files.select(*keep, F.posexplode(payload_lines(F.col(content))).alias("LINE_NO", "LINE"))
    return lines.select(*keep, (F.col("LINE_NO") + 1).alias("LINE_NO"), "LINE")


def parse_lines(lines: DataFrame, keep=()) -> DataFrame:
    """Bars of non-empty lines: ``keep`` columns then TIME..VOLUME (bad fields NULL)."""
    return with_bar(lines.where(F.col("LINE") != "")).select(*keep, *[F.col("_bar")[c].alias(c) for c in BAR_FIELDS])


def parse_files(files: DataFrame, content: str = "content", keep=()) -> DataFrame:
    """Parse every file's payload into bar rows, one per non-empty line."""
    return parse_lines(file_lines(files, content, keep), keep)


def run_counts(files: DataFrame) -> DataFrame:
    """Per symbol and run_ts: FILES, BYTES, LINES (non-empty) and BARS (complete ones).

    Lines are exploded and added up where they are; one small row per run and task is shuffled.
    """
    lines = files.select("symbol", "run_ts", "size_bytes", F.posexplode_outer(payload_lines(F.col("content"))).alias("_at", "LINE"))
    first = F.coalesce("_at", F.lit(0)) == 0
    return lines.groupBy("symbol", "run_ts").agg(
        F.count_if(first).alias("FILES"),
        F.sum(F.when(first, F.col("size_bytes"))).alias("BYTES"),
        F.count_if(F.col("LINE") != "").alias("LINES"),
        F.count_if((F.col("LINE") != "") & bar_is_complete(parse_bar(F.col("LINE")))).alias("BARS"),
    )


def newest_landed_runs(files: DataFrame, symbol: str = "symbol", run_ts: str = "run_ts") -> DataFrame:
    """Per symbol, the highest run_ts among runs holding a non-empty file.

    Runs holding only empty files are skipped; a symbol with none gives no
    row. Numeric order, so run 100 beats run 99.
    """
    return files.where(F.col("size_bytes") > 0).groupBy(symbol).agg(F.max(run_ts).alias(run_ts))


def newest_run_files(files: DataFrame, symbol: str = "symbol", run_ts: str = "run_ts") -> DataFrame:
    """Every file (empty ones included) of each symbol's newest run.

    The newest runs are chosen from the small key columns alone, without
    touching the content; the files are then kept with a semi-join on
    (symbol, run_ts). In the folder layout the same join prunes whole run
    folders (``read_newest_landed``).
    """
    keys = files.select(symbol, run_ts, "size_bytes")
    return files.join(newest_landed_runs(keys, symbol, run_ts), [symbol, run_ts], "left_semi")


def check_symbols_exist(files: DataFrame, symbols, symbol: str = "symbol") -> None:
    """Raise ValueError naming any requested symbol that has no landed files."""
    wanted = list(dict.fromkeys(symbols))
    if not wanted:
        return
    present = {r[0] for r in files.where(F.col(symbol).isin(wanted)).select(symbol).distinct().collect()}
    missing = [s for s in wanted if s not in present]
    if missing:
        raise ValueError(f"no landed files for company {missing}")


# ---- folder layout -------------------------------------------------------


def write_landed_text(records: DataFrame, root: str, mode: str = "append") -> None:
    """Land each row's ``value`` as one text file under company=/run_ts= folders.

    ``records`` holds ``company``, ``run_ts`` and ``value`` (plus optional
    extra partition columns after them). One file per record: Spark's writer
    caps every file at one record.
    """
    parts = [c for c in records.columns if c != "value"]
    (
        records.write.mode(mode)
        .option("maxRecordsPerFile", 1)
        .partitionBy(*parts)
        .text(root)
    )


def read_landed_text(spark: SparkSession, root: str, extra_partitions: StructType | None = None, folders: list[str] | None = None) -> DataFrame:
    """Landed files read back, one row per file: company, run_ts, TEXT. With ``folders`` below ``root``, only those.

    Company folder names are read as strings (``012345`` stays ``012345``).
    The writer ends every record with one LF; exactly that LF is removed, so
    TEXT is byte-identical to the landed payload.
    """
    schema = LANDED_TEXT_SCHEMA
    if extra_partitions is not None:
        schema = StructType(schema.fields + [StructField(f.name, StringType(), True) for f in extra_partitions.fields])
    df = spark.read.schema(schema).option("basePath", root).text(folders or root, wholetext=True)
    text = F.expr("substring(value, 1, length(value) - 1)")
    casts = {"run_ts": F.col("run_ts").cast("bigint")}
    if extra_partitions is not None:
        casts.update({f.name: F.col(f.name).cast(f.dataType) for f in extra_partitions.fields})
    return df.withColumns(casts).withColumn("TEXT", text).drop("value")


# Spark writes a NULL partition value as this folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_value(path, name: str):
    """Text of partition ``name`` in a file path, exactly as written (NULL for a NULL value).

    Spark escapes special characters of partition values as %XX and leaves
    '+' alone, so protecting '+' and URL-decoding restores the value.
    """
    raw = F.regexp_extract(path, f"/{name}=([^/]*)/", 1)
    value = F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    return F.when(raw != NULL_PARTITION, value)


def list_landed_files(spark: SparkSession, root: str, extra_partitions: StructType | None = None) -> DataFrame:
    """company, run_ts, any further levels, file_name and payload size_bytes of every landed file.

    No content is read.
    Folder values are taken from the file paths as text, so a company such as
    ``012345`` is never turned into a number.
    """
    listing = spark.read.format("binaryFile").load(root)
    # Every landed file ends with the one LF the writer adds after the payload.
    payload_bytes = F.greatest(F.col("length") - 1, F.lit(0))
    return listing.select(
        partition_value(F.col("path"), "company").alias("company"),
        partition_value(F.col("path"), "run_ts").cast("bigint").alias("run_ts"),
        *[partition_value(F.col("path"), f.name).cast(f.dataType).alias(f.name) for f in extra_partitions or ()],
        F.substring_index("path", "/", -1).alias("file_name"),
        payload_bytes.alias("size_bytes"),
    )


def read_newest_landed(spark: SparkSession, root: str, companies=None) -> DataFrame:
    """Files of each company's newest run, reading only those run folders.

    The run list comes from the folder listing (file sizes only, no content)
    as a grouped max, one row per company, and is applied with a semi-join on
    the partition columns. Spark turns that join into a dynamic partition
    filter on the text scan, so older run folders are never opened. Should the
    run list ever be too large to broadcast, the same join still gives the
    same rows, reading all runs.

    With ``companies``, only those are read, and one that has no landed files
    at all is a ValueError.
    """
    listing = list_landed_files(spark, root)
    if companies is not None:
        check_symbols_exist(listing, companies, "company")
        listing = listing.where(F.col("company").isin(list(companies)))
    newest = newest_landed_runs(listing, "company", "run_ts")
    return read_landed_text(spark, root).join(newest, ["company", "run_ts"], "left_semi")


def read_bar_csv(spark: SparkSession, paths, schema=None) -> DataFrame:
    """Bars of plain CSV files, read by Spark's CSV source in one multi-path scan.

    The schema is applied by position with no header option, so a header line
    or a notice parses to NULLs that cleaning drops; a field that does not fit
    its type is NULL (permissive mode). Names come out upper-cased.
    """
    from ..operators.columns import uppercase_columns
    from ..schema import BAR_SCHEMA

    paths = [paths] if isinstance(paths, str) else list(paths)
    return uppercase_columns(spark.read.schema(schema or BAR_SCHEMA).csv(paths))
