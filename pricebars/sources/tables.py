"""Reading the project's Parquet tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ..session import is_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """The rows of ``<data_dir>/<name>.parquet`` as a stream, whether it is a folder of part files or one file.

    Spark streams folders only, so a single file is picked out of ``data_dir`` by its name.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema).options(**options)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def save_bucketed_bars(bars: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store parsed bars as a catalog table bucketed by (symbol, run_ts) and sorted by time.

    Every per-run step keys on (company, run) plus more columns -- the month
    window of monthly profit, the newest-run joins -- so on a bucketed table
    they find the rows already hash-partitioned and need no shuffle at all:
    monthly profit becomes scan, window and pairing in one stage. Write once
    per ingest and read many times; pick ``buckets`` so a bucket file is a few
    hundred MB. Each bucket is one file. The data goes to ``path``; an existing table or path is an error.
    """
    (
        bars.repartition(buckets, "symbol", "run_ts")
        .write.bucketBy(buckets, "symbol", "run_ts")
        .sortBy("symbol", "run_ts", "time")
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(table)
    )
