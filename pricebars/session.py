"""Where jobs keep their state: checkpoints, stream offsets and scratch tables.

Everything durable goes under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. Only a local-mode session without that setting gets a private
folder of its own, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and scratch tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can read and write"
        )
    root = tempfile.mkdtemp(prefix="pricebars-state-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """Return a new, not yet existing path under the state root."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check a path on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system it is."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def input_bytes(frame: DataFrame) -> int:
    """Size of the tables that a frame is made from, as Spark estimates it; runs nothing.

    Tables without an estimate, such as rows handed over by the caller or a stream, count as empty.
    """
    if frame.isStreaming:
        return 0
    tables = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [tables.apply(i).stats().sizeInBytes() for i in range(tables.size())]
    # Spark gives the largest long where it knows nothing.
    return sum(size for size in sizes if size < 1 << 62)


_FINISHED = "_finished"


def write_whole(frame: DataFrame, folder: str, name: str) -> None:
    """Write a frame as Parquet to ``<folder>/<name>`` and note that it is finished.

    The note is an empty file of its own, so it doesn't depend on the markers that a cluster may switch off.
    """
    frame.write.parquet(f"{folder}/{name}")
    spark = frame.sparkSession
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_FINISHED}/{name}")
    note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(note, True).close()


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """The paths below ``folder`` that ``write_whole`` finished, in order of their names. Takes one listing."""
    notes = f"{folder}/{_FINISHED}"
    if not path_exists(spark, notes):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(notes)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f"{folder}/{status.getPath().getName()}" for status in fs.listStatus(hpath))


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Session settings sized for the bars a job will read.

    Results never depend on these; they size tasks so that partitions fit in
    executor memory and shuffles neither spill badly nor fragment:

    * scan splits of up to 512 MiB, so 100 TB of Parquet is ~200k scan tasks;
    * initial shuffle partitions from the input size (one per
      ``target_partition_bytes``), never fewer than twice the cores; adaptive execution then coalesces small ones and splits
      skewed ones;
    * broadcasts only of sides measured below 64 MiB at runtime;
    * streaming state in RocksDB, so state size is bounded by disk, not heap.

    Apply with ``SparkSession.builder.config(map=scale_settings(...))``.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
