"""Session utilities for the shared temp directory, checkpointing and size settings."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.twinrank.broadcastBytes"
BLOCK_ROWS = "spark.twinrank.blockRows"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Operators shuffle anything larger."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(BLOCK_ROWS, "16384"))


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that are compute-heavy for their input size.

    Adaptive execution sizes partitions by bytes and would coalesce them into a few slow tasks.
    """
    default_partitions = "1" if _is_local(spark) else "200"
    shuffle_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", default_partitions)
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_evenly(df: DataFrame, *key_cols: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by a near-unique key across all cores, using at least ``min_tasks`` partitions.

    The key is hashed first. Otherwise Spark would skip the repartition if an earlier shuffle used
    the same key, and then coalesce that shuffle's partitions anyway.
    """
    return df.repartition(
        max(parallelism(df.sparkSession), min_tasks), F.xxhash64(*key_cols)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="twinrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared directory."""
    return f"{get_shared_folder(spark)}/twinrank/{prefix}-{uuid.uuid4().hex}"


def literal_path(path: str) -> str:
    """Escape a path so that Spark and Hadoop do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Supports any Hadoop-compatible file system."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names via Hadoop, returning an empty list if it is missing."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [status.getPath().getName() for status in statuses]


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if the URI scheme is not ``file``."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which gives Spark accurate size statistics.

    A checkpoint keeps its plan's size estimate. Joins multiply those estimates, so in a loop they
    would soon grow to millions of digits and stall the planner.
    """
    path = make_temp_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple:
    """Run independent steps in parallel threads so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)


def _get_path_and_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
