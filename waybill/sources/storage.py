"""Shared storage utilities: scratch directories, reliable checkpoints and marker files.

Paths use the Hadoop FileSystem API, so local directories, HDFS and object stores are supported.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set outside local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return spark.sparkContext.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory, schema or catalog name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory in shared storage that is deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/{unique_name(label)}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return qualify_path(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory and read it back.

    Unlike `checkpoint`, this allows column pruning and gives Spark accurate size statistics. A
    checkpoint inherits its plan's size estimate, which grows in iterative joins and stalls planning.
    """
    folder = f"{create_scratch_folder(rows.sparkSession, 'snapshot')}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of a location, without scheme or host."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().getPath().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    statuses = file_system.listStatus(path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(
        entry.rpartition("/")[2] for entry in listing.mkString("\n").splitlines()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    file_system, path = _resolve(spark, source)
    if exists(spark, target) or not file_system.rename(
        path, _resolve(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}")


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, True).close()


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
