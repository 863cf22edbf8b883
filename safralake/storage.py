"""Shared storage utilities: checkpointing, output directories and file system helpers.

Paths go through the Hadoop FileSystem API, so local disks, HDFS and object stores all work alike.
"""

import logging
import re
import threading
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

logger = logging.getLogger(__name__)

_CHECKPOINT_SETUP_LOCK = threading.Lock()
_single_machine_folder: str | None = None


def set_local_checkpoint_dir(folder: str | None) -> None:
    """Name the folder for ``local[n]`` sessions that were started without ``spark.checkpoint.dir``.

    This is for applications that are handed a session. A cluster never falls back on it.
    """
    global _single_machine_folder
    _single_machine_folder = folder


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder and re.fullmatch(r"local(\[.*\])?", context.master):
            folder = _single_machine_folder
        if not folder:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/safralake/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None, job: str) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a unique shared path."""
    folder = str(output).rstrip("/") if output else make_unique_path(spark, job)
    logger.info("%s writes to %s", job, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_distinct_values(
    df: DataFrame, value_expr: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and return it with the sorted distinct values of ``value_expr``.

    The expression must have low cardinality. Its values are collected by an ``Observation`` during
    :func:`materialize`, which avoids a second pass.
    """
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(observation, collect_set(value_expr).alias("values"))
    )
    return checkpointed_df, sorted(observation.get["values"])


@lru_cache(maxsize=16)
def _get_file_system(context: SparkContext, root: str):
    """Return the Hadoop ``FileSystem`` for ``root`` and the JVM ``Path`` class.

    Cached because a merge checks many directories and each lookup calls into the JVM.
    """
    path_class = context._jvm.org.apache.hadoop.fs.Path
    return (
        path_class(root).getFileSystem(context._jsc.hadoopConfiguration()),
        path_class,
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    scheme_and_host = re.match(r"([^/:]+:(//[^/]*)?)?", path)[0]
    fs, path_class = _get_file_system(spark.sparkContext, f"{scheme_and_host}/")
    return fs, path_class(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_dir_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_scan_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without moving the list into Python."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path):
        raise FileExistsError(new_path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_text_atomic`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
