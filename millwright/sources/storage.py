"""Hadoop FileSystem helpers for small files, and the shared checkpoint directory for intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError``, with ``description`` in the message, if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def iter_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory's entry names or a file's own name. Yield nothing if ``path`` does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        for entry in filesystem.listStatus(hadoop_path):
            yield entry.getPath().getName()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def copy_matching(
    spark: SparkSession, source_dir: str, pattern: str, target_dir: str, prefix: str
) -> int:
    """Copy files matching a glob to ``target_dir``, prepending ``prefix`` to each name, and return the count."""
    filesystem, glob_path = _get_filesystem_and_path(
        spark, f"{escape_glob(source_dir)}/{pattern}"
    )
    files = [
        entry.getPath()
        for entry in filesystem.globStatus(glob_path) or ()
        if entry.isFile()
    ]
    for source in files:
        destination = _get_filesystem_and_path(
            spark, f"{target_dir}/{prefix}{source.getName()}"
        )
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            filesystem, source, *destination, False, filesystem.getConf()
        )
    return len(files)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder, which lies under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="millwright-")
            )
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory, so later reads get pruning and size statistics."""
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
