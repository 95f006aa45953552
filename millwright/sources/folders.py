"""Read a directory of text files as a DataFrame with one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.storage import (
    copy_matching,
    escape_glob,
    require_path,
    new_scratch_path,
)

_VISIBLE_PREFIX = "copy"


def read_text_folder(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Read the ``file_name`` and UTF-8 ``file_text`` of each file in ``input_dir`` matching a glob such as ``*.md``.

    Spark readers skip files whose names start with an underscore or a dot, so only those files are first copied
    to the shared checkpoint directory under a prefixed name.
    """
    require_path(spark, input_dir, "Input path")
    files = _read_visible_files(spark, input_dir, pattern)
    staging_dir = new_scratch_path(spark, "hidden-files")
    if not copy_matching(
        spark, input_dir, f"[_.]{pattern}", staging_dir, _VISIBLE_PREFIX
    ):
        return files
    original_name = F.substr("file_name", F.lit(len(_VISIBLE_PREFIX) + 1))
    return files.unionByName(
        _read_visible_files(spark, staging_dir, pattern).withColumn(
            "file_name", original_name
        )
    )


def _read_visible_files(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(escape_glob(input_dir))
    )
    contents = files.select(
        _extract_file_name(F.col("_metadata.file_path")),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )
    # Spark lists zero-byte files but returns no rows for them, and an empty upload must still be reported.
    empty_files = _list_input_files(files).join(
        contents.select("file_name"), "file_name", "left_anti"
    )
    return contents.unionByName(empty_files.withColumn("file_text", F.lit("")))


def _list_input_files(files: DataFrame) -> DataFrame:
    """Return a scan's input file names as a DataFrame, built entirely in the JVM."""
    spark = files.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        _extract_file_name(F.col("value"))
    )


def _extract_file_name(uri: Column) -> Column:
    encoded = F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")
