"""The drop folder as a stream of new export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from brushwork.sources.exports import PICKED_NAME, lines_of

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Longer than any file's age: late and restored files are read too, and no path is forgotten.
MAX_FILE_AGE = "36500d"
# How many tasks at most look up files; by default each new file of a micro-batch has its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_by_core(spark: SparkSession) -> None:
    """Let one task per core look up files, as a task for each file costs far more than the look-up.

    A file stream follows this setting of its session for as long as it runs, so
    it is not set back. It changes no result, and a lower value stays.
    """
    cores = spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > cores:
        spark.conf.set(LISTING_TASKS, str(cores))


def _reader(spark: SparkSession, archive: str | None) -> DataStreamReader:
    """A reader of new CSV files.

    Every micro-batch lists the whole folder. With `archive`, files are moved
    under that folder after the batch that read them has committed, so that the
    listing does not grow with all files that ever arrived.
    """
    list_by_core(spark)
    # By default the source ignores files a week older than the newest one it has read.
    reader = spark.readStream.option("pathGlobFilter", "*.csv").option("maxFileAge", MAX_FILE_AGE)
    return reader.option("cleanSource", "archive").option("sourceArchiveDir", archive) if archive else reader


def stream_files(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """New picked files of `folder`: source_file (the name), path, length, modificationTime.

    Only the folder's own files are listed; a path is emitted once, even if a
    file with the same name appears again. No file is opened. With `archive`,
    files are moved there once they are emitted.
    """
    files = _reader(spark, archive).format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder)
    name = F.regexp_extract("path", "([^/]*)$", 1)
    files = files.select(name.alias("source_file"), "path", "length", "modificationTime")
    return files.filter(F.col("source_file").rlike(PICKED_NAME) & (F.col("length") > 0))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, archive: str | None = None) -> DataFrame:
    """The lines of new picked files of `folder`, each path once.

    With `archive`, files are moved under that folder after the batch that read
    them has committed.
    """
    reader = _reader(spark, archive).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return lines_of(reader.text(folder))


def list_new_files(spark: SparkSession, folder: str, output: str, checkpoint: str, trigger: dict | None = None,
                   archive: str | None = None):
    """Start a stream that appends (file_name, length) of each new file to a Parquet table.

    The file sink and the checkpoint together write each file's row once,
    also across restarts. With `archive`, listed files are moved there.
    """
    files = stream_files(spark, folder, archive).select(F.col("source_file").alias("file_name"), "length")
    writer = files.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
