"""Session helpers: a configured SparkSession, table paths and a shared work folder."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Tables of the estimate domain, each stored as `<name>.parquet` under one folder.
TABLES = (
    "raw_estimates",
    "estimate_exports",
    "estimate_changes",
    "estimate_tags",
    "marketing_costs",
    "sales_people",
    "lead_sources",
)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "brushwork") -> SparkSession:
    """A session with the settings every job here assumes: UTC, ANSI and adaptive execution."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs and streams that start inside; a stream keeps those it started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    This is the cluster's `spark.checkpoint.dir`. Only a local session without
    one gets a fresh temporary folder, so that tests can run anywhere.
    """
    conf = spark.sparkContext.getConf()
    current = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if current:
        return current.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="brushwork-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return it read from there.

    Later steps then reuse the written rows instead of recomputing them, and
    a lost executor cannot make them differ between two readings.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to a new folder of the work folder and return it read from there.

    As `cut_lineage`, but later steps read only the columns that they need, and
    the planner knows the table's size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
