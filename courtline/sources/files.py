"""Sinks: Parquet and CSV tables, partitioned writes and append-only logs."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that a job adds to.

    The schema is declared, so a folder that is missing, or holds only what a
    stopped write left behind, reads as an empty table.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Write a table's partitions that ``df`` has rows of; its others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    """Write a DataFrame as Parquet; partition columns become folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def write_csv_extract(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Cache a flat extract as CSV with a header line.

    Every value is quoted, so white space, line breaks, quotes and backslashes
    come back as they were; only empty text comes back as NULL. A file that holds
    line breaks can't be split for reading, so files are kept to a million rows.
    """
    df.write.mode(mode).options(**CSV, quoteAll=True, maxRecordsPerFile=1_000_000).csv(path)
    return path


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a cached CSV extract with its declared schema, dropping exact repeats."""
    return spark.read.options(**CSV, multiLine=True, lineSep="\n").schema(schema).csv(path).distinct()


def append_log(df: DataFrame, path: str, run: str, run_id: str | None = None) -> DataFrame:
    """Append a run's rows to a log table, partitioned by run name.

    Earlier rows stay, also those of the same run name. An append that is repeated,
    because it isn't known whether it went through, names the same ``run_id`` again;
    :func:`read_log` then counts the run once.
    """
    out = df.withColumns({"run": F.lit(run), "run_id": F.lit(run_id or uuid.uuid4().hex), "append_id": F.lit(uuid.uuid4().hex),
                          "logged_at": F.lit(datetime.now(timezone.utc))})
    out.write.mode("append").partitionBy("run").parquet(path)
    return out


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all runs in a log table: of each run, those of its first append.

    Runs may have columns of their own, which are NULL for the others.
    """
    log = spark.read.option("mergeSchema", True).parquet(path)
    first = log.groupBy("run_id").agg(F.min_by("append_id", F.struct("logged_at", "append_id")).alias("append_id"))
    return log.join(first, ["run_id", "append_id"], "left_semi").drop("append_id")
