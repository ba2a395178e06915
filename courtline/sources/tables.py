"""Table access by name, with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtline.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one table of a folder by case-insensitive name.

    The data-model tables are read with their declared schema, so a change in
    the files shows up as an error instead of a silently different type; other
    tables are read with the schema stored in the Parquet footer.
    """
    key = name.strip().lower()
    path = table_path(root, key)
    schema = TABLE_SCHEMAS.get(key)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass
class LeagueTables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
