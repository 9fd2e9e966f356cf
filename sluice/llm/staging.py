"""Intermediate tables of one run, written to the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import new_run_dir


class Staging:
    """Writes tables under the session's checkpoint folder and reads them back.

    A table read back has no lineage: executors lost later never repeat the work before it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, label), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
