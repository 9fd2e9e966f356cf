"""Hourly figures of a stream of readings that stay right when readings arrive late.

Two tables work together, both split by the day of the reading.  One takes every reading with its message id.
The other holds the figures of each hour.  A micro-batch first adds its readings, then the hours that it touched
are worked out anew from all their readings and put in the place of the old ones.  So neither lateness nor
copies nor a repeated batch can leave a wrong figure, and nothing is forgotten after a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import Warehouse
from sluice.streaming.upsert import CURRENT, UPDATE_ID

DAY = "_day"


class HourlyRollup:
    """Count, least, greatest and mean ``value`` by ``keys`` and hour of ``time``.

    ``readings`` and ``hours`` name the two tables, ``schema`` the columns of a reading.
    """

    def __init__(
        self, warehouse: Warehouse, readings: str, hours: str, schema: T.StructType, keys: tuple[str, ...], time: str, value: str
    ):
        self.warehouse, self.readings, self.hours = warehouse, readings, hours
        self.schema, self.keys, self.time, self.value = schema, keys, time, value

    def create(self) -> None:
        kept = [self.schema[c] for c in (*self.keys, self.time, self.value)]
        day = T.StructField(DAY, T.DateType())
        figures = [
            T.StructField("hour", T.TimestampType()),
            T.StructField("readings", T.LongType()),
            *[T.StructField(f"{name}_value", T.DoubleType()) for name in ("min", "max", "avg")],
        ]
        self.warehouse.create(self.readings, T.StructType([*kept, T.StructField(UPDATE_ID, T.StringType()), day]), (DAY,))
        self.warehouse.create(self.hours, T.StructType([*[self.schema[k] for k in self.keys], *figures, day]), (DAY,))

    def read(self) -> DataFrame:
        """One row for each of the ``keys`` and each hour with at least one reading."""
        return self.warehouse.read(self.hours).drop(DAY)

    def figures(self, readings: DataFrame) -> DataFrame:
        """The figures of all hours that occur in ``readings``; copies of a message count once."""
        hourly = readings.withColumn("hour", F.date_trunc("hour", self.time))
        value = F.col(self.value)
        return (
            hourly.dropDuplicates([*self.keys, "hour", UPDATE_ID])
            .groupBy(*self.keys, "hour")
            .agg(
                F.count(F.lit(1)).alias("readings"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.avg(value).alias("avg_value"),
            )
            .withColumn(DAY, F.to_date("hour"))
        )

    def add(self, readings: DataFrame, load: str) -> None:
        """Add readings, each with its message's ``UPDATE_ID``, and correct the hours that they fall into."""
        self.warehouse.insert(self.readings, readings.withColumn(DAY, F.to_date(self.time)), load=load)
        touched = readings.select(F.date_trunc("hour", self.time).alias("hour")).distinct().persist()
        try:
            # Days and one time reach the driver, never readings.
            days = touched.groupBy(F.to_date("hour").alias("day")).agg(F.min("hour").alias("first")).collect()
            if not days:
                return
            in_days = F.col(DAY).isin([d["day"] for d in days])
            # Files that end before the first touched hour are skipped by their statistics.
            stored = self.warehouse.read(self.readings).where(in_days & (F.col(self.time) >= min(d["first"] for d in days)))
            again = stored.withColumn("hour", F.date_trunc("hour", self.time)).join(touched, "hour", "left_semi")
            others = self.warehouse.read(self.hours).where(in_days).join(touched, "hour", "left_anti")
            figures = self.figures(again).unionByName(others)
            self.warehouse.replace_parts(self.hours, figures.hint("rebalance", DAY), CURRENT)
        finally:
            touched.unpersist()
