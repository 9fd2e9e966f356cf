"""Hourly figures of the sensor readings, kept from their stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import streams
from sluice.sources.messages import subscription_stream
from sluice.streaming.rollup import HourlyRollup
from sluice.streaming.upsert import start_updates

READINGS_TABLE = "lumen-data-dev:ingest.readings"
HOURS_TABLE = "lumen-data-dev:ingest.readings_hourly"


def hourly_readings(run: streams.Run) -> HourlyRollup:
    """The empty tables of readings and of their hourly figures by device and unit."""
    schema = run.inputs.schema(READINGS_TABLE).struct_type()
    rollup = HourlyRollup(run.warehouse, READINGS_TABLE, HOURS_TABLE, schema, ("device_id", "unit"), "reading_ts", "value")
    rollup.create()
    return rollup


def roll_up_readings(run: streams.Run, rollup: HourlyRollup, after_output=None):
    """Start adding the readings published so far; returns without waiting."""
    topic = run.inputs.job(streams.READINGS_JOB)["input_topic"]
    stream = subscription_stream(run.spark, run.topic(topic), topic)
    target = streams.target_of(run, streams.READINGS_JOB)
    return start_updates(stream, rollup.add, run.warehouse, target, run.path("checkpoints/readings-hourly"), after_output)


def readings_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, least, greatest and mean value of each device, unit and hour."""
    run = streams.new_run(spark, folder)
    rollup = hourly_readings(run)
    streams.publish_feed(run, run.inputs.job(streams.READINGS_JOB)["input_topic"])
    streams.run_to_end(roll_up_readings(run, rollup))
    return rollup.read()
