"""Stateless streaming query that assigns incoming lab results to admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.events import build_admission_calendar, assign_visit
from wardline.sources.schemas import to_event_schema
from wardline.streaming.feeds import start


def start_lab_repair(
    labevents: DataFrame,
    admissions: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each lab result exactly once, filling in missing admission IDs by result date.

    Admissions are a snapshot taken when the query starts.
    """
    repaired_labs = assign_visit(
        to_event_schema(labevents, "labevents"),
        build_admission_calendar(admissions).stored(),
    )
    return start(
        repaired_labs.writeStream.format("parquet").option("path", f"{folder}/labs"),
        folder,
        trigger_interval,
    )


def read_repaired_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lab results that ``start_lab_repair`` has committed so far."""
    schema = (
        "labevent_id bigint, subject_id bigint, visit_id bigint, code bigint, event_ts timestamp_ntz, value double, "
        "unit string, status string"
    )
    return spark.read.schema(schema).parquet(f"{folder}/labs")
