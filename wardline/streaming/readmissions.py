"""Incremental readmission labelling for a stream of admissions that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.cohorts import (
    build_visits,
    gap_period_sql,
    has_readmission,
    filter_readmission_eligible,
)
from wardline.settings import HOSPITAL
from wardline.streaming.feeds import UpsertTable, start


def get_cohort_table(folder: str) -> UpsertTable:
    """Return the cohort table that ``start_readmission_labels`` maintains in ``folder``."""
    schema = "visit_id bigint, subject_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, label int"
    return UpsertTable(folder, "cohort", schema, ("visit_id",))


def _label_by_period(visits: DataFrame, gap_days: int) -> DataFrame:
    """Compute the same labels as ``label_readmission`` in a single aggregation suitable for stateful streaming.

    Each (patient, period) group holds the visits that end in the period and those that start in it or in the next one,
    which is enough to label the visits ending in that period. A visit with a null end time also gets its own group and
    is labelled 0.
    """
    end_period_sql, start_period_sql = (
        gap_period_sql(column, gap_days) for column in ("end_ts", "start_ts")
    )
    visits_by_period = (
        visits.selectExpr(
            "*",
            f"explode(array_distinct(array({end_period_sql}, {start_period_sql}, {start_period_sql} - 1))) AS period",
        )
        .filter("period IS NOT NULL OR end_ts IS NULL")
        .groupBy(
            "subject_id",
            "period",
            expr("IF(period IS NULL, visit_id, NULL) AS lone_visit"),
        )
        .agg(
            expr(
                "sort_array(collect_set(struct(start_ts, visit_id, end_ts))) AS visits"
            )
        )
    )
    current_visits_sql, next_visits_sql = (
        f"filter(visits, one -> {gap_period_sql('one.start_ts', gap_days)} = period + {offset})"
        for offset in (0, 1)
    )
    return (
        visits_by_period.selectExpr(
            "*",
            f"concat(slice(reverse({current_visits_sql}), 1, 2), slice({next_visits_sql}, 1, 2)) AS candidates",
        )
        .selectExpr("subject_id", "period", "candidates", "inline(visits)")
        .filter(f"{end_period_sql} <=> period")
        .withColumn("label", has_readmission("candidates", gap_days))
    )


def start_readmission_labels(
    admissions: DataFrame,
    patients: DataFrame,
    folder: str,
    gap_days: int = 30,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts admissions into the cohort table, labelled by readmission within ``gap_days``.

    Only adult admissions that the patient survived are included. Use ``get_cohort_table`` to access the output.

    State is keyed by patient and ``gap_days`` period, which also reduces skew from patients with many admissions. Each
    incoming admission updates at most three keys, and a micro-batch writes only the admissions whose end periods match
    the updated keys. The saved cohort is not read. An admission may be redelivered, but its timestamps must not change.
    """
    eligible_visits = filter_readmission_eligible(
        build_visits(patients, admissions), HOSPITAL
    )
    labelled_visits = _label_by_period(
        eligible_visits.select("visit_id", "subject_id", "start_ts", "end_ts"), gap_days
    )
    return start(
        labelled_visits.writeStream.outputMode("update").foreachBatch(
            get_cohort_table(folder).upsert
        ),
        folder,
        trigger_interval,
    )
