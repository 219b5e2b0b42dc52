"""Convert each patient's code history into a sequence of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Stays longer than this many days count as long stays in ``summarize_outcomes``.
LONG_STAY_DAYS = 7


def visit_sequences(
    history: DataFrame, vocabulary: DataFrame, newest_first: bool = True
) -> DataFrame:
    """Aggregate ``subject_id, code, day`` rows into per-patient ``codes`` and ``gaps`` arrays, one element per day.

    ``codes`` holds each day's distinct IDs in ascending order. ``gaps`` starts with 0, followed by the days between
    consecutive visits. Row size is bounded by the number of days and the vocabulary size, not by the event count.
    """
    daily_codes = (
        history.filter("day IS NOT NULL")
        .join(vocabulary.select("code", "id"), "code")
        .groupBy("subject_id", "day")
        .agg(expr("sort_array(collect_set(id)) AS ids"))
    )
    visits = expr(
        f"sort_array(collect_list(struct(day, ids)), {not newest_first}) AS visits"
    )
    gaps_sql = "transform(visits, (visit, i) -> abs(datediff(visit.day, visits[greatest(i - 1, 0)].day))) AS gaps"
    return (
        daily_codes.groupBy("subject_id")
        .agg(visits)
        .selectExpr("subject_id", gaps_sql, "visits.ids AS codes")
    )


def attach_outcomes(sequences: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each patient's maximum ``mort_label`` and ``los``. Both are null for unlabelled patients."""
    max_outcomes = outcomes.groupBy("subject_id").agg(
        expr("max(mort_label) AS mort_label"), expr("max(los) AS los")
    )
    return sequences.join(max_outcomes, "subject_id", "left")


def summarize_outcomes(sequences: DataFrame) -> DataFrame:
    """Return one row with counts of total, labelled, deceased and long-stay patients."""
    return sequences.selectExpr(
        "count(*) AS n_patients",
        "count(mort_label) AS n_labelled",
        "count_if(mort_label = 1) AS n_dead",
        f"count_if(los > {LONG_STAY_DAYS}) AS n_long_stay",
    )
