"""Compute summary statistics for cohorts, events and samples."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from wardline.execution import checkpoint_to_scratch, literal_frame
from wardline.operators.events import event_count_sql, union_with_key
from wardline.settings import CATEGORICAL_COLUMNS, COND, NUMERIC_MODALITIES

# A HyperLogLog sketch with 2 ** 13 registers estimates distinct counts with a standard error of about 1.2%.
_SKETCH_BITS = 13


def profile_columns(table: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for each ``column_name``.

    Each column is scanned and aggregated separately, so pass a materialized table.
    """
    value_counts = {
        name: table.groupBy(name)
        .agg(expr("count(*) AS n"))
        .selectExpr(f"{name} IS NULL AS is_null", "n")
        for name in table.columns
    }
    schema = "column_name string, is_null boolean, n bigint"
    placeholders = literal_frame(
        table.sparkSession, [(name, True, 0) for name in value_counts], schema
    )
    totals = (
        "sum(n) AS n_rows",
        "sum(IF(is_null, n, 0)) AS n_null",
        "count_if(NOT is_null) AS n_distinct",
    )
    return (
        union_with_key(value_counts, "column_name")
        .union(placeholders)
        .groupBy("column_name")
        .agg(*map(expr, totals))
    )


def summarize_cohort(cohort: DataFrame) -> DataFrame:
    """Return one row with counts of visits, distinct patients, positive visits and negative visits."""
    return cohort.selectExpr(
        "count(*) AS n_visits",
        "count(DISTINCT subject_id) AS n_patients",
        "count_if(label = 1) AS n_positive",
        "count_if(label = 0) AS n_negative",
    )


def summarize_features(features: dict[str, DataFrame]) -> DataFrame:
    """Return the row count per modality and code, and the mean count across visits that contain the code.

    For measurements and drugs, ``missing_count`` and ``missing_pct`` count zeros, which are treated as missing
    downstream.
    """

    def summarize_modality(modality: str, events: DataFrame) -> DataFrame:
        zero_count_sql = (
            "count_if(value = 0)"
            if modality in NUMERIC_MODALITIES
            else "CAST(NULL AS bigint)"
        )
        per_visit = events.groupBy("code", "visit_id").agg(
            expr(f"{event_count_sql(events)} AS n"), expr(f"{zero_count_sql} AS zeros")
        )
        return per_visit.groupBy("code").agg(
            expr("sum(n) AS total_count"),
            expr("sum(n) / count(*) AS mean_frequency"),
            expr("sum(zeros) AS missing_count"),
            expr("100 * sum(zeros) / sum(n) AS missing_pct"),
        )

    return union_with_key(
        {
            modality: summarize_modality(modality, events)
            for modality, events in features.items()
        }
    )


def profile_event_sets(
    event_sets: dict[str, DataFrame], key_column: str = "modality"
) -> DataFrame:
    """Count rows, distinct visits, distinct codes and maximum rows per visit for each event set, even if empty."""
    marginal_counts = {
        key: events.groupingSets([["visit_id"], ["code"]], "visit_id", "code")
        .agg(expr(f"{event_count_sql(events)} AS n"))
        .selectExpr(
            "IF(visit_id IS NULL, 0, n) AS visit_rows", "code IS NOT NULL AS is_code"
        )
        for key, events in event_sets.items()
    }
    spark = next(iter(event_sets.values())).sparkSession
    schema = f"{key_column} string, visit_rows bigint, is_code boolean"
    placeholders = literal_frame(spark, [(key, 0, False) for key in event_sets], schema)
    return (
        union_with_key(marginal_counts, key_column)
        .unionByName(placeholders)
        .groupBy(key_column)
        .agg(
            expr("sum(visit_rows) AS n_rows"),
            expr("count_if(visit_rows > 0) AS n_visits"),
            expr("count_if(is_code) AS n_codes"),
            expr("max(visit_rows) AS max_rows_per_visit"),
        )
    )


def compute_shape_statistics(
    entries: dict[str, DataFrame], n_buckets: int
) -> DataFrame:
    """Compute model input dimensions per modality: distinct codes, maximum entries per sample and bucket count."""
    profile = profile_event_sets(entries)
    return profile.selectExpr(
        "modality",
        "n_codes",
        "max_rows_per_visit AS max_entries",
        f"{n_buckets} AS n_buckets",
    )


def entry_count_sql(series: DataFrame) -> str:
    """Return a SQL expression for a series row's entry count, whether or not it is pre-aggregated across buckets."""
    if "entries" in series.columns:
        return "entries"
    return "coalesce(orders, signal)" if "orders" in series.columns else "signal"


class DatasetStats(NamedTuple):
    """Dataset statistics for building vocabularies and input shapes, computed in a single pass.

    For each modality, ``rows`` has one row per series ``code`` or ``diagnosis``, plus a summary row in which both are
    null and ``most`` is the maximum number of entries per sample.
    """

    rows: DataFrame

    @classmethod
    def of(cls, series: DataFrame, diagnoses: DataFrame) -> DatasetStats:
        """Compute statistics from the series and diagnoses.

        An entry is a diagnosis row, an order that starts an active drug, or any other cell with a signal.
        """
        entries_sql = entry_count_sql(series)
        repeats_sql = "repeats" if "repeats" in diagnoses.columns else "1"
        entry_counts = series.selectExpr(
            "modality", "visit_id", "code", f"{entries_sql} AS n"
        ).unionByName(
            diagnoses.selectExpr(
                f"'{COND}' AS modality",
                "visit_id",
                "code AS diagnosis",
                f"{repeats_sql} AS n",
            ),
            allowMissingColumns=True,
        )
        code_keys = ["modality", "code", "diagnosis"]
        marginal_groups = entry_counts.groupingSets(
            [code_keys, ["modality", "visit_id"]], *code_keys, "visit_id"
        )
        return cls(
            checkpoint_to_scratch(
                marginal_groups.agg(expr("sum(n) AS n"))
                .groupBy(code_keys)
                .agg(expr("max(n) AS most"))
            )
        )

    @property
    def series_codes(self) -> DataFrame:
        return self.rows.select("modality", "code")

    @property
    def diagnosis_codes(self) -> DataFrame:
        return self.rows.selectExpr("diagnosis AS code")

    def shapes(self, modalities: Sequence[str], n_buckets: int) -> DataFrame:
        """Return the same statistics as ``compute_shape_statistics`` for the modalities, including empty ones."""
        placeholders = literal_frame(
            self.rows.sparkSession, zip(modalities), "modality string"
        )
        by_modality = self.rows.unionByName(
            placeholders, allowMissingColumns=True
        ).groupBy("modality")
        return by_modality.agg(
            expr("count(code) + count(diagnosis) AS n_codes"),
            expr(
                "coalesce(max(most) FILTER (WHERE code IS NULL AND diagnosis IS NULL), 0) AS max_entries"
            ),
            expr(f"{n_buckets} AS n_buckets"),
        )


def estimate_code_frequency(events: DataFrame) -> DataFrame:
    """Compute exact ``n_rows`` and approximate distinct ``n_visits`` per code, shuffling only small HLL sketches."""
    return events.groupBy("code").agg(
        expr("count(*) AS n_rows"),
        expr(
            f"hll_sketch_estimate(hll_sketch_agg(visit_id, {_SKETCH_BITS})) AS n_visits"
        ),
    )


def get_top_codes(
    events: DataFrame, k: int, weight_sql: str = "count(DISTINCT subject_id)"
) -> DataFrame:
    """Return the top ``k`` codes by the aggregate expression ``weight_sql``, breaking ties by ascending code."""
    code_weights = (
        events.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(expr(f"{weight_sql} AS weight"))
    )
    return code_weights.orderBy(desc("weight"), "code").limit(k)


def get_frequent_codes(events: DataFrame, min_visits: int) -> DataFrame:
    """Return the codes that occur in at least ``min_visits`` distinct visits."""
    visit_counts = events.select("code", "visit_id").distinct().groupBy("code").count()
    return visit_counts.filter(f"count >= {min_visits}").select("code")


def count_by_attribute(
    samples: DataFrame,
    attributes: Sequence[str] = ("label", *CATEGORICAL_COLUMNS),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_samples`` per ``attribute`` and ``value`` in each ``by`` group, treating nulls as empty strings."""
    pairs_sql = ", ".join(
        f"'{name}', coalesce(CAST({name} AS string), '')" for name in attributes
    )
    unpivoted = samples.selectExpr(
        *by, f"stack({len(attributes)}, {pairs_sql}) AS (attribute, value)"
    )
    return unpivoted.groupBy(*by, "attribute", "value").agg(
        expr("count(*) AS n_samples")
    )
