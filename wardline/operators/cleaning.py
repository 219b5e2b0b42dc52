"""Event cleaning: unit filtering, outlier handling and feature selection.

Statistics are computed per code, from ``events`` or from a separate ``fit_on`` DataFrame such as the training set.
This scans the input an extra time, so pass a materialized table rather than a DataFrame with a long lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from wardline.execution import broadcast_if_small
from wardline.operators.ordering import exact_percentiles

_IN_DOMINANT_UNIT = "main_share IS NULL OR unit <=> main_unit"
_WITHIN_BOUNDS = "lowest IS NULL OR value BETWEEN lowest AND highest"
_CLIPPED_VALUE = "least(greatest(value, lowest), highest)"


def find_dominant_units(events: DataFrame, threshold: float) -> DataFrame:
    """Return each code's most frequent unit (``main_unit``) where its ``main_share`` strictly exceeds ``threshold``."""
    return (
        events.groupBy("code", "unit")
        .agg(expr("count(*) AS n"))
        .groupBy("code")
        .agg(
            expr("max_by(unit, n) AS main_unit"), expr("max(n) / sum(n) AS main_share")
        )
        .filter(f"main_share > {float(threshold)!r}D")
    )


def keep_dominant_unit(
    events: DataFrame, threshold: float = 0.95, fit_on: DataFrame | None = None
) -> DataFrame:
    """Drop a code's rows in other units when one unit's share of its rows strictly exceeds ``threshold``.

    Values are not converted, and null counts as a distinct unit. The unit counts are computed first, and the measured
    size of that result determines whether it is broadcast.
    """
    dominant_units_df = (
        find_dominant_units(events, threshold).filter("main_share < 1")
        if fit_on is None
        else find_dominant_units(fit_on, threshold)
    )
    return (
        events.join(broadcast_if_small(dominant_units_df), "code", "left")
        .filter(_IN_DOMINANT_UNIT)
        .selectExpr(*events.columns)
    )


def _bounds(events: DataFrame, lower: float, upper: float) -> DataFrame:
    percentiles_df = exact_percentiles(events, [lower, upper])
    return percentiles_df.selectExpr(
        "code", "percentiles[0] AS lowest", "percentiles[1] AS highest"
    )


def _with_bounds(
    events: DataFrame, lower: float, upper: float, fit_on: DataFrame | None
) -> DataFrame:
    bounds_df = _bounds(events if fit_on is None else fit_on, lower, upper)
    return events.filter("value IS NOT NULL").join(
        broadcast_if_small(bounds_df), "code", "left"
    )


def clip_outliers(
    events: DataFrame,
    lower: float = 0,
    upper: float = 98,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Clip each value to its code's exact percentile bounds. Codes missing from ``fit_on`` are not clipped."""
    return (
        _with_bounds(events, lower, upper, fit_on)
        .withColumn("value", expr(_CLIPPED_VALUE))
        .selectExpr(*events.columns)
    )


def remove_outliers(
    events: DataFrame,
    lower: float = 0,
    upper: float = 98,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Drop values strictly outside their code's exact percentiles. Codes missing from ``fit_on`` are unbounded."""
    return (
        _with_bounds(events, lower, upper, fit_on)
        .filter(_WITHIN_BOUNDS)
        .selectExpr(*events.columns)
    )


def fit_cleaning_rules(
    train_df: DataFrame, threshold: float = 0.95, lower: float = 0, upper: float = 98
) -> DataFrame:
    """Compute each code's dominant ``main_unit``, if any, and its ``lowest`` and ``highest`` bounds in that unit."""
    dominant_units_df = broadcast_if_small(find_dominant_units(train_df, threshold))
    filtered_df = train_df.join(dominant_units_df, "code", "left").filter(
        _IN_DOMINANT_UNIT
    )
    return _bounds(filtered_df, lower, upper).join(dominant_units_df, "code", "left")


def apply_cleaning_rules(
    events: DataFrame, rules_df: DataFrame, outlier_mode: str = "clip"
) -> DataFrame:
    """Drop non-dominant units and ``clip`` or ``remove`` outliers, using the rules from ``fit_cleaning_rules``.

    Codes without a rule pass through. In ``keep`` mode, the output of ``find_dominant_units`` suffices as the rules.
    """
    cleaned_df = (
        events.filter("value IS NOT NULL")
        .join(broadcast_if_small(rules_df), "code", "left")
        .filter(_IN_DOMINANT_UNIT)
    )
    if outlier_mode != "keep":
        cleaned_df = (
            cleaned_df.withColumn("value", expr(_CLIPPED_VALUE))
            if outlier_mode == "clip"
            else cleaned_df.filter(_WITHIN_BOUNDS)
        )
    return cleaned_df.selectExpr(*events.columns)


def estimate_percentiles(
    events: DataFrame, percents: Sequence[float], rank_error: float = 0.0005
) -> DataFrame:
    """Approximate ``exact_percentiles`` in one pass with a bounded-size sketch per code, and add ``n_values``.

    Each estimate is an observed value of the code, with a relative rank error of at most ``rank_error``.
    """
    approx_percentiles = percentile_approx(
        "value", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    non_null_df = events.filter("value IS NOT NULL")
    return non_null_df.groupBy("code").agg(
        expr("count(*) AS n_values"), approx_percentiles.alias("percentiles")
    )


def select_features(events: DataFrame, allowlist_df: DataFrame) -> DataFrame:
    """Keep events whose ``code`` is in the allowlist. Duplicate, null and unknown entries have no effect."""
    codes_df = allowlist_df.select(
        col("code").try_cast(events.schema["code"].dataType).alias("code")
    )
    return events.join(codes_df, "code", "left_semi").selectExpr(*events.columns)
