"""Resample timestamped events into fixed-length time series.

Raw events are only aggregated, with map-side combining. Window functions run afterwards, partitioned by visit and
code, so the size of a window partition is bounded by the number of buckets regardless of the visit's event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.times import hours_between
from wardline.operators.events import join_visits, union_with_key
from wardline.settings import COND, MEASUREMENT_MODALITIES, MEDS, SeriesSettings

# Sentinel value for an active drug with no known dose.
UNKNOWN_DOSE = -1.0

WINDOW = ("window_start", "window_end")

_CELL_KEYS = ("visit_id", "code", "bucket")
_SERIES_WINDOW = "PARTITION BY visit_id, code ORDER BY bucket"
_CUMULATIVE_WINDOW = f"{_SERIES_WINDOW} ROWS UNBOUNDED PRECEDING"


def add_visit_hours(cohort: DataFrame) -> DataFrame:
    """Add each visit's duration in whole ``hours`` and keep the visits lasting at least one hour."""
    return cohort.withColumn("hours", hours_between("start_ts", "end_ts")).filter(
        "hours > 0"
    )


def _add_observation_window(
    visits: DataFrame, start_hour_sql: str, hours: int
) -> DataFrame:
    return visits.selectExpr(
        "*",
        f"start_ts + ({start_hour_sql}) * INTERVAL 1 HOUR AS window_start",
        f"start_ts + ({start_hour_sql} + {hours}) * INTERVAL 1 HOUR AS window_end",
    )


def select_first_window(cohort: DataFrame, hours: int, gap_hours: int = 0) -> DataFrame:
    """Select visits lasting at least ``hours + gap_hours``, with their first ``hours`` as the observation window."""
    return _add_observation_window(
        add_visit_hours(cohort).filter(f"hours >= {hours + gap_hours}"), "0", hours
    )


def select_last_window(cohort: DataFrame, hours: int) -> DataFrame:
    """Select visits lasting at least ``hours``, with their last ``hours`` whole hours as the observation window."""
    return _add_observation_window(
        add_visit_hours(cohort).filter(f"hours >= {hours}"), f"hours - {hours}", hours
    )


def select_samples(cohort: DataFrame, settings: SeriesSettings) -> DataFrame:
    """Select visits long enough for the configured observation window and add its bounds."""
    if settings.anchor == "last":
        return select_last_window(cohort, settings.hours)
    return select_first_window(cohort, settings.hours, settings.gap_hours)


def add_sample_windows(cohort: DataFrame, settings: SeriesSettings) -> DataFrame:
    """Add the same ``WINDOW`` columns as ``select_samples``, but keep visits that are too short, with null bounds."""
    start_hour_sql = f"hours - {settings.hours}" if settings.anchor == "last" else "0"
    visits = cohort.withColumn("hours", hours_between("start_ts", "end_ts"))
    return _add_observation_window(
        visits,
        f"IF(hours >= {settings.hours + settings.gap_hours}, {start_hour_sql}, NULL)",
        settings.hours,
    )


def align_events(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Filter events to their sample's observation window and add ``hour``, the offset from the window start.

    The join with ``samples`` is skipped if the events already have the ``WINDOW`` columns.
    """
    windowed = (
        events
        if set(WINDOW) <= set(events.columns)
        else join_visits(events, samples, *WINDOW)
    )
    events_in_window = windowed.filter(
        "event_ts >= window_start AND event_ts < window_end"
    )
    return events_in_window.selectExpr(
        *events.columns, "(event_ts - window_start) div INTERVAL 1 HOUR AS hour"
    )


def align_intervals(
    intervals: DataFrame, samples: DataFrame, keep_running: bool = False
) -> DataFrame:
    """Keep intervals that start in the window and stop in a later hour, adding ``hour`` and a capped ``stop_hour``.

    With ``keep_running``, intervals that started earlier and had not stopped before the window are kept from hour 0.
    """
    in_window = (
        "stop_ts >= window_start" if keep_running else "event_ts >= window_start"
    )
    return (
        join_visits(intervals, samples, *WINDOW)
        .filter(f"event_ts < stop_ts AND event_ts < window_end AND {in_window}")
        .withColumns(
            {
                "hour": hours_between("window_start", "event_ts"),
                "stop_hour": hours_between(
                    "window_start", "least(stop_ts, window_end)"
                ),
            }
        )
        .filter("stop_hour > hour")
        .selectExpr(*intervals.columns, "greatest(hour, 0) AS hour", "stop_hour")
    )


def assign_buckets(aligned: DataFrame, settings: SeriesSettings) -> DataFrame:
    """Assign each aligned row to a time ``bucket``, dropping rows in a trailing partial bucket."""
    bucketed = aligned.selectExpr(
        "*", f"CAST(hour div {settings.bucket_hours} AS int) AS bucket"
    )
    return (
        bucketed.filter(f"bucket < {settings.n_buckets}")
        if settings.hours % settings.bucket_hours
        else bucketed
    )


def bucket_values(aligned: DataFrame, settings: SeriesSettings) -> DataFrame:
    """Compute the mean ``value`` per visit, code and bucket, excluding rows with a null value."""
    measurements = assign_buckets(aligned.filter("value IS NOT NULL"), settings)
    return measurements.groupBy(*_CELL_KEYS).agg(expr("avg(value) AS value"))


def bucket_presence(aligned: DataFrame, settings: SeriesSettings) -> DataFrame:
    """Return a ``value`` of 1 for each visit, code and bucket with at least one event."""
    return (
        assign_buckets(aligned, settings)
        .select(*_CELL_KEYS)
        .distinct()
        .selectExpr("*", "1D AS value")
    )


def bucket_intervals(aligned: DataFrame, settings: SeriesSettings) -> DataFrame:
    """Compute the latest ``stop_hour``, mean dose and number of ``orders`` per visit, code and start bucket.

    Infusions have one row per rate within an order, so they are aggregated per order first. Doses and stop hours
    are then averaged across orders.
    """
    dose_aggs = [
        expr(f"avg({name}) AS {name}")
        for name in ("value", "rate")
        if name in aligned.columns
    ]
    latest_stop = expr("CAST(max(stop_hour) AS double) AS stop_hour")
    bucketed = assign_buckets(aligned, settings)
    if "order_id" not in aligned.columns:
        return bucketed.groupBy(*_CELL_KEYS).agg(
            latest_stop, *dose_aggs, expr("1L AS orders")
        )
    orders = bucketed.groupBy(*_CELL_KEYS, "order_id").agg(latest_stop, *dose_aggs)
    return orders.groupBy(*_CELL_KEYS).agg(
        expr("avg(stop_hour) AS stop_hour"), *dose_aggs, expr("count(*) AS orders")
    )


def _expand_buckets(
    cells: DataFrame, n_buckets: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each cell up to the next one in its series, and backfill the first cell to bucket 0.

    In the output, ``bucket`` is the row's own bucket and ``source`` is the bucket it was copied from. Nulls in
    ``carried`` columns take the last non-null value in the series. Partitioning by visit alone lets the window
    functions and the downstream per-sample joins and list aggregations share one shuffle.
    """
    return (
        cells.repartition("visit_id")
        .selectExpr(
            *(
                (
                    f"last({name}, true) OVER ({_CUMULATIVE_WINDOW}) AS {name}"
                    if name in carried
                    else name
                )
                for name in cells.columns
            ),
            f"IF(row_number() OVER ({_SERIES_WINDOW}) = 1, 0, bucket) AS since",
            f"lead(bucket, 1, {n_buckets}) OVER ({_SERIES_WINDOW}) - 1 AS until",
        )
        .withColumnRenamed("bucket", "source")
        .selectExpr("*", "explode(sequence(since, until)) AS bucket")
    )


def densify(cells: DataFrame, n_buckets: int) -> DataFrame:
    """Expand each non-empty series to all buckets, setting ``signal`` and ``value`` to 0 for missing buckets."""
    return _expand_buckets(cells, n_buckets).selectExpr(
        *_CELL_KEYS,
        "CAST(bucket = source AS int) AS signal",
        "IF(bucket = source, value, 0D) AS value",
    )


def impute_series(cells: DataFrame, n_buckets: int) -> DataFrame:
    """Expand each series like ``densify``, but forward-fill missing values and backfill leading gaps."""
    return _expand_buckets(cells, n_buckets).selectExpr(
        *_CELL_KEYS, "CAST(bucket = source AS int) AS signal", "value"
    )


def compute_medication_exposure(
    drug_starts: DataFrame, settings: SeriesSettings
) -> DataFrame:
    """Expand ``bucket_intervals`` output to all buckets: ``signal`` 1 and the dose while a drug is active, else zeros.

    The latest start takes precedence, so a later, shorter order ends an earlier, longer one. Doses are forward-filled;
    before the first known dose, an active drug has ``UNKNOWN_DOSE``. ``orders`` counts orders starting in the bucket.
    """
    dose_columns = [name for name in ("value", "rate") if name in drug_starts.columns]
    is_active = f"bucket >= source AND bucket * {settings.bucket_hours} < stop_hour"
    return _expand_buckets(
        drug_starts, settings.n_buckets, carried=dose_columns
    ).selectExpr(
        *_CELL_KEYS,
        f"CAST({is_active} AS int) AS signal",
        *(
            f"IF({is_active}, coalesce({name}, {UNKNOWN_DOSE}D), 0D) AS {name}"
            for name in dose_columns
        ),
        "IF(bucket = source, orders, 0) AS orders",
    )


def build_drug_series(
    intervals: DataFrame, samples: DataFrame, settings: SeriesSettings
) -> DataFrame:
    """Align and bucket prescriptions or infusions, then apply ``compute_medication_exposure``.

    Windows anchored at the end of the visit also include drugs already active at the window start.
    """
    aligned = align_intervals(
        intervals, samples, keep_running=settings.anchor == "last"
    )
    return compute_medication_exposure(bucket_intervals(aligned, settings), settings)


def get_drug_starts(
    intervals: DataFrame, samples: DataFrame, settings: SeriesSettings
) -> DataFrame:
    """Return each sample's distinct combinations of drug, start bucket and, if present, ``order_id``."""
    aligned = assign_buckets(
        align_intervals(intervals, samples, keep_running=settings.anchor == "last"),
        settings,
    )
    return aligned.select(
        *(name for name in (*_CELL_KEYS, "order_id") if name in aligned.columns)
    ).distinct()


def build_series(
    features: dict[str, DataFrame], samples: DataFrame, settings: SeriesSettings
) -> DataFrame:
    """Build the samples' time series for every timestamped modality, with one row per populated cell."""

    def build_modality_series(modality: str, events: DataFrame) -> DataFrame:
        if modality == MEDS:
            return build_drug_series(events, samples, settings).filter("signal = 1")
        bucket_fn = (
            bucket_values if modality in MEASUREMENT_MODALITIES else bucket_presence
        )
        cells = bucket_fn(align_events(events, samples), settings)
        if modality in MEASUREMENT_MODALITIES and settings.fill:
            return impute_series(cells, settings.n_buckets)
        return cells.selectExpr(*_CELL_KEYS, "1 AS signal", "value")

    return union_with_key(
        {
            modality: build_modality_series(modality, events)
            for modality, events in features.items()
            if modality != COND
        }
    )
