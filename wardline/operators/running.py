"""Build point-in-time views of ongoing visits and their events.

Completed records contain information that was unavailable at prediction time: late-arriving measurements, infusion
stop times and the length of stay. These operators remove it to prevent data leakage. Each visit has its own cutoff,
``as_of``, which is attached to its events with an equi-join on the visit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.operators.events import join_visits
from wardline.settings import SeriesSettings, require


def select_ongoing_samples(
    visits: DataFrame,
    window: SeriesSettings,
    wait_hours: int = 0,
    now: datetime | None = None,
) -> DataFrame:
    """Select visits that had not ended before ``as_of``, which is ``wait_hours`` after their first window ends.

    Visits need not have an end time or last through the window's gap, as neither is known at the cutoff. If ``now``
    (a timezone-naive datetime) is given, visits with a later ``as_of`` are excluded.
    """
    require(window.anchor == "first", "a visit that is still running has no last hours")
    require(
        isinstance(wait_hours, int) and wait_hours >= 0,
        "wait_hours must be whole hours",
    )
    require(
        now is None or now.tzinfo is None,
        "now must have no zone, like the records' times",
    )
    windowed = visits.selectExpr(
        "*",
        "start_ts AS window_start",
        f"start_ts + INTERVAL {window.hours} HOURS AS window_end",
        f"start_ts + INTERVAL {window.hours + wait_hours} HOURS AS as_of",
    )
    ongoing = windowed.filter("coalesce(end_ts, as_of) >= as_of")
    return ongoing if now is None else ongoing.filter(f"as_of <= TIMESTAMP_NTZ '{now}'")


def filter_events_as_of(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep the samples' events that occurred and arrived by ``as_of``. A null ``arrival_ts`` means no arrival delay."""
    available_events = join_visits(events, samples, "as_of").filter(
        "greatest(event_ts, arrival_ts) <= as_of"
    )
    return available_events.select(events.drop("arrival_ts").columns)


def truncate_intervals_as_of(intervals: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep the samples' intervals started by ``as_of``, truncating ongoing ones there and prorating their value."""
    elapsed_fraction = "timestampdiff(MICROSECOND, event_ts, as_of) / timestampdiff(MICROSECOND, event_ts, stop_ts)"
    truncated_columns = {"value": f"value * ({elapsed_fraction})", "stop_ts": "as_of"}
    return (
        join_visits(intervals, samples, "as_of")
        .filter("event_ts <= as_of")
        .withColumns(
            {
                name: expr(f"IF(stop_ts > as_of, {sql}, {name})")
                for name, sql in truncated_columns.items()
            }
        )
        .select(intervals.columns)
    )
