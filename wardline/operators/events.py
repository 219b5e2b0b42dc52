"""Extract a cohort's events from the source tables, with times relative to the start of each visit.

Events are matched to the cohort with a single equi-join on the visit, then deduplicated on all columns. Small tables
reuse the join's partitioning for deduplication. Large tables are repartitioned on all columns, with a partition count
based on their size, so a visit with many events does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, floor, nullif

from wardline.execution import estimate_input_bytes, run_concurrently, stored
from wardline.functions.literals import quoted
from wardline.functions.times import seconds_between
from wardline.operators.codes import convert_icd, map_ndc, normalize_drug_names

# Deduplication key for chart rows: rows that match on these columns are one measurement, regardless of arrival time.
CHART_READING_COLUMNS = ["visit_id", "code", "event_ts", "value", "unit"]

# Source file bytes to deduplicate per task. The rows take roughly 30 times as much space in memory.
DEDUP_PARTITION_BYTES = 4 << 20

# Admissions are exploded into one row per day, except that each fully covered period of this many days is one row.
PERIOD_DAYS = 1024


def union_with_key(frames: dict[str, DataFrame], name: str = "modality") -> DataFrame:
    """Union DataFrames, recording each one's key in column ``name``. Cast codes to string if their types differ."""
    has_mixed_code_types = (
        len(
            {
                df.schema["code"].dataType
                for df in frames.values()
                if "code" in df.columns
            }
        )
        > 1
    )
    keyed_dfs = []
    for key, df in frames.items():
        columns = (
            (
                "CAST(code AS string) AS code"
                if has_mixed_code_types and column == "code"
                else column
            )
            for column in df.columns
        )
        keyed_dfs.append(df.selectExpr(f"{quoted(key)} AS {name}", *columns))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), keyed_dfs
    )


def _drop_nulls(events: DataFrame, *columns: str) -> DataFrame:
    return events.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def join_visits(events: DataFrame, visits: DataFrame, *columns: str) -> DataFrame:
    """Inner-join events to visits, adding the given visit columns. ``salt`` is also a join key if both sides have it."""
    join_keys = [
        name
        for name in ("visit_id", "salt")
        if name in events.columns and name in visits.columns
    ]
    return events.join(visits.select(*join_keys, *columns), join_keys)


def _deduplicate(df: DataFrame, source_bytes: int) -> DataFrame:
    """Drop duplicate rows. Duplicates are rare, so a map-side combine would only buffer a whole split in memory."""
    if source_bytes <= DEDUP_PARTITION_BYTES:
        return df.distinct()
    num_partitions = max(
        source_bytes // DEDUP_PARTITION_BYTES + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *df.columns).distinct()


def add_time_offsets(
    events: DataFrame,
    cohort: DataFrame,
    distinct: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the cohort's events with ``start_s`` and, for intervals, ``stop_s``, in floored seconds since visit start.

    ``carry`` lists visit columns to include, which avoids a second join with the visits.
    """
    timestamp_columns = {"start_s": "event_ts", "stop_s": "stop_ts"}
    offsets = {
        name: seconds_between("start_ts", column)
        for name, column in timestamp_columns.items()
        if column in events.columns
    }
    joined = join_visits(events, cohort, "start_ts", *carry)
    if distinct:
        joined = _deduplicate(joined, estimate_input_bytes(events))
    return joined.withColumns(offsets).drop("start_ts")


def count_duplicate_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return one row per admission and code, with the row count in ``repeats``.

    Call this before ``join_diagnoses_to_visits`` unless individual rows are needed. It bounds the rows joined to each
    stay by the vocabulary size, however often the admission was billed.
    """
    return diagnoses.groupBy("hadm_id", "code", "icd_version").agg(
        expr("count(*) AS repeats")
    )


def event_count_sql(events: DataFrame) -> str:
    """Return the SQL aggregate that counts events, whether or not duplicates are pre-aggregated into ``repeats``."""
    return "sum(repeats)" if "repeats" in events.columns else "count(*)"


def join_diagnoses_to_visits(diagnoses: DataFrame, cohort: DataFrame) -> DataFrame:
    """Join each diagnosis to every cohort visit of its admission. Diagnoses are billed per admission, with no timestamp."""
    return diagnoses.join(cohort.select("hadm_id", "visit_id"), "hadm_id")


def extract_diagnoses(
    diagnoses: DataFrame, cohort: DataFrame, icd_map: DataFrame
) -> DataFrame:
    """Return each cohort visit's diagnoses with ICD-10 codes and roots."""
    return convert_icd(join_diagnoses_to_visits(diagnoses, cohort), icd_map)


def filter_complete_charts(charts: DataFrame) -> DataFrame:
    """Keep bedside measurements that have a value and a unit."""
    return _drop_nulls(charts, *CHART_READING_COLUMNS).select(CHART_READING_COLUMNS)


def extract_charts(
    charts: DataFrame, cohort: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the cohort's deduplicated chart rows that pass ``filter_complete_charts``."""
    return add_time_offsets(
        filter_complete_charts(charts), cohort, distinct=True, carry=carry
    )


def extract_outputs(outputs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return deduplicated output events that have a volume. The volume itself is dropped."""
    deduplicated = add_time_offsets(
        _drop_nulls(outputs, "event_ts", "value"), cohort, distinct=True
    )
    return deduplicated.select("visit_id", "code", "event_ts", "start_s")


def extract_icu_procedures(procedures: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return deduplicated start events of bedside procedures."""
    key_columns = ["visit_id", "code", "event_ts"]
    return add_time_offsets(
        _drop_nulls(procedures, *key_columns).select(key_columns), cohort, distinct=True
    )


def filter_complete_infusions(infusions: DataFrame) -> DataFrame:
    """Keep infusions that have start and stop times, an amount, a rate and an order id. This excludes single pushes."""
    columns = ("visit_id", "code", "event_ts", "stop_ts", "value", "rate", "order_id")
    return _drop_nulls(infusions, *columns).select(*columns)


def extract_infusions(infusions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the cohort's infusions that pass ``filter_complete_infusions``, including duplicates."""
    return add_time_offsets(filter_complete_infusions(infusions), cohort)


def extract_hospital_procedures(procedures: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return deduplicated billed procedures. They are dated at midnight, so admission-day offsets are negative."""
    return add_time_offsets(
        _drop_nulls(procedures, "code", "event_ts"), cohort, distinct=True
    ).drop("seq_num")


def extract_prescriptions(
    prescriptions: DataFrame, cohort: DataFrame, products: DataFrame
) -> DataFrame:
    """Return prescriptions found in ``products``, with a normalized name, generic names and drug classes."""
    return map_ndc(
        normalize_drug_names(add_time_offsets(prescriptions, cohort)), products
    )


class AdmissionCalendar(NamedTuple):
    """Lookup tables of the highest-priority admission for each of a patient's ``days`` and fully covered ``periods``."""

    days: DataFrame
    periods: DataFrame

    def stored(self) -> AdmissionCalendar:
        return AdmissionCalendar(
            *run_concurrently(
                self.days.sparkSession,
                lambda: stored(self.days),
                lambda: stored(self.periods),
            )
        )


def build_admission_calendar(admissions: DataFrame) -> AdmissionCalendar:
    """Map each patient's calendar days to an admission, preferring the latest start day and then the smallest id.

    Exploding admissions into days turns a range join into equi-joins with one match per event, however many admissions
    the patient has. A placeholder discharge date in the year 9999 adds only a few thousand period rows.
    """
    intervals = (
        admissions.selectExpr(
            "subject_id",
            "hadm_id",
            "unix_date(CAST(admittime AS date)) AS first_day",
            "unix_date(CAST(dischtime AS date)) + 1 AS end_day",
        )
        .filter("first_day < end_day")
        .withColumn("first_period", ceil(col("first_day") / PERIOD_DAYS))
        .withColumn("end_period", floor(col("end_day") / PERIOD_DAYS))
    )

    def range_sql(start: str, end: str) -> str:
        return f"IF({start} < {end}, sequence({start}, {end} - 1), array())"

    def build_lookup(unit: str, array_sql: str) -> DataFrame:
        grouped = intervals.selectExpr("*", f"explode({array_sql}) AS {unit}").groupBy(
            "subject_id", unit
        )
        return grouped.agg(
            expr(f"min(struct(-first_day AS earliness, hadm_id)) AS {unit}_claim")
        )

    leading_days = range_sql("first_day", f"first_period * {PERIOD_DAYS}")
    trailing_days = range_sql(f"end_period * {PERIOD_DAYS}", "end_day")
    days = f"IF(first_period < end_period, concat({leading_days}, {trailing_days}), {range_sql('first_day', 'end_day')})"
    return AdmissionCalendar(
        build_lookup("day", days),
        build_lookup("period", range_sql("first_period", "end_period")),
    )


def _lookup_missing_visit_ids(
    events: DataFrame, calendar: AdmissionCalendar
) -> DataFrame:
    """Return the events with a null ``visit_id``, filling it in from the calendar where their date has a match."""
    day_sql = "bigint(unix_date(CAST(event_ts AS date)))"
    return (
        events.filter("visit_id IS NULL")
        .selectExpr(
            "*", f"{day_sql} AS day", f"floor({day_sql} / {PERIOD_DAYS}) AS period"
        )
        .join(calendar.days, ["subject_id", "day"], "left")
        .join(calendar.periods, ["subject_id", "period"], "left")
        .withColumn("visit_id", expr("least(day_claim, period_claim).hadm_id"))
        .select(events.columns)
    )


def assign_visit(events: DataFrame, calendar: AdmissionCalendar) -> DataFrame:
    """Fill in each missing ``visit_id`` by looking up the event date in ``calendar``. Supports streaming DataFrames.

    ``status`` records whether the id was ``given``, was ``repaired`` or is still ``unmatched``. Only events with a
    missing id are joined.
    """
    events_with_id = events.filter("visit_id IS NOT NULL").selectExpr(
        "*", "'given' AS status"
    )
    status_sql = "IF(visit_id IS NULL, 'unmatched', 'repaired') AS status"
    return events_with_id.unionByName(
        _lookup_missing_visit_ids(events, calendar).selectExpr("*", status_sql)
    )


def match_labs(
    labs: DataFrame, admissions: DataFrame, cohort: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return numeric lab results for the cohort's admissions, including duplicates.

    Missing admission ids are looked up in all ``admissions``, so that a result drawn during an admission outside the
    cohort is not attributed to an overlapping one inside it. Results that already have an id need only one join.
    ``stranger`` holds the result's ``subject_id`` if it differs from the admission's, and is null otherwise.
    """
    calendar = build_admission_calendar(
        admissions.join(cohort, "subject_id", "left_semi")
    ).stored()
    valid_labs = _drop_nulls(labs, "event_ts", "value")
    assigned_labs = _drop_nulls(valid_labs, "visit_id").unionByName(
        _lookup_missing_visit_ids(valid_labs, calendar)
    )
    matched = add_time_offsets(
        assigned_labs,
        cohort.withColumnRenamed("subject_id", "admitted"),
        carry=["admitted", *carry],
    )
    return matched.withColumn("stranger", nullif("subject_id", "admitted")).drop(
        "admitted"
    )


def filter_to_cohort_patients(matched: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter materialized ``match_labs`` output to cohort patients. Only rows with a ``stranger`` id need a lookup."""
    patients = cohort.selectExpr("subject_id AS stranger")
    mismatched_in_cohort = _drop_nulls(matched, "stranger").join(
        patients, "stranger", "left_semi"
    )
    return (
        matched.filter("stranger IS NULL")
        .unionByName(mismatched_in_cohort)
        .drop("stranger")
    )


def extract_labs(
    labs: DataFrame,
    admissions: DataFrame,
    cohort: DataFrame,
    carry: Sequence[str] = (),
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Return numeric lab results for the cohort's patients and admissions, materialized once without ``drop_columns``."""
    return filter_to_cohort_patients(
        stored(match_labs(labs, admissions, cohort, carry).drop(*drop_columns)), cohort
    )
