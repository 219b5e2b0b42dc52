"""Cohort construction: visits, eligibility criteria and outcome labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardline.execution import stored
from wardline.functions.times import days_between, is_within_interval
from wardline.operators.codes import convert_icd
from wardline.operators.timelines import add_patient_years
from wardline.settings import HOSPITAL, ICU, require_choice

SOURCE_COLUMN_NAMES = {
    ICU: {"visit_id": "stay_id", "start_ts": "intime", "end_ts": "outtime"},
    HOSPITAL: {"visit_id": "hadm_id", "start_ts": "admittime", "end_ts": "dischtime"},
}

# Age assigned to patients whose date-shifted birth year falls after the stay.
_MASKED_AGE = 90


def build_visits(
    patients_df: DataFrame,
    admissions_df: DataFrame,
    icustays_df: DataFrame | None = None,
    min_age: int = 18,
) -> DataFrame:
    """Build visits from admissions, or from ICU stays if given, for patients with anchor age at least ``min_age``.

    ``los`` comes from the source table for ICU stays and is computed in whole days for admissions.
    """
    key_cols = ("subject_id", "hadm_id")
    admission_cols = ("race AS ethnicity", "insurance", "hospital_expire_flag")
    if icustays_df is None:
        visits_df = admissions_df.selectExpr(
            "hadm_id AS visit_id",
            *key_cols,
            "admittime AS start_ts",
            "dischtime AS end_ts",
            *admission_cols,
        ).withColumn("los", days_between("start_ts", "end_ts").cast("double"))
    else:
        visits_df = icustays_df.selectExpr(
            "stay_id AS visit_id",
            *key_cols,
            "intime AS start_ts",
            "outtime AS end_ts",
            "los",
        ).join(admissions_df.selectExpr("hadm_id", *admission_cols), "hadm_id")
    adults_df = patients_df.filter(f"anchor_age >= {min_age}").selectExpr(
        "subject_id", "anchor_age AS age", "gender", "dod"
    )
    return visits_df.join(adults_df, "subject_id")


def rename_to_source_columns(df: DataFrame, grain: str) -> DataFrame:
    """Rename ``visit_id``, ``start_ts`` and ``end_ts`` to their names in the grain's source table."""
    return (df.drop("hadm_id") if grain == HOSPITAL else df).withColumnsRenamed(
        SOURCE_COLUMN_NAMES[grain]
    )


def _missing_data_reason(task: str) -> Column:
    """Return the reason a visit cannot be labelled for the task, or null if the visit is valid."""
    require_choice("task", task, ("mortality", "length_of_stay"))
    null_reasons = {"start_ts": "missing_start", "end_ts": "missing_end"}
    if task == "length_of_stay":
        null_reasons["los"] = "missing_los"
    return expr(
        f"CASE {' '.join(f'WHEN {col_name} IS NULL THEN {reason!r}' for col_name, reason in null_reasons.items())} END"
    )


def find_invalid_visits(visits_df: DataFrame, task: str) -> DataFrame:
    """Return the visits excluded from mortality or length-of-stay labelling, each with its ``reason``."""
    return visits_df.withColumn("reason", _missing_data_reason(task)).filter(
        "reason IS NOT NULL"
    )


def filter_timed_visits(visits_df: DataFrame) -> DataFrame:
    """Keep visits with both start and end timestamps. Only readmission cohorts can contain visits without them."""
    return visits_df.filter("start_ts IS NOT NULL AND end_ts IS NOT NULL")


def label_mortality(visits_df: DataFrame) -> DataFrame:
    """Label 1 if the date of death, taken as midnight, falls within the visit. Drops visits with a null timestamp."""
    return filter_timed_visits(visits_df).withColumn(
        "label", is_within_interval("dod", "start_ts", "end_ts").cast("int")
    )


def label_length_of_stay(visits_df: DataFrame, threshold_days: int) -> DataFrame:
    """Label 1 if ``los`` strictly exceeds ``threshold_days``. Drops visits with a null timestamp or ``los``."""
    valid_df = filter_timed_visits(visits_df).filter("los IS NOT NULL")
    return valid_df.withColumn("label", expr(f"CAST(los > {threshold_days} AS int)"))


def filter_readmission_eligible(visits_df: DataFrame, grain: str) -> DataFrame:
    """Keep visits the patient survived. A visit ending in death is neither labelled nor counted as a readmission."""
    if grain == ICU:
        return visits_df.filter("dod IS NULL OR CAST(dod AS timestamp_ntz) >= end_ts")
    return visits_df.filter("hospital_expire_flag = 0")


def gap_period_sql(timestamp_col: str, gap_days: int) -> str:
    """Return a SQL expression for the index of the ``gap_days``-day period containing a timestamp."""
    return f"floor(unix_date(CAST({timestamp_col} AS date)) / {gap_days})"


def has_readmission(candidates_col: str, gap_days: int) -> Column:
    """Return 1 if another visit in a small candidate array starts within ``gap_days`` after ``end_ts``, else 0."""
    within_gap_sql = f"other.start_ts > end_ts AND other.start_ts <= end_ts + INTERVAL {gap_days * 24} HOURS"
    return expr(
        f"IF(exists({candidates_col}, other -> other.visit_id != visit_id AND {within_gap_sql}), 1, 0)"
    )


def label_readmission(visits_df: DataFrame, gap_days: int) -> DataFrame:
    """Label 1 if another visit of the same patient starts within ``gap_days`` after this one ends.

    Visits may overlap, so checking only the next visit is not enough, and a self-join would be quadratic in a
    patient's visits. Instead, time is bucketed into periods of ``gap_days``. A visit's readmission window spans the
    rest of the period it ends in and the beginning of the next, so it contains a readmission if and only if it
    contains the first period's latest start or the second's earliest. The top two of each are kept, because one may
    be the visit itself.
    """
    order_by_sql = "IF(periods_ahead = 0, start_ts, NULL) DESC, start_ts"
    window_sql = (
        f"PARTITION BY subject_id, period, periods_ahead ORDER BY {order_by_sql}"
    )
    candidates_df = (
        visits_df.filter("start_ts IS NOT NULL")
        .selectExpr(
            "subject_id",
            "visit_id",
            "start_ts",
            "explode(array(0, 1)) AS periods_ahead",
        )
        .selectExpr(
            "*", f"{gap_period_sql('start_ts', gap_days)} - periods_ahead AS period"
        )
        .selectExpr("*", f"row_number() OVER ({window_sql}) AS nearness")
        .filter("nearness <= 2")
        .groupBy("subject_id", "period")
        .agg(expr("collect_list(struct(visit_id, start_ts)) AS candidates"))
        # Derive a new join key: AQE splits skewed partitions only if both sides are shuffled for the join itself.
        .selectExpr("subject_id", f"period * {gap_days} AS first_day", "candidates")
    )
    return (
        visits_df.selectExpr(
            "*", f"{gap_period_sql('end_ts', gap_days)} * {gap_days} AS first_day"
        )
        # Avoid a broadcast join: Spark estimates size from the stored visits, but the arrays are many times larger.
        .join(candidates_df.hint("merge"), ["subject_id", "first_day"], "left")
        .withColumn("label", has_readmission("candidates", gap_days))
        .drop("first_day", "candidates")
    )


def find_diagnosed_admissions(
    diagnoses_df: DataFrame, icd_map_df: DataFrame, pattern: str
) -> DataFrame:
    """Return the distinct (``hadm_id``, ``root``) pairs whose ICD-10 root matches the regex ``pattern``."""
    roots_df = convert_icd(diagnoses_df, icd_map_df).select("hadm_id", "root")
    return roots_df.filter(col("root").rlike(pattern)).distinct()


def filter_by_disease(
    visits_df: DataFrame, diagnosed_df: DataFrame, pattern: str
) -> DataFrame:
    """Keep visits whose admission has a root matching the regex in the output of ``find_diagnosed_admissions``."""
    return visits_df.join(
        diagnosed_df.filter(col("root").rlike(pattern)), "hadm_id", "left_semi"
    )


def label_phenotype(
    visits_df: DataFrame, diagnosed_df: DataFrame, pattern: str, gap_days: int = 30
) -> DataFrame:
    """Keep visits with a disease and label 1 those readmitted with it. This measures recurrence, not onset."""
    return label_readmission(
        filter_by_disease(visits_df, diagnosed_df, pattern), gap_days
    )


def flag_censored(
    cohort_df: DataFrame, patients_df: DataFrame, gap_days: int
) -> DataFrame:
    """Flag negative readmission labels as ``censored`` if their window ends in a year the records may not cover.

    A year is covered if the patient was discharged in it or later, or if it is at most their ``min_valid_year``.
    """
    last_seen_df = cohort_df.groupBy("subject_id").agg(
        expr("year(max(end_ts)) AS last_seen_year")
    )
    patient_years_df = add_patient_years(patients_df).select(
        "subject_id", "birth_year", "min_valid_year"
    )
    beyond_coverage_sql = f"year(end_ts + INTERVAL {gap_days * 24} HOURS) > greatest(min_valid_year, last_seen_year)"
    return (
        cohort_df.join(
            stored(last_seen_df.join(patient_years_df, "subject_id")), "subject_id"
        )
        .withColumn(
            "censored", expr(f"coalesce(label = 0 AND {beyond_coverage_sql}, false)")
        )
        .drop("last_seen_year")
    )


def join_stay_demographics(
    icustays_df: DataFrame, admissions_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Join ICU stays to admissions and patients, and add the patient's ``age`` in the year of ICU admission."""
    stays_df = icustays_df.join(admissions_df, ["subject_id", "hadm_id"]).join(
        add_patient_years(patients_df), "subject_id"
    )
    age_sql = "year(intime) - birth_year"
    with_age_df = stays_df.withColumn(
        "age", expr(f"IF({age_sql} < 0, {_MASKED_AGE}, {age_sql})")
    )
    return with_age_df.withColumnRenamed("race", "ethnicity")


def add_mortality_flags(stays_df: DataFrame) -> DataFrame:
    """Add in-hospital and in-ICU mortality flags to the output of ``join_stay_demographics``."""

    def died_between(start_col: str, end_col: str) -> Column:
        return (
            is_within_interval("dod", start_col, end_col)
            | is_within_interval("deathtime", start_col, end_col)
        ).cast("int")

    return stays_df.withColumns(
        {
            "mortality_inhospital": died_between("admittime", "dischtime"),
            "mortality_inunit": died_between("intime", "outtime"),
        }
    )
