"""Jobs that build longitudinal patient-level tables over the years covered by the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import map_concurrently, run_concurrently, stored
from wardline.operators import timelines
from wardline.operators.codes import map_ndc
from wardline.operators.dense import FeatureMatrix
from wardline.operators.events import union_with_key
from wardline.plans.features import get_adult_visits, extract_features, group_features
from wardline.plans.model_inputs import save_matrix
from wardline.settings import COND, HOSPITAL, LAB, MEDS, PROC, FeatureSettings
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

_PATIENT_YEAR_KEYS = ("subject_id", "year_offset")


def lab_anchor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab result's anchor-based day and year offsets, which are comparable across patients."""
    records = Records(spark, data_dir)
    labs_with_offsets = timelines.anchor_offset(
        records.events("labevents"), records.table("patients")
    )
    return labs_with_offsets.select(
        "labevent_id", "subject_id", "day_offset", "year_offset"
    )


def period_return_labels(
    spark: SparkSession, data_dir: str, min_age: int = 18
) -> DataFrame:
    """Label adults by whether they were admitted in both the first seven years of the records and the next three."""
    records = Records(spark, data_dir)
    adults = records.table("patients").filter(f"anchor_age >= {min_age}")
    return timelines.label_period_readmission(records.table("admissions"), adults)


def _filter_observation_period(records: Records, events: DataFrame) -> DataFrame:
    events_with_offsets = timelines.anchor_offset(events, records.table("patients"))
    return events_with_offsets.filter(f"year_offset {timelines.OBSERVATION_YEARS}")


def _add_labels(records: Records, matrix: FeatureMatrix) -> FeatureMatrix:
    labels = timelines.label_period_readmission(
        records.table("admissions"), records.table("patients")
    )
    labelled_df = matrix.rows.join(labels, "subject_id", "left")
    return matrix._replace(
        rows=labelled_df.selectExpr(
            *_PATIENT_YEAR_KEYS, "coalesce(label, 0) AS label", "cells"
        )
    )


def yearly_lab_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 50
) -> DataFrame:
    """Save each patient's yearly means of the top ``k`` lab tests by patient count, with the period readmission label."""
    records = Records(spark, data_dir)
    lab_results = _filter_observation_period(
        records, records.events("labevents").filter("value IS NOT NULL")
    )
    matrix = _add_labels(
        records, timelines.pivot_features(lab_results, _PATIENT_YEAR_KEYS, "lab", k)
    )
    return save_matrix(
        Workspace(spark, output_dir), "yearly_labs", matrix
    ).withColumnRenamed("cells", "means")


def yearly_drug_class_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 50
) -> DataFrame:
    """Save each patient's yearly flags for the ``k`` most prescribed drug classes, with the period readmission label."""
    records = Records(spark, data_dir)
    prescriptions = _filter_observation_period(
        records,
        map_ndc(
            records.events("prescriptions"), records.ndc_products(), every_name=False
        ),
    )
    matrix = _add_labels(
        records,
        timelines.pivot_multilabel(
            prescriptions, _PATIENT_YEAR_KEYS, "class", "drug_classes", k
        ),
    )
    return save_matrix(
        Workspace(spark, output_dir), "yearly_drug_classes", matrix
    ).withColumnRenamed("cells", "flags")


def rebase_patient_timelines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save diagnoses, labs, drugs and procedures with day offsets from each patient's first event of any modality."""
    records = Records(spark, data_dir)
    admission_times = records.table("admissions").selectExpr(
        "hadm_id", "admittime AS event_ts"
    )
    events = {
        COND: records.events("diagnoses_icd").join(admission_times, "hadm_id"),
        LAB: records.events("labevents"),
        MEDS: records.events("prescriptions"),
        PROC: records.events("procedures_icd"),
    }
    saved = (Workspace(spark, output_dir) / "timelines").write_all(
        timelines.rebase_timeline(events)
    )
    return union_with_key(saved).select("subject_id", "modality", "code", "day")


def period_return_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Save adults' grouped events from the seven observation years, for predicting an admission in the next three.

    Day offsets are relative to the patient's first observed event of any modality. Events that start in the prediction
    period are excluded. Saves ``labels``, including patients without events, and ``histories/<modality>``.
    """
    records = Records(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    cohort = get_adult_visits(records, HOSPITAL)

    def build_labelled_visits() -> DataFrame:
        labels = workspace.write(
            "labels", period_return_labels(spark, data_dir)
        ).select("subject_id", "label")
        anchors = records.table("patients").select(
            "subject_id", "anchor_year", "anchor_year_group"
        )
        return stored(cohort.join(labels, "subject_id").join(anchors, "subject_id"))

    unused_columns = ("labevent_id", "subject_id", "event_ts")
    visits, feature_tables = run_concurrently(
        spark,
        build_labelled_visits,
        lambda: extract_features(
            records, cohort, HOSPITAL, settings, unused=unused_columns
        ),
    )
    grouped = group_features(feature_tables, HOSPITAL, settings)
    observed_events = map_concurrently(
        spark,
        grouped,
        lambda modality: stored(
            timelines.filter_observation_period(grouped[modality], visits)
        ),
    )
    stop_day_expr = (
        "day + datediff(CAST(stop_ts AS date), CAST(event_ts AS date)) AS stop_day"
    )
    columns = (
        "subject_id",
        "visit_id AS hadm_id",
        "code",
        "year_offset",
        "day",
        stop_day_expr,
        "value",
        "label",
    )
    histories = {
        modality: df.selectExpr(*columns)
        for modality, df in timelines.rebase_timeline(observed_events).items()
    }
    saved = union_with_key(workspace.write_stage("histories", histories))
    return saved.select(
        "subject_id",
        "hadm_id",
        "modality",
        "code",
        "year_offset",
        "day",
        "stop_day",
        "value",
        "label",
    )
