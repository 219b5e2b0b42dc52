"""Jobs that save code lists and cleaning rules, then apply the saved versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import map_concurrently, run_concurrently, stored
from wardline.operators.cleaning import apply_cleaning_rules, fit_cleaning_rules
from wardline.operators.cohorts import filter_timed_visits
from wardline.operators.events import extract_charts
from wardline.operators.series import select_samples
from wardline.operators.splits import apply_split, ordered_split
from wardline.plans import features
from wardline.plans.cohorts import ICU_MORTALITY, build_cohort, save_cohorts
from wardline.plans.datasets import HOSPITAL_READMISSION, build_dataset, export_samples
from wardline.settings import (
    CHART,
    COND,
    HOSPITAL,
    MODALITIES,
    CohortSettings,
    FeatureSettings,
)
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace


def selected_phenotype_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phenotype: str = "I50",
) -> DataFrame:
    """Save the last 72 hours of listed codes, with lab outliers clamped, for predicting a return with heart failure.

    Code lists that ``output_dir`` has already are used as they are, so edit them and run the job again. Diagnoses
    have no time, and are returned with the bucket -1 and the value 1.
    """
    records = Records(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    cohort_settings = CohortSettings(HOSPITAL, "readmission", 30, phenotype=phenotype)
    feature_settings = FeatureSettings(selected=MODALITIES[HOSPITAL], outliers="clip")
    window = HOSPITAL_READMISSION.series
    cohort = filter_timed_visits(
        save_cohorts(records, workspace, [cohort_settings])[cohort_settings]
    )
    events = features.save_features(
        records, workspace, cohort, HOSPITAL, feature_settings, compact=True
    )

    code_lists = features.build_hospital_code_lists(records, events, cohort)
    missing_lists = [
        modality
        for modality in code_lists
        if not workspace.find(f"code_lists/{modality}")
    ]
    run_concurrently(
        spark,
        lambda: features.save_summaries(workspace, events, outputs=["summaries"]),
        lambda: map_concurrently(
            spark,
            missing_lists,
            lambda name: workspace.write_csv(f"code_lists/{name}", code_lists[name]),
        ),
    )
    selected = features.save_selection(
        workspace, features.filter_by_code_lists(workspace, events, feature_settings)
    )
    unsaved_dataset = build_dataset(
        features.handle_outliers(selected, feature_settings),
        select_samples(cohort, window),
        window,
    )
    dataset = export_samples(unsaved_dataset, workspace / "dataset")

    diagnoses = dataset.diagnoses.selectExpr(
        "visit_id", f"'{COND}'", "code", "-1", "1D"
    ).distinct()
    cells = dataset.series.select(
        "visit_id", "modality", "code", "bucket", "value"
    ).union(diagnoses)
    return cells.join(
        dataset.samples.select("visit_id", "label"), "visit_id"
    ).withColumnRenamed("visit_id", "hadm_id")


def train_fitted_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: DataFrame | None = None,
    lower: float = 0,
    upper: float = 98,
) -> DataFrame:
    """Fit each chart item's unit and bounds on training stays only, then apply them to the charts of all stays.

    Both the rules and the cleaned charts are saved. ``split`` maps each ``visit_id`` to a ``split`` value, and the
    rules are fitted on ``train``. By default, adult ICU stays are split 70/10/20 in id order.
    """
    records = Records(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    feature_settings = FeatureSettings(lower_percentile=lower, upper_percentile=upper)
    cohort = stored(build_cohort(records, ICU_MORTALITY).select("visit_id", "start_ts"))
    cohort = stored(
        ordered_split(cohort) if split is None else apply_split(cohort, split)
    )
    charts = stored(
        apply_split(
            extract_charts(records.icu_events(CHART), cohort).drop("start_s"), cohort
        )
    )
    rules = fit_cleaning_rules(
        charts.filter("split = 'train'"), feature_settings.unit_cutoff, lower, upper
    )
    cleaned = apply_cleaning_rules(charts, workspace.write("cleaning_rules", rules))
    return workspace.write(f"cleaned/{CHART}", cleaned).selectExpr(
        "visit_id AS stay_id",
        "split",
        "code AS itemid",
        "event_ts AS charttime",
        "value AS valuenum",
        "unit AS valueuom",
    )
