"""Fit fixed-split studies on their training visits, save them, and use them to score unseen records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import run_concurrently, stored
from wardline.models.tabular import TabularModel, fit_model
from wardline.operators.cohorts import filter_timed_visits
from wardline.operators.series import select_samples
from wardline.operators.vocabulary import Vocabulary
from wardline.plans.cohorts import read_visits, split_cohort
from wardline.plans.datasets import (
    CLEANED_ICU_MORTALITY,
    Dataset,
    build_dataset,
    prepare_split_dataset,
)
from wardline.plans.evaluation import save_evaluation, save_fairness
from wardline.plans.features import apply_saved_rules, extract_modality, group_features
from wardline.plans.training import tabular_dataset, tabular_features
from wardline.settings import (
    DEMOGRAPHIC_COLUMNS,
    TESTING,
    TRAINING,
    ModelSettings,
    SplitSettings,
    StudySettings,
    require,
)
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

FITTED_MODEL = "model/fitted"

TEMPORAL_SPLIT_STUDY = replace(
    CLEANED_ICU_MORTALITY, model=ModelSettings("logistic"), split=SplitSettings("year")
)

_SAMPLE_METADATA_COLUMNS = (
    "visit_id",
    "subject_id",
    "split",
    "as_of",
    "label",
    *DEMOGRAPHIC_COLUMNS,
)


def _predict(model: TabularModel, samples: DataFrame) -> DataFrame:
    metadata_df = samples.select(
        *(name for name in _SAMPLE_METADATA_COLUMNS if name in samples.columns)
    )
    return model.prediction_table(model.clinical.packed(metadata_df))


def save_fitted_model(
    dataset: Dataset, settings: ModelSettings, workspace: Workspace
) -> DataFrame:
    """Fit a model on the training samples, save it with its feature list, and return predictions for all samples."""
    dataset = tabular_dataset(dataset, settings.layout)
    model = fit_model(
        dataset.samples.filter(TRAINING),
        tabular_features(dataset, settings.layout),
        settings,
    )
    with workspace.new_stage(FITTED_MODEL) as stage:
        run_concurrently(
            workspace.spark,
            lambda: model.save(stage),
            lambda: stage.write("vocabulary", dataset.vocabulary.table),
            lambda: stage.write("feature_weights", model.feature_importance()),
        )
    return _predict(model, dataset.samples)


def fit_study(
    records: Records,
    workspace: Workspace,
    settings: StudySettings,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Fit a study from the source tables, save its ``FittedStudy`` artifacts, and return the training predictions.

    ``cohort`` provides each visit's ``split`` and defaults to the split defined by ``settings``. When fitting uses
    only training visits, events for the other visits are not extracted.
    """
    cohort = split_cohort(records, settings) if cohort is None else cohort
    dataset = prepare_split_dataset(
        records, workspace, settings, cohort.filter(settings.split.fitted_on or "true")
    )
    predictions = save_fitted_model(
        replace(dataset, fitted_on=None), settings.model, workspace
    )
    workspace.write_bytes("settings", settings.to_json().encode(), "settings.json")
    return predictions.filter(TRAINING)


class FittedStudy:
    """Settings, cleaning rules, feature list, encoders and model saved by ``fit_study`` or a fixed-split ``Study``."""

    def __init__(self, workspace: Workspace) -> None:
        require(
            bool(workspace.find(FITTED_MODEL)),
            f"{workspace.folder} holds no model of a study with a fixed split",
        )
        self.workspace = workspace
        self.settings = StudySettings.from_json(
            workspace.read_bytes("settings", "settings.json")
        )
        self.vocabulary = Vocabulary.from_table(
            workspace.read(f"{FITTED_MODEL}/vocabulary")
        )

    def score(self, records: Records, visits: DataFrame | None = None) -> DataFrame:
        """Return ``prob`` and ``logit`` for each visit long enough to cover the study's observation window.

        ``visits`` defaults to all visits matching the study's grain and minimum age. Labels are not required.
        Nothing is refitted, so each score depends only on that visit's records. Unseen codes and categories
        are ignored.
        """
        cohort_settings = self.settings.cohort
        visits = (
            read_visits(records, cohort_settings.grain, cohort_settings.min_age)
            if visits is None
            else visits
        )
        return self.score_samples(
            records,
            stored(select_samples(filter_timed_visits(visits), self.settings.series)),
        )

    def score_samples(self, records: Records, samples: DataFrame) -> DataFrame:
        """Score a materialized table of visits whose observation windows are already assigned. See ``score``."""
        cohort_settings = self.settings.cohort
        feature_settings = self.settings.features
        window = self.settings.series
        modalities = feature_settings.modalities_at(cohort_settings.grain)
        extracted = {
            modality: extract_modality(
                records, samples, cohort_settings.grain, modality
            )
            for modality in modalities
        }
        cleaned = apply_saved_rules(
            self.workspace,
            group_features(extracted, cohort_settings.grain, feature_settings),
            feature_settings,
        )
        dataset = replace(
            build_dataset(cleaned, samples, window), vocabulary=self.vocabulary
        )
        features = tabular_features(dataset, self.settings.model.layout)
        return _predict(
            TabularModel.load(self.workspace, FITTED_MODEL, features), samples
        )


def score_later_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = TEMPORAL_SPLIT_STUDY,
) -> DataFrame:
    """Fit and save an ICU mortality study on earlier patients, then reload it to score later patients' raw records.

    This temporal validation estimates how the model would have performed in deployment. Saves the held-out
    predictions with evaluation and fairness reports, and returns both the training and held-out predictions.
    """
    records = Records(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    cohort = stored(split_cohort(records, settings))
    train_predictions = fit_study(records, workspace, settings, cohort)
    scored_df = FittedStudy(workspace).score(records, cohort.filter(f"NOT {TRAINING}"))
    holdout_predictions = workspace.write("model/predictions", scored_df)
    test_predictions = holdout_predictions.filter(f"{TESTING} AND prob IS NOT NULL")
    reports = workspace / "reports"
    run_concurrently(
        spark,
        lambda: save_evaluation(reports, test_predictions),
        lambda: save_fairness(reports, test_predictions),
    )
    all_predictions = train_predictions.unionByName(holdout_predictions)
    return all_predictions.selectExpr(
        "visit_id AS stay_id", "split", "label", "prob", "logit", *DEMOGRAPHIC_COLUMNS
    )
