"""End-to-end study pipeline driven by one set of settings. Each stage reads the previous stage's saved output."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.cohorts import filter_timed_visits
from wardline.operators.metrics import SENSITIVE_ATTRIBUTES, fairness_report
from wardline.operators.series import select_samples
from wardline.operators.splits import apply_split
from wardline.plans import features
from wardline.plans.cohorts import save_cohorts, split_cohort
from wardline.plans.datasets import (
    CLEANED_ICU_MORTALITY,
    build_dataset,
    export_samples,
    read_dataset,
)
from wardline.plans.evaluation import audit_predictions
from wardline.plans.fitted import save_fitted_model
from wardline.plans.training import save_tabular_predictions
from wardline.settings import (
    MEASUREMENT_MODALITIES,
    TESTING,
    TRAINING,
    ModelSettings,
    StudySettings,
    require,
    require_choice,
)
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

logger = logging.getLogger(__name__)

STAGES = ("cohort", "features", "cleaning", "dataset", "model", "reports")

ICU_MORTALITY_STUDY = replace(
    CLEANED_ICU_MORTALITY, model=ModelSettings("boosting", folds=5, oversample=True)
)


class Study:
    """A study in its own workspace, which refuses to continue under other settings or on other input tables.

    To choose features by hand, ``run(until="features")``, edit the saved code lists of the ``selected`` modalities,
    and ``run()`` again. Editing them later reruns the stages that depend on them.

    With a fixed ``split``, the study also saves its cleaning rules and one model, which a ``FittedStudy`` applies to
    other records. Its feature tables then keep all units until the cleaning stage, and it reports on the test visits.
    """

    def __init__(
        self, records: Records, workspace: Workspace, settings: StudySettings
    ) -> None:
        self.records = records
        self.workspace = workspace
        self.settings = settings
        self.modalities = settings.features.modalities_at(settings.cohort.grain)
        self.is_split = settings.split.by is not None
        self.fitted_on = settings.split.fitted_on if self.is_split else None
        self.collapses = settings.model.layout == "aggregate"
        for name, current_json, deserialize in (
            ("settings", settings.to_json(), StudySettings.from_json),
            ("input", json.dumps(records.fingerprint()), json.loads),
        ):
            if workspace.find(name):
                saved = deserialize(workspace.read_bytes(name, f"{name}.json"))
                require(
                    saved == deserialize(current_json),
                    f"{workspace.folder} holds a study with other {name}",
                )
            else:
                workspace.write_bytes(name, current_json.encode(), f"{name}.json")

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run from the first incomplete or stale stage through ``until``, and return the names of the stages run."""
        require_choice("stage", until, STAGES)
        pending = list(dropwhile(self._is_current, STAGES[: STAGES.index(until) + 1]))
        stage_runners = {
            "cohort": self._cohort_stage,
            "features": self._features_stage,
            "cleaning": self._cleaning_stage,
            "dataset": self._dataset_stage,
            "model": self._model_stage,
            "reports": self._reports_stage,
        }
        for stage in pending:
            logger.info("running the %s stage", stage)
            stage_runners[stage]()
            self.workspace.write_bytes(f"finished/{stage}", self._basis(stage))
        return pending

    def outcome_counts(self) -> DataFrame:
        """Count positives, negatives, true positives and false positives, overall and per demographic group."""
        report = fairness_report(
            self._predictions(), {"all": "'all'", **SENSITIVE_ATTRIBUTES}
        )
        return report.selectExpr(
            "sensitive_attribute AS attribute",
            "group_name AS value",
            "tp + fn AS n_positive",
            "tn + fp AS n_negative",
            "tp",
            "fp",
        )

    def _basis(self, stage: str) -> bytes:
        """Return a fingerprint of the code lists that a stage depends on."""
        selected_modalities = (
            self.settings.features.selected
            if STAGES.index(stage) >= STAGES.index("cleaning")
            else ()
        )
        code_lists = (
            features.read_code_list(self.workspace, modality).distinct()
            for modality in selected_modalities
        )
        return json.dumps(
            [
                codes.selectExpr("bit_xor(xxhash64(code))").first()[0]
                for codes in code_lists
            ]
        ).encode()

    def _is_current(self, stage: str) -> bool:
        marker_path = f"finished/{stage}"
        return bool(self.workspace.find(marker_path)) and self.workspace.read_bytes(
            marker_path
        ) == self._basis(stage)

    def _cohort(self) -> DataFrame:
        visits = filter_timed_visits(
            self.workspace.read(f"cohorts/{self.settings.cohort.name}/visits")
        )
        return (
            apply_split(visits, self.workspace.read("split"))
            if self.is_split
            else visits
        )

    def _to_fit_on(self, tables: features.FeatureTables) -> features.FeatureTables:
        if not self.fitted_on:
            return tables
        visits = self._cohort().filter(self.fitted_on)
        return {
            modality: df.join(visits, "visit_id", "left_semi")
            for modality, df in tables.items()
        }

    def _to_clean(self) -> list[str]:
        feature_settings = self.settings.features
        measurements_to_clean = (
            MEASUREMENT_MODALITIES
            if self.is_split or feature_settings.outliers != "keep"
            else ()
        )
        return [
            modality
            for modality in self.modalities
            if modality in (*feature_settings.selected, *measurements_to_clean)
        ]

    def _predictions(self) -> DataFrame:
        return self.workspace.read("model/predictions").filter(
            TESTING if self.is_split else "true"
        )

    def _cohort_stage(self) -> None:
        (visits,) = save_cohorts(
            self.records, self.workspace, [self.settings.cohort]
        ).values()
        if self.is_split:
            self.workspace.write(
                "split",
                split_cohort(self.records, self.settings, visits).select(
                    "visit_id", "split"
                ),
            )

    def _features_stage(self) -> None:
        grain = self.settings.cohort.grain
        feature_settings = self.settings.features
        feature_tables = features.save_features(
            self.records,
            self.workspace,
            self._cohort(),
            grain,
            feature_settings,
            compact=True,
            all_units=self.is_split,
        )
        features.save_summaries(self.workspace, self._to_fit_on(feature_tables))

    def _cleaning_stage(self) -> None:
        feature_settings = self.settings.features
        feature_tables = {
            modality: self.workspace.read(f"features/{modality}")
            for modality in self._to_clean()
        }
        selected = features.filter_by_code_lists(
            self.workspace, feature_tables, feature_settings
        )
        if self.is_split:
            features.save_cleaning_rules(
                self.workspace, self._to_fit_on(selected), feature_settings
            )
            cleaned = features.apply_saved_rules(
                self.workspace, selected, feature_settings
            )
        else:
            cleaned = features.handle_outliers(selected, feature_settings)
        (self.workspace / "cleaned").write_all(cleaned)

    def _dataset_stage(self) -> None:
        folders = {
            modality: "cleaned" if modality in self._to_clean() else "features"
            for modality in self.modalities
        }
        events = {
            modality: self.workspace.read(f"{folder}/{modality}")
            for modality, folder in folders.items()
        }
        dataset = build_dataset(
            events,
            select_samples(self._cohort(), self.settings.series),
            self.settings.series,
        )
        export_samples(
            replace(dataset, fitted_on=self.fitted_on),
            self.workspace / "dataset",
            self.collapses,
        )

    def _model_stage(self) -> None:
        dataset = read_dataset(
            self.workspace / "dataset", self.settings, self.collapses
        )
        if self.is_split:
            predictions = save_fitted_model(
                dataset, self.settings.model, self.workspace
            )
            self.workspace.write(
                "model/predictions",
                predictions.filter(f"NOT {TRAINING} AND prob IS NOT NULL"),
            )
        else:
            save_tabular_predictions(
                dataset, self.settings.model, self.workspace / "model"
            )

    def _reports_stage(self) -> None:
        audit_predictions(self.workspace / "reports", self._predictions())


def run_configured_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = ICU_MORTALITY_STUDY,
) -> DataFrame:
    """Run a study from cohort to reports, or resume the one in ``output_dir``, and return its ``outcome_counts``.

    The default study predicts ICU mortality from the first 72 hours, using boosted trees and five-fold cross-validation.
    """
    study = Study(Records(spark, data_dir), Workspace(spark, output_dir), settings)
    study.run()
    return study.outcome_counts()
