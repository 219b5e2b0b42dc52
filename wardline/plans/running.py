"""Point-in-time scoring of ongoing ICU stays, using a saved study and only the data available at scoring time."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import map_concurrently, stored
from wardline.operators.running import (
    filter_events_as_of,
    truncate_intervals_as_of,
    select_ongoing_samples,
)
from wardline.plans.cohorts import read_visits, split_cohort
from wardline.plans.evaluation import save_evaluation
from wardline.plans.fitted import TEMPORAL_SPLIT_STUDY, FittedStudy, fit_study
from wardline.settings import (
    CHART,
    COND,
    ICU,
    MEDS,
    OUT,
    PROC,
    TRAINING,
    FeatureSettings,
    SeriesSettings,
    StudySettings,
    require,
)
from wardline.sources.records import Records
from wardline.sources.schemas import EVENT_COLUMNS
from wardline.sources.workspace import Workspace

FIRST_DAY_STUDY = replace(
    TEMPORAL_SPLIT_STUDY,
    features=FeatureSettings((MEDS, PROC, OUT, CHART), outliers="clip"),
    series=SeriesSettings(24, 1, gap_hours=2, fill=True),
)


class PointInTimeRecords(Records):
    """Records with chart events filtered and infusions truncated to each sample's ``as_of`` timestamp.

    Outputs and procedures have no arrival timestamp, so all those in a completed window are treated as available.
    """

    def __init__(self, records: Records, samples: DataFrame) -> None:
        super().__init__(records.spark, records.folder)
        self._samples = samples

    def icu_events(self, modality: str) -> DataFrame:
        if modality == CHART:
            charts = self.table("chartevents").selectExpr(
                *EVENT_COLUMNS["chartevents"], "storetime AS arrival_ts"
            )
            return filter_events_as_of(charts, self._samples)
        events = super().icu_events(modality)
        return (
            truncate_intervals_as_of(events, self._samples)
            if modality == MEDS
            else events
        )


def read_ongoing_stays(
    records: Records,
    settings: StudySettings,
    wait_hours: int = 0,
    now: datetime | None = None,
) -> DataFrame:
    """Apply ``select_ongoing_samples`` to the ICU stays that meet the study's minimum age.

    Fails if the study requires data that is unavailable during an ongoing stay.
    """
    require(
        settings.cohort.grain == ICU, "only a study of ICU stays can score running ones"
    )
    uses_diagnoses = COND in settings.features.modalities_at(ICU)
    require(
        not uses_diagnoses,
        f"diagnoses are billed after discharge; fit the study without {COND} to score running stays",
    )
    return select_ongoing_samples(
        read_visits(records, ICU, settings.cohort.min_age),
        settings.series,
        wait_hours,
        now,
    )


def score_point_in_time(
    study: FittedStudy,
    records: Records,
    wait_hours: int = 0,
    now: datetime | None = None,
) -> DataFrame:
    """Return ``prob`` and ``logit`` for each ongoing stay at its ``as_of`` time, ignoring late-arriving chart events."""
    samples = stored(read_ongoing_stays(records, study.settings, wait_hours, now))
    return study.score_samples(PointInTimeRecords(records, samples), samples)


def score_running_stays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = FIRST_DAY_STUDY,
    wait_hours: int = 0,
) -> DataFrame:
    """Fit an ICU mortality study on earlier patients, and score other patients' stays as of the end of their first day.

    ``hindsight_prob`` is the same model's score on the complete records, so the difference shows the effect of late
    charting and unfinished infusions. Saves both sets of predictions with their evaluation metrics. The ``label`` is
    null for a stay outside the study's cohort, such as one that has not ended.
    """
    records = Records(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    ongoing_stays = read_ongoing_stays(records, settings, wait_hours)
    cohort = stored(split_cohort(records, settings))
    fit_study(records, workspace, settings, cohort)
    holdout_stays = ongoing_stays.join(
        cohort.filter(TRAINING), "subject_id", "left_anti"
    )
    samples = stored(
        holdout_stays.join(cohort.select("visit_id", "label"), "visit_id", "left")
    )
    study = FittedStudy(workspace)
    views = {"running": PointInTimeRecords(records, samples), "hindsight": records}

    def score_view(view: str) -> DataFrame:
        predictions = (workspace / view).write(
            "predictions", study.score_samples(views[view], samples)
        )
        save_evaluation(workspace / view, predictions.dropna(subset=["label", "prob"]))
        return predictions

    as_of_scores, hindsight_scores = map_concurrently(spark, views, score_view).values()
    joined = as_of_scores.join(
        hindsight_scores.selectExpr("visit_id", "prob AS hindsight_prob"), "visit_id"
    )
    return joined.selectExpr(
        "visit_id AS stay_id", "as_of", "label", "prob", "logit", "hindsight_prob"
    )
