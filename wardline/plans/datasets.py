"""Build datasets of labelled samples with fixed-length time series, diagnoses and demographics."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import literal_frame, run_concurrently, stored
from wardline.operators.codes import group_medications, normalize_drug_names
from wardline.operators.cohorts import filter_timed_visits
from wardline.operators.design import collapse_series
from wardline.operators.events import filter_complete_infusions
from wardline.operators.matrices import ENCODED_ATTRIBUTES
from wardline.operators.series import (
    WINDOW,
    build_series,
    build_drug_series,
    select_samples,
    add_sample_windows,
)
from wardline.operators.summaries import DatasetStats
from wardline.operators.vocabulary import Vocabulary, build_vocabulary
from wardline.plans import cohorts
from wardline.plans.cohorts import build_cohort
from wardline.plans.features import (
    FeatureTables,
    apply_saved_rules,
    prepare_features,
    save_cleaning_rules,
)
from wardline.settings import (
    CHART,
    COND,
    DEMOGRAPHIC_COLUMNS,
    ICU,
    MEASUREMENT_MODALITIES,
    MEDS,
    CohortSettings,
    FeatureSettings,
    SeriesSettings,
    StudySettings,
)
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

ICU_MORTALITY = StudySettings(
    cohorts.ICU_MORTALITY, series=SeriesSettings(72, 1, gap_hours=2)
)
CLEANED_ICU_MORTALITY = StudySettings(
    cohorts.ICU_MORTALITY,
    FeatureSettings(outliers="clip"),
    SeriesSettings(72, 1, gap_hours=2, fill=True),
)
ICU_READMISSION = StudySettings(
    cohorts.ICU_READMISSION, series=SeriesSettings(72, 2, anchor="last")
)
ICU_LONG_STAY = StudySettings(
    cohorts.ICU_LONG_STAY, series=SeriesSettings(24, 4, fill=True)
)
HOSPITAL_MORTALITY = StudySettings(
    cohorts.HOSPITAL_MORTALITY, series=SeriesSettings(48, 4, gap_hours=2, fill=True)
)
HOSPITAL_READMISSION = StudySettings(
    cohorts.HOSPITAL_READMISSION, series=SeriesSettings(72, 1, anchor="last")
)


@dataclass(frozen=True)
class Dataset:
    """Labelled ``samples`` (one row per visit) with their ``series`` and ``diagnoses`` in long format.

    ``vocabulary`` maps codes and demographic values to ids. It is set once the dataset is materialized or exported.
    ``fitted_on`` is an optional SQL predicate selecting the samples used to fit vocabularies, shapes and quartiles.
    """

    samples: DataFrame
    series: DataFrame
    diagnoses: DataFrame
    modalities: tuple[str, ...]
    n_buckets: int
    vocabulary: Vocabulary | None = None
    fitted_on: str | None = None

    def to_fit_on(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` by ``visit_id`` to the samples matching ``fitted_on``, if it is set."""
        return (
            df.join(self.samples.filter(self.fitted_on), "visit_id", "left_semi")
            if self.fitted_on
            else df
        )

    def collapsed(self) -> Dataset:
        """Return a copy with each series aggregated into a single bucket."""
        return replace(
            self, series=collapse_series(self.series, self.n_buckets), n_buckets=1
        )

    def stored(self) -> Dataset:
        """Return a copy with materialized series and diagnoses and a fitted vocabulary."""
        spark = self.samples.sparkSession
        series, diagnoses = run_concurrently(
            spark, lambda: stored(self.series), lambda: stored(self.diagnoses)
        )
        return replace(self, series=series, diagnoses=diagnoses).numbered(
            *map(self.to_fit_on, (series, diagnoses))
        )

    def numbered(self, series_codes: DataFrame, diagnosis_codes: DataFrame) -> Dataset:
        """Return a copy with a vocabulary built from the given codes and the samples' demographic values."""
        samples = self.samples.filter(self.fitted_on or "true")
        vocabulary = build_vocabulary(
            {COND: diagnosis_codes}, series_codes, samples, ENCODED_ATTRIBUTES
        )
        return replace(self, vocabulary=vocabulary)

    def vocabulary_table(self) -> DataFrame:
        """Return the ids of codes and demographic values in their saved format. Requires a fitted vocabulary."""
        return self.vocabulary.with_padding(
            [*self.modalities, COND, *ENCODED_ATTRIBUTES]
        )


def read_samples(
    records: Records, cohort_settings: CohortSettings, series_settings: SeriesSettings
) -> DataFrame:
    """Return the cohort's visits that are long enough for the observation window."""
    return stored(
        select_samples(build_cohort(records, cohort_settings), series_settings)
    )


def build_dataset(
    features: FeatureTables, samples: DataFrame, settings: SeriesSettings
) -> Dataset:
    """Lazily build the samples' series and diagnoses from their feature tables."""
    if COND in features:
        diagnoses = (
            features[COND]
            .join(samples, "visit_id", "left_semi")
            .drop("subject_id", "hadm_id")
        )
    else:
        diagnoses = literal_frame(
            samples.sparkSession, [], "visit_id bigint, code string"
        )
    modalities = tuple(modality for modality in features if modality != COND)
    return Dataset(
        samples,
        build_series(features, samples, settings),
        diagnoses,
        modalities,
        settings.n_buckets,
    )


def prepare_dataset(records: Records, study: StudySettings) -> Dataset:
    """Build a study's dataset from the source tables. Unit and outlier rules are fitted on the whole cohort.

    The window columns are carried through extraction, so measurements are joined to the cohort only once.
    """
    cohort = stored(
        add_sample_windows(
            filter_timed_visits(build_cohort(records, study.cohort)), study.series
        )
    )
    features = prepare_features(
        records, cohort, study.cohort.grain, study.features, carry=WINDOW
    )
    return build_dataset(features, cohort.dropna(subset=WINDOW), study.series)


def prepare_split_dataset(
    records: Records, workspace: Workspace, study: StudySettings, cohort: DataFrame
) -> Dataset:
    """Build a dataset for a cohort with a ``split`` column. Cleaning rules are fitted, saved, reloaded and applied."""
    cohort = stored(add_sample_windows(cohort, study.series))
    fitted_on = study.split.fitted_on
    features = prepare_features(
        records,
        cohort,
        study.cohort.grain,
        study.features,
        [*WINDOW, "split"],
        cleaned=False,
    )
    fit_features = {
        modality: df.filter(fitted_on or "true")
        for modality, df in features.items()
        if modality in MEASUREMENT_MODALITIES
    }
    save_cleaning_rules(workspace, fit_features, study.features)
    cleaned = apply_saved_rules(workspace, features, study.features)
    return replace(
        build_dataset(cleaned, cohort.dropna(subset=WINDOW), study.series),
        fitted_on=fitted_on,
    )


def export_samples(
    dataset: Dataset, workspace: Workspace, collapse: bool = False
) -> Dataset:
    """Save ``labels``, ``demographics``, ``diagnoses`` and ``series``, then their ``vocabularies`` and ``shapes``.

    With ``collapse``, also save ``collapsed_series``. Imputed series have a row for every bucket, so they are scanned
    once and the result is reused for the vocabularies, the shapes and any model that uses the aggregate layout.
    """
    label_cols = [
        name
        for name in ("visit_id", "subject_id", "label", "split")
        if name in dataset.samples.columns
    ]
    tables = workspace.write_all(
        {
            "series": dataset.series,
            "labels": dataset.samples.select(label_cols),
            "demographics": dataset.samples.select("visit_id", *DEMOGRAPHIC_COLUMNS),
            "diagnoses": dataset.diagnoses,
        }
    )
    saved = replace(dataset, series=tables["series"], diagnoses=tables["diagnoses"])
    stats_input = saved.series
    if collapse:
        stats_input = workspace.write(
            "collapsed_series",
            collapse_series(saved.series, saved.n_buckets, counted=True),
        )
    stats = DatasetStats.of(
        saved.to_fit_on(stats_input), saved.to_fit_on(saved.diagnoses)
    )

    def save_vocabularies() -> Dataset:
        indexed_dataset = saved.numbered(stats.series_codes, stats.diagnosis_codes)
        workspace.write("vocabularies", indexed_dataset.vocabulary_table())
        return indexed_dataset

    shapes = stats.shapes([*dataset.modalities, COND], dataset.n_buckets)
    return run_concurrently(
        workspace.spark, save_vocabularies, lambda: workspace.write("shapes", shapes)
    )[0]


def read_dataset(
    workspace: Workspace, study: StudySettings, collapse: bool = False
) -> Dataset:
    """Read the dataset saved by ``export_samples``. With ``collapse``, each series is aggregated into one bucket."""
    dataset = Dataset(
        workspace.read("labels").join(workspace.read("demographics"), "visit_id"),
        workspace.read("series"),
        workspace.read("diagnoses"),
        tuple(
            modality
            for modality in study.features.modalities_at(study.cohort.grain)
            if modality != COND
        ),
        study.series.n_buckets,
        Vocabulary.from_table(workspace.read("vocabularies")),
    )
    if collapse and workspace.find("collapsed_series"):
        return replace(dataset, series=workspace.read("collapsed_series"), n_buckets=1)
    return dataset.collapsed() if collapse else dataset


def _export_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None, study: StudySettings
) -> DataFrame:
    dataset = export_samples(
        prepare_dataset(Records(spark, data_dir), study),
        Workspace(spark, output_dir) / "dataset",
    )
    keys = ("visit_id AS stay_id", "modality", "code AS itemid")
    if study.cohort.grain != ICU:
        keys = ("visit_id AS hadm_id", "modality", "code")
    labelled = dataset.series.join(
        dataset.samples.select("visit_id", "label"), "visit_id"
    )
    return labelled.selectExpr(*keys, "bucket", "value", "label")


def icu_mortality_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: SeriesSettings = ICU_MORTALITY.series,
) -> DataFrame:
    """Save hourly series for the first 72 hours of each ICU stay, to predict mortality at least two hours later."""
    return _export_dataset(
        spark, data_dir, output_dir, replace(ICU_MORTALITY, series=series)
    )


def icu_readmission_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: SeriesSettings = ICU_READMISSION.series,
) -> DataFrame:
    """Save two-hourly series for the last 72 hours of each ICU stay, to predict 30-day readmission."""
    return _export_dataset(
        spark, data_dir, output_dir, replace(ICU_READMISSION, series=series)
    )


def icu_long_stay_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: SeriesSettings = ICU_LONG_STAY.series,
) -> DataFrame:
    """Save imputed four-hourly series for the first day of each ICU stay, to predict length of stay over three days."""
    return _export_dataset(
        spark, data_dir, output_dir, replace(ICU_LONG_STAY, series=series)
    )


def hospital_mortality_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: SeriesSettings = HOSPITAL_MORTALITY.series,
) -> DataFrame:
    """Save imputed four-hourly series for the first 48 hours of each admission, to predict in-hospital mortality."""
    return _export_dataset(
        spark, data_dir, output_dir, replace(HOSPITAL_MORTALITY, series=series)
    )


def hospital_readmission_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: SeriesSettings = HOSPITAL_READMISSION.series,
) -> DataFrame:
    """Save hourly series for the last 72 hours of each admission, to predict 30-day readmission."""
    return _export_dataset(
        spark, data_dir, output_dir, replace(HOSPITAL_READMISSION, series=series)
    )


def filled_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hourly chart series for the first 48 ICU hours, gaps imputed and flagged, with a mortality label."""
    settings = SeriesSettings(48, 6, gap_hours=2, fill=True)
    study = StudySettings(cohorts.ICU_MORTALITY, FeatureSettings((CHART,)), settings)
    dataset = prepare_dataset(Records(spark, data_dir), study)
    labelled = dataset.series.join(
        dataset.samples.select("visit_id", "label"), "visit_id"
    )
    return labelled.selectExpr(
        "visit_id AS stay_id", "code AS itemid", "bucket", "signal", "value", "label"
    )


def infusion_exposure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each infusion's active flag, rate and amount per six-hour bucket of an ICU stay's first 48 hours."""
    records = Records(spark, data_dir)
    settings = SeriesSettings(48, 6, gap_hours=2)
    samples = read_samples(records, cohorts.ICU_MORTALITY, settings)
    exposure = build_drug_series(
        filter_complete_infusions(records.icu_events(MEDS)), samples, settings
    )
    return exposure.selectExpr(
        "visit_id AS stay_id",
        "code AS itemid",
        "bucket",
        "signal",
        "rate",
        "value AS amount",
    )


def prescription_exposure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescribed drug's active flag and dose per four-hour bucket of an admission's last 48 hours."""
    records = Records(spark, data_dir)
    settings = SeriesSettings(48, 4, anchor="last")
    samples = read_samples(records, cohorts.HOSPITAL_MORTALITY, settings)
    orders = group_medications(
        normalize_drug_names(records.events("prescriptions")), generic=False
    )
    exposure = build_drug_series(orders, samples, settings)
    return exposure.selectExpr(
        "visit_id AS hadm_id", "code AS drug", "bucket", "signal", "value AS dose"
    )
