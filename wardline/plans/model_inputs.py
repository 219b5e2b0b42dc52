"""Build model inputs from ICU samples: matrices, tensors, nested records and feature lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import stored
from wardline.operators import design, matrices, summaries
from wardline.operators.codes import group_diagnoses
from wardline.operators.dense import FeatureMatrix
from wardline.operators.events import (
    filter_complete_infusions,
    count_duplicate_diagnoses,
    join_diagnoses_to_visits,
)
from wardline.operators.matrices import ENCODED_ATTRIBUTES
from wardline.operators.series import (
    align_events,
    bucket_presence,
    get_drug_starts,
    select_samples,
)
from wardline.operators.vocabulary import build_vocabulary
from wardline.plans import datasets
from wardline.plans.cohorts import ICU_MORTALITY, build_cohort
from wardline.plans.datasets import (
    Dataset,
    build_dataset,
    prepare_dataset,
    read_samples,
)
from wardline.plans.features import extract_modality
from wardline.settings import (
    CHART,
    COND,
    ICU,
    MEDS,
    OUT,
    PROC,
    SeriesSettings,
    require_choice,
)
from wardline.sources.column_groups import write_columns
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

_FIRST_DAY = SeriesSettings(24, 4)
_FIRST_DAY_WITH_GAP = SeriesSettings(24, 4, gap_hours=2)
_FIRST_TWO_DAYS = SeriesSettings(48, 6, gap_hours=2)


def _get_raw_diagnoses(records: Records, samples: DataFrame) -> DataFrame:
    return join_diagnoses_to_visits(
        count_duplicate_diagnoses(records.events("diagnoses_icd")), samples
    )


def build_raw_dataset(
    records: Records, window: SeriesSettings, modalities: Sequence[str]
) -> Dataset:
    """Build the ICU mortality dataset from raw events, without deduplication, unit filtering or ICD conversion."""
    samples = read_samples(records, ICU_MORTALITY, window)
    events = {
        modality: records.icu_events(modality)
        for modality in modalities
        if modality != COND
    }
    if COND in modalities:
        events[COND] = _get_raw_diagnoses(records, samples)
    return build_dataset(events, samples, window)


def get_diagnosis_roots(records: Records, samples: DataFrame) -> DataFrame:
    """Return the distinct ICD-10 roots for each sample's admission in the ``code`` column."""
    roots = group_diagnoses(extract_modality(records, samples, ICU, COND))
    return stored(roots.select("visit_id", "code").distinct())


def save_matrix(workspace: Workspace, name: str, matrix: FeatureMatrix) -> DataFrame:
    """Save a matrix with one named column per feature, and return its rows with the values in the ``cells`` array."""
    write_columns(workspace, name, *matrix)
    return matrix.rows


def _rename_visit_to_stay(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("visit_id", "stay_id")


def population_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ICU mortality study's samples by label, gender, ethnicity and insurance."""
    cohort = build_cohort(Records(spark, data_dir), ICU_MORTALITY)
    return summaries.count_by_attribute(
        select_samples(cohort, datasets.ICU_MORTALITY.series)
    )


def shape_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each modality's code count and maximum entries per sample over 48 hours, for sizing input layers."""
    records = Records(spark, data_dir)
    window = _FIRST_TWO_DAYS
    samples = read_samples(records, ICU_MORTALITY, window)
    point_events = {modality: records.icu_events(modality) for modality in (OUT, PROC)}
    point_events[CHART] = records.icu_events(CHART).filter("value IS NOT NULL")
    entries = {
        modality: bucket_presence(align_events(df, samples), window)
        for modality, df in point_events.items()
    }
    entries[MEDS] = get_drug_starts(
        filter_complete_infusions(records.icu_events(MEDS)), samples, window
    )
    entries[COND] = _get_raw_diagnoses(records, samples)
    return summaries.compute_shape_statistics(entries, window.n_buckets)


def sample_vocabularies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save token-to-ID vocabularies for ICU stays' first-day items, diagnosis roots and demographic values."""
    records = Records(spark, data_dir)
    samples = read_samples(records, ICU_MORTALITY, _FIRST_DAY)
    codes = {
        modality: align_events(records.icu_events(modality), samples)
        for modality in (CHART, MEDS, OUT, PROC)
    }
    codes[COND] = group_diagnoses(extract_modality(records, samples, ICU, COND))
    vocabulary = build_vocabulary(codes, samples=samples, attributes=ENCODED_ATTRIBUTES)
    vocabulary_df = vocabulary.with_padding([*codes, *ENCODED_ATTRIBUTES]).select(
        "kind", "id", "token"
    )
    return Workspace(spark, output_dir).write("vocabularies", vocabulary_df)


def diagnosis_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a multi-hot encoding of diagnosis roots for every adult ICU stay."""
    records = Records(spark, data_dir)
    cohort = stored(build_cohort(records, ICU_MORTALITY).select("visit_id", "hadm_id"))
    roots = get_diagnosis_roots(records, cohort)
    matrix = matrices.build_static_matrix(
        roots, cohort, build_vocabulary({COND: roots})
    )
    matrix_df = save_matrix(Workspace(spark, output_dir), "diagnosis_matrix", matrix)
    return matrix_df.selectExpr("visit_id AS stay_id", "cells AS flags")


def dynamic_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the first 24 hours of each ICU stay as a dense matrix.

    The matrix has one row per stay and 4-hour bucket, and one column per procedure, output and chart item.
    """
    dataset = build_raw_dataset(
        Records(spark, data_dir), _FIRST_DAY, (PROC, OUT, CHART)
    ).stored()
    matrix = matrices.dynamic_matrix(
        dataset.series,
        dataset.samples,
        dataset.vocabulary,
        dataset.modalities,
        dataset.n_buckets,
    )
    return _rename_visit_to_stay(
        save_matrix(Workspace(spark, output_dir), "dynamic_matrix", matrix)
    )


def build_dataset_tensors(dataset: Dataset) -> DataFrame:
    """Build the per-modality tensors for a materialized or exported dataset."""
    return matrices.build_modality_tensors(
        dataset.series,
        dataset.diagnoses,
        dataset.samples,
        dataset.vocabulary,
        dataset.modalities,
        dataset.n_buckets,
    )


def modality_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequence model inputs for the ICU long-stay dataset: a time-by-item tensor per modality and static inputs."""
    tensors = build_dataset_tensors(
        prepare_dataset(Records(spark, data_dir), datasets.ICU_LONG_STAY).stored()
    )
    return _rename_visit_to_stay(tensors).select(
        "stay_id",
        "label",
        "meds",
        "procedures",
        "outputs",
        "charts",
        "diagnoses",
        "demographics",
    )


def nested_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each ICU sample's first 48 hours of events, diagnoses, demographics and label as one nested record."""
    dataset = build_raw_dataset(
        Records(spark, data_dir), _FIRST_TWO_DAYS, (CHART, OUT, PROC, COND)
    )
    nested_df = matrices.nest_samples(
        dataset.series,
        dataset.diagnoses,
        dataset.samples,
        dataset.modalities,
        dataset.n_buckets,
    )
    signal_fields = "itemid: bigint, signal: array<int>"
    output_df = nested_df.selectExpr(
        "visit_id AS stay_id",
        "label",
        "age",
        "gender",
        "ethnicity",
        "diagnoses",
        f"CAST(charts AS array<struct<{signal_fields}, value: array<double>>>) AS charts",
        f"CAST(outputs AS array<struct<{signal_fields}>>) AS outputs",
        f"CAST(procedures AS array<struct<{signal_fields}>>) AS procedures",
    )
    return Workspace(spark, output_dir).write("nested_samples", output_df)


def padded_code_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build item-by-time chart matrices and diagnosis IDs per ICU sample, padded to the size of the largest sample."""
    dataset = build_raw_dataset(
        Records(spark, data_dir), _FIRST_TWO_DAYS, (CHART, COND)
    ).stored()
    shape_stats = summaries.compute_shape_statistics(
        {CHART: dataset.series, COND: dataset.diagnoses}, dataset.n_buckets
    )
    max_entries = dict(shape_stats.select("modality", "max_entries").collect())
    padded_df = matrices.build_padded_code_matrices(
        dataset.series,
        dataset.diagnoses,
        dataset.samples,
        dataset.vocabulary,
        max_entries,
        dataset.n_buckets,
    )
    return _rename_visit_to_stay(padded_df.drop("label"))


def build_labelled_features(dataset: Dataset, layout: str) -> DataFrame:
    """Build labelled features from a materialized dataset's time series, diagnoses and demographics.

    Demographics are one-hot encoded in the aggregate layout.
    """
    require_choice("layout", layout, design.LAYOUTS)
    features = design.build_design_matrix(
        design.LAYOUTS[layout](
            dataset.series, dataset.vocabulary, dataset.modalities, dataset.n_buckets
        ),
        design.build_diagnosis_features(dataset.diagnoses, dataset.vocabulary),
        design.DemographicEncoder.fit(
            dataset.samples, one_hot=layout == "aggregate"
        ).features(dataset.samples),
    )
    return features.cells.join(dataset.samples.select("visit_id", "label"), "visit_id")


def aggregate_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix for ICU mortality in the aggregate layout.

    Features cover the first 24 hours of events aggregated over time, diagnoses and one-hot encoded demographics.
    """
    dataset = build_raw_dataset(
        Records(spark, data_dir), _FIRST_DAY_WITH_GAP, (CHART, OUT, PROC, COND)
    ).stored()
    return _rename_visit_to_stay(build_labelled_features(dataset, "aggregate")).select(
        "stay_id", "feature", "slot", "value", "label"
    )


def concat_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix for ICU mortality in the concatenate layout.

    Features cover chart values for each time bucket of the first 24 hours, diagnoses and demographics.
    """
    dataset = build_raw_dataset(
        Records(spark, data_dir), _FIRST_DAY_WITH_GAP, (CHART, COND)
    ).stored()
    return _rename_visit_to_stay(build_labelled_features(dataset, "concatenate"))
