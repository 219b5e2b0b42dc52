"""Build model inputs from the drugs, procedures, labs and diagnoses of hospital admissions.

Features are ordered as drugs, procedures, then labs. Drug and procedure codes sort by code point, and labs sort
numerically by item ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.matrices import nest_samples
from wardline.operators.tokens import MAX_LENGTH
from wardline.plans.datasets import (
    HOSPITAL_MORTALITY,
    HOSPITAL_READMISSION,
    prepare_dataset,
)
from wardline.plans.model_inputs import build_dataset_tensors, build_labelled_features
from wardline.plans.tokens import save_token_sequences
from wardline.settings import HOSPITAL, MODALITIES, FeatureSettings
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

_ID_AND_LABEL_COLUMNS = ("visit_id AS hadm_id", "label")


def hospital_design_matrix(
    spark: SparkSession, data_dir: str, layout: str = "concatenate"
) -> DataFrame:
    """Build the sparse design matrix for hospital readmission.

    Features cover the last 72 hours of events (hourly or aggregated), diagnoses and demographics.
    """
    dataset = prepare_dataset(Records(spark, data_dir), HOSPITAL_READMISSION).stored()
    return build_labelled_features(dataset, layout).withColumnRenamed(
        "visit_id", "hadm_id"
    )


def hospital_modality_tensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a time-by-code tensor per modality and static inputs for hospital mortality, and save the vocabularies."""
    dataset = prepare_dataset(Records(spark, data_dir), HOSPITAL_MORTALITY).stored()
    Workspace(spark, output_dir).write("vocabularies", dataset.vocabulary_table())
    return build_dataset_tensors(dataset).selectExpr(
        *_ID_AND_LABEL_COLUMNS,
        "meds",
        "procedures",
        "labs",
        "diagnoses",
        "demographics",
    )


def hospital_nested_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each hospital mortality sample's time series, diagnoses, demographics and label as one nested record."""
    dataset = prepare_dataset(Records(spark, data_dir), HOSPITAL_MORTALITY)
    nested_df = nest_samples(
        dataset.series,
        dataset.diagnoses,
        dataset.samples,
        dataset.modalities,
        dataset.n_buckets,
    )
    labs_expr = "sort_array(CAST(labs AS array<struct<itemid: bigint, signal: array<int>, value: array<double>>>)) AS labs"
    output_df = nested_df.selectExpr(
        *_ID_AND_LABEL_COLUMNS,
        "age",
        "gender",
        "ethnicity",
        "diagnoses",
        "meds",
        "procedures",
        labs_expr,
    )
    return Workspace(spark, output_dir).write("nested_samples", output_df)


def hospital_token_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    modalities: Sequence[str] = MODALITIES[HOSPITAL],
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Save hospital mortality samples as token sequences for the given modalities, flagging any that are too long."""
    study = replace(HOSPITAL_MORTALITY, features=FeatureSettings(tuple(modalities)))
    dataset = prepare_dataset(Records(spark, data_dir), study)
    sequences = save_token_sequences(dataset, Workspace(spark, output_dir), max_length)
    return sequences.withColumnRenamed("visit_id", "hadm_id")
