"""Jobs that split, sample and encode adult admissions for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import run_concurrently, stored
from wardline.operators import design, splits
from wardline.plans.cohorts import HOSPITAL_MORTALITY, build_cohort
from wardline.settings import DEMOGRAPHIC_COLUMNS
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace


def _load_admissions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return stored(
        build_cohort(Records(spark, data_dir), HOSPITAL_MORTALITY).select(
            "visit_id", *columns
        )
    )


def assign_folds(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Assign equal-sized cross-validation folds by admission and by patient. Patient folds prevent leakage."""
    samples = _load_admissions(spark, data_dir, "subject_id")
    visit_folds, patient_folds = run_concurrently(
        spark,
        lambda: splits.generate_folds(samples, k, seed),
        lambda: splits.generate_folds(
            samples, k, seed, key="subject_id"
        ).withColumnRenamed("fold", "patient_fold"),
    )
    joined = samples.join(visit_folds, "visit_id").join(patient_folds, "subject_id")
    return joined.selectExpr(
        "visit_id AS hadm_id", "subject_id", "fold", "patient_fold"
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Save a class-balanced mortality training set, and return the number of copies of each admission."""
    balanced = splits.oversample_minority(
        _load_admissions(spark, data_dir, "label"), seed
    )
    saved = Workspace(spark, output_dir).write("balanced_samples", balanced)
    return saved.groupBy("visit_id", "label").count().toDF("hadm_id", "label", "copies")


def training_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 200, seed: int = 0
) -> DataFrame:
    """Randomly hold out test and validation admissions, and assign the rest to full training batches."""
    split_samples = splits.random_split(
        _load_admissions(spark, data_dir), seed=seed, valid_of_rest=True
    )
    batched = splits.assign_batches(
        split_samples, batch_size, seed, among="split = 'train'"
    )
    return batched.selectExpr("visit_id AS hadm_id", "split", "batch")


def encode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every admission's demographics as ids and one-hot vectors, fitting on the training split only."""
    samples = splits.ordered_split(
        _load_admissions(spark, data_dir, *DEMOGRAPHIC_COLUMNS)
    )
    return design.encode_demographics(
        samples.filter("split = 'train'"), samples
    ).selectExpr(
        "visit_id AS hadm_id",
        "split",
        "age",
        "gender_id",
        "ethnicity_id",
        "insurance_id",
        "one_hot",
    )
