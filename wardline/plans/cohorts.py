"""Cohort jobs: select the visits for a study and label each with its outcome."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import map_concurrently, run_concurrently, stored
from wardline.operators import cohorts
from wardline.operators.cohorts import rename_to_source_columns
from wardline.operators.events import union_with_key
from wardline.operators.splits import ordered_split, random_split, year_split
from wardline.operators.summaries import summarize_cohort
from wardline.settings import (
    CHRONIC_DISEASES,
    DEMOGRAPHIC_COLUMNS,
    HOSPITAL,
    ICU,
    CohortSettings,
    StudySettings,
    require,
)
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

ICU_MORTALITY = CohortSettings(ICU, "mortality")
ICU_READMISSION = CohortSettings(ICU, "readmission", 30)
ICU_LONG_STAY = CohortSettings(ICU, "length_of_stay", 3)
HOSPITAL_MORTALITY = CohortSettings(HOSPITAL, "mortality")
HOSPITAL_READMISSION = CohortSettings(HOSPITAL, "readmission", 30)
HOSPITAL_LONG_STAY = CohortSettings(HOSPITAL, "length_of_stay", 7)

_COHORT_COLUMNS = (
    "visit_id",
    "subject_id",
    "hadm_id",
    "start_ts",
    "end_ts",
    *DEMOGRAPHIC_COLUMNS,
)


def read_visits(records: Records, grain: str, min_age: int = 18) -> DataFrame:
    """Read unlabelled visits at the given grain."""
    stays = records.table("icustays") if grain == ICU else None
    return cohorts.build_visits(
        records.table("patients"), records.table("admissions"), stays, min_age
    )


def _find_disease_admissions(
    records: Records, configs: Sequence[CohortSettings]
) -> DataFrame | None:
    """Find admissions matching any cohort's phenotype or disease filter in a single scan of the diagnoses."""
    patterns = sorted(
        {
            pattern
            for config in configs
            for pattern in (config.phenotype, config.disease)
            if pattern
        }
    )
    if not patterns:
        return None
    disease_regex = "|".join(f"(?:{pattern})" for pattern in patterns)
    return stored(
        cohorts.find_diagnosed_admissions(
            records.events("diagnoses_icd"), records.icd_map(), disease_regex
        )
    )


def _label_visits(
    records: Records,
    visits: DataFrame,
    diagnosed: DataFrame | None,
    settings: CohortSettings,
) -> DataFrame:
    if settings.task == "mortality":
        return cohorts.label_mortality(visits)
    if settings.task == "length_of_stay":
        return cohorts.label_length_of_stay(visits, settings.days)
    eligible_visits = cohorts.filter_readmission_eligible(visits, settings.grain)
    if settings.phenotype:
        labelled = cohorts.label_phenotype(
            eligible_visits, diagnosed, settings.phenotype, settings.days
        )
    else:
        labelled = cohorts.label_readmission(eligible_visits, settings.days)
    if settings.drop_censored:
        flagged = cohorts.flag_censored(
            labelled, records.table("patients"), settings.days
        )
        return flagged.filter("NOT censored").select(labelled.columns)
    return labelled


def _apply_disease_filter(
    cohort: DataFrame, diagnosed: DataFrame | None, settings: CohortSettings
) -> DataFrame:
    return (
        cohorts.filter_by_disease(cohort, diagnosed, settings.disease)
        if settings.disease
        else cohort
    )


def build_cohort(records: Records, settings: CohortSettings) -> DataFrame:
    """Build the labelled cohort defined by ``settings``."""
    diagnosed = _find_disease_admissions(records, [settings])
    visits = read_visits(records, settings.grain, settings.min_age)
    return _apply_disease_filter(
        _label_visits(records, visits, diagnosed, settings), diagnosed, settings
    )


def split_cohort(
    records: Records, study: StudySettings, cohort: DataFrame | None = None
) -> DataFrame:
    """Filter a study's cohort to visits with valid timestamps and assign each a ``split``."""
    require(study.split.by is not None, "the settings name no split")
    visits = cohorts.filter_timed_visits(
        build_cohort(records, study.cohort) if cohort is None else cohort
    )
    if study.split.by == "year":
        return year_split(visits, records.table("patients"), study.split.test_from)
    if study.split.by == "random":
        return random_split(stored(visits), seed=study.split.seed, key="subject_id")
    return ordered_split(stored(visits))


def save_cohorts(
    records: Records, workspace: Workspace, configs: Sequence[CohortSettings]
) -> dict[CohortSettings, DataFrame]:
    """Save each cohort to ``cohorts/<name>/visits``, along with its ``summary`` and any invalid visits (``set_aside``).

    Cohorts with the same grain and minimum age reuse one join of the source tables. Cohorts that differ only in their
    disease filter also reuse the same labels.
    """
    spark = records.spark
    diagnosed = _find_disease_admissions(records, configs)

    def build_once_per_key(keys: list, build) -> dict:
        return map_concurrently(
            spark,
            set(keys),
            lambda key: stored(build(key)) if keys.count(key) > 1 else build(key),
        )

    visits = build_once_per_key(
        [(config.grain, config.min_age) for config in configs],
        lambda key: read_visits(records, *key),
    )
    labelled = build_once_per_key(
        [config.for_any_disease() for config in configs],
        lambda config: _label_visits(
            records, visits[config.grain, config.min_age], diagnosed, config
        ),
    )

    def save_outputs(settings: CohortSettings) -> DataFrame:
        folder = workspace / f"cohorts/{settings.name}"

        def save_visits() -> DataFrame:
            cohort = folder.write(
                "visits",
                _apply_disease_filter(
                    labelled[settings.for_any_disease()], diagnosed, settings
                ),
            )
            folder.write_csv("summary", summarize_cohort(cohort))
            return cohort

        def save_invalid_visits() -> None:
            if settings.task != "readmission":
                all_visits = visits[settings.grain, settings.min_age]
                folder.write(
                    "set_aside", cohorts.find_invalid_visits(all_visits, settings.task)
                )

        return run_concurrently(spark, save_visits, save_invalid_visits)[0]

    return map_concurrently(spark, configs, save_outputs)


def _save_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: CohortSettings,
    *extra_exprs: str,
) -> DataFrame:
    cohort = save_cohorts(
        Records(spark, data_dir), Workspace(spark, output_dir), [settings]
    )[settings]
    return rename_to_source_columns(
        cohort.selectExpr(*_COHORT_COLUMNS, *extra_exprs, "label"), settings.grain
    )


def icu_mortality_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult ICU stays, labelled by death during the stay."""
    return _save_cohort(spark, data_dir, output_dir, ICU_MORTALITY, "dod")


def hospital_mortality_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult admissions, labelled by death during the admission."""
    return _save_cohort(spark, data_dir, output_dir, HOSPITAL_MORTALITY, "dod")


def icu_readmission_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult ICU stays ending in a live discharge, labelled by another such stay within 30 days."""
    return _save_cohort(spark, data_dir, output_dir, ICU_READMISSION)


def hospital_readmission_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult admissions ending in a live discharge, labelled by another such admission within 30 days."""
    return _save_cohort(spark, data_dir, output_dir, HOSPITAL_READMISSION)


def icu_long_stay_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult ICU stays, labelled by whether the reported length of stay exceeds three days."""
    return _save_cohort(spark, data_dir, output_dir, ICU_LONG_STAY)


def hospital_long_stay_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult admissions, labelled by whether the length of stay in whole days exceeds seven."""
    return _save_cohort(
        spark, data_dir, output_dir, HOSPITAL_LONG_STAY, "CAST(los AS int) AS los_days"
    )


def _save_disease_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    configs: dict[str, CohortSettings],
) -> DataFrame:
    saved_cohorts = save_cohorts(
        Records(spark, data_dir), Workspace(spark, output_dir), list(configs.values())
    )
    cohorts_by_disease = {
        disease: rename_to_source_columns(
            saved_cohorts[settings].select(*_COHORT_COLUMNS, "label"), settings.grain
        )
        for disease, settings in configs.items()
    }
    return union_with_key(cohorts_by_disease, "disease")


def disease_recurrence_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an admission cohort per chronic disease, labelled by 30-day readmission with the same disease."""
    configs = {
        root: CohortSettings(HOSPITAL, "readmission", 30, phenotype=root)
        for root in CHRONIC_DISEASES
    }
    return _save_disease_cohorts(spark, data_dir, output_dir, configs)


def disease_filtered_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an ICU cohort per chronic disease, labelled by 30-day all-cause ICU readmission."""
    configs = {
        root: CohortSettings(ICU, "readmission", 30, disease=root)
        for root in CHRONIC_DISEASES
    }
    return _save_disease_cohorts(spark, data_dir, output_dir, configs)


def all_standard_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mortality and the 30, 60 and 120-day readmission cohorts at both grains, and return their summaries."""
    tasks = [
        ("mortality", 0),
        ("readmission", 30),
        ("readmission", 60),
        ("readmission", 120),
    ]
    configs = [
        CohortSettings(grain, task, days)
        for grain in (ICU, HOSPITAL)
        for task, days in tasks
    ]
    saved_cohorts = save_cohorts(
        Records(spark, data_dir), Workspace(spark, output_dir), configs
    )
    summaries = (
        summarize_cohort(cohort).selectExpr(
            f"'{config.grain}' AS grain",
            f"'{config.task}' AS task",
            f"{config.days} AS gap_days",
            "*",
        )
        for config, cohort in saved_cohorts.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def invalid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adult visits that cannot be labelled for mortality or length of stay, with the reason for each."""
    records = Records(spark, data_dir)

    def find_invalid_for_grain(grain: str) -> DataFrame:
        visits = read_visits(records, grain)
        return union_with_key(
            {
                task: cohorts.find_invalid_visits(visits, task)
                for task in ("mortality", "length_of_stay")
            },
            "task",
        )

    invalid = union_with_key(
        {grain: find_invalid_for_grain(grain) for grain in (ICU, HOSPITAL)}, "grain"
    )
    return invalid.select("grain", "task", "visit_id", "subject_id", "reason")


def censored_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's 30-day readmission label, flagging negatives that may be right-censored."""
    records = Records(spark, data_dir)
    cohort = build_cohort(records, HOSPITAL_READMISSION)
    flagged = cohorts.flag_censored(
        cohort, records.table("patients"), HOSPITAL_READMISSION.days
    )
    return flagged.select(
        "hadm_id", "subject_id", "birth_year", "min_valid_year", "label", "censored"
    )


def stay_death_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ICU stays with the patient's age at ICU admission and in-hospital and in-unit mortality flags."""
    records = Records(spark, data_dir)
    stays = cohorts.join_stay_demographics(
        records.table("icustays"),
        records.table("admissions"),
        records.table("patients"),
    )
    return cohorts.add_mortality_flags(stays).select(
        "stay_id",
        "subject_id",
        "hadm_id",
        "first_careunit",
        "last_careunit",
        "gender",
        "ethnicity",
        "age",
        "mortality_inhospital",
        "mortality_inunit",
    )
