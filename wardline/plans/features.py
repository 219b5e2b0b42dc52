"""Extract, group, summarize, select and clean a cohort's events, with one feature table per modality."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import checkpoint_to_scratch, map_concurrently, stored
from wardline.operators import cleaning, codes, events
from wardline.operators.events import union_with_key
from wardline.operators.summaries import (
    get_frequent_codes,
    estimate_code_frequency,
    profile_event_sets,
    summarize_features,
)
from wardline.plans.cohorts import HOSPITAL_MORTALITY, ICU_MORTALITY, build_cohort
from wardline.settings import (
    CHART,
    COND,
    HOSPITAL,
    ICU,
    LAB,
    MEASUREMENT_MODALITIES,
    MEDS,
    MODALITIES,
    OUT,
    PROC,
    FeatureSettings,
    require,
)
from wardline.sources.delimited import read_source
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

FeatureTables = dict[str, DataFrame]

_ICU_EXTRACTORS = {
    CHART: events.extract_charts,
    OUT: events.extract_outputs,
    PROC: events.extract_icu_procedures,
    MEDS: events.extract_infusions,
}


def extract_modality(
    records: Records, cohort: DataFrame, grain: str, modality: str, compact: bool = True
) -> DataFrame:
    """Extract one modality for the cohort, ungrouped and in all units. ``compact`` counts duplicate diagnoses."""
    if modality == COND:
        diagnoses = records.events("diagnoses_icd")
        return events.extract_diagnoses(
            events.count_duplicate_diagnoses(diagnoses) if compact else diagnoses,
            cohort,
            records.icd_map(),
        )
    if grain == ICU:
        return _ICU_EXTRACTORS[modality](records.icu_events(modality), cohort)
    if modality == PROC:
        return events.extract_hospital_procedures(
            records.events("procedures_icd"), cohort
        )
    if modality == MEDS:
        return events.extract_prescriptions(
            records.events("prescriptions"), cohort, records.ndc_products()
        )
    return events.extract_labs(
        records.events("labevents"), records.table("admissions"), cohort
    )


def extract_measurements(
    records: Records,
    cohort: DataFrame,
    modality: str,
    carry: Sequence[str] = (),
    unused: Sequence[str] = (),
) -> DataFrame:
    """Extract the cohort's chart or lab events in all units, with a single scan of the source.

    Unit frequencies and percentiles both read the result, so it is materialized without the ``unused`` columns.
    """
    if modality == LAB:
        return events.extract_labs(
            records.events("labevents"),
            records.table("admissions"),
            cohort,
            carry,
            unused,
        )
    return stored(
        events.extract_charts(records.icu_events(CHART), cohort, carry).drop(*unused)
    )


def extract_features(
    records: Records,
    cohort: DataFrame,
    grain: str,
    settings: FeatureSettings,
    compact: bool = False,
    carry: Sequence[str] = (),
    unused: Sequence[str] = (),
    all_units: bool = False,
) -> FeatureTables:
    """Extract the configured modalities. Measurements in rare units are dropped unless ``all_units`` is set."""

    def extract(modality: str) -> DataFrame:
        if modality not in MEASUREMENT_MODALITIES:
            return extract_modality(records, cohort, grain, modality, compact)
        measurements = extract_measurements(records, cohort, modality, carry, unused)
        return (
            measurements
            if all_units
            else cleaning.keep_dominant_unit(measurements, settings.unit_cutoff).drop(
                "unit"
            )
        )

    return map_concurrently(records.spark, settings.modalities_at(grain), extract)


def _get_code_groupers(
    grain: str, settings: FeatureSettings
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    groupers = {COND: lambda df: codes.group_diagnoses(df, settings.diagnosis_grouping)}
    if grain == HOSPITAL:
        groupers[MEDS] = lambda df: codes.group_medications(df, settings.generic_drugs)
        groupers[PROC] = lambda df: codes.filter_procedure_version(
            df, settings.procedure_versions
        )
    return groupers


def group_features(
    features: FeatureTables, grain: str, settings: FeatureSettings
) -> FeatureTables:
    """Map codes to clinical groups: diagnoses at both grains, drugs and procedures at the hospital grain only."""
    groupers = _get_code_groupers(grain, settings)
    return {
        modality: groupers[modality](df) if modality in groupers else df
        for modality, df in features.items()
    }


def handle_outliers(
    features: FeatureTables, settings: FeatureSettings
) -> FeatureTables:
    """Clip or remove measurements outside their code's percentile bounds, computed over the whole cohort."""
    if settings.outliers == "keep":
        return features
    outlier_fn = (
        cleaning.clip_outliers
        if settings.outliers == "clip"
        else cleaning.remove_outliers
    )
    bounds = settings.lower_percentile, settings.upper_percentile
    return {
        modality: outlier_fn(df, *bounds) if modality in MEASUREMENT_MODALITIES else df
        for modality, df in features.items()
    }


def save_cleaning_rules(
    workspace: Workspace, fit_features: FeatureTables, settings: FeatureSettings
) -> None:
    """Fit and save ``cleaning_rules``: each measurement code's dominant unit and, if enabled, its outlier bounds."""
    cutoff = settings.unit_cutoff
    bounds = (settings.lower_percentile, settings.upper_percentile)
    for df in (
        fit_features[modality]
        for modality in MEASUREMENT_MODALITIES
        if modality in fit_features
    ):
        if settings.outliers == "keep":
            workspace.write("cleaning_rules", cleaning.find_dominant_units(df, cutoff))
        else:
            workspace.write(
                "cleaning_rules", cleaning.fit_cleaning_rules(df, cutoff, *bounds)
            )


def apply_saved_rules(
    workspace: Workspace, features: FeatureTables, settings: FeatureSettings
) -> FeatureTables:
    """Apply the workspace's ``cleaning_rules`` to measurements extracted in all units, without refitting."""

    def clean(df: DataFrame) -> DataFrame:
        return cleaning.apply_cleaning_rules(
            df, workspace.read("cleaning_rules"), settings.outliers
        ).drop("unit")

    return {
        modality: clean(df) if modality in MEASUREMENT_MODALITIES else df
        for modality, df in features.items()
    }


def prepare_features(
    records: Records,
    cohort: DataFrame,
    grain: str,
    settings: FeatureSettings,
    carry: Sequence[str] = (),
    cleaned: bool = True,
) -> FeatureTables:
    """Extract, group and optionally clean features for a dataset that does not save its feature tables."""
    require(
        not settings.selected, "selecting by code lists needs a study, which saves them"
    )
    unused = ("labevent_id", "subject_id", "start_s")
    extracted = extract_features(
        records, cohort, grain, settings, True, carry, unused, all_units=not cleaned
    )
    features = group_features(extracted, grain, settings)
    return handle_outliers(features, settings) if cleaned else features


def save_features(
    records: Records,
    workspace: Workspace,
    cohort: DataFrame,
    grain: str,
    settings: FeatureSettings,
    compact: bool = False,
    all_units: bool = False,
) -> FeatureTables:
    """Save grouped ``features/<modality>`` tables and a ``feature_profile`` of their sizes before and after grouping.

    Each modality is extracted once. Those that need grouping are first saved as ``features/<modality>_ungrouped``, so
    the profile is computed from saved tables only.
    """

    def save_modality(modality: str) -> FeatureTables:
        modality_settings = replace(settings, modalities=(modality,), selected=())
        df = extract_features(
            records, cohort, grain, modality_settings, compact, all_units=all_units
        )[modality]
        tables = {}
        if grouper := _get_code_groupers(grain, settings).get(modality):
            tables[f"{modality} ungrouped"] = ungrouped = stage.write(
                f"{modality}_ungrouped", df
            )
            df = grouper(ungrouped)
        return tables | {modality: stage.write(modality, df)}

    with workspace.new_stage("features") as stage:
        saved = map_concurrently(
            records.spark, settings.modalities_at(grain), save_modality
        )
    workspace.write_csv(
        "feature_profile", profile_event_sets(dict(ChainMap(*saved.values())))
    )
    return {modality: tables[modality] for modality, tables in saved.items()}


def save_summaries(
    workspace: Workspace,
    features: FeatureTables,
    outputs: Sequence[str] = ("summaries", "code_lists"),
) -> DataFrame:
    """Save ``summaries/<modality>`` and editable ``code_lists/<modality>`` for manual feature selection."""
    summary = checkpoint_to_scratch(summarize_features(features))

    def save_output(output: tuple[str, str]) -> None:
        output_type, modality = output
        modality_summary = summary.filter(f"modality = {modality!r}").drop("modality")
        output_df = (
            modality_summary
            if output_type == "summaries"
            else modality_summary.select("code")
        )
        workspace.write_csv(
            f"{output_type}/{modality}",
            output_df.hint("rebalance").sortWithinPartitions("code"),
        )

    map_concurrently(
        workspace.spark,
        [(output_type, modality) for output_type in outputs for modality in features],
        save_output,
    )
    return summary


def read_code_list(workspace: Workspace, modality: str) -> DataFrame:
    """Read a modality's saved code list, which may have been edited by hand."""
    return read_source(
        workspace.spark,
        workspace.location(f"code_lists/{modality}"),
        "code string",
        nullValue="\0",
    )


def filter_by_code_lists(
    workspace: Workspace, features: FeatureTables, settings: FeatureSettings
) -> FeatureTables:
    """Filter each modality in ``settings.selected`` by its code list."""
    code_lists = {
        modality: read_code_list(workspace, modality) for modality in settings.selected
    }
    return features | {
        modality: cleaning.select_features(features[modality], code_list)
        for modality, code_list in code_lists.items()
    }


def get_adult_visits(records: Records, grain: str) -> DataFrame:
    """Return adult visits with both a start and an end time, i.e. the visits in the mortality cohort."""
    cohort = build_cohort(
        records, ICU_MORTALITY if grain == ICU else HOSPITAL_MORTALITY
    )
    return stored(cohort.select("visit_id", "subject_id", "hadm_id", "start_ts"))


def _save_hospital_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None, modality: str
) -> DataFrame:
    records = Records(spark, data_dir)
    extracted = extract_features(
        records,
        get_adult_visits(records, HOSPITAL),
        HOSPITAL,
        FeatureSettings((modality,)),
    )
    return Workspace(spark, output_dir).write(
        f"extracted/{modality}", extracted[modality]
    )


def hospital_diagnosis_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult admissions' diagnoses with an ICD-10 code and root, so that both ICD versions are comparable."""
    return _save_hospital_extraction(spark, data_dir, output_dir, COND).selectExpr(
        "subject_id", "hadm_id", "code AS icd_code", "icd_version", "icd10_code", "root"
    )


def hospital_procedure_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult admissions' distinct billed procedures with their time offset from admission."""
    return _save_hospital_extraction(spark, data_dir, output_dir, PROC).selectExpr(
        "subject_id",
        "visit_id AS hadm_id",
        "code AS icd_code",
        "icd_version",
        "CAST(event_ts AS date) AS chartdate",
        "start_s AS offset_s",
    )


def hospital_medication_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult admissions' prescriptions, enriched with generic names and drug classes from the NDC product table."""
    return _save_hospital_extraction(spark, data_dir, output_dir, MEDS).selectExpr(
        "subject_id",
        "visit_id AS hadm_id",
        "code AS drug",
        "generic_name",
        "drug_classes",
        "start_s",
        "stop_s",
        "dose AS dose_val_rx",
    )


def hospital_lab_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult admissions' lab results, including those with an imputed admission id and excluding rare units."""
    return _save_hospital_extraction(spark, data_dir, output_dir, LAB).selectExpr(
        "labevent_id",
        "subject_id",
        "visit_id AS hadm_id",
        "code AS itemid",
        "event_ts AS charttime",
        "start_s AS offset_s",
        "value AS valuenum",
    )


def _union_modalities(features: FeatureTables, **dtypes: str) -> DataFrame:
    """Union all modalities with codes cast to string. Columns in ``dtypes`` are null where a modality lacks them."""

    def align_schema(df: DataFrame) -> DataFrame:
        columns = (
            name if name in df.columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in dtypes.items()
        )
        return df.selectExpr("visit_id", "CAST(code AS string) AS code", *columns)

    return union_with_key(
        {modality: align_schema(df) for modality, df in features.items()}
    )


def hospital_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Save adult admissions' diagnosis roots, generic drugs, ICD-10 procedures and labs as separate tables."""
    records = Records(spark, data_dir)
    saved = save_features(
        records,
        Workspace(spark, output_dir),
        get_adult_visits(records, HOSPITAL),
        HOSPITAL,
        settings,
    )
    return _union_modalities(
        saved, start_s="bigint", stop_s="bigint", value="double"
    ).selectExpr(
        "visit_id AS hadm_id", "modality", "code", "start_s", "stop_s", "value"
    )


def icu_feature_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Save adult ICU stays' charts, outputs, procedures, infusions and diagnosis roots as separate tables."""
    records = Records(spark, data_dir)
    saved = save_features(
        records,
        Workspace(spark, output_dir),
        get_adult_visits(records, ICU),
        ICU,
        settings,
    )
    unioned = _union_modalities(
        saved,
        start_s="bigint",
        stop_s="bigint",
        value="double",
        rate="double",
        order_id="bigint",
    )
    return unioned.selectExpr(
        "visit_id AS stay_id",
        "modality",
        "code",
        "start_s",
        "stop_s",
        "value",
        "rate",
        "order_id AS orderid",
    )


def _summarize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, grain: str
) -> DataFrame:
    records = Records(spark, data_dir)
    settings = FeatureSettings()
    features = prepare_features(
        records, get_adult_visits(records, grain), grain, settings
    )
    return save_summaries(Workspace(spark, output_dir), features)


def hospital_feature_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the frequency and zero-value rate of each hospital code, with code lists for feature selection."""
    return _summarize_features(spark, data_dir, output_dir, HOSPITAL)


def icu_feature_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the frequency and zero-value rate of each ICU code, with code lists for feature selection."""
    return _summarize_features(spark, data_dir, output_dir, ICU).drop("missing_pct")


def save_selection(workspace: Workspace, selected: FeatureTables) -> FeatureTables:
    """Save ``selected/<modality>`` tables and a ``selection_report`` of their row counts."""
    saved = workspace.write_stage("selected", selected)
    counts = {
        modality: df.selectExpr(f"coalesce({events.event_count_sql(df)}, 0) AS n_rows")
        for modality, df in saved.items()
    }
    workspace.write_csv("selection_report", union_with_key(counts))
    return saved


def _union_code_events(features: FeatureTables, visit_id_alias: str) -> DataFrame:
    unioned = _union_modalities(features, event_ts="timestamp_ntz")
    return unioned.selectExpr(
        f"visit_id AS {visit_id_alias}", "modality", "code", "event_ts AS event_time"
    )


def build_hospital_code_lists(
    records: Records,
    features: FeatureTables,
    cohort: DataFrame,
    min_visit_pct: float = 1,
) -> FeatureTables:
    """Build a code list for each hospital modality.

    Diagnosis roots and lab items come from the user-supplied lists. Drugs and procedures are included if they occur in
    at least ``min_visit_pct`` percent of the cohort's visits.
    """
    min_visits = math.ceil(cohort.count() * min_visit_pct / 100)
    code_lists = {
        modality: get_frequent_codes(features[modality], min_visits)
        for modality in (MEDS, PROC)
    }
    code_lists |= {LAB: records.code_list("item"), COND: records.code_list("diagnosis")}
    return {
        modality: code_list.dropna().hint("rebalance")
        for modality, code_list in code_lists.items()
    }


def icu_feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save adult ICU stays' raw events filtered by the user-supplied code lists, with row counts per modality."""
    records = Records(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    cohort = get_adult_visits(records, ICU)

    def select_events(modality: str) -> DataFrame:
        if modality == COND:
            roots = codes.group_diagnoses(
                extract_modality(records, cohort, ICU, COND, compact=False)
            )
            return cleaning.select_features(roots, records.code_list("diagnosis"))
        matching_events = cleaning.select_features(
            records.icu_events(modality), records.code_list("item")
        )
        return matching_events.join(cohort, "visit_id", "left_semi")

    saved = save_selection(
        workspace, {modality: select_events(modality) for modality in MODALITIES[ICU]}
    )
    return _union_code_events(saved, "stay_id")


def hospital_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    code_lists: FeatureTables | None = None,
) -> DataFrame:
    """Save adult admissions' diagnosis roots, drugs, procedures and lab results, filtered by code lists.

    ``code_lists`` maps any modality to a ``code`` table that overrides its default from ``build_hospital_code_lists``.
    """
    records = Records(spark, data_dir)
    settings = FeatureSettings()
    cohort = get_adult_visits(records, HOSPITAL)
    features = group_features(
        extract_features(records, cohort, HOSPITAL, settings), HOSPITAL, settings
    )
    merged_lists = build_hospital_code_lists(records, features, cohort) | (
        code_lists or {}
    )
    selected = map_concurrently(
        spark,
        merged_lists,
        lambda modality: cleaning.select_features(
            features[modality], stored(merged_lists[modality])
        ),
    )
    return _union_code_events(
        save_selection(Workspace(spark, output_dir), selected), "hadm_id"
    )


def clip_chart_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lower: float = 0,
    upper: float = 98,
) -> DataFrame:
    """Save adult ICU stays' chart values, clipped to per-item percentiles so data entry errors don't skew a model."""
    records = Records(spark, data_dir)
    settings = FeatureSettings(
        (CHART,), outliers="clip", lower_percentile=lower, upper_percentile=upper
    )
    charts = extract_features(
        records, get_adult_visits(records, ICU), ICU, settings, unused=["event_ts"]
    )
    saved = Workspace(spark, output_dir).write(
        f"cleaned/{CHART}", handle_outliers(charts, settings)[CHART]
    )
    return saved.selectExpr(
        "visit_id AS stay_id",
        "code AS itemid",
        "start_s AS offset_s",
        "value AS valuenum",
    )


def remove_lab_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lower: float = 0,
    upper: float = 98,
) -> DataFrame:
    """Save lab results recorded with an adult admission's id, dropping values outside each test's percentile bounds."""
    records = Records(spark, data_dir)
    settings = FeatureSettings(
        (LAB,), outliers="remove", lower_percentile=lower, upper_percentile=upper
    )
    labs = records.events("labevents").join(
        get_adult_visits(records, HOSPITAL), "visit_id", "left_semi"
    )
    saved = Workspace(spark, output_dir).write(
        f"cleaned/{LAB}", handle_outliers({LAB: labs}, settings)[LAB]
    )
    return saved.selectExpr(
        "labevent_id",
        "visit_id AS hadm_id",
        "code AS itemid",
        "event_ts AS charttime",
        "value AS valuenum",
    )


def _build_diagnosis_code_sets(extracted: DataFrame) -> FeatureTables:
    diagnoses = stored(extracted.drop("subject_id", "hadm_id"))
    return {
        **{
            f"ICD{version}": diagnoses.filter(f"icd_version = {version}")
            for version in (9, 10)
        },
        "CONVERTED": diagnoses.selectExpr("visit_id", "icd10_code AS code", "repeats"),
        "ROOT": diagnoses.selectExpr("visit_id", "root AS code", "repeats"),
    }


def icu_extraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted ICU rows, stays and codes, showing how ICD conversion and grouping reduce the diagnosis codes."""
    records = Records(spark, data_dir)
    cohort = get_adult_visits(records, ICU)
    code_sets = {
        modality: extract_modality(records, cohort, ICU, modality)
        for modality in MODALITIES[ICU]
    }
    code_sets |= _build_diagnosis_code_sets(code_sets.pop(COND))
    return profile_event_sets(code_sets, "code_set").selectExpr(
        "code_set", "n_rows", "n_visits AS n_stays", "n_codes"
    )


def hospital_extraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted hospital rows, admissions and codes, by ICD version and before and after grouping."""
    records = Records(spark, data_dir)
    cohort = get_adult_visits(records, HOSPITAL)
    extracted = {
        modality: extract_modality(records, cohort, HOSPITAL, modality)
        for modality in MODALITIES[HOSPITAL]
    }
    code_sets = {
        LAB: extracted[LAB],
        "DRUG": extracted[MEDS],
        "GENERIC": extracted[MEDS].selectExpr("visit_id", "generic_name AS code"),
        **{
            f"PROC{version}": codes.filter_procedure_version(extracted[PROC], [version])
            for version in (9, 10)
        },
        **_build_diagnosis_code_sets(extracted[COND]),
    }
    profile = profile_event_sets(code_sets, "code_set")
    return profile.selectExpr(
        "code_set", "n_rows", "n_visits AS n_admissions", "n_codes"
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles for every raw chart item in a single pass, to help choose outlier bounds and bin edges."""
    percentiles = (2, 25, 50, 75, 98)
    estimates = cleaning.estimate_percentiles(
        Records(spark, data_dir).events("chartevents"), percentiles
    )
    return estimates.selectExpr(
        "*", "posexplode(percentiles) AS (position, estimate)"
    ).selectExpr(
        "code AS itemid",
        f"array{percentiles}[position] AS percentile",
        "n_values",
        "estimate",
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate visits per code in the raw event tables, to size an extraction before running it."""
    records = Records(spark, data_dir)
    tables = {
        name: records.events(name)
        for name in ("chartevents", "icu_events", "labevents", "procedures_icd")
    }
    tables["diagnoses_icd"] = records.events("diagnoses_icd").withColumnRenamed(
        "hadm_id", "visit_id"
    )
    return union_with_key(
        {name: estimate_code_frequency(df) for name, df in tables.items()}, "table_name"
    )
