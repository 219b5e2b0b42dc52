"""Diagnosis, procedure and drug codes: conversion, grouping and search.

Mapping tables are deduplicated to one row per key before being joined to the events. The joins use no hints, since
Spark broadcasts the tables automatically as long as their files are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower

from wardline.functions.codes import (
    dose_number,
    drug_classes,
    drug_name,
    product_key_from_product_code,
    product_key_from_package_code,
)
from wardline.settings import require, require_choice

_DIAGNOSIS_CODE_COLUMNS = {"raw": "code", "converted": "icd10_code", "root": "root"}


def add_code_titles(events_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add each event's ``title``, joining billed codes on ICD version as well. Unmatched events are dropped."""
    return events_df.join(
        dictionary_df,
        [key for key in ("code", "icd_version") if key in dictionary_df.columns],
    )


def convert_icd(
    diagnoses_df: DataFrame, icd_map_df: DataFrame, by_root: bool = True
) -> DataFrame:
    """Add ``icd10_code`` and its three-character ``root``.

    ICD-9 codes use the first mapping row that matches their first three characters, or the full code if ``by_root``
    is false. Unmatched ICD-9 codes map to null. Other versions pass through.
    """
    lookup_df = icd_map_df.groupBy(expr("code AS icd9_key")).agg(
        expr("min_by(icd10cm, map_order) AS mapped")
    )
    join_key_sql = f"IF(icd_version = 9, {'left(code, 3)' if by_root else 'code'}, NULL) AS icd9_key"
    icd10_sql = "IF(icd_version = 9, mapped, code)"
    return (
        diagnoses_df.selectExpr("*", join_key_sql)
        .join(lookup_df, "icd9_key", "left")
        .selectExpr(
            *diagnoses_df.columns,
            f"{icd10_sql} AS icd10_code",
            f"left({icd10_sql}, 3) AS root",
        )
    )


def group_diagnoses(diagnoses_df: DataFrame, mode: str = "root") -> DataFrame:
    """Set ``code`` to the ``raw``, ``converted`` or ``root`` code from ``convert_icd``, dropping null codes."""
    require_choice("mode", mode, _DIAGNOSIS_CODE_COLUMNS)
    recoded_df = diagnoses_df.withColumn("code", col(_DIAGNOSIS_CODE_COLUMNS[mode]))
    return recoded_df.drop("icd_version", "icd10_code", "root").filter(
        "code IS NOT NULL"
    )


def filter_procedure_version(
    procedures_df: DataFrame, versions: Sequence[int] = (10,)
) -> DataFrame:
    """Keep the billed procedures of the given ICD versions."""
    return procedures_df.filter(col("icd_version").isin(*versions)).filter(
        "code IS NOT NULL AND event_ts IS NOT NULL"
    )


def normalize_drug_names(prescriptions_df: DataFrame) -> DataFrame:
    """Normalize the case and surrounding whitespace of the prescribed drug names in ``code``."""
    return prescriptions_df.withColumn("code", drug_name("code"))


def map_ndc(
    prescriptions_df: DataFrame, products_df: DataFrame, every_name: bool = True
) -> DataFrame:
    """Look up ``generic_name`` and ``drug_classes`` by NDC package code. Unmatched prescriptions are dropped.

    A product with several generic names yields one row per name, or only the first listed if ``every_name`` is false.
    """
    mappings_df = products_df.select(
        product_key_from_product_code("code").alias("product"),
        "map_order",
        expr("coalesce(lower(title), '') AS generic_name"),
        drug_classes("pharm_classes").alias("drug_classes"),
    )
    lookup_df = (
        mappings_df.groupBy(["product", "generic_name"] if every_name else ["product"])
        .agg(expr("min_by(struct(generic_name, drug_classes), map_order) AS line"))
        .select("product", "line.*")
    )
    return (
        prescriptions_df.withColumn("product", product_key_from_package_code("ndc"))
        .join(lookup_df, "product")
        .drop("product")
    )


def add_generic_drug_names(
    prescriptions_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Add the first listed ``generic_name`` for the first two segments of a hyphenated NDC, or null if unmatched."""
    lookup_df = products_df.groupBy(expr("code AS product")).agg(
        expr("min_by(title, map_order) AS generic_name")
    )
    keyed_df = prescriptions_df.selectExpr(
        "*", "substring_index(ndc, '-', 2) AS product"
    )
    return keyed_df.join(lookup_df, "product", "left").drop("product")


def group_medications(prescriptions_df: DataFrame, generic: bool = True) -> DataFrame:
    """Use the generic or prescribed drug name as ``code``, and parse the dose into ``value``.

    Rows missing a name, dose or either timestamp are dropped. Doses that are not a single number get a null ``value``.
    """
    coded_df = (
        prescriptions_df.withColumn("code", col("generic_name"))
        if generic
        else prescriptions_df
    )
    return (
        coded_df.filter(
            "code != '' AND dose != '' AND event_ts IS NOT NULL AND stop_ts IS NOT NULL"
        )
        .withColumn("value", dose_number("dose"))
        .drop("ndc", "dose", "generic_name", "drug_classes")
    )


def _starts_with_any(prefixes: Sequence[str]) -> Column:
    return reduce(or_, map(col("code").startswith, prefixes), lit(False))


def exclude_code_prefixes(events_df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Drop events whose code starts with any of the given literal prefixes."""
    return events_df.filter(~_starts_with_any(prefixes))


def search_cohort(
    diagnoses_df: DataFrame,
    dictionary_df: DataFrame,
    code_prefixes: Sequence[str] = (),
    name: str | None = None,
) -> DataFrame:
    """Return each admission's sorted ``codes`` that match a prefix or whose title contains ``name``, ignoring case."""
    require(
        bool(code_prefixes or name),
        "give code prefixes or a disease name to search for",
    )
    match_dfs = []
    if code_prefixes:
        match_dfs.append(diagnoses_df.filter(_starts_with_any(code_prefixes)))
    if name:
        title_matches_df = dictionary_df.filter(
            lower("title").contains(lower(lit(name)))
        )
        match_dfs.append(
            diagnoses_df.join(title_matches_df, ["code", "icd_version"], "left_semi")
        )
    all_matches_df = reduce(DataFrame.unionByName, match_dfs)
    return all_matches_df.groupBy("hadm_id").agg(
        expr("sort_array(collect_set(code)) AS codes")
    )
