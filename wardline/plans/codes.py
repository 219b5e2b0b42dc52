"""Code lookup jobs: code titles, generic drug names, and admission search by disease."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import codes
from wardline.operators.events import union_with_key
from wardline.settings import COND, LAB, PROC
from wardline.sources.records import Records


def describe_coded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses, procedures and lab results with titles joined from their dictionary tables."""
    records = Records(spark, data_dir)
    sources = {
        COND: ("diagnoses_icd", "diagnosis"),
        PROC: ("procedures_icd", "procedure"),
        LAB: ("labevents", "item"),
    }

    def read_admission_events(table: str) -> DataFrame:
        return records.events(table).withColumnRenamed("visit_id", "hadm_id")

    enriched = {
        modality: codes.add_code_titles(
            read_admission_events(table), records.dictionary(kind)
        )
        for modality, (table, kind) in sources.items()
    }
    return union_with_key(enriched).select(
        "modality", "subject_id", "hadm_id", "code", "icd_version", "title"
    )


def generic_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prescriptions, with a generic name where the hyphenated NDC matches a known product."""
    records = Records(spark, data_dir)
    enriched = codes.add_generic_drug_names(
        records.table("prescriptions"), records.ndc_products()
    )
    return enriched.select(
        "subject_id", "hadm_id", "starttime", "drug", "ndc", "generic_name"
    )


def search_disease_cohort(
    spark: SparkSession,
    data_dir: str,
    code_prefixes: Sequence[str] = ("I50",),
    names: Sequence[str] = ("kidney",),
) -> DataFrame:
    """Return the matching admissions and their matching codes for each code prefix and disease name."""
    records = Records(spark, data_dir)
    diagnoses = records.events("diagnoses_icd")
    titles = records.dictionary("diagnosis")
    matches = {
        prefix: codes.search_cohort(diagnoses, titles, code_prefixes=[prefix])
        for prefix in code_prefixes
    }
    matches |= {
        name: codes.search_cohort(diagnoses, titles, name=name) for name in names
    }
    return union_with_key(matches, "search")
