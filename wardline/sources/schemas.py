"""Source table schemas and their column mappings to the common event schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

SCHEMAS = {
    "patients": (
        "subject_id bigint, gender string, anchor_age int, anchor_year int, anchor_year_group string, dod date"
    ),
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
        "deathtime timestamp_ntz, insurance string, race string, hospital_expire_flag int"
    ),
    "icustays": (
        "stay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string, last_careunit string, "
        "intime timestamp_ntz, outtime timestamp_ntz, los double"
    ),
    "chartevents": (
        "stay_id bigint, charttime timestamp_ntz, storetime timestamp_ntz, itemid bigint, valuenum double, "
        "valueuom string"
    ),
    "icu_events": (
        "stay_id bigint, subject_id bigint, hadm_id bigint, kind string, itemid bigint, starttime timestamp_ntz, "
        "endtime timestamp_ntz, rate double, amount double, orderid bigint"
    ),
    "labevents": (
        "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, "
        "storetime timestamp_ntz, value string, valuenum double, valueuom string, flag string"
    ),
    "prescriptions": (
        "subject_id bigint, hadm_id bigint, starttime timestamp_ntz, stoptime timestamp_ntz, drug_type string, "
        "drug string, ndc string, dose_val_rx string"
    ),
    "diagnoses_icd": "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int",
    "procedures_icd": (
        "subject_id bigint, hadm_id bigint, seq_num int, chartdate date, icd_code string, icd_version int"
    ),
    "clinical_notes": (
        "note_id string, subject_id bigint, hadm_id bigint, note_type string, charttime timestamp_ntz, text string"
    ),
    "predictions": (
        "sample_id bigint, fold int, label int, prob double, logit double, ethnicity string, gender string, "
        "age int, insurance string"
    ),
    "code_lookup": (
        "line_no bigint, kind string, code string, icd_version int, itemid bigint, title string, icd10cm string, "
        "pharm_classes string"
    ),
}

EVENT_COLUMNS = {
    "chartevents": (
        "stay_id AS visit_id",
        "itemid AS code",
        "charttime AS event_ts",
        "valuenum AS value",
        "valueuom AS unit",
    ),
    "icu_events": (
        "stay_id AS visit_id",
        "subject_id",
        "hadm_id",
        "kind",
        "itemid AS code",
        "starttime AS event_ts",
        "endtime AS stop_ts",
        "amount AS value",
        "rate",
        "orderid AS order_id",
    ),
    "labevents": (
        "labevent_id",
        "subject_id",
        "hadm_id AS visit_id",
        "itemid AS code",
        "charttime AS event_ts",
        "valuenum AS value",
        "valueuom AS unit",
    ),
    "prescriptions": (
        "subject_id",
        "hadm_id AS visit_id",
        "drug AS code",
        "starttime AS event_ts",
        "stoptime AS stop_ts",
        "ndc",
        "dose_val_rx AS dose",
    ),
    "diagnoses_icd": ("subject_id", "hadm_id", "icd_code AS code", "icd_version"),
    "procedures_icd": (
        "subject_id",
        "hadm_id AS visit_id",
        "seq_num",
        "icd_code AS code",
        "icd_version",
        "CAST(chartdate AS timestamp_ntz) AS event_ts",
    ),
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema, like those in ``SCHEMAS``, into a mapping of column name to SQL type."""
    return dict(column.split() for column in schema.split(","))


def nan_to_null(df: DataFrame, schema: str) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise pass comparisons."""
    column_types = parse_column_types(schema)
    if "double" not in column_types.values():
        return df
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if column_types[name] == "double" else name
            for name in column_types
        )
    )


def to_event_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Project a batch or streaming source table to the common event schema used by the operators."""
    return df.selectExpr(*EVENT_COLUMNS[table_name])
