"""DuckDB SQL reference queries for the feature jobs."""

from wardline.plans.cohorts_sql import (
    CONVERTED_DIAGNOSES,
    HOSPITAL_MORTALITY_LABELS,
    ICU_MORTALITY_LABELS,
    union_all,
)

BEDSIDE_EVENTS = """(
    SELECT * REPLACE (if(isnan(rate), NULL, rate) AS rate, if(isnan(amount), NULL, amount) AS amount)
    FROM icu_events)"""
DRUG_NAME = r"replace(regexp_replace(lower(coalesce(drug, '')), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), ' ', '_')"
DOSE = r"""CASE WHEN regexp_full_match(dose_val_rx, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trim(dose_val_rx)::DOUBLE END"""
NDC_PRODUCT_CODE = "CASE WHEN regexp_full_match(ndc, '[0-9]{1,11}') THEN left(lpad(ndc, 11, '0'), 9) END"
NDC_PRODUCT_MAPPING = """(
    SELECT line_no, lpad(split_part(code, '-', 1), 5, '0') || lpad(split_part(code, '-', 2), 4, '0') AS product,
           coalesce(lower(title), '') AS generic_name,
           [piece FOR piece IN string_split(pharm_classes, ',') IF contains(piece, '[EPC]')] AS drug_classes
    FROM code_lookup WHERE kind = 'ndc_product' AND regexp_full_match(code, '[0-9]{1,5}-[0-9]{1,4}'))"""


def seconds(timestamp_expr: str) -> str:
    return f"floor((epoch_us({timestamp_expr}) - epoch_us(start_ts)) / 1e6)::BIGINT"


def _dominant_unit_filter_sql(relation: str) -> str:
    return f"""(
        FROM (SELECT *, count(*) OVER (PARTITION BY itemid, valueuom) AS in_unit,
                     count(*) OVER (PARTITION BY itemid) AS in_item FROM {relation})
        QUALIFY 100 * in_unit > 95 * in_item OR 100 * max(in_unit) OVER (PARTITION BY itemid) <= 95 * in_item)"""


def _charts_sql(cohort: str) -> str:
    return f"""(
        SELECT DISTINCT stay_id, charttime, itemid, valuenum, valueuom, {seconds("charttime")} AS start_s
        FROM chartevents JOIN {cohort} USING (stay_id) WHERE NOT isnan(valuenum) AND valueuom IS NOT NULL)"""


def icu_features_sql(cohort: str, all_units: bool = False) -> str:
    return f"""(
        WITH cohort AS {cohort}, bedside AS (
            SELECT e.*, {seconds("starttime")} AS start_s, {seconds("endtime")} AS stop_s
            FROM {BEDSIDE_EVENTS} e JOIN cohort USING (stay_id))
        SELECT stay_id, 'MEDS' AS modality, itemid::VARCHAR AS code, start_s, stop_s, amount AS value, rate, orderid
        FROM bedside WHERE kind = 'input' AND stop_s + amount + rate + orderid IS NOT NULL
        UNION ALL SELECT stay_id, 'CHART', itemid::VARCHAR, start_s, NULL, valuenum, NULL, NULL
        FROM {_charts_sql("cohort") if all_units else _dominant_unit_filter_sql(_charts_sql("cohort"))}
        UNION ALL SELECT stay_id, 'OUT', itemid::VARCHAR, start_s, NULL, NULL, NULL, NULL
        FROM (SELECT DISTINCT * FROM bedside WHERE kind = 'output' AND amount IS NOT NULL)
        UNION ALL SELECT stay_id, 'PROC', itemid::VARCHAR, start_s, NULL, NULL, NULL, NULL
        FROM (SELECT DISTINCT stay_id, starttime, itemid, start_s FROM bedside WHERE kind = 'procedure')
        UNION ALL SELECT stay_id, 'COND', root, NULL, NULL, NULL, NULL, NULL
        FROM {CONVERTED_DIAGNOSES} JOIN cohort USING (hadm_id) WHERE root IS NOT NULL)"""


def _diagnoses_sql(cohort: str) -> str:
    return f"""
        SELECT subject_id, hadm_id, icd_code, icd_version, icd10_code, root
        FROM {CONVERTED_DIAGNOSES} WHERE hadm_id IN (SELECT hadm_id FROM {cohort})"""


def _procedures_sql(cohort: str) -> str:
    return f"""
        SELECT p.subject_id, hadm_id, icd_code, icd_version, chartdate, {seconds("chartdate::TIMESTAMP")} AS offset_s
        FROM (SELECT DISTINCT * FROM procedures_icd) p JOIN {cohort} USING (hadm_id)"""


def _medications_sql(cohort: str, *extra_columns: str) -> str:
    return f"""
        SELECT p.subject_id, hadm_id, {DRUG_NAME} AS drug, generic_name, drug_classes,
               {seconds("starttime")} AS start_s, {seconds("stoptime")} AS stop_s, {", ".join(["dose_val_rx", *extra_columns])}
        FROM prescriptions p JOIN {cohort} USING (hadm_id) JOIN (
            FROM {NDC_PRODUCT_MAPPING} QUALIFY row_number() OVER (PARTITION BY product, generic_name ORDER BY line_no) = 1
        ) ON product = {NDC_PRODUCT_CODE}"""


REPAIRED_LABS = """(
    SELECT l.* REPLACE (coalesce(l.hadm_id, (
               SELECT a.hadm_id FROM admissions a
               WHERE a.subject_id = l.subject_id AND l.charttime::DATE BETWEEN admittime::DATE AND dischtime::DATE
               ORDER BY admittime::DATE DESC, a.hadm_id LIMIT 1)) AS hadm_id),
           l.hadm_id IS NOT NULL AS was_given
    FROM labevents l)"""


def _lab_results_sql(cohort: str) -> str:
    return f"""(
        SELECT l.*, {seconds("charttime")} AS offset_s FROM {REPAIRED_LABS} l JOIN {cohort} USING (hadm_id)
        WHERE NOT isnan(valuenum) AND l.subject_id IN (SELECT subject_id FROM {cohort}))"""


def _cleaned_labs_sql(cohort: str) -> str:
    return f"""
        SELECT labevent_id, subject_id, hadm_id, itemid, charttime, offset_s, valuenum
        FROM {_dominant_unit_filter_sql(_lab_results_sql(cohort))}"""


def hospital_features_sql(cohort: str) -> str:
    return f"""(
        WITH cohort AS {cohort}
        SELECT hadm_id, 'MEDS' AS modality, generic_name AS code, start_s, stop_s, {DOSE} AS value
        FROM ({_medications_sql("cohort")}) WHERE start_s + stop_s IS NOT NULL AND generic_name <> '' AND dose_val_rx <> ''
        UNION ALL SELECT hadm_id, 'COND', root, NULL, NULL, NULL FROM ({_diagnoses_sql("cohort")}) WHERE root IS NOT NULL
        UNION ALL SELECT hadm_id, 'PROC', icd_code, offset_s, NULL, NULL
        FROM ({_procedures_sql("cohort")}) WHERE icd_version = 10
        UNION ALL SELECT hadm_id, 'LAB', itemid::VARCHAR, offset_s, NULL, valuenum FROM ({_cleaned_labs_sql("cohort")}))"""


HOSPITAL_DIAGNOSIS_EXTRACTION = _diagnoses_sql(HOSPITAL_MORTALITY_LABELS)
HOSPITAL_PROCEDURE_EXTRACTION = _procedures_sql(HOSPITAL_MORTALITY_LABELS)
HOSPITAL_MEDICATION_EXTRACTION = _medications_sql(HOSPITAL_MORTALITY_LABELS)
HOSPITAL_LAB_EXTRACTION = _cleaned_labs_sql(HOSPITAL_MORTALITY_LABELS)
HOSPITAL_FEATURE_TABLES = (
    f"SELECT * FROM {hospital_features_sql(HOSPITAL_MORTALITY_LABELS)}"
)
ICU_FEATURE_EXTRACTION = f"SELECT * FROM {icu_features_sql(ICU_MORTALITY_LABELS)}"

_ZERO_COUNT = "CASE WHEN modality IN ('CHART', 'LAB', 'MEDS') THEN count(*) FILTER (value = 0) END"

HOSPITAL_FEATURE_SUMMARY = f"""
    SELECT modality, code, count(*) AS total_count, count(*) / count(DISTINCT hadm_id) AS mean_frequency,
           {_ZERO_COUNT} AS missing_count, 100 * {_ZERO_COUNT} / count(*) AS missing_pct
    FROM {hospital_features_sql(HOSPITAL_MORTALITY_LABELS)} GROUP BY modality, code"""

ICU_FEATURE_SUMMARY = f"""
    SELECT modality, code, count(*) AS total_count, count(*) / count(DISTINCT stay_id) AS mean_frequency,
           {_ZERO_COUNT} AS missing_count
    FROM {icu_features_sql(ICU_MORTALITY_LABELS)} GROUP BY modality, code"""

RAW_ICU_EVENTS = f"""(
    SELECT stay_id, 'CHART' AS modality, itemid, charttime AS event_time, if(isnan(valuenum), NULL, valuenum) AS value
    FROM chartevents
    UNION ALL SELECT stay_id, CASE kind WHEN 'input' THEN 'MEDS' WHEN 'output' THEN 'OUT' ELSE 'PROC' END, itemid,
                     starttime, 1 FROM {BEDSIDE_EVENTS} WHERE kind IN ('input', 'output', 'procedure'))"""

ICU_FEATURE_SELECTION = f"""
    SELECT stay_id, modality, itemid::VARCHAR AS code, event_time
    FROM {RAW_ICU_EVENTS} JOIN {ICU_MORTALITY_LABELS} USING (stay_id)
    WHERE itemid IN (SELECT itemid FROM code_lookup WHERE kind = 'keep_item')
    UNION ALL SELECT stay_id, 'COND', root, NULL FROM {CONVERTED_DIAGNOSES} JOIN {ICU_MORTALITY_LABELS} USING (hadm_id)
    WHERE root IN (SELECT code FROM code_lookup WHERE kind = 'keep_diagnosis')"""


def percentiles(relation: str, column: str, percents: tuple[int, ...]) -> str:
    """Return SQL that computes each item's linearly interpolated percentiles as the list column ``cuts``."""

    def percentile_sql(percent: int) -> str:
        scaled_index = f"({percent} * (len(sorted) - 1))"
        lower = f"sorted[{scaled_index} // 100 + 1]"
        upper = f"sorted[({scaled_index} + 99) // 100 + 1]"
        return f"{lower} + ({upper} - {lower}) * ({scaled_index} % 100 / 100)"

    return f"""(
        SELECT itemid, [{", ".join(map(percentile_sql, percents))}] AS cuts
        FROM (SELECT itemid, list({column} ORDER BY {column}) AS sorted FROM {relation} GROUP BY itemid))"""


CLIP_CHART_OUTLIERS = f"""
    WITH charts AS {_dominant_unit_filter_sql(_charts_sql(ICU_MORTALITY_LABELS))}
    SELECT stay_id, itemid, start_s AS offset_s, least(valuenum, cuts[1]) AS valuenum
    FROM charts JOIN {percentiles("charts", "valuenum", (98,))} USING (itemid)"""

REMOVE_LAB_OUTLIERS = f"""
    WITH labs AS (FROM labevents WHERE NOT isnan(valuenum) AND hadm_id IN (SELECT hadm_id FROM {HOSPITAL_MORTALITY_LABELS}))
    SELECT labevent_id, hadm_id, itemid, charttime, valuenum
    FROM labs JOIN {percentiles("labs", "valuenum", (98,))} USING (itemid) WHERE valuenum <= cuts[1]"""


def selected_hospital_features_sql(cohort: str) -> str:
    return f"""(
        FROM {hospital_features_sql(cohort)} QUALIFY CASE modality
            WHEN 'LAB' THEN code IN (SELECT itemid::VARCHAR FROM code_lookup WHERE kind = 'keep_item')
            WHEN 'COND' THEN code IN (SELECT code FROM code_lookup WHERE kind = 'keep_diagnosis')
            ELSE 100 * count(DISTINCT hadm_id) OVER (PARTITION BY modality, code) >= (SELECT count(*) FROM {cohort})
        END)"""


HOSPITAL_FEATURE_SELECTION = f"""
    WITH timed AS (
        SELECT hadm_id, 'LAB' AS modality, itemid::VARCHAR AS code, charttime AS event_time
        FROM ({HOSPITAL_LAB_EXTRACTION})
        UNION ALL SELECT hadm_id, 'COND', root, NULL FROM ({HOSPITAL_DIAGNOSIS_EXTRACTION})
        UNION ALL SELECT hadm_id, 'PROC', icd_code, chartdate FROM ({HOSPITAL_PROCEDURE_EXTRACTION})
        WHERE icd_version = 10
        UNION ALL SELECT hadm_id, 'MEDS', generic_name, starttime FROM ({_medications_sql(HOSPITAL_MORTALITY_LABELS, "starttime")})
        WHERE start_s + stop_s IS NOT NULL AND dose_val_rx <> '')
    FROM timed SEMI JOIN {selected_hospital_features_sql(HOSPITAL_MORTALITY_LABELS)} USING (modality, code)"""


def _extraction_profile_sql(
    cohort: str, visit_key: str, count_alias: str, code_sets: dict[str, tuple[str, str]]
) -> str:
    diagnoses = f"{CONVERTED_DIAGNOSES} JOIN {cohort} USING (hadm_id)"
    diagnosis_sets = {
        "ICD9": ("icd_code", f"{diagnoses} WHERE icd_version = 9"),
        "ICD10": ("icd_code", f"{diagnoses} WHERE icd_version = 10"),
        "CONVERTED": ("icd10_code", diagnoses),
        "ROOT": ("root", diagnoses),
    }
    return union_all(
        f"""SELECT '{name}' AS code_set, count(*) AS n_rows, count(DISTINCT {visit_key}) AS {count_alias},
                   count(DISTINCT {code_column}) AS n_codes FROM {relation}"""
        for name, (code_column, relation) in (code_sets | diagnosis_sets).items()
    )


ICU_EXTRACTION_PROFILE = _extraction_profile_sql(
    ICU_MORTALITY_LABELS,
    "stay_id",
    "n_stays",
    {
        modality: (
            "code",
            f"{icu_features_sql(ICU_MORTALITY_LABELS, all_units=True)} WHERE modality = '{modality}'",
        )
        for modality in ("CHART", "OUT", "PROC", "MEDS")
    },
)

HOSPITAL_EXTRACTION_PROFILE = _extraction_profile_sql(
    HOSPITAL_MORTALITY_LABELS,
    "hadm_id",
    "n_admissions",
    {
        "LAB": ("itemid", _lab_results_sql(HOSPITAL_MORTALITY_LABELS)),
        "DRUG": ("drug", f"({HOSPITAL_MEDICATION_EXTRACTION})"),
        "GENERIC": ("generic_name", f"({HOSPITAL_MEDICATION_EXTRACTION})"),
        "PROC9": (
            "icd_code",
            f"({HOSPITAL_PROCEDURE_EXTRACTION}) WHERE icd_version = 9",
        ),
        "PROC10": (
            "icd_code",
            f"({HOSPITAL_PROCEDURE_EXTRACTION}) WHERE icd_version = 10",
        ),
    },
)
