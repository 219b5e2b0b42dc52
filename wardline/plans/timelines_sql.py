"""DuckDB SQL equivalents of the patient timeline jobs."""

from wardline.plans.features_sql import (
    HOSPITAL_FEATURE_TABLES,
    NDC_PRODUCT_CODE,
    NDC_PRODUCT_MAPPING,
)


def _year_offset_sql(timestamp_col: str) -> str:
    return f"(year({timestamp_col}) - anchor_year + left(anchor_year_group, 4)::INT - 2008)::INT"


def _period_return_labels_sql(min_age: int) -> str:
    return f"""
        SELECT subject_id, count(*) FILTER (years <= 6) AS n_observation, count(*) FILTER (years >= 7) AS n_prediction,
               (min(years) <= 6 AND max(years) >= 7)::INT AS label
        FROM (SELECT *, {_year_offset_sql("admittime")} AS years FROM admissions JOIN patients USING (subject_id))
        WHERE anchor_age >= {min_age} AND years BETWEEN 0 AND 9 GROUP BY subject_id"""


_LABEL_COLUMN = f"(subject_id IN (SELECT subject_id FROM ({_period_return_labels_sql(0)}) WHERE label = 1))::INT AS label"

LAB_ANCHOR_OFFSETS = f"""
    SELECT labevent_id, subject_id, (charttime::DATE - make_date(anchor_year, 1, 1))::INT AS day_offset,
           CASE WHEN {_year_offset_sql("charttime")} BETWEEN 0 AND 9 THEN {_year_offset_sql("charttime")} END AS year_offset
    FROM labevents JOIN patients USING (subject_id)"""

PERIOD_RETURN_LABELS = _period_return_labels_sql(18)

YEARLY_LAB_PIVOT = f"""
    WITH results AS (
        SELECT subject_id, {_year_offset_sql("charttime")} AS year_offset, itemid, valuenum
        FROM labevents JOIN patients USING (subject_id) WHERE NOT isnan(valuenum) AND year_offset BETWEEN 0 AND 6),
    chosen AS (SELECT itemid FROM results GROUP BY itemid ORDER BY count(DISTINCT subject_id) DESC, itemid LIMIT 50),
    years AS (
        SELECT subject_id, year_offset, map_from_entries(list((itemid, mean))) AS by_item,
               (SELECT list(itemid ORDER BY itemid) FROM chosen) AS items
        FROM (SELECT subject_id, year_offset, itemid, avg(valuenum) AS mean
              FROM results JOIN chosen USING (itemid) GROUP BY ALL)
        GROUP BY subject_id, year_offset)
    SELECT subject_id, year_offset, {_LABEL_COLUMN}, [by_item[item] FOR item IN items] AS means FROM years"""

YEARLY_DRUG_CLASS_PIVOT = f"""
    WITH orders AS (
        SELECT subject_id, {_year_offset_sql("starttime")} AS year_offset, list_distinct(drug_classes) AS classes
        FROM prescriptions JOIN patients USING (subject_id) JOIN (
            FROM {NDC_PRODUCT_MAPPING} QUALIFY row_number() OVER (PARTITION BY product ORDER BY line_no) = 1
        ) ON product = {NDC_PRODUCT_CODE}
        WHERE drug_classes IS NOT NULL AND year_offset BETWEEN 0 AND 6),
    chosen AS (
        SELECT class FROM (SELECT unnest(classes) AS class FROM orders)
        GROUP BY class ORDER BY count(*) DESC, class LIMIT 50),
    years AS (
        SELECT subject_id, year_offset, flatten(list(classes)) AS listed,
               (SELECT coalesce(list(class ORDER BY class), []) FROM chosen) AS columns
        FROM orders GROUP BY subject_id, year_offset)
    SELECT subject_id, year_offset, {_LABEL_COLUMN}, [list_contains(listed, class)::INT FOR class IN columns] AS flags
    FROM years"""

REBASE_PATIENT_TIMELINES = """
    SELECT subject_id, modality, code, (date - min(date) OVER (PARTITION BY subject_id))::INT AS day FROM (
        SELECT d.subject_id, 'COND' AS modality, icd_code AS code, admittime::DATE AS date
        FROM diagnoses_icd d JOIN admissions USING (hadm_id)
        UNION ALL SELECT subject_id, 'LAB', itemid::VARCHAR, charttime::DATE FROM labevents
        UNION ALL SELECT subject_id, 'MEDS', drug, starttime::DATE FROM prescriptions
        UNION ALL SELECT subject_id, 'PROC', icd_code, chartdate FROM procedures_icd)
    WHERE date IS NOT NULL"""

PERIOD_RETURN_DATASET = f"""
    WITH timed AS (
        SELECT *, admittime + to_microseconds(1000000 * coalesce(start_s, 0)) AS began,
               admittime + to_microseconds(1000000 * stop_s) AS ended, {_year_offset_sql("began")} AS year_offset
        FROM ({HOSPITAL_FEATURE_TABLES}) JOIN admissions USING (hadm_id) JOIN patients USING (subject_id))
    SELECT subject_id, hadm_id, modality, code, year_offset, (began::DATE - min(began::DATE) OVER patient)::INT AS day,
           (ended::DATE - min(began::DATE) OVER patient)::INT AS stop_day, value, label
    FROM timed JOIN ({PERIOD_RETURN_LABELS}) USING (subject_id) WHERE year_offset BETWEEN 0 AND 6
    WINDOW patient AS (PARTITION BY subject_id)"""
