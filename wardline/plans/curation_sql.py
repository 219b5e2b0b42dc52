"""DuckDB SQL reference queries for the curation jobs."""

from wardline.plans.cohorts_sql import ICU_MORTALITY_LABELS, recurrence_sql
from wardline.plans.datasets_sql import hospital_series_sql
from wardline.plans.features_sql import selected_hospital_features_sql, percentiles

_HEART_FAILURE_COHORT = f"(FROM {recurrence_sql('I50')} WHERE hours IS NOT NULL)"
_LAB_BOUNDS = percentiles(
    "(SELECT code AS itemid, value FROM listed WHERE modality = 'LAB')", "value", (98,)
)

SELECTED_PHENOTYPE_DATASET = f"""
    WITH admitted AS MATERIALIZED {_HEART_FAILURE_COHORT},
    listed AS MATERIALIZED {selected_hospital_features_sql("(FROM admitted)")},
    clamped AS (
        SELECT listed.* REPLACE (least(value, cuts[1]) AS value)
        FROM listed LEFT JOIN {_LAB_BOUNDS} ON modality = 'LAB' AND code = itemid)
    SELECT visit_id AS hadm_id, modality, code, bucket, value, label
    FROM {hospital_series_sql("admitted", "clamped", 72, 1, last=True)} WHERE value IS NOT NULL
    UNION SELECT hadm_id, modality, code, -1, 1, label
    FROM listed JOIN admitted USING (hadm_id) WHERE modality = 'COND' AND hours >= 72"""

TRAIN_FITTED_CLEANING = f"""
    WITH stays AS (
        SELECT stay_id, row_number() OVER (ORDER BY stay_id) AS place, count(*) OVER () AS n
        FROM (SELECT DISTINCT stay_id FROM {ICU_MORTALITY_LABELS})),
    charts AS (
        SELECT DISTINCT stay_id,
               CASE WHEN place <= 7 * n // 10 THEN 'train' WHEN place <= 7 * n // 10 + n // 10 THEN 'valid'
                    ELSE 'test' END AS split, itemid, charttime, valuenum, valueuom
        FROM chartevents JOIN stays USING (stay_id) WHERE NOT isnan(valuenum) AND valueuom IS NOT NULL),
    units AS (
        SELECT itemid, valueuom AS main_unit FROM charts WHERE split = 'train' GROUP BY itemid, valueuom
        QUALIFY 100 * count(*) > 95 * sum(count(*)) OVER (PARTITION BY itemid)),
    remaining AS (SELECT charts.* FROM charts LEFT JOIN units USING (itemid) WHERE coalesce(valueuom = main_unit, true))
    SELECT remaining.* REPLACE (least(greatest(valuenum, cuts[1]), cuts[2]) AS valuenum)
    FROM remaining
    LEFT JOIN {percentiles("(FROM remaining WHERE split = 'train')", "valuenum", (0, 98))} USING (itemid)"""
