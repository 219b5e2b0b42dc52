"""DuckDB SQL reference queries for the dataset jobs, computed over a dense grid of time buckets."""

from wardline.plans.cohorts_sql import (
    HOSPITAL_MORTALITY_LABELS,
    HOSPITAL_READMISSION_LABELS,
    ICU_MORTALITY_LABELS,
    ICU_LONG_STAY_LABELS,
    ICU_READMISSION_LABELS,
)
from wardline.plans.features_sql import (
    DOSE,
    DRUG_NAME,
    hospital_features_sql,
    icu_features_sql,
    seconds,
)


def _series_sql(
    cohort: str,
    events: str,
    hours: int,
    size: int,
    gap: int = 0,
    last: bool = False,
    fill: bool = False,
):
    """Build a subquery with one row per series and bucket, with a ``signal`` flag and a null ``value`` where missing.

    Prescriptions share a constant order id, so averaging across orders is a no-op for them.
    """
    return f"""(
        WITH samples AS (
            SELECT visit_id, label, {f"hours - {hours}" if last else "0"} AS origin
            FROM {cohort} WHERE hours >= {hours + gap}),
        timed AS (
            SELECT *, floor(start_s / 3600)::INT - origin AS hour, floor(stop_s / 3600)::INT - origin AS stop_hour
            FROM {events} JOIN samples USING (visit_id)),
        orders AS (
            SELECT visit_id, modality, code, greatest(hour, 0) // {size} AS bucket, orderid,
                   least(max(stop_hour), {hours}) AS stop, avg(value) AS value, avg(rate) AS rate
            FROM timed
            WHERE modality = 'MEDS' AND stop_hour > hour AND hour < {hours} AND {"stop_hour" if last else "hour"} >= 0
            GROUP BY ALL),
        cells AS (
            SELECT visit_id, modality, code, bucket, avg(stop) AS stop, avg(value) AS value, avg(rate) AS rate
            FROM orders GROUP BY ALL
            UNION ALL SELECT visit_id, modality, code, hour // {size}, NULL, coalesce(avg(value), 1), NULL
            FROM timed WHERE modality <> 'MEDS' AND hour BETWEEN 0 AND {hours - 1} GROUP BY 1, 2, 3, 4),
        grid AS (
            SELECT *, unnest(range({hours // size}))::INT AS bucket
            FROM (SELECT DISTINCT visit_id, modality, code FROM cells)),
        carried AS (
            SELECT visit_id, modality, code, bucket::INT AS bucket, value,
                   coalesce(bucket * {size} < last_value(stop IGNORE NULLS) OVER up_to, false) AS active,
                   last_value(value IGNORE NULLS) OVER up_to AS earlier,
                   last_value(rate IGNORE NULLS) OVER up_to AS rate,
                   last_value(value IGNORE NULLS) OVER down_to AS later
            FROM grid LEFT JOIN cells USING (visit_id, modality, code, bucket)
            WINDOW up_to AS (PARTITION BY visit_id, modality, code ORDER BY bucket),
                   down_to AS (PARTITION BY visit_id, modality, code ORDER BY bucket DESC))
        SELECT visit_id, modality, code, bucket, label, if(modality = 'MEDS', active, value IS NOT NULL)::INT AS signal,
               CASE WHEN modality = 'MEDS' THEN if(active, coalesce(earlier, -1), NULL)
                    WHEN modality IN ('CHART', 'LAB') AND {fill} THEN coalesce(earlier, later) ELSE value END AS value,
               if(active, rate, NULL) AS rate
        FROM carried JOIN samples USING (visit_id))"""


def icu_series_sql(cohort: str, events: str, *window: int, **options: bool) -> str:
    return _series_sql(
        cohort, f"(SELECT *, stay_id AS visit_id FROM {events})", *window, **options
    )


def _icu_cohort_series_sql(cohort: str, *window: int, **options: bool) -> str:
    return icu_series_sql(cohort, icu_features_sql(cohort), *window, **options)


def hospital_series_sql(cohort: str, events: str, *window: int, **options: bool) -> str:
    visit_events = f"(SELECT *, hadm_id AS visit_id, 0 AS orderid, NULL::DOUBLE AS rate FROM {events})"
    return _series_sql(cohort, visit_events, *window, **options)


def _icu_dataset_sql(cohort: str, *window: int, **options: bool) -> str:
    return f"""
        SELECT visit_id AS stay_id, modality, code::BIGINT AS itemid, bucket, value, label
        FROM {_icu_cohort_series_sql(cohort, *window, **options)} WHERE value IS NOT NULL"""


def _hospital_dataset_sql(cohort: str, *window: int, **options: bool) -> str:
    return f"""
        SELECT visit_id AS hadm_id, modality, code, bucket, value, label
        FROM {hospital_series_sql(cohort, hospital_features_sql(cohort), *window, **options)} WHERE value IS NOT NULL"""


ICU_MORTALITY_DATASET = _icu_dataset_sql(ICU_MORTALITY_LABELS, 72, 1, 2)
ICU_READMISSION_DATASET = _icu_dataset_sql(
    f"(FROM {ICU_READMISSION_LABELS} WHERE hours IS NOT NULL)", 72, 2, last=True
)
ICU_LONG_STAY_DATASET = _icu_dataset_sql(ICU_LONG_STAY_LABELS, 24, 4, fill=True)
HOSPITAL_MORTALITY_DATASET = _hospital_dataset_sql(
    HOSPITAL_MORTALITY_LABELS, 48, 4, 2, fill=True
)
HOSPITAL_READMISSION_DATASET = _hospital_dataset_sql(
    f"(FROM {HOSPITAL_READMISSION_LABELS} WHERE hours IS NOT NULL)", 72, 1, last=True
)

FILLED_CHART_SERIES = f"""
    SELECT visit_id AS stay_id, code::BIGINT AS itemid, bucket, signal, value, label
    FROM {_icu_cohort_series_sql(ICU_MORTALITY_LABELS, 48, 6, 2, fill=True)} WHERE modality = 'CHART'"""

INFUSION_EXPOSURE_SERIES = f"""
    SELECT visit_id AS stay_id, code::BIGINT AS itemid, bucket, signal, coalesce(rate, 0) AS rate,
           coalesce(value, 0) AS amount
    FROM {_icu_cohort_series_sql(ICU_MORTALITY_LABELS, 48, 6, 2)} WHERE modality = 'MEDS'"""

_PRESCRIPTIONS_BY_DRUG_NAME = f"""(
    SELECT hadm_id, 'MEDS' AS modality, {DRUG_NAME} AS code, {seconds("starttime")} AS start_s,
           {seconds("stoptime")} AS stop_s, {DOSE} AS value
    FROM prescriptions JOIN {HOSPITAL_MORTALITY_LABELS} USING (hadm_id) WHERE code <> '' AND dose_val_rx <> '')"""

PRESCRIPTION_EXPOSURE_SERIES = f"""
    SELECT visit_id AS hadm_id, code AS drug, bucket, signal, coalesce(value, 0) AS dose
    FROM {hospital_series_sql(HOSPITAL_MORTALITY_LABELS, _PRESCRIPTIONS_BY_DRUG_NAME, 48, 4, last=True)}"""
