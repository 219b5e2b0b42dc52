"""DuckDB SQL reference queries for the hospital model input jobs."""

from wardline.plans.cohorts_sql import (
    CONVERTED_DIAGNOSES,
    HOSPITAL_MORTALITY_LABELS,
    HOSPITAL_READMISSION_LABELS,
)
from wardline.plans.datasets_sql import hospital_series_sql
from wardline.plans.features_sql import hospital_features_sql, percentiles

_MODALITY_COLUMNS = {"MEDS": "meds", "PROC": "procedures", "LAB": "labs"}


def _dataset_ctes(
    cohort: str, window_hours: int, size: int, gap_hours: int, **options: bool
) -> str:
    """Return CTEs for ``samples``, ``cells``, ``diagnoses`` and the zero-indexed vocabularies ``codes`` and ``roots``."""
    return f"""
    WITH samples AS MATERIALIZED (FROM {cohort} WHERE hours >= {window_hours + gap_hours}),
    valued AS MATERIALIZED (
        SELECT visit_id AS hadm_id, modality, code, bucket, signal, value
        FROM {hospital_series_sql(cohort, hospital_features_sql(cohort), window_hours, size, gap_hours, **options)} WHERE value IS NOT NULL),
    codes AS (
        SELECT *, row_number() OVER (
            ORDER BY list_position({list(_MODALITY_COLUMNS)}, modality), if(modality = 'LAB', code::BIGINT, 0), code
        ) - 1 AS place
        FROM (SELECT DISTINCT modality, code FROM valued)),
    cells AS (FROM valued JOIN codes USING (modality, code)),
    diagnoses AS (SELECT hadm_id, root FROM {CONVERTED_DIAGNOSES} JOIN samples USING (hadm_id) WHERE root IS NOT NULL),
    roots AS (SELECT root, row_number() OVER (ORDER BY root) - 1 AS place FROM (SELECT DISTINCT root FROM diagnoses))"""


_READMISSION_CTES = _dataset_ctes(
    f"(FROM {HOSPITAL_READMISSION_LABELS} WHERE hours IS NOT NULL)", 72, 1, 0, last=True
)
_MORTALITY_CTES = _dataset_ctes(HOSPITAL_MORTALITY_LABELS, 48, 4, 2, fill=True)


def _dense_rank_sql(column: str) -> str:
    return f"dense_rank() OVER (ORDER BY {column} NULLS LAST)"


HOSPITAL_DESIGN_MATRIX = f"""
    {_READMISSION_CTES},
    features AS (
        SELECT hadm_id, bucket * (SELECT count(*) FROM codes) + place AS slot,
               modality || '_' || code || '_' || bucket AS feature, value FROM cells
        UNION SELECT hadm_id, 72 * (SELECT count(*) FROM codes) + place, 'COND_' || root, 1
        FROM diagnoses JOIN roots USING (root)
        UNION SELECT hadm_id, 72 * (SELECT count(*) FROM codes) + (SELECT count(*) FROM roots) + unnest(range(4)),
                     unnest(['age', 'gender', 'ethnicity', 'insurance']), unnest(numbers)
        FROM (SELECT hadm_id, [age, {_dense_rank_sql("gender")} - 1, {_dense_rank_sql("ethnicity")} - 1, {_dense_rank_sql("insurance")} - 1] numbers
              FROM samples))
    SELECT hadm_id, slot::INT AS slot, feature, value, label FROM features JOIN samples USING (hadm_id)"""

_CODE_INDEX_LISTS = ", ".join(
    f"(SELECT coalesce(list(place ORDER BY place), []) FROM codes WHERE modality = '{modality}') AS {column}_places"
    for modality, column in _MODALITY_COLUMNS.items()
)
_TENSOR_COLUMNS = ", ".join(
    f"[[coalesce(by_cell[12 * place + step], 0) FOR place IN {column}_places] FOR step IN range(12)] AS {column}"
    for column in _MODALITY_COLUMNS.values()
)
_DEMOGRAPHIC_IDS = ", ".join(
    f"if({column} IS NULL, 0, {_dense_rank_sql(column)})"
    for column in ("ethnicity", "insurance", "age")
)
_ROOTS_BY_ADMISSION = "(SELECT hadm_id, list(root ORDER BY root) AS own_roots FROM diagnoses GROUP BY hadm_id)"

HOSPITAL_MODALITY_TENSORS = f"""
    {_MORTALITY_CTES}
    SELECT hadm_id, label, {_TENSOR_COLUMNS},
           [coalesce(list_contains(own_roots, one), false)::INT FOR one IN all_roots] AS diagnoses, demographics
    FROM (SELECT hadm_id, label, {_CODE_INDEX_LISTS}, (SELECT coalesce(list(root ORDER BY root), []) FROM roots) AS all_roots,
                 [CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 2 ELSE 0 END, {_DEMOGRAPHIC_IDS}]::INT[] AS demographics FROM samples)
    LEFT JOIN (SELECT hadm_id, map_from_entries(list((12 * place + bucket, value))) AS by_cell FROM cells GROUP BY 1)
        USING (hadm_id)
    LEFT JOIN {_ROOTS_BY_ADMISSION} USING (hadm_id)"""

HOSPITAL_NESTED_SAMPLES = f"""
    {_MORTALITY_CTES},
    lines AS (
        SELECT hadm_id, modality, code, place, list(coalesce(signal, 0) ORDER BY bucket) AS signal,
               list(coalesce(value, 0) ORDER BY bucket) AS value
        FROM (SELECT DISTINCT hadm_id, modality, code, place, unnest(range(12)) AS bucket FROM cells)
        LEFT JOIN cells USING (hadm_id, modality, code, place, bucket) GROUP BY 1, 2, 3, 4),
    nested AS (
        SELECT hadm_id, list(struct_pack(code, signal, value) ORDER BY place) FILTER (modality = 'MEDS') AS meds,
               list(struct_pack(code, signal) ORDER BY place) FILTER (modality = 'PROC') AS procedures,
               list(struct_pack(itemid := try_cast(code AS BIGINT), signal := signal, value := value) ORDER BY place)
                   FILTER (modality = 'LAB') AS labs
        FROM lines GROUP BY hadm_id)
    SELECT hadm_id, label, age, gender, ethnicity, coalesce(own_roots, ['<PAD>']) AS diagnoses,
           {", ".join(f"coalesce({column}, []) AS {column}" for column in _MODALITY_COLUMNS.values())}
    FROM samples LEFT JOIN nested USING (hadm_id) LEFT JOIN {_ROOTS_BY_ADMISSION} USING (hadm_id)"""

HOSPITAL_TOKEN_SEQUENCES = f"""
    {_MORTALITY_CTES},
    rounded AS (
        SELECT hadm_id, modality || '_' || code AS itemid, bucket, place, round(value, 9) AS mean
        FROM cells WHERE mean <> 0),
    places AS (
        SELECT hadm_id, bucket, place, if(cuts[1] = cuts[5], 'dyn_' || itemid,
                   itemid || '_' || len(list_distinct([cut FOR cut IN cuts IF cut > cuts[1] AND cut < mean]))) AS token
        FROM rounded JOIN {percentiles("rounded", "mean", (0, 25, 50, 75, 100))} USING (itemid)
        UNION SELECT hadm_id, -2, NULL, 'CLS' FROM samples
        UNION SELECT hadm_id, -1, 0, root FROM diagnoses
        UNION SELECT hadm_id, unnest(range(-1, 12)), NULL, 'SEP' FROM samples)
    SELECT hadm_id, label, list(token ORDER BY bucket, place NULLS LAST, token) AS tokens, count(*) < 512 AS kept
    FROM places JOIN samples USING (hadm_id) GROUP BY hadm_id, label"""
