"""DuckDB SQL reference queries for the model input jobs."""

from wardline.plans.cohorts_sql import (
    CONVERTED_DIAGNOSES,
    ICU_MORTALITY_LABELS,
    ICU_LONG_STAY_LABELS,
    union_all,
)
from wardline.plans.datasets_sql import ICU_LONG_STAY_DATASET
from wardline.plans.features_sql import BEDSIDE_EVENTS, RAW_ICU_EVENTS, seconds

_CATEGORICAL_COLUMNS = ("gender", "ethnicity", "insurance")


def raw_dataset_ctes(min_hours: int, window_hours: int, size: int) -> str:
    """Return a WITH clause defining ``samples``, in-window raw ``events``, non-null ``cells`` and ``diagnoses``."""
    return f"""
        WITH samples AS (FROM {ICU_MORTALITY_LABELS} WHERE hours >= {min_hours}),
        events AS (
            SELECT stay_id, modality, itemid, floor({seconds("event_time")} / {3600 * size})::INT AS bucket, value
            FROM {RAW_ICU_EVENTS} JOIN samples USING (stay_id) WHERE bucket BETWEEN 0 AND {window_hours // size - 1}),
        cells AS (
            SELECT stay_id, modality, itemid, bucket, avg(value) AS value
            FROM events WHERE modality <> 'MEDS' AND value IS NOT NULL GROUP BY ALL),
        diagnoses AS (SELECT stay_id, icd_code, root FROM {CONVERTED_DIAGNOSES} JOIN samples USING (hadm_id))"""


def _sorted_list_sql(column: str, relation: str, distinct: bool = True) -> str:
    return f"(SELECT coalesce(list({'DISTINCT' * distinct} {column} ORDER BY {column}), []) FROM {relation})"


def _items(modality: str, condition: str = "true") -> str:
    return _sorted_list_sql(
        "itemid", f"cells WHERE modality = '{modality}' AND {condition}"
    )


def _cell_lookup_sql(modality: str) -> str:
    return f"by_cell[concat_ws(' ', '{modality}', item, step)]"


_CELL_MAP_BY_STAY = """(
    SELECT stay_id, map_from_entries(list((concat_ws(' ', modality, itemid, bucket), value))) AS by_cell
    FROM cells GROUP BY stay_id)"""
_SAME_STAY_CONDITION = "stay_id = s.stay_id"

POPULATION_BREAKDOWN = union_all(
    f"""SELECT '{column}' AS attribute, coalesce({column}::VARCHAR, '') AS value, count(*) AS n_samples
        FROM {ICU_MORTALITY_LABELS} WHERE hours >= 74 GROUP BY ALL"""
    for column in ("label", *_CATEGORICAL_COLUMNS)
)

SHAPE_STATISTICS = f"""
    {raw_dataset_ctes(50, 48, 6)},
    entries AS (
        SELECT stay_id, modality, itemid::VARCHAR AS code FROM cells
        UNION ALL SELECT stay_id, 'COND', icd_code FROM diagnoses
        UNION ALL SELECT stay_id, 'MEDS', itemid::VARCHAR FROM (
            SELECT DISTINCT stay_id, itemid, orderid, floor({seconds("starttime")} / 21600) AS bucket
            FROM {BEDSIDE_EVENTS} JOIN samples USING (stay_id)
            WHERE kind = 'input' AND rate + amount + orderid IS NOT NULL AND bucket BETWEEN 0 AND 7
                AND floor({seconds("endtime")} / 3600) > floor({seconds("starttime")} / 3600)))
    SELECT modality, count(DISTINCT code) AS n_codes, coalesce(max(n), 0) AS max_entries, 8 AS n_buckets
    FROM (SELECT unnest(['CHART', 'OUT', 'PROC', 'MEDS', 'COND']) AS modality)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY stay_id, modality) AS n FROM entries) USING (modality)
    GROUP BY modality"""

_VOCABULARY_SOURCES = (
    ("modality", "itemid", "events"),
    ("'COND'", "root", "diagnoses"),
    *(
        (f"'{column}'", column, "samples")
        for column in ("age", "ethnicity", "insurance")
    ),
)
_INDEXED_TOKENS = union_all(
    f"""SELECT DISTINCT {kind} AS kind, dense_rank() OVER (PARTITION BY {kind} ORDER BY {column})::INT AS id,
               {column}::VARCHAR AS token FROM {relation} WHERE {column} IS NOT NULL"""
    for kind, column, relation in _VOCABULARY_SOURCES
)

SAMPLE_VOCABULARIES = f"""
    {raw_dataset_ctes(24, 24, 4)}
    {_INDEXED_TOKENS}
    UNION ALL VALUES ('gender', 1, 'M'), ('gender', 2, 'F')
    UNION ALL SELECT unnest(['CHART', 'MEDS', 'OUT', 'PROC', 'COND', 'age', 'ethnicity', 'insurance', 'gender']),
                     0, '<PAD>'"""

_ROOT_LISTS = f"""
    {_sorted_list_sql("root", "diagnoses WHERE root IS NOT NULL")} AS all_roots,
    {_sorted_list_sql("root", f"diagnoses WHERE root IS NOT NULL AND {_SAME_STAY_CONDITION}")} AS own_roots"""
_ROOT_MULTI_HOT = (
    "[list_contains(own_roots, each_root)::INT FOR each_root IN all_roots]"
)

DIAGNOSIS_MATRIX = f"""
    WITH diagnoses AS (SELECT stay_id, root FROM {CONVERTED_DIAGNOSES} JOIN {ICU_MORTALITY_LABELS} USING (hadm_id))
    SELECT stay_id, {_ROOT_MULTI_HOT} AS flags FROM (SELECT stay_id, {_ROOT_LISTS} FROM {ICU_MORTALITY_LABELS} s)"""


def _feature_row_sql(modality: str) -> str:
    return f"[coalesce({_cell_lookup_sql(modality)}, 0) FOR item IN {modality}_items]"


def _item_lists_sql(*modalities: str) -> str:
    return ", ".join(
        f"{_items(modality)} AS {modality}_items" for modality in modalities
    )


DYNAMIC_MATRIX = f"""
    {raw_dataset_ctes(24, 24, 4)}
    SELECT stay_id, step AS bucket, {_feature_row_sql("PROC")} || {_feature_row_sql("OUT")} || {_feature_row_sql("CHART")} AS cells
    FROM (SELECT stay_id, unnest(range(6))::INT AS step, {_item_lists_sql("PROC", "OUT", "CHART")} FROM samples)
    LEFT JOIN {_CELL_MAP_BY_STAY} USING (stay_id)"""

_TENSOR_MODALITIES = {
    "meds": "MEDS",
    "procedures": "PROC",
    "outputs": "OUT",
    "charts": "CHART",
}
_DEMOGRAPHIC_IDS = ", ".join(
    f"if({column} IS NULL, 0, dense_rank() OVER (ORDER BY {column} NULLS LAST))"
    for column in ("ethnicity", "insurance", "age")
)

MODALITY_TENSORS = f"""
    WITH samples AS (FROM {ICU_LONG_STAY_LABELS} WHERE hours >= 24), cells AS MATERIALIZED ({ICU_LONG_STAY_DATASET}),
    diagnoses AS (SELECT stay_id, root FROM {CONVERTED_DIAGNOSES} JOIN samples USING (hadm_id))
    SELECT stay_id, label,
           {", ".join(f"[{_feature_row_sql(modality)} FOR step IN range(6)] AS {column}" for column, modality in _TENSOR_MODALITIES.items())},
           {_ROOT_MULTI_HOT} AS diagnoses, demographics
    FROM (SELECT stay_id, label, {_item_lists_sql(*_TENSOR_MODALITIES.values())}, {_ROOT_LISTS},
                 [if(gender = 'M', 1, 2), {_DEMOGRAPHIC_IDS}]::INT[] AS demographics FROM samples s)
    LEFT JOIN {_CELL_MAP_BY_STAY} USING (stay_id)"""


def _signal_fields_sql(modality: str) -> str:
    return f"'itemid': item, 'signal': [({_cell_lookup_sql(modality)} IS NOT NULL)::INT FOR step IN range(8)]"


_CHART_VALUES = f"[coalesce({_cell_lookup_sql('CHART')}, 0) FOR step IN range(8)]"
_STAY_ICD_CODES = _sorted_list_sql(
    "icd_code", f"diagnoses WHERE {_SAME_STAY_CONDITION}", distinct=False
)

NESTED_SAMPLES = f"""
    {raw_dataset_ctes(50, 48, 6)}
    SELECT stay_id, label, age, gender, ethnicity, if(len(codes) > 0, codes, ['<PAD>']) AS diagnoses,
           [{{{_signal_fields_sql("CHART")}, 'value': {_CHART_VALUES}}} FOR item IN chart_items] AS charts,
           [{{{_signal_fields_sql("OUT")}}} FOR item IN output_items] AS outputs,
           [{{{_signal_fields_sql("PROC")}}} FOR item IN procedure_items] AS procedures
    FROM (SELECT *, {_STAY_ICD_CODES} AS codes, {_items("CHART", _SAME_STAY_CONDITION)} AS chart_items,
                 {_items("OUT", _SAME_STAY_CONDITION)} AS output_items, {_items("PROC", _SAME_STAY_CONDITION)} AS procedure_items FROM samples s)
    LEFT JOIN {_CELL_MAP_BY_STAY} USING (stay_id)"""

PADDED_CODE_MATRICES = f"""
    {raw_dataset_ctes(50, 48, 6)}
    SELECT stay_id, list_resize([list_position(all_codes, code) FOR code IN codes], most_codes, 0) AS diagnosis_ids,
           [[if({_cell_lookup_sql("CHART")} IS NULL, 0, list_position(all_items, item)) FOR step IN range(8)]
            FOR item IN list_resize(items, most_cells, -1)] AS chart_ids,
           [{_CHART_VALUES} FOR item IN list_resize(items, most_cells, -1)] AS chart_values
    FROM (SELECT stay_id, {_STAY_ICD_CODES} AS codes, {_sorted_list_sql("icd_code", "diagnoses")} AS all_codes,
                 {_items("CHART", _SAME_STAY_CONDITION)} AS items, {_items("CHART")} AS all_items,
                 (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM diagnoses GROUP BY stay_id)) AS most_codes,
                 (SELECT coalesce(max(n), 0)
                  FROM (SELECT count(*) AS n FROM cells WHERE modality = 'CHART' GROUP BY stay_id)) AS most_cells
          FROM samples s)
    LEFT JOIN {_CELL_MAP_BY_STAY} USING (stay_id)"""

_ONE_HOT_FEATURES = union_all(
    f"SELECT stay_id, {block_index}, NULL, '{column}_' || {column}, 1 FROM samples WHERE {column} IS NOT NULL"
    for block_index, column in enumerate(_CATEGORICAL_COLUMNS, 6)
)

AGGREGATE_DESIGN_MATRIX = f"""
    {raw_dataset_ctes(26, 24, 4)},
    features AS (
        SELECT stay_id, list_position(['CHART', 'OUT', 'PROC'], modality) AS block, itemid,
               modality || '_' || itemid AS feature, if(modality = 'CHART', sum(value) / 6, 1) AS value
        FROM cells GROUP BY stay_id, modality, itemid
        UNION ALL SELECT DISTINCT stay_id, 4, NULL, 'COND_' || icd_code, 1 FROM diagnoses
        UNION ALL SELECT stay_id, 5, NULL, 'age', age FROM samples
        UNION ALL {_ONE_HOT_FEATURES})
    SELECT stay_id, feature, (dense_rank() OVER (ORDER BY block, itemid, feature) - 1)::INT AS slot, value, label
    FROM features JOIN samples USING (stay_id)"""

_ORDINAL_FEATURES = union_all(
    f"""SELECT stay_id, (FROM n_clinical) + {offset}, '{column}', dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1
        FROM samples"""
    for offset, column in enumerate(_CATEGORICAL_COLUMNS, 1)
)

CONCAT_DESIGN_MATRIX = f"""
    {raw_dataset_ctes(26, 24, 4)},
    width AS (SELECT count(DISTINCT itemid) FROM cells WHERE modality = 'CHART'),
    n_clinical AS (SELECT 6 * (FROM width) + count(DISTINCT icd_code) FROM diagnoses),
    features AS (
        SELECT stay_id, bucket * (FROM width) + dense_rank() OVER (ORDER BY itemid) - 1 AS slot,
               itemid || '_' || bucket AS feature, value
        FROM cells WHERE modality = 'CHART'
        UNION ALL SELECT DISTINCT stay_id, 6 * (FROM width) + dense_rank() OVER (ORDER BY icd_code) - 1,
                         'COND_' || icd_code, 1 FROM diagnoses
        UNION ALL SELECT stay_id, (FROM n_clinical), 'age', age FROM samples
        UNION ALL {_ORDINAL_FEATURES})
    SELECT stay_id, slot::INT AS slot, feature, value, label FROM features JOIN samples USING (stay_id)"""
