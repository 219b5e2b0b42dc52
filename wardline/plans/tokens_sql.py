"""DuckDB reference queries for the tokenization jobs."""

from wardline.plans.cohorts_sql import ICU_MORTALITY_LABELS
from wardline.plans.curation_sql import TRAIN_FITTED_CLEANING
from wardline.plans.datasets_sql import icu_series_sql
from wardline.plans.features_sql import icu_features_sql, percentiles, seconds
from wardline.plans.model_inputs_sql import raw_dataset_ctes
from wardline.plans.sampling_sql import ordered_split_sql

_TOKEN_CTES = f"""
    {raw_dataset_ctes(74, 72, 1)},
    means AS (
        SELECT stay_id, itemid, bucket, round(value, 9) AS mean FROM cells WHERE modality = 'CHART' AND mean <> 0),
    items AS (
        SELECT itemid, cuts[1] = cuts[5] AS is_constant,
               list_distinct([cut FOR cut IN cuts IF cut > cuts[1] AND cut < cuts[5]]) AS edges
        FROM {percentiles("means", "mean", (0, 25, 50, 75, 100))}),
    value_tokens AS (
        SELECT stay_id, itemid, bucket,
               if(is_constant, 'dyn_' || itemid, itemid || '_' || len([1 FOR edge IN edges IF edge < mean])) AS token
        FROM means JOIN items USING (itemid)),
    vocabulary AS (
        SELECT (row_number() OVER (ORDER BY part, token) - 1)::INT AS id, section, token FROM (
            FROM (VALUES (0, 'special', 'PAD'), (1, 'special', 'CLS'), (2, 'special', 'SEP'), (5, 'unknown', 'UNK'))
                AS fixed(part, section, token)
            UNION SELECT 3, 'diagnosis', icd_code FROM diagnoses
            UNION SELECT 4, 'value', if(is_constant, 'dyn_' || itemid, itemid || '_' || bin)
            FROM (SELECT *, unnest(range(len(edges) + 1)) AS bin FROM items))),
    places AS (
        SELECT stay_id, -2 AS bucket, NULL::BIGINT AS itemid, 'special' AS section, 'CLS' AS token FROM samples
        UNION SELECT stay_id, -1, 0, 'diagnosis', icd_code FROM diagnoses
        UNION SELECT stay_id, bucket, itemid, 'value', token FROM value_tokens
        UNION SELECT stay_id, unnest(range(-1, 72)), NULL, 'special', 'SEP' FROM samples),
    sequences AS (
        SELECT stay_id, list(token ORDER BY bucket, itemid NULLS LAST, token) AS names,
               list(id ORDER BY bucket, itemid NULLS LAST, token) AS ids
        FROM places JOIN vocabulary USING (section, token) GROUP BY stay_id HAVING count(*) < 512)"""

QUANTILE_TOKENS = f"{_TOKEN_CTES} SELECT * FROM value_tokens"
TOKEN_VOCABULARY = f"{_TOKEN_CTES} SELECT * FROM vocabulary"
TOKEN_SEQUENCES = f"{_TOKEN_CTES} SELECT stay_id, label, names AS tokens FROM sequences JOIN samples USING (stay_id)"

_PER_TOKEN_EXPRESSIONS = {
    "ages": "age",
    "genders": "gender = 'F'",
    "ethnicities": "ethnicity_id",
    "insurances": "insurance_id",
    "mask": "1",
}
_PER_TOKEN_LISTS = ", ".join(
    f"[if(place < len(ids), ({expression})::INT, 0) FOR place IN range(longest)] AS {name}"
    for name, expression in _PER_TOKEN_EXPRESSIONS.items()
)

PADDED_TOKEN_SEQUENCES = f"""
    {_TOKEN_CTES},
    numbered AS (
        SELECT *, dense_rank() OVER (ORDER BY ethnicity NULLS FIRST) - 1 AS ethnicity_id,
               dense_rank() OVER (ORDER BY insurance NULLS FIRST) - 1 AS insurance_id FROM samples),
    kept AS (SELECT *, max(len(ids)) OVER () AS longest, {ordered_split_sql("stay_id")} AS split FROM sequences),
    counted AS (
        SELECT stay_id, list(earlier::INT ORDER BY place) AS positions FROM (
            SELECT stay_id, place,
                   count(*) FILTER (ids[place] = 2) OVER (PARTITION BY stay_id ORDER BY place) AS earlier
            FROM (SELECT stay_id, ids, unnest(range(longest)) AS place FROM kept))
        GROUP BY stay_id)
    SELECT stay_id, label, split, list_resize(ids, longest, 0) AS tokens, {_PER_TOKEN_LISTS}, positions,
           [earlier % 2 FOR earlier IN positions] AS segments
    FROM kept JOIN numbered USING (stay_id) JOIN counted USING (stay_id)"""

TRAIN_FITTED_TOKEN_SEQUENCES = f"""
    WITH stays AS MATERIALIZED (SELECT *, {ordered_split_sql("stay_id")} AS split FROM {ICU_MORTALITY_LABELS}),
    samples AS (FROM stays WHERE hours >= 74),
    extracted AS MATERIALIZED (
        FROM {icu_features_sql(ICU_MORTALITY_LABELS)} WHERE modality <> 'CHART'
        UNION ALL SELECT stay_id, 'CHART', itemid::VARCHAR, {seconds("charttime")}, NULL, valuenum, NULL, NULL
        FROM ({TRAIN_FITTED_CLEANING}) JOIN {ICU_MORTALITY_LABELS} USING (stay_id)),
    rounded AS MATERIALIZED (
        SELECT stay_id, split, modality || '_' || code AS itemid, bucket, round(value, 9) AS mean,
               [list_position(['MEDS', 'PROC', 'OUT', 'CHART'], modality), code::BIGINT] AS place
        FROM {icu_series_sql(ICU_MORTALITY_LABELS, "extracted", 72, 1, 2)} JOIN samples USING (visit_id) WHERE mean <> 0),
    roots AS (SELECT DISTINCT stay_id, split, code FROM extracted JOIN samples USING (stay_id) WHERE modality = 'COND'),
    places AS (
        SELECT stay_id, bucket, place, '' AS code,
               CASE WHEN cuts IS NULL THEN 'UNK' WHEN cuts[1] = cuts[5] THEN 'dyn_' || itemid
                    ELSE itemid || '_' || len(list_distinct(
                        [cut FOR cut IN cuts IF cut > cuts[1] AND cut < least(cuts[5], mean)])) END AS token
        FROM rounded
        LEFT JOIN {percentiles("(FROM rounded WHERE split = 'train')", "mean", (0, 25, 50, 75, 100))} USING (itemid)
        UNION ALL SELECT stay_id, -2, NULL, '', 'CLS' FROM samples
        UNION ALL SELECT stay_id, -1, [0], code, if(bool_or(split = 'train') OVER (PARTITION BY code), code, 'UNK')
        FROM roots
        UNION ALL SELECT stay_id, unnest(range(-1, 72)), NULL, '', 'SEP' FROM samples)
    SELECT stay_id, split, label, list(token ORDER BY bucket, place NULLS LAST, code) AS tokens, count(*) < 512 AS kept
    FROM places JOIN samples USING (stay_id) GROUP BY stay_id, split, label"""
