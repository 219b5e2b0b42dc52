"""DuckDB SQL for the ordered split and the demographic encoding."""

from wardline.plans.cohorts_sql import HOSPITAL_MORTALITY_LABELS

_CATEGORICAL_COLUMNS = ("gender", "ethnicity", "insurance")


def ordered_split_sql(key: str) -> str:
    row_number = f"row_number() OVER (ORDER BY {key})"
    row_count = "count(*) OVER ()"
    return f"""CASE WHEN {row_number} <= 7 * {row_count} // 10 THEN 'train'
                    WHEN {row_number} <= 7 * {row_count} // 10 + {row_count} // 10 THEN 'valid' ELSE 'test' END"""


_TRAIN_CATEGORY_LISTS = ", ".join(
    f"""(SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), []) FROM samples
         WHERE split = 'train' AND {name} IS NOT NULL) AS known_{name}"""
    for name in _CATEGORICAL_COLUMNS
)
_CATEGORY_IDS = ", ".join(
    f"coalesce(list_position(known_{name}, {name}) - 1, len(known_{name}))::INT AS {name}_id"
    for name in _CATEGORICAL_COLUMNS
)
_ONE_HOT_VECTOR = " || ".join(
    f"[(known IS NOT DISTINCT FROM {name})::INT FOR known IN known_{name}]"
    for name in _CATEGORICAL_COLUMNS
)

ENCODE_DEMOGRAPHICS = f"""
    WITH samples AS (SELECT *, {ordered_split_sql("hadm_id")} AS split FROM {HOSPITAL_MORTALITY_LABELS})
    SELECT hadm_id, split, age, {_CATEGORY_IDS}, {_ONE_HOT_VECTOR} AS one_hot FROM (SELECT *, {_TRAIN_CATEGORY_LISTS} FROM samples)"""
