"""Read and write arbitrarily wide matrices with one named column per feature.

A table with tens of thousands of columns is slow to plan, write and open, so features are split in slot order across
the tables ``columns_00000``, ``columns_00001``, etc. Each has the key columns and up to ``GROUP_COLUMNS`` features.
The ``manifest`` table maps each ``slot`` and ``feature`` to its ``group`` and ``column`` name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardline.execution import map_concurrently, stored
from wardline.settings import require
from wardline.sources.workspace import Workspace

GROUP_COLUMNS = 1000


def _get_group_table_name(group: int) -> str:
    return f"columns_{group:05d}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def write_columns(
    workspace: Workspace, name: str, rows: DataFrame, names: DataFrame
) -> None:
    """Write ``rows`` (keys plus a ``cells`` array) as columns, using the ``slot`` to ``feature`` mapping in ``names``.

    Spark column names are case-insensitive, so names that differ only by case get a suffix. Rows are computed once,
    with one array column per group, so each group's job reads only its slice. A rerun replaces all tables atomically.
    """
    key_columns = rows.drop("cells").columns
    group_size = GROUP_COLUMNS
    ranked_names = names.selectExpr(
        "*", "row_number() OVER (PARTITION BY lower(feature) ORDER BY slot) AS alike"
    )
    manifest = ranked_names.selectExpr(
        "slot",
        "feature",
        f"int(slot div {group_size}) AS group",
        "concat_ws('#', feature, nullif(alike, 1)) AS column",
    )
    with workspace.new_stage(name) as stage:
        manifest = stage.write("manifest", manifest)
        groups = range(max(1, math.ceil(manifest.count() / group_size)))
        sliced_df = rows.selectExpr(
            *key_columns,
            *(
                f"slice(cells, {n * group_size + 1}, {group_size}) AS cells_{n}"
                for n in groups
            ),
        )
        sliced_df = stored(sliced_df) if len(groups) > 1 else sliced_df

        def write_group(group: int) -> None:
            feature_columns = (
                manifest.filter(f"group = {group}")
                .toArrow()
                .sort_by("slot")["column"]
                .to_pylist()
            )
            group_df = sliced_df.selectExpr(
                *key_columns,
                *(f"get(cells_{group}, {i})" for i in range(len(feature_columns))),
            )
            group_df.toDF(*key_columns, *feature_columns).write.parquet(
                f"{stage.folder}/{_get_group_table_name(group)}"
            )

        map_concurrently(workspace.spark, groups, write_group)


def read_columns(
    workspace: Workspace, name: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Read the keys and ``features`` (default: all) of a saved matrix, opening only the column groups needed."""
    manifest = workspace.read(f"{name}/manifest")
    selected_df = (
        manifest
        if features is None
        else manifest.filter(col("feature").isin(list(features)))
    )
    entries = selected_df.toArrow().sort_by("slot").to_pydict()
    missing_features = set(features or ()) - set(entries["feature"])
    require(
        not missing_features,
        f"the matrix {name!r} has no features named {sorted(missing_features)}",
    )
    groups = sorted(set(entries["group"])) or [0]
    tables = [
        workspace.read(f"{name}/{_get_group_table_name(group)}") for group in groups
    ]
    key_columns = tables[0].columns[
        : len(tables[0].columns) - manifest.filter(f"group = {groups[0]}").count()
    ]
    return reduce(lambda left, right: left.join(right, key_columns), tables).select(
        *key_columns, *map(_quote_identifier, entries["column"])
    )
