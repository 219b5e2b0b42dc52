from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import make_df, rows
from wardline.operators import matrices
from wardline.operators.vocabulary import build_vocabulary
from wardline.sources import column_groups
from wardline.sources.column_groups import GROUP_COLUMNS, read_columns, write_columns

WIDTH = 50_000


def series_matrix(spark, samples):
    series = spark.range(WIDTH).selectExpr(
        "id % 3 AS visit_id", "'CHART' modality", "id code", "0 bucket", "1D value"
    )
    return (
        matrices.dynamic_matrix(
            series, samples, build_vocabulary(series=series), ["CHART"], 1
        ),
        "CHART_{}",
    )


def diagnosis_matrix(spark, samples):
    diagnoses = spark.range(WIDTH).selectExpr(
        "id % 3 AS visit_id", "format_string('%05d', id) AS code"
    )
    return (
        matrices.build_static_matrix(
            diagnoses, samples, build_vocabulary({"COND": diagnoses})
        ),
        "COND_{:05d}",
    )


@pytest.mark.parametrize("build", [series_matrix, diagnosis_matrix])
def test_wide_matrix_round_trips_as_named_columns(spark, workspace, build):
    matrix, name_template = build(spark, spark.range(4).toDF("visit_id"))
    write_columns(workspace, "wide", *matrix)
    manifest = rows(workspace.read("wide/manifest"), "slot", "group", "column")
    assert manifest == [
        (slot, slot // GROUP_COLUMNS, name_template.format(slot))
        for slot in range(WIDTH)
    ]

    folders = sorted(Path(workspace.location("wide")).glob("columns_*"))
    for folder, slots in zip(
        folders, np.arange(WIDTH).reshape(-1, GROUP_COLUMNS), strict=True
    ):
        saved = (
            pq.read_table(folder)
            .sort_by("visit_id")
            .drop_columns(matrix.rows.columns[:-1])
        )
        assert saved.column_names == list(map(name_template.format, slots))
        assert (np.array(saved.columns) == (slots[:, None] % 3 == np.arange(4))).all()

    selected_df = read_columns(
        workspace, "wide", [name_template.format(slot) for slot in (49_999, 0, 1001)]
    )
    assert selected_df.columns == [
        *matrix.rows.columns[:-1],
        *map(name_template.format, (0, 1001, 49_999)),
    ]
    assert [row[-3:] for row in rows(selected_df)] == [
        (1, 0, 0),
        (0, 0, 1),
        (0, 1, 0),
        (0, 0, 0),
    ]
    assert len({Path(file).parent for file in selected_df.inputFiles()}) == 3


@pytest.mark.parametrize("group_columns", [1, 2, 1000])
def test_column_names_handle_case_collisions_and_special_characters(
    spark, workspace, monkeypatch, group_columns
):
    monkeypatch.setattr(column_groups, "GROUP_COLUMNS", group_columns)
    feature_names = make_df(
        spark, "slot int, feature string", (1, "c_a"), (0, "c_A"), (2, "c_ x`y.z [EPC]")
    )
    write_columns(
        workspace,
        "wide",
        make_df(spark, "id int, cells array<int>", (7, [1, 2, 3])),
        feature_names,
    )
    assert read_columns(workspace, "wide").first().asDict() == {
        "id": 7,
        "c_A": 1,
        "c_a#2": 2,
        "c_ x`y.z [EPC]": 3,
    }


def test_overwrite_with_fewer_columns_removes_stale_column_groups(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(column_groups, "GROUP_COLUMNS", 1)
    feature_names = make_df(spark, "slot int, feature string", (0, "a"), (1, "b"))
    write_columns(
        workspace,
        "wide",
        make_df(spark, "id int, cells array<int>", (7, [1, 2])),
        feature_names,
    )
    write_columns(
        workspace,
        "wide",
        make_df(spark, "id int, cells array<int>", (8, [])),
        feature_names.limit(0),
    )
    assert (
        rows(read_columns(workspace, "wide")) == [(8,)]
        and workspace.find("wide/columns_00001") is None
    )
    with pytest.raises(ValueError, match="no features named"):
        read_columns(workspace, "wide", ["b"])
