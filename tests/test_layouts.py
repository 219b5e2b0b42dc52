"""Tests for vocabularies, matrices, sequences and tokens."""

from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    column,
    make_df,
    read_report,
    rows,
    session_settings,
)
from wardline import Workspace, execution
from wardline.operators import dense, design, matrices, sequences, timelines, tokens
from wardline.operators.vocabulary import build_vocabulary
from wardline.plans import model_inputs, model_inputs_sql
from wardline.plans.sequences import (
    VOCABULARY_TABLE,
    build_visit_sequences,
    merge_vocabulary,
)
from wardline.plans.timelines import yearly_drug_class_pivot, yearly_lab_pivot
from wardline.plans.tokens import token_sequences
from wardline.sources.column_groups import read_columns

SERIES_SCHEMA = "visit_id bigint, modality string, code bigint, bucket int, signal int, value double, rate double"
DEMOGRAPHICS_SCHEMA = "visit_id bigint, label int, age int, gender string, ethnicity string, insurance string"
HISTORY_SCHEMA = "subject_id bigint, code string, day date"


def make_codes_df(spark, *values, kind="string"):
    return make_df(spark, f"code {kind}", *zip(values))


@pytest.mark.parametrize("limit", [1000, 2], ids=["small", "too large to broadcast"])
def test_vocabulary_orders_numbers_by_value_and_strings_by_code_point(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(execution, "SMALL_ROWS", limit)
    words_df = make_codes_df(spark, "b", "😀", "B", "￿", "b", None)
    items_df = make_codes_df(spark, 10, 9, -1, kind="bigint")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        vocabulary = build_vocabulary({"word": words_df, "item": items_df})
    assert (vocabulary.listing is None) == (limit == 2)
    assert vocabulary.sizes == {"word": 4, "item": 3}
    assert rows(vocabulary.encode(items_df, "item")) == [(-1, 1), (9, 2), (10, 3)]
    assert column(vocabulary.encode(words_df, "word"), "code", by="id") == [
        "B",
        "b",
        "b",
        "￿",
        "😀",
    ]


def test_merge_vocabulary_preserves_existing_ids_and_is_idempotent(spark, workspace):
    merge_vocabulary(workspace, make_codes_df(spark, "m", "z"))
    expected = [
        ("a", 3, True),
        ("m", 1, False),
        ("m ", 4, True),
        ("z", 2, False),
        ("zero_pad", 0, False),
    ]
    assert (
        rows(
            merge_vocabulary(
                workspace, make_codes_df(spark, "z", "a", "m ", "zero_pad")
            )
        )
        == expected
    )
    assert (
        rows(
            merge_vocabulary(workspace, make_codes_df(spark, "a", "m ")).filter(
                "is_new"
            )
        )
        == []
    )
    assert rows(workspace.read(VOCABULARY_TABLE)) == [row[:2] for row in expected]


def test_sparse_to_dense_fills_any_shape_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(dense, "_ELEMENTS_PER_BATCH", 8)
    schema = "id int, grid array<struct<slot: int, value: double>>, none array<struct<slot: int, value: int>>"
    sparse_df = make_df(
        spark,
        schema,
        (1, [(3, 1.5), (0, 2.0)], []),
        (2, None, None),
        (3, [(1, -1.0)], []),
    )
    assert rows(dense.sparse_to_dense(sparse_df, {"grid": (2, 2), "none": (2, 0)})) == [
        (1, [[2, 0], [0, 1.5]], [[], []]),
        (2, [[0, 0], [0, 0]], [[], []]),
        (3, [[0, -1], [0, 0]], [[], []]),
    ]


@pytest.mark.parametrize(
    "job, name, prefixes",
    [
        (model_inputs.diagnosis_matrix, "diagnosis_matrix", ["COND"]),
        (model_inputs.dynamic_matrix, "dynamic_matrix", ["PROC", "OUT", "CHART"]),
        (yearly_lab_pivot, "yearly_labs", ["lab"]),
        (yearly_drug_class_pivot, "yearly_drug_classes", ["class"]),
    ],
)
def test_saved_matrix_has_one_column_per_code(
    request, side_by_side, spark, awkward_dir, job, name, prefixes
):
    def check(job, name, prefixes):
        workspace = Workspace(spark)
        result_rows = rows(job(spark, awkward_dir, workspace.folder))
        wide_df = read_columns(workspace, name)
        code_columns = wide_df.columns[len(result_rows[0]) - 1 :]
        assert (
            list(dict.fromkeys(code.partition("_")[0] for code in code_columns))
            == prefixes
        )
        assert ("COND_I50" in code_columns) == ("COND" in prefixes)
        assert rows(wide_df) == [(*keys, *cells) for *keys, cells in result_rows]

    side_by_side(request.node, check)


def test_layouts_support_vocabulary_too_large_to_broadcast(
    spark, awkward_dir, workspace, monkeypatch
):
    monkeypatch.setattr(execution, "SMALL_ROWS", 2)
    sql_by_job = {
        model_inputs.aggregate_design_matrix: model_inputs_sql.AGGREGATE_DESIGN_MATRIX,
        model_inputs.concat_design_matrix: model_inputs_sql.CONCAT_DESIGN_MATRIX,
        model_inputs.modality_tensors: model_inputs_sql.MODALITY_TENSORS,
        partial(
            model_inputs.dynamic_matrix, output_dir=workspace.folder
        ): model_inputs_sql.DYNAMIC_MATRIX,
    }
    execution.map_concurrently(
        spark,
        sql_by_job,
        lambda job: assert_matches_sql(
            job(spark, awkward_dir), sql_by_job[job], awkward_dir
        ),
    )
    features = column(workspace.read("dynamic_matrix/manifest"), "feature", by="slot")
    assert len(features) > 2 and read_columns(workspace, "dynamic_matrix").columns == [
        "visit_id",
        "bucket",
        *features,
    ]


def test_nested_samples_include_infusion_rates(spark):
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        (1, "MEDS", 5, 1, 1, 2.0, 0.5),
        (1, "OUT", 6, 0, 1, 1.0, None),
    )
    samples_df = make_df(
        spark,
        DEMOGRAPHICS_SCHEMA,
        (1, 0, 50, "F", None, None),
        (2, 1, 60, "M", None, None),
    )
    diagnoses_df = make_df(
        spark, "visit_id bigint, code string", (1, "b"), (1, "a"), (1, "b")
    )
    nested_df = matrices.nest_samples(
        series_df, diagnoses_df, samples_df, ["MEDS", "OUT"], 2
    )
    assert rows(nested_df, "visit_id", "diagnoses", "meds", "outputs") == [
        (1, ["a", "b", "b"], [(5, [0, 1], [0, 2], [0, 0.5])], [(6, [1, 0])]),
        (2, ["<PAD>"], [], []),
    ]


def test_aggregation_counts_empty_buckets_and_concatenation_orders_by_bucket(spark):
    cells = [
        (1, "MEDS", 5, 1, 1, 6.0, None),
        (1, "OUT", 5, 0, 1, 1.0, None),
        (1, "OUT", 5, 2, 1, 1.0, None),
    ]
    series_df = make_df(spark, SERIES_SCHEMA, *cells)
    layout_args = series_df, build_vocabulary(series=series_df), ["MEDS", "OUT"], 3
    assert rows(design.aggregate_features(*layout_args).cells, "feature", "value") == [
        ("MEDS_5", 2),
        ("OUT_5", 1),
    ]
    concat_cells = rows(design.concat_features(*layout_args).cells, "slot", "feature")
    assert concat_cells == [(1, "OUT_5_0"), (2, "MEDS_5_1"), (5, "OUT_5_2")]
    assert set(concat_cells) < set(rows(design.concat_features(*layout_args).names))


def test_unimputed_lab_is_averaged_over_all_hours_not_result_count(spark):
    assert rows(
        design.collapse_series(
            make_df(spark, SERIES_SCHEMA, (1, "LAB", 5, 9, 1, 108.0, None)), 72
        ),
        "value",
    ) == [(1.5,)]


def test_unseen_categories_get_last_id_and_no_one_hot_indicator(spark):
    samples_df = make_df(
        spark,
        DEMOGRAPHICS_SCHEMA,
        (1, 0, 50, "M", "b", "x"),
        (2, 0, 60, "F", "a", None),
        (3, 0, 70, "M", "new", None),
    )
    encoded_df = design.encode_demographics(
        samples_df.filter("visit_id < 3"), samples_df
    )
    assert rows(encoded_df, "visit_id", "ethnicity_id", "insurance_id", "one_hot") == [
        (1, 1, 0, [0, 1, 0, 1, 1]),
        (2, 0, 1, [1, 0, 1, 0, 0]),
        (3, 2, 1, [0, 1, 0, 0, 0]),
    ]


def test_per_fold_encoder_excludes_held_out_fold(spark):
    sample_rows = [
        (n, 0, 50, "M", f"r{n}", None, fold) for n, fold in enumerate([0, 1, None])
    ]
    samples_df = make_df(spark, f"{DEMOGRAPHICS_SCHEMA}, fold int", *sample_rows)
    encoders = design.DemographicEncoder.fit_per_fold(samples_df, 2)
    categories_per_fold = [
        column(encoder.categories.table.filter("kind = 'ethnicity'"), "token", by="id")
        for encoder in encoders
    ]
    assert categories_per_fold == [["r1", "r2"], ["r0", "r2"]]


def make_insurance_samples(spark, n_insurers, n_folds):
    """Build one sample per insurer and fold, except that the first insurer appears only in fold 3."""
    samples_df = spark.range(n_insurers * n_folds).selectExpr(
        "id AS visit_id",
        f"int(id div {n_insurers}) AS fold",
        "50 AS age",
        "'F' AS gender",
        "CAST(NULL AS string) AS ethnicity",
        f"format_string('%06d', id % {n_insurers}) AS insurance",
    )
    return samples_df.filter("int(insurance) > 0 OR fold = 3")


def test_high_cardinality_insurance_is_encoded_across_ten_folds(spark):
    samples_df = make_insurance_samples(spark, 25_000, 10)
    encoders = design.DemographicEncoder.fit_per_fold(samples_df, 10)
    assert [encoder.sizes["insurance"] for encoder in encoders] == [
        25_000 - (fold == 3) for fold in range(10)
    ]
    assert len(set(encoders)) == 2
    assert (
        encoders[0].encode(samples_df).filter("insurance_id = int(insurance)").count()
        == samples_df.count()
    )
    assert (
        encoders[3]
        .encode(samples_df)
        .filter("insurance_id != pmod(int(insurance) - 1, 25000)")
        .isEmpty()
    )
    cells_df, names_df, width = encoders[3].features(
        samples_df.filter("visit_id IN (75000, 75002)")
    )
    assert (
        width == names_df.count() == 25_001
        and cells_df.join(names_df, ["slot", "feature"]).count() == 5
    )
    assert rows(cells_df.filter("slot > 1"), "visit_id", "slot", "feature") == [
        (75002, 3, "insurance_000002")
    ]


def test_categories_too_large_to_broadcast_fall_back_to_join(spark, monkeypatch):
    monkeypatch.setattr(execution, "SMALL_ROWS", 100)
    samples_df = make_insurance_samples(spark, 3000, 1)
    last_sample_df = samples_df.filter("visit_id = 2999").selectExpr(
        "*", "array(1, 2) AS tokens"
    )
    assert rows(
        design.encode_demographics(samples_df, last_sample_df),
        "insurance_id",
        "one_hot",
    ) == [(2998, [1, *[0] * 2998, 1])]
    with_unseen_df = last_sample_df.union(last_sample_df.replace("002999", "new"))
    enriched_df = tokens.add_token_demographics(
        with_unseen_df, tokens.build_category_vocabulary(samples_df)
    )
    assert rows(enriched_df, "ethnicities", "insurances") == [
        ([0, 0], [2998, 2998]),
        ([0, 0], [2999, 2999]),
    ]


def test_multilabel_pivot_parses_list_literals(spark):
    classes_df = make_df(
        spark,
        "id int, classes string",
        (1, "['b', \"it's\"]"),
        (1, "['b']"),
        (2, "[]"),
        (3, None),
    )
    matrix = timelines.pivot_multilabel(classes_df, ["id"], "class", "classes", 5)
    assert column(matrix.names, "feature", by="slot") == ["class_b", "class_it's"]
    assert rows(matrix.rows) == [(1, [1, 1]), (2, [0, 0])]


def test_presence_pivot_leaves_absent_cells_null(spark):
    diagnoses_df = make_df(
        spark,
        "subject_id int, code string",
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (2, "b"),
        (3, "c"),
    )
    matrix = timelines.pivot_features(
        diagnoses_df, ["subject_id"], "dx", 2, presence=True
    )
    assert rows(matrix.rows) == [(1, [1, 1]), (2, [None, 1])]


def test_gaps_are_relative_to_previous_visit_in_sequence(spark):
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        *((1, code, at(day).date()) for code, day in zip("abaab", (0, 10, 10, 10, 13))),
    )
    vocabulary_df = make_df(spark, "code string, id int", ("a", 2), ("b", 1))
    assert rows(sequences.visit_sequences(history_df, vocabulary_df)) == [
        (1, [0, 3, 10], [[1], [1, 2], [2]])
    ]
    assert rows(sequences.visit_sequences(history_df, vocabulary_df, False)) == [
        (1, [0, 10, 3], [[2], [1, 2], [1]])
    ]


def test_refresh_preserves_existing_ids_and_split(spark, workspace):
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        *((subject_id, "m", at().date()) for subject_id in range(19)),
    )
    outcomes_df = make_df(
        spark,
        "subject_id bigint, mort_label int, los double",
        (0, 1, 9.0),
        (0, 1, 9.0),
        (99, 0, 1.0),
    )
    initial_df = build_visit_sequences(workspace / "first", history_df, outcomes_df)
    assert rows(sequences.summarize_outcomes(initial_df)) == [(19, 1, 1, 1)]
    assert read_report(workspace, "first/outcome_report").to_numpy().tolist() == [
        [19, 1, 1, 1]
    ]
    assert [
        workspace.read(f"first/sequences/{split}").count()
        for split in ("train", "valid", "test")
    ] == [15, 1, 3]

    new_rows = [
        (subject_id, code, at(4).date())
        for subject_id in (0, 77)
        for code in ("a", "V1")
    ]
    updated_history_df = history_df.union(make_df(spark, HISTORY_SCHEMA, *new_rows))
    refreshed_df = build_visit_sequences(
        workspace / "second",
        updated_history_df,
        earlier=workspace / "first",
        exclude_prefixes=["V"],
    )
    assert rows(refreshed_df, "subject_id", "split") == rows(
        initial_df, "subject_id", "split"
    )
    assert rows(refreshed_df, "subject_id", "gaps", "codes")[0] == (
        0,
        [0, 4],
        [[2], [1]],
    )


def test_quartile_bins_are_right_closed_and_zero_has_no_token(spark):
    values = [*((1, float(value)) for value in range(6)), (2, 8.0), (3, 9.0)]
    cells_df = tokens.select_token_cells(
        make_df(spark, "code int, value double", *values)
    )
    tokenized_df = tokens.add_quantile_tokens(
        cells_df, tokens.compute_quantile_edges(cells_df.filter("code < 3"))
    )
    assert column(tokenized_df, "token", by="value") == [
        "1_0",
        "1_0",
        "1_1",
        "1_2",
        "1_3",
        "dyn_2",
        "UNK",
    ]


def test_positions_count_preceding_separators(spark):
    padded_df = tokens.pad_sequences(
        make_df(spark, "tokens array<int>", ([1, 5, 2, 7, 2],)), 6
    )
    assert padded_df.first().asDict() == {
        "tokens": [1, 5, 2, 7, 2, 0],
        "mask": [1, 1, 1, 1, 1, 0],
        "positions": [0, 0, 0, 1, 1, 2],
        "segments": [0, 0, 0, 1, 1, 0],
    }


def test_token_population_report_counts_samples_within_max_length(
    spark, awkward_dir, workspace
):
    counts_by_label = dict(
        rows(
            token_sequences(spark, awkward_dir, workspace.folder)
            .groupBy("label")
            .count()
        )
    )
    report = read_report(workspace, "token_population")
    assert {
        int(row.value): row.n_samples
        for row in report.query("attribute == 'label'").itertuples()
    } == counts_by_label
    assert set(report.groupby("attribute").n_samples.sum()) == {
        sum(counts_by_label.values())
    }
