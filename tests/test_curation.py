"""Tests for saved code lists, cleaning rules and multimodal model inputs."""

import re
from pathlib import Path

from tests.support import column, connect_duckdb, make_df, read_report, rows
from wardline.operators import cleaning
from wardline.plans import curation, hospital_inputs
from wardline.plans.datasets import Dataset
from wardline.plans.datasets_sql import ICU_MORTALITY_DATASET
from wardline.plans.model_inputs import build_dataset_tensors
from wardline.plans.tokens import TokenizedDataset, icu_token_sequences

READINGS_SCHEMA = "code int, unit string, value double"


def test_cleaning_rules_drop_unseen_units_and_pass_through_unknown_codes(spark):
    training = make_df(
        spark,
        READINGS_SCHEMA,
        (1, "kg", 10.0),
        (1, "kg", 20.0),
        (2, "kg", 1.0),
        (2, "lb", 3.0),
    )
    held_out = make_df(
        spark,
        READINGS_SCHEMA,
        (1, "kg", 99.0),
        (1, "lb", 15.0),
        (2, "g", 0.0),
        (3, "g", 99.0),
    )
    cleaned = cleaning.apply_cleaning_rules(
        held_out, cleaning.fit_cleaning_rules(training, upper=50)
    )
    assert rows(cleaned) == [(1, "kg", 15), (2, "g", 1), (3, "g", 99)]
    assert rows(
        cleaning.keep_dominant_unit(held_out, fit_on=training), "code", "unit"
    ) == rows(cleaned, "code", "unit")


def test_rerun_filters_by_edited_code_list(spark, tiny_dir, workspace):
    def get_selected_drugs():
        dataset_df = curation.selected_phenotype_dataset(
            spark, tiny_dir, workspace.folder, phenotype="I"
        )
        return sorted(
            {code for (code,) in rows(dataset_df.filter("modality = 'MEDS'"), "code")}
        )

    first_drug, *other_drugs = get_selected_drugs()
    (code_list_path,) = Path(workspace.location("code_lists/MEDS")).glob("*.csv")
    code_list_path.write_text(f'code\n"{first_drug}"\nunknown\n')
    assert other_drugs and get_selected_drugs() == [first_drug]
    row_counts = read_report(workspace, "selection_report").set_index("modality").n_rows
    assert (
        row_counts["MEDS"]
        == workspace.read("features/MEDS").filter(f"code = {first_drug!r}").count()
    )
    assert row_counts["COND"] == sum(
        column(workspace.read("selected/COND"), "repeats", by="code")
    )


def test_model_inputs_order_drugs_then_procedures_then_labs_by_numeric_code(spark):
    cells = [
        ("LAB", "10", 0, 5.0),
        ("LAB", "9", 0, 4.0),
        ("LAB", "9", 1, 6.0),
        ("PROC", "9", 0, 1.0),
    ]
    cells += [
        ("PROC", "10", 0, 1.0),
        ("MEDS", "vitamin k", 0, -1.0),
        ("MEDS", "vitamin k", 1, 0.0),
    ]
    series_schema = (
        "visit_id bigint, modality string, code string, bucket int, value double"
    )
    series = make_df(spark, series_schema, *((1, *cell) for cell in cells))
    samples_schema = "visit_id bigint, label int, age int, gender string, ethnicity string, insurance string"
    samples = make_df(
        spark, samples_schema, (1, 1, 70, "F", "a", None), (2, 0, 9, None, None, "x")
    )
    diagnoses = make_df(spark, "visit_id bigint, code string", (1, "I50"), (1, "I50"))
    dataset = Dataset(samples, series, diagnoses, ("MEDS", "PROC", "LAB"), 2).stored()
    assert rows(
        build_dataset_tensors(dataset),
        "visit_id",
        "meds",
        "labs",
        "diagnoses",
        "demographics",
    ) == [
        (1, [[-1], [0]], [[4, 5], [6, 0]], [1], [2, 1, 0, 2]),
        (2, [[0], [0]], [[0, 0], [0, 0]], [0], [0, 0, 1, 1]),
    ]
    first_bucket = [
        "dyn_MEDS_vitamin k",
        "dyn_PROC_10",
        "dyn_PROC_9",
        "LAB_9_0",
        "dyn_LAB_10",
    ]
    assert column(
        TokenizedDataset(dataset).sequences, "token_names", by="visit_id"
    ) == [
        ["CLS", "I50", "SEP", *first_bucket, "SEP", "LAB_9_3", "SEP"],
        ["CLS", "SEP", "SEP", "SEP"],
    ]


def test_sequences_over_max_length_are_reported_but_not_saved(
    spark, tiny_dir, workspace
):
    result = hospital_inputs.hospital_token_sequences(
        spark, tiny_dir, workspace.folder, ("LAB", "COND"), 120
    )
    counts = dict(rows(result.groupBy("kept").count()))
    report = read_report(workspace, "token_population").query("attribute == 'gender'")
    assert (
        report.groupby("kept").n_samples.sum().to_dict() == counts and len(counts) == 2
    )
    id_to_token = dict(rows(workspace.read("token_vocabulary"), "id", "token"))
    saved = rows(workspace.read("token_sequences"), "visit_id", "tokens")
    decoded = [
        (visit_id, [id_to_token[token_id] for token_id in token_ids])
        for visit_id, token_ids in saved
    ]
    assert decoded == rows(result.filter("kept"), "hadm_id", "tokens")


def test_icu_sequences_have_one_token_per_nonzero_cell_in_layout_order(spark, tiny_dir):
    actual = [
        (stay_id, bucket, modality, int(itemid))
        for stay_id, tokens in rows(
            icu_token_sequences(spark, tiny_dir), "stay_id", "tokens"
        )
        for bucket, segment in enumerate(" ".join(tokens).split("SEP"), -1)
        for modality, itemid in re.findall(r"([A-Z]+)_(\d+)", segment)
    ]
    order_by = "stay_id, bucket, list_position(['MEDS', 'PROC', 'OUT', 'CHART'], modality), itemid"
    query = f"SELECT stay_id, bucket, modality, itemid FROM ({ICU_MORTALITY_DATASET}) WHERE value <> 0 ORDER BY {order_by}"
    assert actual == connect_duckdb(tiny_dir).sql(query).fetchall()
