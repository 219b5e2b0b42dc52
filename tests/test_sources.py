"""Tests for release files, mapping files and workspace I/O. All test data is synthetic."""

import csv
import gzip
import io
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.awkward import generate_edge_case_records
from tests.support import (
    at,
    connect_duckdb,
    make_df,
    physical_plan,
    rows,
    session_settings,
)
from wardline import Records
from wardline.cli import main
from wardline.plans import features, ingest
from wardline.session import get_checkpoint_dir
from wardline.sources import delimited, record_blocks
from wardline.sources.delimited import read_mapping, read_shards, read_source
from wardline.sources.release import RELEASE_TABLES, Release, read_notes


def write(path, text, encoding="utf-8"):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    content = text.encode(encoding)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_matches_columns_by_name_and_preserves_values(spark, tmp_path, line_end):
    lines = [
        "extra,AMOUNT,taken,code",
        'x,NaN,2150-01-01 00:00:00.25," 007, ""é"" \\"',
        'x,1.5,,""',
        "x,,, a ",
    ]
    path = write(tmp_path / "table.csv.gz", line_end.join(lines) + line_end)
    assert rows(
        read_source(spark, path, "code string, amount double, taken timestamp_ntz")
    ) == [
        (None, 1.5, None),
        (' 007, "é" \\', None, at(seconds=0.25)),
        (" a ", None, None),
    ]


def test_missing_column_fails_before_write(spark, tmp_path, workspace):
    release = Release(spark, str(tmp_path), 2)
    write(release.path("patients"), "subject_id,gender\n1,F\n")
    with pytest.raises(ValueError, match="anchor_age"):
        ingest.load_tables(release, workspace, ["patients"])
    assert workspace.find("patients") is None


@pytest.mark.parametrize("ending", ["csv", "csv.gz"])
def test_large_chartevents_file_is_written_by_multiple_tasks(
    spark, tmp_path, workspace, monkeypatch, ending
):
    monkeypatch.setattr(
        delimited, "MAX_TASK_BYTES", 20_000 if ending == "csv.gz" else 1 << 20
    )
    lines = [f"{n},2150-01-01 00:00:00,,7,{n / 7},kg\n" for n in range(20_000)]
    header = "stay_id,charttime,storetime,itemid,valuenum,valueuom\n"
    write(tmp_path / f"icu/chartevents.{ending}", "".join([header, *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        charts_df = Release(spark, str(tmp_path), 3).table("chartevents")
        saved_df = workspace.write("chartevents", charts_df)
    assert ("Exchange" in physical_plan(charts_df)) == (ending == "csv.gz") and len(
        saved_df.inputFiles()
    ) > 2
    assert rows(saved_df, "stay_id", "valuenum") == [(n, n / 7) for n in range(20_000)]


@given(st.lists(st.text('",a', max_size=7), min_size=1, max_size=9), st.integers(0, 9))
def test_record_boundaries_match_csv_reader(lines, split_index):
    reader = csv.reader(f"{line}\n" for line in [*lines, "last"])
    expected = {reader.line_num - 1 for _ in reader} - {len(lines)}
    head = record_blocks.ends_inside_quotes(
        pa.array(lines[:split_index], pa.binary()), ","
    )
    tail = record_blocks.ends_inside_quotes(
        pa.array(lines[split_index:], pa.binary()), ",", inside=any(head[-1:])
    )
    assert {
        i for i, in_quotes in enumerate([*head, *tail]) if not in_quotes
    } == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_gzip_csv_is_parsed_after_shuffle_and_preserves_quoted_values(
    spark, tmp_path, monkeypatch, line_end
):
    monkeypatch.setattr(delimited, "MAX_TASK_BYTES", 30_000)
    monkeypatch.setattr(record_blocks, "BLOCK_BYTES", 500)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        " ",
        "\\",
        "007",
        "é",
        "😀",
        "\uffff",
        "Text,n,extra",
    ]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 9)) for n in range(3000)
    ] + ["line\n" * 1000]
    for shard in (0, 1):
        content = io.StringIO()
        records = [(text, n, "x") for n, text in enumerate(texts) if n % 2 == shard]
        csv.writer(content, lineterminator=line_end).writerows(
            [("Text", "n", "extra"), *records]
        )
        write(
            tmp_path / f"{shard}.csv.gz",
            f'\N{BYTE ORDER MARK}{content.getvalue()}5" needle,-1,x',
        )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        df = read_source(spark, str(tmp_path), "n int, text string")
        assert rows(df) == [(-1, '5" needle')] * 2 + [
            (n, text or None) for n, text in enumerate(texts)
        ]
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert re.search(
        r"(?s)MapInArrow parse.*Exchange.*MapInArrow cut.*FileScan text",
        physical_plan(df),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_uncompressed_csv_is_splittable_inside_quoted_values(
    spark, tmp_path, monkeypatch, line_end
):
    monkeypatch.setattr(delimited, "MAX_TASK_BYTES", 10_000)
    monkeypatch.setattr(record_blocks, "BLOCK_BYTES", 60)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        " ",
        "\\",
        "007",
        "é",
        "😀",
        "\uffff",
        "Text,n,extra",
    ]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 9)) for n in range(3000)
    ] + ["like a record,1,x\n" * 1000]
    for shard in (0, 1):
        content = io.StringIO()
        records = [(text, n, "x") for n, text in enumerate(texts) if n % 2 == shard]
        csv.writer(content, lineterminator=line_end).writerows(
            [("Text", "n", "extra"), *records, ()]
        )
        write(
            tmp_path / f"{shard}.csv",
            f'\N{BYTE ORDER MARK}{content.getvalue()}5" needle,-1,x{line_end * 2 * shard}',
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "7k"}):
        df = read_source(spark, str(tmp_path), "n int, text string")
    assert "MapInArrow parse" in physical_plan(
        df
    ) and "partitioning" not in physical_plan(df)
    assert rows(df) == [(-1, '5" needle')] * 2 + [
        (n, text or None) for n, text in enumerate(texts)
    ]
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3


@pytest.mark.parametrize("name, task_bytes", [("a.csv.gz", 100), ("a.csv", 5)])
@pytest.mark.parametrize(
    "last_line, reason",
    [('1,"cut off', "inside a quoted value"), ("1", "Expected 2 columns")],
)
def test_malformed_csv_raises_instead_of_dropping_rows(
    spark, tmp_path, monkeypatch, name, task_bytes, last_line, reason
):
    monkeypatch.setattr(delimited, "MAX_TASK_BYTES", task_bytes)
    with pytest.raises(PySparkException, match=reason):
        read_source(
            spark, write(tmp_path / name, f"n,text\n0,fine\n{last_line}"), "text string"
        ).collect()


def test_rejects_unknown_release_version(spark):
    with pytest.raises(ValueError, match="version"):
        Release(spark, "anywhere", 4)


def test_read_mapping_preserves_line_order_and_encoding(spark, tmp_path):
    text = "PHARM_CLASSES\tPRODUCTNDC\tNONPROPRIETARYNAME\nA, B\t0002-7510\tACÉTATE \n\t\t\n\t0001-001\tZ\n"
    assert rows(
        read_mapping(spark, write(tmp_path / "ndc.txt", text, "latin-1"), "ndc_product")
    ) == [
        (1, "0002-7510", "acétate ", "A, B"),
        (2, None, "", None),
        (3, "0001-001", "z", None),
    ]


def test_read_shards_maps_columns_by_position_and_deduplicates(spark, tmp_path):
    write(tmp_path / "a.csv", "who,what\n1,007\n1,007\n")
    write(tmp_path / "b.csv", 'patient,icd\n1,007\n2,X \n3,""\n4,\n')
    schema = "subject_id int, code string"
    assert rows(read_shards(spark, str(tmp_path), schema)) == [
        (1, "007"),
        (2, "X "),
        (3, ""),
        (4, None),
    ]
    assert read_shards(spark, str(tmp_path), schema, distinct=False).count() == 6


def test_read_notes_preserves_text_from_external_csv_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "MAX_TASK_BYTES", 4000)
    texts = [
        note["text"] for note in generate_edge_case_records()["clinical_notes"]
    ] + ['"', '""', "\r", '\\"', "x\r\n" * 50_000]
    with gzip.open(
        tmp_path / "discharge.csv.gz", "wt", encoding="utf-8", newline=""
    ) as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerow(["note_id", "subject_id", "hadm_id", "charttime", "text"])
        writer.writerows([f"n{i}", i, "", at(), text] for i, text in enumerate(texts))
    notes = read_notes(spark, str(tmp_path), ["discharge"])
    assert rows(notes, "subject_id", "text") == list(
        enumerate(texts)
    ) and "Exchange" in physical_plan(notes)


def test_ingested_release_yields_same_features_as_source_tables(
    spark, tiny_dir, tmp_path
):
    release = Release(spark, str(tmp_path / "release"), 1)
    conn = connect_duckdb(tiny_dir)
    export_queries = {
        name: f"FROM {name}" for name in RELEASE_TABLES if name != "icu_events"
    } | {
        "admissions": "SELECT * RENAME (race AS ethnicity) FROM admissions",
        "inputevents": "FROM icu_events WHERE kind = 'input'",
        "outputevents": "SELECT *, starttime AS charttime, amount AS value FROM icu_events WHERE kind = 'output'",
        "procedureevents": "FROM icu_events WHERE kind = 'procedure'",
        "d_items": "SELECT itemid, title AS label FROM code_lookup WHERE kind = 'item'",
    }
    for name, query in export_queries.items():
        Path(release.path(name)).parent.mkdir(parents=True, exist_ok=True)
        conn.sql(query).write_csv(release.path(name), compression="gzip")
    mappings = {
        "icd_map": (
            "code AS diagnosis_code, title AS diagnosis_description, icd10cm",
            "utf-8",
        ),
        "ndc_product": (
            "code AS PRODUCTNDC, title AS NONPROPRIETARYNAME, pharm_classes",
            "latin-1",
        ),
    }
    for kind, (columns, encoding) in mappings.items():
        mapping_pdf = conn.sql(
            f"SELECT {columns} FROM code_lookup WHERE kind = '{kind}' ORDER BY line_no"
        ).df()
        mapping_pdf.to_csv(tmp_path / kind, sep="\t", index=False, encoding=encoding)

    output_dir = str(tmp_path / "tables")
    options = {
        "--version": 1,
        "--icd-map": tmp_path / "icd_map",
        "--ndc": tmp_path / "ndc_product",
        "--out": output_dir,
    }
    for _ in range(2):
        main(
            [
                "ingest",
                release.folder,
                *(f"{name}={value}" for name, value in options.items()),
            ]
        )
    profiles = [
        rows(features.icu_extraction_profile(spark, folder))
        for folder in (output_dir, tiny_dir)
    ]
    assert profiles[0] == profiles[1]
    assert rows(Records(spark, output_dir).dictionary("item")) == rows(
        Records(spark, tiny_dir).dictionary("item")
    )


def test_table_can_be_overwritten_from_itself_and_is_intact_after_failed_write(
    spark, workspace
):
    workspace.write("numbers", make_df(spark, "n int", (1,)))
    workspace.write("numbers", workspace.read("numbers").selectExpr("n + 1 AS n"))
    with pytest.raises(PySparkException):
        workspace.write(
            "numbers",
            spark.range(1).selectExpr("CAST(raise_error('stop') AS int) AS n"),
        )
    assert rows(workspace.read("numbers")) == [(2,)]
    with pytest.raises(FileNotFoundError):
        workspace.read("letters")


def test_gzip_csv_export_round_trip(spark, workspace):
    schema = "code string, taken timestamp_ntz"
    workspace.write_csv(
        "export",
        make_df(spark, schema, (' a,"b"\n', at(seconds=0.000001))),
        compression="gzip",
    )
    assert rows(read_source(spark, workspace.location("export"), schema)) == [
        (' a,"b"\n', at(seconds=0.000001))
    ]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
