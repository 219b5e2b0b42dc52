"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows, make_df

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "two  Words",
    "12 + 34 = 46",
    "ÉCOLE école İstanbul \N{KELVIN SIGN}elvin ΣΑΣ 😀😀 é ́e 漢字のテキスト",
    "no break line\x1cfile\x85next nul\x00byte\x00",
    "  it's <|endoftext|> they'll\n\nsame line\nsame line\r\nsame line\n",
    "ha " * 300,
    "x" * 3000,
    random_text("long", 30_000),
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at zero."""
    return make_df(spark, "doc_id long, text string", *enumerate(texts))


def collect_by_key(df, key_column="doc_id"):
    return {row[key_column]: row for row in df.toArrow().to_pylist()}


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def write_corpus(folder, **tables):
    """Write each corpus table to Parquet from row dictionaries. Omitted tables are empty and omitted columns null."""
    for name, columns in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def assert_matches_sql(actual_df, query, folder):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    assert_same_rows(actual_df.toArrow(), connection.sql(query).to_arrow_table())
