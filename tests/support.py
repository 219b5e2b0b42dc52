"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.execution import literal_frame
from wardline.sources.schemas import SCHEMAS, parse_column_types

BASE_TIME = datetime(2150, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(days=0.0, hours=0.0, seconds=0.0):
    """Return the timestamp at the given offset from BASE_TIME (midnight on 1 January 2150)."""
    return BASE_TIME + timedelta(days=days, hours=hours, seconds=seconds)


def make_df(spark, schema, *rows):
    return literal_frame(spark, rows, schema)


def table(spark, name, *rows):
    """Build a source table DataFrame from dicts. Omitted columns are null."""
    columns = parse_column_types(SCHEMAS[name])
    return literal_frame(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def write_tables(folder, tables):
    """Write every source table to Parquet from lists of dicts. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in parse_column_types(schema).items()
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def _null_safe_sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_null_safe_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_null_safe_sort_key,
    )


def column(df, name, by):
    """Collect the values of column `name`, ordered by column `by`."""
    return [value for _, value in rows(df, by, name)]


def _sort_table(arrow_table):
    """Sort an Arrow table by all columns. Columns containing doubles come last, as their final digits may differ."""
    sort_columns = sorted(
        arrow_table.column_names,
        key=lambda name: "double" in str(arrow_table[name].type),
    )
    return (
        duckdb.connect()
        .from_arrow(arrow_table)
        .order(", ".join(f'"{name}"' for name in sort_columns))
        .to_arrow_table()
    )


def _assert_same_values(actual, expected, name):
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), f"lengths in {name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        for fields in zip(actual.flatten(), expected.flatten(), strict=True):
            _assert_same_values(*fields, name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same rows in any order, comparing doubles with a 1e-9 tolerance."""
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view per source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame has the same schema and rows as the query's result in DuckDB."""
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_same_rows(df.toArrow(), expected)


def read_report(workspace, name):
    """Read a saved CSV report into a pandas DataFrame."""
    folder = Path(urlparse(workspace.location(name)).path)
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


def roc_area(predictions):
    """Compute ROC AUC from a pandas DataFrame with `label` and `prob` columns."""
    is_positive = predictions.label == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (
        predictions.prob.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
