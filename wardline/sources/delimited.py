"""Readers for CSV and TSV data, uncompressed or gzipped, in a single file or a directory of shards.

Gzip is not splittable, so a large gzip file is decompressed by one task while other tasks parse, cast and write its
records. A large uncompressed file is read and parsed in parallel, even if it contains multiline values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.settings import require, require_choice
from wardline.sources import files
from wardline.sources.record_blocks import (
    parse_blocks,
    read_gzip_record_blocks,
    read_splittable_record_blocks,
)
from wardline.sources.schemas import parse_column_types, nan_to_null

# Quotes are escaped by doubling and quoted values may span lines. Mismatched headers across shards fail the read.
_CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Estimated gzip compression ratio, and the minimum and maximum uncompressed bytes to target per task.
_GZIP_RATIO = 8
MIN_TASK_BYTES = 8 << 20
MAX_TASK_BYTES = 256 << 20

# Mapping file type -> (encoding, {column name: source header}).
MAPPING_FILES = {
    "icd_map": (
        "UTF-8",
        {
            "code": "diagnosis_code",
            "title": "diagnosis_description",
            "icd10cm": "icd10cm",
        },
    ),
    "ndc_product": (
        "ISO-8859-1",
        {
            "code": "productndc",
            "title": "nonproprietaryname",
            "pharm_classes": "pharm_classes",
        },
    ),
}


def _parallelize_large_files(
    text: DataFrame, path: str, headers: list[str], options: dict[str, str]
) -> DataFrame:
    """Increase parallelism for large files that would otherwise be read into too few partitions."""
    spark = text.sparkSession
    gzip_flags = [name.endswith(".gz") for name in text.inputFiles()]
    estimated_bytes = files.summary(spark, path)[1] * (
        _GZIP_RATIO if any(gzip_flags) else 1
    )
    n_tasks = max(
        min(estimated_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism),
        math.ceil(estimated_bytes / MAX_TASK_BYTES),
    )
    if (
        n_tasks < 2 * len(gzip_flags)
        or not n_tasks >= 2 * text.rdd.getNumPartitions() > 0
    ):
        return text
    sep = options.get("sep", ",")
    is_standard_dialect = options.keys() <= {"multiLine", "sep"}
    if is_standard_dialect and all(gzip_flags):
        return parse_blocks(
            read_gzip_record_blocks(spark, path, sep).repartition(n_tasks, "block"),
            headers,
            sep,
        )
    if (
        is_standard_dialect
        and estimated_bytes > MAX_TASK_BYTES * text.rdd.getNumPartitions()
    ):
        return parse_blocks(
            read_splittable_record_blocks(spark, path, sep), headers, sep
        )
    return text.repartition(n_tasks)


def read_source(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: dict[str, str] | None = None,
    in_order: bool = False,
    **options: str,
) -> DataFrame:
    """Read the columns of ``schema`` by header name, ignoring case, column order and extra columns.

    ``headers`` maps column names to source headers where they differ. Empty fields and NaN become null. Missing
    columns raise before any rows are read. ``in_order`` preserves row order by keeping a file's rows in one task.
    Pass ``multiLine="false"`` to let Spark split an uncompressed file that has no multiline values.
    """
    raw_df = spark.read.options(**{**_CSV_READ_OPTIONS, **options}).csv(path)
    header_lookup = {header.strip().lower(): header for header in raw_df.columns}
    column_types = parse_column_types(schema)
    expected_headers = {name: (headers or {}).get(name, name) for name in column_types}
    missing_headers = [
        header for header in expected_headers.values() if header not in header_lookup
    ]
    require(not missing_headers, f"{path} lacks the columns {missing_headers}")
    if not in_order:
        raw_df = _parallelize_large_files(
            raw_df,
            path,
            sorted({header_lookup[header] for header in expected_headers.values()}),
            options,
        )
    typed_df = raw_df.selectExpr(
        *(
            f"CAST(`{header_lookup[expected_headers[name]]}` AS {column_types[name]}) AS {name}"
            for name in column_types
        )
    )
    return nan_to_null(typed_df, schema)


def read_mapping(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a tab-separated ``icd_map`` or ``ndc_product`` file and lowercase its titles.

    ``map_order`` is the 1-based row number, needed because the first row for each code takes precedence.
    """
    require_choice("mapping kind", kind, MAPPING_FILES)
    encoding, headers = MAPPING_FILES[kind]
    schema = ", ".join(f"{name} string" for name in headers)
    mapping_df = read_source(
        spark,
        path,
        schema,
        headers,
        in_order=True,
        sep="\t",
        encoding=encoding,
        mode="PERMISSIVE",
    )
    require(
        len(mapping_df.inputFiles()) == 1,
        f"{path} must be one file, since the order of its lines matters",
    )
    # An unsplit file is read as a single partition, so the ids are consecutive from 0 in line order.
    numbered_df = mapping_df.selectExpr(
        "CAST(monotonically_increasing_id() + 1 AS int) AS map_order", "*"
    )
    title_expr = (
        "coalesce(lower(title), '')" if kind == "ndc_product" else "lower(title)"
    )
    return numbered_df.withColumn("title", expr(title_expr))


def read_shards(
    spark: SparkSession, path: str, schema: str, sep: str = ",", distinct: bool = True
) -> DataFrame:
    """Read all shards in a directory, matching columns by position rather than header, and deduplicate by default.

    Unquoted empty fields become null; quoted empty strings are preserved.
    """
    options = {
        **_CSV_READ_OPTIONS,
        "multiLine": "false",
        "enforceSchema": "true",
        "sep": sep,
        "nullValue": "\0",
    }
    df = nan_to_null(spark.read.schema(schema).options(**options).csv(path), schema)
    return df.distinct() if distinct else df
