"""Tokenize samples into input sequences for a transformer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.execution import broadcast_if_small, literal_frame
from wardline.functions.arrays import pad
from wardline.operators.ordering import exact_percentiles
from wardline.operators.vocabulary import Vocabulary, build_vocabulary

PAD, CLS, SEP = 0, 1, 2
SPECIAL_TOKENS = {"PAD": PAD, "CLS": CLS, "SEP": SEP}
UNKNOWN_TOKEN = "UNK"
MAX_LENGTH = 512

# Array columns that repeat one numeric demographic value for every token.
PER_TOKEN_COLUMNS = ("ages", "genders", "ethnicities", "insurances")
_ENCODED_ATTRIBUTES = ("ethnicity", "insurance")


def select_token_cells(cells: DataFrame) -> DataFrame:
    """Return the cells to tokenize. Zeros are dropped because they represent missing values in a dense matrix.

    Values are rounded to nine decimal places so that floating-point summation order cannot change a mean's bin.
    """
    rounded_value = F.expr("IF(abs(value) < 1e15, rint(value * 1e9) / 1e9, value)")
    return cells.withColumn("value", rounded_value).filter("value != 0")


def compute_quantile_edges(cells: DataFrame, n_bins: int = 4) -> DataFrame:
    """Compute each code's bin edges: the distinct exact quantiles strictly between its minimum and maximum.

    ``edges`` is null for a code with only one distinct value.
    """
    quantiles = exact_percentiles(
        cells, [100 * step / n_bins for step in range(n_bins + 1)]
    )
    min_sql = "percentiles[0]"
    max_sql = f"percentiles[{n_bins}]"
    edges_sql = f"array_distinct(filter(percentiles, edge -> edge > {min_sql} AND edge < {max_sql}))"
    return broadcast_if_small(
        quantiles.selectExpr(
            "code", f"IF({min_sql} = {max_sql}, NULL, {edges_sql}) AS edges"
        )
    )


def _value_token_sql(bin_sql: str) -> str:
    return f"IF(edges IS NULL, concat('dyn_', code), concat(code, '_', {bin_sql}))"


def add_quantile_tokens(
    cells: DataFrame, edges: DataFrame, n_bins: int = 4
) -> DataFrame:
    """Add each cell's ``token``: ``<code>_<bin>`` for right-closed bins, or ``dyn_<code>`` for a single-valued code.

    ``edges`` may be fitted on other data, such as the training set. Codes missing from it get ``UNKNOWN_TOKEN``.
    """
    bin_sql = " + ".join(
        f"IF(get(edges, {index}) < value, 1, 0)" for index in range(n_bins - 1)
    )
    token_sql = (
        f"IF(is_fitted, {_value_token_sql(bin_sql)}, {UNKNOWN_TOKEN!r}) AS token"
    )
    return cells.join(
        edges.selectExpr("*", "true AS is_fitted"), "code", "left"
    ).selectExpr(*cells.columns, token_sql)


def token_vocabulary(diagnoses: DataFrame, edges: DataFrame) -> DataFrame:
    """Build the ``id, section, token`` table, numbering special, diagnosis, bin and unknown tokens in that order."""
    bins = edges.selectExpr(
        "*", "explode(sequence(0, IF(edges IS NULL, 0, size(edges)))) AS bin_no"
    )
    value_tokens = bins.selectExpr(f"{_value_token_sql('bin_no')} AS code")
    vocabulary = build_vocabulary({"diagnosis": diagnoses, "value": value_tokens})
    last_diagnosis_id = SEP + vocabulary.size("diagnosis")
    reserved = [
        (token_id, "special", token) for token, token_id in SPECIAL_TOKENS.items()
    ]
    reserved.append(
        (last_diagnosis_id + vocabulary.size("value") + 1, "unknown", UNKNOWN_TOKEN)
    )
    indexed = vocabulary.table.selectExpr(
        f"id + IF(kind = 'diagnosis', {SEP}, {last_diagnosis_id}) AS id",
        "kind AS section",
        "token",
    )
    return indexed.unionByName(
        literal_frame(
            edges.sparkSession, reserved, "id int, section string, token string"
        )
    )


def token_sequences(
    tokens: DataFrame,
    diagnoses: DataFrame,
    samples: DataFrame,
    vocabulary: DataFrame,
    n_buckets: int,
    max_length: int | None = MAX_LENGTH,
) -> DataFrame:
    """Add ``tokens`` (token ids) and the corresponding ``token_names`` to each sample.

    A sequence starts with CLS, the distinct diagnoses and SEP. Each bucket then adds its tokens, ordered by ``place``,
    and a SEP, even if it is empty. Out-of-vocabulary tokens are replaced with ``UNKNOWN_TOKEN``. If ``max_length`` is
    set, samples with at least that many tokens are dropped rather than truncated.
    """
    (unknown_id,) = vocabulary.filter("section = 'unknown'").select("id").first()

    def add_token_ids(df: DataFrame, section: str) -> DataFrame:
        lookup = vocabulary.filter(f"section = {section!r}").select("token", "id")
        joined = df.join(lookup, "token", "left").selectExpr(
            "*", f"nvl2(id, token, {UNKNOWN_TOKEN!r}) AS name"
        )
        return joined.fillna(unknown_id, "id")

    diagnosis_tokens = (
        add_token_ids(diagnoses.selectExpr("visit_id", "code AS token"), "diagnosis")
        .groupBy("visit_id")
        .agg(F.expr("sort_array(collect_set(struct(token, name, id))) AS opening"))
    )
    value_tokens = (
        add_token_ids(tokens, "value")
        .groupBy("visit_id")
        .agg(
            F.expr(
                "collect_list(struct(bucket, false AS closes, place, name, id)) AS measured"
            )
        )
    )
    null_place_sql = f"CAST(NULL AS {tokens.schema['place'].dataType.simpleString()})"
    sep_sql = f"struct(bucket, true AS closes, {null_place_sql} AS place, 'SEP' AS name, {SEP} AS id)"
    body_sql = f"sort_array(concat(measured, transform(sequence(0, {n_buckets - 1}), bucket -> {sep_sql}))) AS body"
    return (
        samples.join(diagnosis_tokens, "visit_id", "left")
        .join(value_tokens, "visit_id", "left")
        .selectExpr(
            *samples.columns,
            *(
                f"coalesce({name}, array()) AS {name}"
                for name in ("opening", "measured")
            ),
        )
        .filter(
            f"size(opening) + size(measured) + {2 + n_buckets} < {max_length}"
            if max_length
            else "true"
        )
        .selectExpr("*", body_sql)
        .selectExpr(
            *samples.columns,
            f"concat(array({CLS}), opening.id, array({SEP}), body.id) AS tokens",
            "concat(array('CLS'), opening.name, array('SEP'), body.name) AS token_names",
        )
    )


def _add_category_code(samples: DataFrame, attribute: str) -> DataFrame:
    """Add a non-null ``code`` column: the attribute value prefixed with ``=``, or an empty string for null."""
    return samples.selectExpr("*", f"coalesce(concat('=', {attribute}), '') AS code")


def build_category_vocabulary(samples: DataFrame) -> Vocabulary:
    """Build a vocabulary of ethnicity and insurance values of any cardinality. Null is a category that sorts first."""
    return build_vocabulary(
        {
            attribute: _add_category_code(samples, attribute)
            for attribute in _ENCODED_ATTRIBUTES
        }
    )


def add_token_demographics(sequences: DataFrame, categories: Vocabulary) -> DataFrame:
    """Add the ``PER_TOKEN_COLUMNS`` arrays. Gender is encoded as 0 for M and 1 for F; age is used as is.

    Ethnicity and insurance are zero-based indices into the vocabulary from ``build_category_vocabulary``. Unseen
    values get the index after the last known category.
    """
    encoded = sequences
    value_exprs = ["age", "IF(gender = 'F', 1, 0)"]
    for name in _ENCODED_ATTRIBUTES:
        encoded = categories.encode(
            _add_category_code(encoded, name), name, f"{name}_id", how="left"
        ).drop("code")
        value_exprs.append(f"coalesce({name}_id - 1, {categories.size(name)})")
    arrays = (
        f"array_repeat({expr}, size(tokens)) AS {name}"
        for name, expr in zip(PER_TOKEN_COLUMNS, value_exprs)
    )
    return encoded.selectExpr(*sequences.columns, *arrays)


def pad_sequences(sequences: DataFrame, length: int | None = None) -> DataFrame:
    """Zero-pad ``tokens`` and the ``PER_TOKEN_COLUMNS`` arrays to ``length`` (default: the longest sequence length).

    Also adds ``mask`` (1 for non-padding tokens), ``positions`` (the number of SEP tokens before each token) and
    ``segments`` (``positions`` modulo 2).
    """
    if length is None:
        (length,) = sequences.selectExpr("coalesce(max(size(tokens)), 0)").first()
    ends_sql = f"concat(filter(sequence(1, size(tokens)), place -> tokens[place - 1] = {SEP}), array({length}))"

    def repeat_per_segment(value_sql: str) -> str:
        size_sql = "stop - coalesce(get(_ends, part - 1), 0)"
        return f"flatten(transform(_ends, (stop, part) -> array_repeat({value_sql}, {size_sql})))"

    padded_cols = {
        name: pad(name, length)
        for name in ("tokens", *PER_TOKEN_COLUMNS)
        if name in sequences.columns
    }
    new_cols = {
        "mask": pad("array_repeat(1, size(tokens))", length),
        "positions": F.expr(repeat_per_segment("part")),
        "segments": F.expr(repeat_per_segment("part % 2")),
    }
    return (
        sequences.selectExpr("*", f"{ends_sql} AS _ends")
        .withColumns({**padded_cols, **new_cols})
        .drop("_ends")
    )
