"""Audit how many documents each filter in a cleaning pipeline removes under different filter orders.

The corpus is reduced to posting lists: the sorted ids that fail each filter, per part and id range. A step removes its
filter's list minus the union of the preceding filters' lists, regardless of their order. Tasks therefore merge the
lists once per (filter, preceding subset) pair, Spark sums the sizes, and every order is derived from those totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    map_from_arrays,
    raise_error,
    regexp_count,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from wardline.execution import literal_frame, stored
from wardline.llm import ragged
from wardline.llm.columns import (
    bind_once,
    passthrough_columns,
    named,
    nulls_last_key,
    split_words,
)
from wardline.llm.postings import Postings, subset_unions
from wardline.llm.tasks import map_batches, configure_session

RANGE_BITS = 12
IDS_PER_BATCH = 1 << 21

TEXT_FILTERS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")
COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "shapley")


def flag_texts(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 2,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Add a boolean column for each of ``TEXT_FILTERS``.

    The flags mark texts that have too few words, have too few distinct words, have too many capitals (A-Z), match
    ``symbols``, or duplicate the text of a smaller ``doc_id`` (compared by SHA-256 digest).

    Texts are never truncated, and null text is treated as empty. Null ids sort last, and rows that share an id are not
    duplicates of each other. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    configure_session(docs.sparkSession)
    columns = passthrough_columns(docs, keep, TEXT_FILTERS)
    text = coalesce(col("text").cast("string"), lit(""))
    aliases = [f"column_{i}" for i in range(len(columns))]

    def build_row_flags(words: Column) -> Column:
        return struct(
            size(words) < min_words,
            size(array_distinct(words)).cast("long") * 100
            < size(words).cast("long") * min_distinct_percent,
            regexp_count(text, lit("[A-Z]")).cast("long") * 100
            > length(text).cast("long") * max_capital_percent,
            text.rlike(symbols),
        )

    exprs = (
        nulls_last_key("doc_id"),
        unhex(sha2(text, 256)),
        bind_once(split_words(text), build_row_flags),
    )
    rows = stored(
        docs.select(*exprs, *map(named, columns)).toDF(
            "id", "digest", "failures", *aliases
        )
    )
    groups = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    duplicates = stored(groups.filter("first_id < last_id").drop("last_id"))
    flagged = rows.join(duplicates, "digest", "left").select(
        *aliases, "failures.*", expr("(first_id < id) IS TRUE")
    )
    return flagged.toDF(*columns, *TEXT_FILTERS)


def build_posting_lists(
    docs: DataFrame,
    conditions: Sequence[Column],
    part_col: str = "source",
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Return the ``documents`` count and the ids matching each condition (``lists``) per ``part`` and ``id_range``.

    Each range spans ``2 ** range_bits`` ids, which bounds the row size regardless of how large a part is.
    """
    part_name = coalesce(named(part_col).cast("string"), lit(""))
    rows = docs.select(part_name, nulls_last_key("doc_id"), array(*conditions)).toDF(
        "part", "id", "meets"
    )
    postings = (
        sort_array(collect_set(when(col("meets")[i], col("id"))))
        for i in range(len(conditions))
    )
    grouped = rows.groupBy("part", shiftright("id", range_bits).alias("id_range"))
    return grouped.agg(
        size(collect_set("id")).alias("documents"), array(*postings).alias("lists")
    )


def _count_filter_outcomes(batch: pa.RecordBatch, filters: int, marks: int) -> list:
    """Compute ``COUNT_COLUMNS`` and each mark's removal count per part, filter and subset of preceding filters."""
    lists = [
        Postings.from_arrow(pc.list_element(batch["lists"], i))
        for i in range(filters + marks)
    ]
    filter_ids, prior_masks = np.nonzero(
        (np.arange(1 << filters) >> np.arange(filters)[:, None] & 1) == 0
    )

    def gather(postings: Postings, indices: np.ndarray) -> Postings:
        return postings[(indices[:, None] * len(batch) + np.arange(len(batch))).ravel()]

    unions = subset_unions(lists[:filters])
    failing = gather(Postings.chained(lists[:filters]), filter_ids)
    dropped = failing.minus(gather(unions, prior_masks))
    kept = (
        np.tile(batch["documents"].to_numpy(), len(filter_ids))
        - gather(unions, prior_masks | 1 << filter_ids).sizes
    )
    mark_losses = [
        dropped.sizes - dropped.minus(marked.cycled(len(dropped))).sizes
        for marked in lists[filters:]
    ]

    starts = ragged.run_bounds(batch["part"].dictionary_encode().indices.to_numpy())[
        :-1
    ]
    kept, removed, failed, *mark_losses = (
        np.add.reduceat(sizes.reshape(filters, -1, len(batch)), starts, axis=2)
        for sizes in (kept, dropped.sizes, failing.sizes, *mark_losses)
    )
    weights = [
        math.factorial(k) * math.factorial(filters - 1 - k)
        for k in np.bitwise_count(prior_masks).tolist()
    ]
    shapley = (removed * np.reshape(weights, (filters, -1, 1))).sum(
        axis=1, keepdims=True
    )
    # Each filter's last subset contains all the other filters, so its removals are the unique failures.
    counts = np.broadcast_arrays(
        kept, removed, failed - removed, removed[:, -1:], shapley, *mark_losses
    )
    keys = (
        batch["part"].take(np.tile(starts, len(filter_ids))),
        filter_ids.repeat(len(starts)),
        prior_masks.repeat(len(starts)),
    )
    return [*keys, *(count.ravel() for count in counts)]


def _count_outcomes_in_batches(
    batches: Iterable[pa.RecordBatch], filters: int, marks: int
) -> Iterator[list]:
    for batch in batches:
        for chunk in ragged.batch_slices(
            batch["documents"].to_numpy(), (IDS_PER_BATCH >> filters) // filters
        ):
            yield _count_filter_outcomes(batch[chunk], filters, marks)


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    marks: Mapping[str, Column] | None = None,
    part_col: str = "source",
    orders: Iterable[Sequence[str]] | None = None,
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Return filter counts per ``part``, ``filter_order`` (a list of names) and 1-based ``step``, including zeros.

    ``filters`` maps each filter name to its failure condition, and ``orders`` defaults to all permutations. Each row
    counts the documents ``kept`` after its ``filter``, those ``removed`` by it, those that fail it but were already
    removed (``redundant``), and those that fail no other filter (``unique_fails``). ``shapley`` is ``removed`` summed
    over all permutations, i.e. the filter's Shapley value times the number of permutations. Each condition in
    ``marks``, such as a label, adds a ``<mark>_lost`` column that counts the removed documents matching it.

    Null conditions are false, a null part becomes the empty string, and null ids sort last. Rows with the same part
    and id count as one document, which matches a condition if any of its rows does. Other columns are ignored
    regardless of name, and empty input gives no rows. The cost of merging posting lists doubles with each filter.
    """
    names, marks = list(filters), marks or {}
    orders = list(
        dict.fromkeys(map(tuple, permutations(names) if orders is None else orders))
    )
    if not names or any(len(set(order) & set(names)) < len(order) for order in orders):
        raise ValueError(
            "an audit needs filters, and orders that name each of them once at most"
        )
    steps = [
        (
            order,
            step,
            name,
            names.index(name),
            sum(1 << names.index(prior) for prior in order[: step - 1]),
        )
        for order in orders
        for step, name in enumerate(order, 1)
    ]
    count_cols = [f"count_{i}" for i in range(len(COUNT_COLUMNS) + len(marks))]
    join_keys = ["number", "earlier"]
    partial_counts = map_batches(
        build_posting_lists(
            docs, [*filters.values(), *marks.values()], part_col, range_bits
        ).sortWithinPartitions("part"),
        partial(_count_outcomes_in_batches, filters=len(names), marks=len(marks)),
        ", ".join(
            ["part string", *(f"{name} long" for name in (*join_keys, *count_cols))]
        ),
    )
    totals = partial_counts.groupBy("part", *join_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    schema = (
        "filter_order array<string>, step int, filter string, number long, earlier long"
    )
    key_cols = ["part", "filter_order", "step", "filter"]
    report = totals.join(
        literal_frame(docs.sparkSession, steps, schema), join_keys
    ).select(*key_cols, *count_cols)
    return report.toDF(*key_cols, *COUNT_COLUMNS, *(f"{mark}_lost" for mark in marks))


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the cheapest ``filter_order``, its ``cost`` and the ``highest_cost`` for each ``part`` of an audit.

    All orders of the same filters keep the same documents, but each step incurs its filter's entry in ``costs`` per
    input document. Ties are broken lexicographically by filter name. A filter missing from ``costs`` fails the query,
    and an empty audit gives no rows.
    """
    # Decimal sums do not depend on addition order, so equal costs compare equal.
    cost_map = map_from_arrays(
        lit(list(costs)), lit(list(costs.values())).cast("array<decimal(18, 9)>")
    )
    doc_cost = coalesce(
        cost_map[col("filter")],
        raise_error(concat(lit("no cost for the filter "), "filter")),
    )
    totals = audit.groupBy("part", "filter_order").agg(
        F.sum(doc_cost * expr("kept + removed")).alias("cost")
    )
    extrema = totals.groupBy("part").agg(
        expr("min(struct(cost, filter_order)) AS best"), expr("max(cost) AS most")
    )
    return extrema.selectExpr(
        "part",
        "best.filter_order",
        "double(best.cost) AS cost",
        "double(most) AS highest_cost",
    )
