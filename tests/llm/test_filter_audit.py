import random
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import assert_matches_sql, random_text
from tests.support import make_df, rows
from wardline.llm import jobs, jobs_sql
from wardline.llm.filter_audit import (
    COUNT_COLUMNS,
    TEXT_FILTERS,
    audit_filters,
    find_cheapest_orders,
    flag_texts,
    build_posting_lists,
)
from wardline.llm.postings import Postings, galloping_search, subset_unions

IDS = st.sets(
    st.integers(-40, 40) | st.sampled_from([-(2**63), 2**63 - 1]), max_size=70
)
FLAGGED_DOCS_SCHEMA = (
    "doc_id long, source string, a boolean, b boolean, c boolean, good boolean"
)


def postings(sets):
    return Postings.packed(
        np.array([doc_id for ids in sets for doc_id in sorted(ids)], np.int64),
        list(map(len, sets)),
    )


def listed(posting_lists):
    return [
        posting_lists.ids[start:end].tolist()
        for start, end in zip(posting_lists.starts, posting_lists.ends)
    ]


def column_conditions(*names):
    return {name: col(name) for name in names}


@given(st.lists(st.tuples(IDS, IDS, IDS), min_size=1, max_size=3))
def test_posting_list_merges_match_set_operations(ranges):
    first, second, third = map(postings, zip(*ranges))
    assert listed(first.minus(second)) == [sorted(a - b) for a, b, _ in ranges]
    subsets = (
        [ids for bit, ids in enumerate(sets) if mask >> bit & 1]
        for mask in range(8)
        for sets in ranges
    )
    assert listed(subset_unions([first, second, third])) == [
        sorted(set().union(*sets)) for sets in subsets
    ]


@pytest.mark.parametrize("distance", [0, 1, 5, 1000])
def test_galloping_search_cost_is_logarithmic_in_distance(distance):
    probed_indices = []

    class RecordingIdentityArray:
        def __getitem__(self, indices):
            probed_indices.extend(indices)
            return indices

    assert galloping_search(
        RecordingIdentityArray(),
        np.array([70 + distance]),
        np.array([70]),
        np.array([10**9]),
    ) == [70 + distance]
    assert len(probed_indices) <= 2 * distance.bit_length() + 1


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.filter_interactions(spark, corpus_dir),
        jobs_sql.FILTER_INTERACTIONS,
        corpus_dir,
    )


@pytest.mark.parametrize("range_bits", [0, 5, 63])
def test_audit_matches_brute_force_over_all_filter_orders(spark, range_bits):
    rng = random.Random(1)
    flags = (True, False, False, None)
    docs = [
        (7 * n - 900, rng.choice("xxxyz"), *rng.choices(flags, k=4)) for n in range(400)
    ]
    expected = []
    for source in "xyz":
        source_docs, steps = [doc for doc in docs if doc[1] == source], []
        flagged_ids = {
            name: {doc[0] for doc in source_docs if doc[col_idx]}
            for col_idx, name in enumerate("abcg", 2)
        }
        for order in permutations("abc"):
            remaining = {doc[0] for doc in source_docs}
            for step, name in enumerate(order, 1):
                removed = remaining & flagged_ids[name]
                remaining = remaining - flagged_ids[name]
                exclusive = flagged_ids[name].difference(
                    *(flagged_ids[other] for other in order if other != name)
                )
                counts = map(
                    len,
                    (
                        remaining,
                        removed,
                        flagged_ids[name] - removed,
                        exclusive,
                        removed & flagged_ids["g"],
                    ),
                )
                steps.append((source, list(order), step, name, *counts))
        expected += [
            (*row[:-1], sum(other[5] for other in steps if other[3] == row[3]), row[-1])
            for row in steps
        ]
    df = make_df(spark, FLAGGED_DOCS_SCHEMA, *docs).repartition(3)
    assert (
        rows(
            audit_filters(
                df,
                column_conditions(*"abc"),
                column_conditions("good"),
                range_bits=range_bits,
            )
        )
        == expected
    )


def test_audit_merges_duplicate_ids_and_treats_null_source_as_empty_string(spark):
    docs = [
        (1, None, True, False),
        (1, "", False, True),
        (None, "", False, True),
        (2, None, None, None),
    ]
    df = make_df(
        spark, "doc_id long, source string, a boolean, b boolean", *docs, *docs
    )
    name_collision_df = df.withColumns(
        {name: lit("extra") for name in ("part", "id", "lists", "kept")}
    )
    audit_df = audit_filters(
        name_collision_df, column_conditions("a", "b"), orders=["ab"]
    )
    assert rows(audit_df, "part", "filter", *COUNT_COLUMNS) == [
        ("", "a", 2, 1, 0, 0, 1),
        ("", "b", 1, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="once at most"):
        audit_filters(df, column_conditions("a", "b"), orders=["aa"])


def test_skewed_source_is_split_into_bounded_posting_lists(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'hot' AS source")
    actual = rows(
        build_posting_lists(docs, [expr("doc_id % 2 = 0")], range_bits=6),
        "id_range",
        "lists",
    )
    assert [ids for _, (ids,) in actual] == [
        list(range(1000))[start : start + 64 : 2] for start in range(0, 1000, 64)
    ]


def test_text_filter_boundary_values(spark):
    min_length_text = " ".join(f"w{n}" for n in range(200))
    cases = [
        (1, min_length_text, []),
        (2, min_length_text[3:], ["too_short"]),
        (3, f"{min_length_text} {min_length_text}", []),
        (4, f"{min_length_text} {min_length_text} w0", ["repetitive"]),
        (5, "AB" + "É" * 98, ["too_short"]),
        (6, "AB|" + "😀" * 96, ["too_short", "shouting", "has_symbols"]),
        (7, "", ["too_short"]),
        (7, "", ["too_short"]),
        (8, None, ["too_short", "is_copy"]),
        (9, random_text(0, 50_000) * 70 + "#", ["repetitive", "has_symbols"]),
        (None, min_length_text, ["is_copy"]),
    ]
    flagged_df = flag_texts(
        make_df(spark, "doc_id long, text string", *cases), keep=["doc_id"]
    )
    actual = [
        (doc_id, [name for name, failed in zip(TEXT_FILTERS, flags) if failed])
        for doc_id, *flags in rows(flagged_df)
    ]
    assert actual == [(doc_id, names) for doc_id, _, names in (cases[-1], *cases[:-1])]


def test_cheapest_order_matches_brute_force(spark):
    divisors = {"even": 2, "third": 3, "fifth": 5}
    costs = {"even": 4, "third": 1, "fifth": 0.25}
    ids_by_source = {"all": range(200), "clean": [1, 7, 11], "thirds": range(0, 300, 3)}
    docs = make_df(
        spark,
        "doc_id long, source string",
        *((n, source) for source, ids in ids_by_source.items() for n in ids),
    )
    audit_df = audit_filters(
        docs, {name: docs.doc_id % divisor == 0 for name, divisor in divisors.items()}
    )

    def compute_cost(ids, order):
        return len(order) and len(ids) * costs[order[0]] + compute_cost(
            [n for n in ids if n % divisors[order[0]]], order[1:]
        )

    rankings = {
        source: sorted(
            (compute_cost(ids, order), [*order]) for order in permutations(costs)
        )
        for source, ids in ids_by_source.items()
    }
    assert rows(find_cheapest_orders(audit_df, costs)) == [
        (source, *ranked[0][::-1], ranked[-1][0]) for source, ranked in rankings.items()
    ]
    assert rows(find_cheapest_orders(audit_df.limit(0), costs)) == []
    with pytest.raises(Exception, match="no cost for the filter"):
        find_cheapest_orders(audit_df, {"even": 1}).collect()
