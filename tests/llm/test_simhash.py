import numpy as np
import pytest
import xxhash

from tests.llm.corpus import collect_by_key, lower_ascii, random_text, words
from tests.support import make_df, rows
from wardline.llm import jobs
from wardline.llm.bit_slices import cluster_within_groups
from wardline.llm.components import connected_components
from wardline.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def fingerprint(text):
    tokens = words(lower_ascii(text))
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(fingerprints, radius):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    roots = np.arange(len(fingerprints))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = new_roots
    return roots


def clustered_fingerprints(count, seed):
    """Generate fingerprints by flipping random bits (usually only a few) in a randomly chosen earlier one."""
    rng = np.random.default_rng(seed)
    fingerprints = [2**63 + 5]
    for _ in range(count - 1):
        flipped_bits = rng.choice(64, rng.choice([1, 2, 3, 3, 4, 6, 30]), replace=False)
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << int(bit) for bit in flipped_bits)
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_clustering_matches_popcount_reference(radius):
    fingerprints = clustered_fingerprints(500, radius)
    offsets = np.array([0, 1, 64, 129, 131, 500])
    expected = [
        start + reference_component_roots(fingerprints[start:end], radius)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert (
        cluster_within_groups(fingerprints, offsets, radius).tolist()
        == np.concatenate(expected).tolist()
    )


@pytest.mark.parametrize("count, tables", [(1000, 4), (10**9, 10), (10**11, 20)])
def test_fingerprints_within_hamming_radius_share_a_bucket_at_any_scale(count, tables):
    masks = np.array(bucket_masks(3, count)).view(np.uint64)
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    differences = (bits[:, None, None] | bits[:, None] | bits).ravel()
    assert (
        len(masks) == tables and (differences[:, None] & masks == 0).any(axis=1).all()
    )


@pytest.mark.parametrize("tile_size", [16, 1], ids=["tiled", "split again"])
def test_splitting_oversized_buckets_preserves_components(spark, tile_size):
    fingerprints = np.unique(clustered_fingerprints(600, 0).view(np.int64))
    components_df = link_fingerprints(
        make_df(spark, "fingerprint long", *zip(fingerprints.tolist())),
        tile_size=tile_size,
    )
    assert rows(components_df) == list(
        zip(
            fingerprints,
            fingerprints[reference_component_roots(fingerprints.view(np.uint64), 3)],
        )
    )


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = np.random.default_rng(0).permutation(100).tolist()
    edges_df = make_df(
        spark,
        "a long, b long",
        *zip(nodes, nodes[1:]),
        (500, 500),
        (None, 3),
        (201, 200),
        (200, 201),
    )
    assert rows(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 100)),
        (201, 200),
    ]


def test_job_matches_all_pairs_comparison(spark, corpus_dir, corpus):
    doc_ids = sorted(corpus)
    fingerprints = [fingerprint(corpus[doc_id]) for doc_id in doc_ids]
    result = collect_by_key(jobs.simhash_groups(spark, corpus_dir))
    roots = reference_component_roots(np.array(fingerprints, np.uint64), 3)
    expected = [
        (f"{value:016x}", doc_ids[root]) for value, root in zip(fingerprints, roots)
    ]
    assert [
        (result[doc_id]["fingerprint"], result[doc_id]["component_id"])
        for doc_id in doc_ids
    ] == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 2000) for seed in range(3))
    records = [(5, text_a), (5, text_a), (6, f"{text_a} more"), (None, text_a)]
    records += [(5, text_b), (9, text_b), (None, text_c), (None, text_c)]
    docs = make_df(spark, "doc_id long, text string", *records)
    assert set(rows(drop_near_duplicates(docs))) == {
        (None, text_c),
        (5, text_a),
        (5, text_b),
    }
    assert drop_near_duplicates(docs).count() == 3
    assert (
        rows(group_near_duplicates(docs), "component_id") == [(None,)] * 2 + [(5,)] * 6
    )
