import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from graftwatch.llm import queries, simhash
from graftwatch.llm.bit_slices import find_pairs_within_radius
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split_words
from tests.support import assert_rows, make_df, collect_tuples


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(fingerprints):
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= 3
        ),
    )


def make_near_duplicate_fingerprints(n):
    """Generate fingerprints by flipping a few bits of earlier ones, usually within the top 12 bits."""
    rng = random.Random(n)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < n:
        bits_to_flip = rng.sample(
            range(64) if rng.random() < 0.3 else range(52, 64), rng.randint(1, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
def test_pairs_within_hamming_radius_match_brute_force(radius):
    fingerprints = make_near_duplicate_fingerprints(400)
    bucket_ends = np.repeat([1, 64, 65, 300, 400], [1, 63, 1, 235, 100])
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    candidates = [(i, j) for i in range(400) for j in range(i + 1, bucket_ends[i])]
    assert sorted(actual) == [
        (i, j)
        for i, j in candidates
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_tiling_large_buckets_preserves_clusters(spark, no_broadcast):
    fingerprints = set(make_near_duplicate_fingerprints(1200))
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = collect_tuples(
        simhash.build_fingerprint_edges(
            make_df(spark, "fingerprint long", zip(signed_fingerprints)), tile_size=5
        )
    )
    assert connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == reference_clusters(fingerprints)


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    fingerprints = {
        doc_id: reference_fingerprint(row["text"])
        for doc_id, row in corpus_rows.items()
    }
    clusters = reference_clusters(fingerprints.values())
    min_doc_ids = {
        clusters[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    sizes = Counter(clusters[value] for value in fingerprints.values())
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[clusters[value]], sizes[clusters[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_assigns_groups_to_edge_case_rows(odd_docs):
    groups = [
        (1, 3),
        (1, 3),
        (1, 3),
        (4, 1),
        (5, 1),
        (6, 2),
        (6, 2),
        (6, 1),
        (None, 1),
        (None, 1),
        (-7, 1),
    ]
    signed_fingerprints = (
        np.array([reference_fingerprint(row[1]) for row in EDGE_CASE_ROWS], np.uint64)
        .view(np.int64)
        .tolist()
    )
    expected = [
        (row[0], value, *group)
        for row, value, group in zip(EDGE_CASE_ROWS, signed_fingerprints, groups)
    ]
    assert_rows(simhash.near_duplicate_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    extra_rows = [
        (30, random_text(10, 30_000) + " more"),
        (31, random_text(8, 30).upper()),
        (None, "ONE"),
        EDGE_CASE_ROWS[9],
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )
    assert_rows(
        deduplicated_df,
        collect_tuples(
            documents(
                spark,
                [*(EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 9, 10)), extra_rows[1]],
            )
        ),
    )


def test_empty_table(no_docs):
    assert_rows(simhash.drop_near_duplicates(no_docs), [])
