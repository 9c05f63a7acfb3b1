"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from freshet.llm.bit_slices import find_close_pairs, find_component_roots
from freshet.llm.components import connected_components
from freshet.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = [low if root == high else root for root in roots]
    return roots


def reference_edges(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = clustered_fingerprints(300)
    values = np.array(fingerprints, np.uint64)
    ends = np.repeat([1, 64, 135, 300], [1, 63, 71, 165])
    actual = [
        pair for batch in find_close_pairs(values, ends, radius) for pair in zip(*batch)
    ]
    expected = [(a, b) for a, b in reference_edges(fingerprints, radius) if b < ends[a]]
    assert sorted(actual) == expected and expected
    assert find_component_roots(values, ends, radius).tolist() == reference_components(
        300, expected
    )


@pytest.mark.parametrize("size, count", [(10**3, 5), (10**9, 15), (10**11, 35)])
def test_close_fingerprints_share_a_bucket_across_corpus_sizes(size, count):
    masks = bucket_masks(4, size, 4096)
    rng = random.Random(2)
    assert len(masks) == count
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & diff_bits == 0 for mask in masks)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (99, 70),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == {
        node: root
        for node, root in enumerate(reference_components(100, edges))
        if node != root
    }


@pytest.mark.parametrize("stripe_size", [4096, 3])
def test_near_duplicate_groups_match_brute_force(spark, stripe_size):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c d " * 20_000]
    for seed in range(4):
        words = random_text(seed, 400).split()
        for _ in range(20):
            words[rng.randrange(400)] = rng.choice(["edit", "EDIT"])
            texts += [" ".join(words)] * rng.randint(1, 2)
    fingerprints = list(map(plain_fingerprint, texts))
    roots = reference_components(len(texts), reference_edges(fingerprints, 4))
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 4
        for doc_id, root in enumerate(roots)
    )

    rows = find_near_duplicate_groups(
        documents(spark, texts), stripe_size=stripe_size
    ).collect()
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == list(zip(range(len(texts)), fingerprints, roots))


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 50)
    rows = [
        (5, text),
        (2, text),
        (2, text),
        (7, None),
        (8, ""),
        (None, "no id"),
        (9, random_text(2, 9)),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        2,
        7,
        9,
    ]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
