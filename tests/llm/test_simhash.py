"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import math
import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, prose, table
from tripstrata.llm.queries import near_duplicate_groups
from tripstrata.llm.simhash import simhash_groups, find_spanning_edges
from tripstrata.llm.tables import read_table


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def connected_groups(fingerprints, edges) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for source, target in edges:
        if target not in groups[source]:
            merged = groups[source] | groups[target]
            groups |= dict.fromkeys(merged, merged)
    return groups


def near_groups(fingerprints, distance: int) -> dict[int, frozenset]:
    return connected_groups(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= distance
        ),
    )


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = near_groups({value for _, value in fingerprints}, 4)
    group_ids = {}
    for doc_id, value in sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    ):
        group_ids[groups[value]] = doc_id
    return [
        (doc_id, value, group_ids.get(groups[value])) for doc_id, value in fingerprints
    ]


def links(spark, fingerprints, distance: int) -> list[tuple[int, int]]:
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    return [
        (source % 2**64, target % 2**64)
        for source, target in find_spanning_edges(df, distance).collect()
    ]


def flip_random_bits(rng: random.Random, value: int, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("distance", range(6))
def test_spanning_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < 500:
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.randint(1, 7))
        )
    edges = links(spark, set(fingerprints), distance)
    assert len(edges) == len(set(edges)) and all(
        (source ^ target).bit_count() <= distance for source, target in edges
    )
    assert connected_groups(fingerprints, edges) == near_groups(
        set(fingerprints), distance
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    cluster = {flip_random_bits(rng, centre, 2) for _ in range(3000)}
    edges = links(spark, cluster, 4)
    assert set(connected_groups(cluster, edges).values()) == {frozenset(cluster)}
    assert len(edges) < math.comb(len(cluster), 2) / 8


def test_groups_edge_case_documents_and_transitive_near_duplicates(spark):
    words = prose(9, 1500).split()
    overlapping_documents = [
        (100 + step, " ".join(words[8 * step :][:1000])) for step in range(40)
    ]
    rows = [*make_edge_case_documents(), *overlapping_documents, (None, prose(1))]
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in expected_rows(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(simhash_groups(table(spark, "documents", rows)), expected)


def test_query_matches_brute_force(spark, city):
    rows = read_table(spark, city, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_rows(rows)
    ]
    assert_same_rows(near_duplicate_groups(spark, city), expected)
