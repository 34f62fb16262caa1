"""Test SimHash fingerprints, pigeonring search and connected components against brute-force references."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from faretide.llm import queries
from faretide.llm.components import connected_components
from faretide.llm.pigeonring import Pigeonring, chain_masks
from faretide.llm.simhash import SimHash
from faretide.llm.stages import store
from faretide.sources.scratch import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    query_duckdb,
    with_clashing_columns,
    split_words,
)
from tests.support import rows


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Map each ID to the minimum ID in its connected component, using all-pairs Hamming distance."""
    components = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "texts",
    [
        [*EDGE_CASE_TEXTS, "a b c d", "a a a a a b", generate_text(1, 70_000)],
        [None],
        [],
    ],
)
def test_fingerprints_match_brute_force(texts):
    actual = SimHash().fingerprints(pa.array(texts, pa.string())).to_pylist()
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


def test_every_two_bit_difference_has_a_chain_within_prefix_thresholds():
    rings = [chain_masks(-1, start, 5) for start in range(5)]
    for difference in (1 << i | 1 << j for i, j in combinations(range(64), 2)):
        chains = ([(difference & mask).bit_count() for mask in ring] for ring in rings)
        assert any(
            all(bits <= length * 2 // 5 for length, bits in enumerate(chain, 1))
            for chain in chains
        )


@pytest.mark.parametrize(
    "search",
    [Pigeonring(2), Pigeonring(2, max_bucket=6), Pigeonring(3, 40), Pigeonring(0)],
)
def test_skewed_buckets_preserve_connectivity(spark, search):
    rng = Random(3)
    centres = [0, -1, *(rng.getrandbits(63) for _ in range(3))]
    flips = (
        [1 << bit for bit in rng.sample(range(span), rng.randrange(6))]
        for span in [12, 63] * 250
    )
    fingerprints = dict(enumerate({rng.choice(centres) ^ sum(bits) for bits in flips}))
    edges = search.links(
        inline_table(spark, fingerprints.items(), "node long, fingerprint long")
    )
    actual = dict(rows(connected_components(edges)))
    assert {
        node: actual.get(node, node) for node in fingerprints
    } == brute_force_components(fingerprints, search.max_distance)


def test_connected_components_handles_path_and_star_graphs(spark):
    path = Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(500, 900)),
        (7, 7),
        (999, 500),
    ]
    actual = rows(
        connected_components(inline_table(spark, edges, "one long, other long"))
    )
    assert sorted(actual) == [
        *((node, 0) for node in range(100)),
        *((node, 500) for node in [*range(500, 900), 999]),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    records = [
        (5, text),
        (4, text + " Extra"),
        (None, text.upper()),
        (9, None),
        (8, " "),
        (None, generate_text(3, 50)),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark,
            [*records, (6, other_text), (6, other_text), (6, generate_text(4, 50))],
        )
    )
    expected = [(5, 4), (4, 4), (None, 4), (9, 8), (8, 8), (None, None), *[(6, 6)] * 3]
    assert Counter(
        rows(SimHash().components(docs), "doc_id", "component_id")
    ) == Counter(expected)

    deduplicated_df = SimHash().drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows(deduplicated_df, "doc_id", "rank")) == Counter(
        (doc_id, "rank") for doc_id in [4, 8, None, 6, 6]
    )


def test_texts_are_shuffled_once_after_partial_deduplication(spark, capsys):
    SimHash().drop_near_duplicates(
        store(make_documents(spark, [(1, "one"), (1, "one"), (2, "two")]))
    ).explain()
    operators = re.findall(
        r"SortMergeJoin|Exchange|Partial|FileScan", capsys.readouterr().out
    )
    text_side = ["Exchange", "Partial", "FileScan"]
    representative_side = ["Exchange", "FileScan"]
    assert operators == ["SortMergeJoin", *text_side, *representative_side]


def test_empty_input_returns_no_rows(spark):
    assert rows(SimHash().drop_near_duplicates(make_documents(spark, []))) == []


def test_query_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in query_duckdb(
            "SELECT doc_id, text FROM documents", corpus_dir
        )
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints, 2).items()
    ]
    assert sorted(rows(queries.simhash_near_dedup(spark, corpus_dir))) == sorted(
        expected
    )
