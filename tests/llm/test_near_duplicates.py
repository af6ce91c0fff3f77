"""Test near-duplicate detection and the Hamming join against brute-force pairwise comparison."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crestline.llm.hamming import MultiIndex, find_hamming_components
from crestline.llm.near_duplicates import (
    drop_near_duplicates,
    choose_index,
    compute_minhash_signatures,
    find_near_duplicates,
    compute_shingle_sets,
    prune_unmatchable_members,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    make_near_duplicate,
    generate_text,
)


def find_connected_components(nodes, links) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: dict, threshold_percent: int) -> dict:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    links = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in find_connected_components(shingles, links).items()
    }


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 0), MultiIndex(3, 4, 1), MultiIndex(2, 6, 2)]
)
def test_pairs_within_hamming_radius_share_index_key(index):
    original = np.zeros((1, index.symbols), np.uint8)
    for positions in combinations(range(index.symbols), index.radius):
        changed = original.copy()
        changed[0, list(positions)] = 1
        assert (index.keys(original) == index.keys(changed)).any()
    assert not (index.keys(original) == index.keys(original + 1)).any()


def test_minhash_distances_estimate_jaccard_and_stay_within_radius():
    index = choose_index(0.85)
    texts = [generate_text(204, seed).replace("\n", " ") for seed in range(400)]
    truncated_texts = [" ".join(text.split(" ")[:174]) for text in texts]
    shingle_sets = (
        compute_shingle_sets(pa.array(corpus), 5) for corpus in (texts, truncated_texts)
    )
    full_signatures, truncated_signatures = (
        compute_minhash_signatures(shingles, index.symbols) for shingles in shingle_sets
    )
    distances = (full_signatures != truncated_signatures).sum(axis=1)
    assert distances.mean() / index.symbols == pytest.approx(0.15, abs=0.01)
    assert distances.std() < 4.5 and distances.max() <= index.radius
    with pytest.raises(ValueError, match="no index"):
        choose_index(0.0)


def test_unrelated_short_texts_have_no_key_collisions():
    index = choose_index(0.85)
    texts = pa.array([f"item {i}" for i in range(2000)])
    keys = index.keys(
        compute_minhash_signatures(compute_shingle_sets(texts, 5), index.symbols)
    )
    assert len(np.unique(keys)) == keys.size


def test_hamming_components_match_brute_force(spark):
    index = MultiIndex(4, 4)
    rng = np.random.default_rng(1)
    signatures = rng.integers(0, 256, (3, 16), np.uint8).repeat(60, axis=0)
    signatures[rng.random(signatures.shape) < 0.45] += rng.integers(
        1, 9, dtype=np.uint8
    )
    pairs_within_radius = [
        (a, b)
        for a, b in combinations(range(180), 2)
        if (signatures[a] != signatures[b]).sum() <= index.radius
    ]
    rows = pa.table({"doc_id": range(180), "signature": list(map(bytes, signatures))})
    components_df = find_hamming_components(
        spark.createDataFrame(rows), index, block_rows=2
    )
    expected = find_connected_components(range(180), pairs_within_radius)
    assert collect_sorted_tuples(components_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_matches_brute_force_on_clusters_chains_threshold_and_edge_cases(spark):
    base_text = generate_text(200, 1)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text, base_text.upper().replace("É", "é"), base_text.replace(" ", " \t")]
        * 5,
        *(make_near_duplicate(base_text, 1 + seed % 6, seed) for seed in range(90)),
        *(" ".join(unique_words[start : start + 150]) for start in range(0, 100, 10)),
        *(" ".join(unique_words[296 : 296 + size]) for size in (104, 89, 75)),
        "Two words",
        "two  WORDS",
        "words two",
        generate_text(40_000, 2),
        make_near_duplicate(generate_text(40_000, 2), 300, 0),
    ]
    ids = [(i * 7919) % 1009 - 500 for i in range(len(texts))]
    docs_df = documents(
        spark,
        texts,
        ids,
        **make_conflicting_columns(len(texts), "signature", "root", "group"),
    )
    actual = collect_by_id(find_near_duplicates(docs_df, threshold=0.85, block_rows=4))
    assert actual == brute_force_near_duplicates(dict(zip(ids, texts)), 85)


def make_templated_texts(unique_word_counts: list[int]) -> list[str]:
    """Build texts that share 170 shingles, each ending in the given number of unique words."""
    template = [f"w{i}" for i in range(174)]
    suffixes = (
        [f"own{n}x{i}" for i in range(count)]
        for n, count in enumerate(unique_word_counts)
    )
    return [" ".join(template + suffix) for suffix in suffixes]


def test_prunes_only_unmatchable_members_of_large_groups(spark):
    unique_word_counts = [10, 19, 20, 21, 40]
    rows = [
        (7, n, text, 170 + unique_word_counts[n], 1)
        for n, text in enumerate(make_templated_texts(unique_word_counts))
    ]
    members_df = spark.createDataFrame(
        rows, ["group", "doc_id", "text", "n_shingles", "load"]
    )
    assert collect_sorted_tuples(
        prune_unmatchable_members(members_df, 0.85, 5, min_load=4), "doc_id"
    ) == [(0,), (1,), (2,)]
    assert prune_unmatchable_members(members_df, 0.85, 5, min_load=5).count() == 5


def test_finds_near_duplicates_among_templated_pages(spark):
    texts = make_templated_texts([10, 20, *[21, 25, 30] * 20])
    texts.append(texts[-1] + " again")
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts), threshold=0.85, block_rows=4)
    )
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 85)
    assert sum(not row["kept"] for row in actual.values()) == 2


def test_drop_near_duplicates_preserves_columns_and_deduplicates_ids(
    spark, monkeypatch
):
    monkeypatch.setattr("crestline.operators.skew.MAX_BROADCAST_ROWS", 0)
    text_a = "a " + generate_text(90, 1)
    text_b = "b " + generate_text(90, 2)
    texts = [
        text_a,
        text_a,
        make_near_duplicate(text_a, 1, 0),
        text_a,
        text_a,
        text_b,
        None,
    ]
    ids = [1, 1, 2, None, 3, 3, 4]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, ids, **make_conflicting_columns(7, "kept"))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept") == [
        (1, text_a, "mine"),
        (3, text_b, "mine"),
        (4, None, "mine"),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
