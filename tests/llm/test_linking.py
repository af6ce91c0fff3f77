"""Test the links a task finds within its tiles against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crestline.llm.linking import _find_links_in_tiles
from tests.llm.test_near_duplicates import find_connected_components


@pytest.mark.parametrize("density", [0.0, 0.02, 0.1, 0.6, 1.0])
@pytest.mark.parametrize("seed", range(10))
def test_skipping_main_component_preserves_connectivity(density, seed):
    rng, size = np.random.default_rng(seed), 120
    tile = np.sort(rng.integers(0, 1 + seed, size))
    side = rng.integers(0, 9, size)
    label = rng.integers(-200, 200, size)
    node_weights = rng.random(size) ** 2
    adjacency = rng.random((size, size)) < density * np.outer(
        node_weights, node_weights
    )
    rows = pa.record_batch(
        {
            "tile": tile,
            "doc_id": range(size),
            "load": [1] * size,
            "label": label,
            "side": side,
        }
    )

    def make_comparator(batch: pa.RecordBatch):
        doc_ids = batch["doc_id"].to_numpy()
        return lambda left, right: adjacency[doc_ids[left], doc_ids[right]]

    link_batches = _find_links_in_tiles(make_comparator, 50, [rows[:45], rows[45:]])
    actual_links = [
        (link["a"], link["b"]) for batch in link_batches for link in batch.to_pylist()
    ]
    expected_links = [
        (label[a], label[b])
        for a, b in combinations(range(size), 2)
        if adjacency[a, b] and tile[a] == tile[b] and side[a] != side[b]
    ]
    assert find_connected_components(label, actual_links) == find_connected_components(
        label, expected_links
    )
