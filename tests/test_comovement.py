"""Test correlation links and peak memory usage for one large tile of an industry."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from crestline.operators.components import label_local_components
from crestline.plans import comovement


@pytest.mark.parametrize("same_block", [True, False])
def test_finds_exact_links_in_large_tile_within_memory_limit(monkeypatch, same_block):
    rng = np.random.default_rng(8)
    symbol_count, day_count = 4500, 200
    factor_returns = rng.normal(size=(900, day_count))[
        rng.integers(900, size=symbol_count)
    ]
    returns = factor_returns + 0.5 * rng.normal(size=(symbol_count, day_count))
    symbols = np.array([f"S{index:04d}" for index in range(symbol_count)])
    day_offsets = [np.arange(day_count, dtype=np.int16)] * symbol_count
    series = pa.table(
        {"symbol": symbols, "ages": day_offsets, "returns": list(returns)}
    )
    series = pa.Table.from_batches(series.to_batches(1000))

    adjacency = np.triu(np.corrcoef(returns) >= 0.8, 1)
    blocks = (series, series) if same_block else (series[:500], series[500:])
    if not same_block:
        adjacency[500:] = adjacency[:, :500] = False
    degrees = adjacency.sum(axis=0) + adjacency.sum(axis=1)
    component_labels = symbols[
        label_local_components(symbol_count, *np.nonzero(adjacency))
    ]
    expected = pa.table(
        {"symbol": symbols, "reaches": component_labels, "links": degrees}
    ).filter(degrees > 0)

    def compare_single_tile(_rows, _group, compare, _schema, _block_size):
        return compare(*blocks, same_block)

    monkeypatch.setattr(comovement, "compare_in_tiles", compare_single_tile)
    tracemalloc.start()
    try:
        actual = comovement._find_exact_links(None, 0.8, 120, symbol_count)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(actual) > 500 and actual.to_pylist() == expected.to_pylist()
    assert peak_bytes < 50e6
