"""A conditional random field over an arbitrary graph, using loopy belief propagation.

With edges between adjacent tokens and between distant mentions of a word, this is the
skip-chain model of Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities
in Information Extraction" (2004). Arrays have the label as their first axis.

The mentions of a word form a star graph around the most informative one, its *hub*, so that
evidence is one edge from every mention. The hub averages their messages, so any number of
uninformative mentions cannot overwhelm its evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crestline.llm.arrays import run_start_mask
from crestline.llm.optimizer import Adam

# Evidence propagates one edge per iteration. The iteration count is fixed so that a text's labels
# do not depend on the other texts in its batch.
PROPAGATION_ITERATIONS = 12
# An occurrence within this many words of its hub is a local repetition, not a separate mention.
_NEAR_WORDS = 2


@dataclass(frozen=True)
class Graph:
    """Nodes with one feature hash per template, a token position (``place``) and a ``word`` ID.

    ``neighbours`` holds the endpoints of each type of edge between adjacent nodes. ``similar``
    holds the pairs of word IDs whose hubs are connected.
    """

    features: np.ndarray
    place: np.ndarray
    word: np.ndarray
    neighbours: tuple[tuple[np.ndarray, np.ndarray], ...]
    similar: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with log-potentials per label and known feature, and per edge type and label pair."""

    known: np.ndarray
    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the approximate marginal probability of each label at each node."""
        potentials = _node_potentials(
            self.node_weights, _index_features(graph, self.known)
        )
        edges, message_weights = _build_edges(graph, potentials, self.edge_weights)
        return propagate_beliefs(potentials, edges, self.edge_weights, message_weights)[
            0
        ]


def _build_edges(
    graph: Graph, potentials: np.ndarray, edge_weights: np.ndarray
) -> tuple[tuple, list]:
    """Return the edges between adjacent, identical and similar words, and their message weights.

    A word's hub is the mention least likely to have label 0 given only its local context.
    """
    local_marginals, _ = propagate_beliefs(
        potentials, graph.neighbours, edge_weights[: len(graph.neighbours)]
    )
    order = np.lexsort((-local_marginals[1:].sum(axis=0), graph.word))
    hub_by_word = order[run_start_mask(graph.word[order])]
    hub_by_node = hub_by_word[graph.word]
    distant_nodes = np.flatnonzero(
        np.abs(graph.place - graph.place[hub_by_node]) > _NEAR_WORDS
    )
    edges = (
        *graph.neighbours,
        (hub_by_node[distant_nodes], distant_nodes),
        tuple(hub_by_word[word_ids] for word_ids in graph.similar),
    )
    message_weights = [np.ones(len(source)) for source, _ in edges]
    message_weights[-2] /= np.bincount(hub_by_node[distant_nodes])[
        hub_by_node[distant_nodes]
    ]
    return edges, message_weights


def _index_features(graph: Graph, known_features: np.ndarray) -> np.ndarray:
    """Map feature hashes to indices. Unknown features share an extra index with zero weights."""
    indices = pc.index_in(pa.array(graph.features.ravel()), pa.array(known_features))
    return (
        indices.fill_null(len(known_features)).to_numpy().reshape(graph.features.shape)
    )


def _node_potentials(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.append(label_weights, 0.0)[feature_indices].sum(axis=0)
            for label_weights in weights
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array(
        [np.bincount(index, label_values, size) for label_values in values],
        values.dtype,
    )


def propagate_beliefs(
    potentials: np.ndarray,
    edges: tuple,
    edge_weights: np.ndarray,
    message_weights: list | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run synchronous sum-product message passing, which is exact on short chains and trees.

    ``message_weights`` scales the message sent to each edge's first endpoint and defaults to 1.
    Returns the node marginals and the expected count of each label pair per edge type.
    """
    potentials = potentials.astype(np.float32)
    factors = np.exp(edge_weights, dtype=np.float32)
    # Each edge type becomes two blocks of directed edges: forward and reverse.
    source = np.concatenate([nodes for a, b in edges for nodes in (a, b)])
    target = np.concatenate([nodes for a, b in edges for nodes in (b, a)])
    boundaries = np.cumsum([len(nodes) for endpoints in edges for nodes in endpoints])[
        :-1
    ]
    kernels = [kernel for factor in factors for kernel in (factor.T, factor)]
    edge_blocks = np.split(np.arange(len(source)), boundaries)
    reverse_indices = np.concatenate(
        [edge_blocks[i ^ 1] for i in range(len(edge_blocks))]
    )
    message_weights = message_weights or [np.ones(len(a)) for a, _ in edges]
    directed_weights = np.hstack(
        [
            block
            for weights in message_weights
            for block in (np.ones(len(weights)), weights)
        ],
        dtype="f4",
    )

    beliefs = potentials
    messages = np.zeros((len(potentials), len(source)), np.float32)
    for _ in range(PROPAGATION_ITERATIONS):
        cavities = _softmax(
            beliefs.take(source, axis=1) - messages.take(reverse_indices, axis=1)
        )
        cavities = np.split(cavities, boundaries, axis=1)
        messages = np.log(
            np.hstack([kernel @ cavity for kernel, cavity in zip(kernels, cavities)])
        )
        beliefs = potentials + _sum_by_index(
            target, directed_weights * messages, potentials.shape[1]
        )

    expected_pair_counts = [
        factor * (a / (a * (factor @ b)).sum(axis=0) @ b.T)
        for factor, a, b in zip(factors, cavities[::2], cavities[1::2])
    ]
    return _softmax(beliefs), np.array(expected_pair_counts)


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    label_count: int,
    min_count: int = 20,
    l1_penalty: float = 0.7,
    steps: int = 100,
) -> SkipChainCRF:
    """Fit a CRF by maximum likelihood, using belief propagation for approximate inference.

    Features seen fewer than ``min_count`` times are dropped. ``l1_penalty`` prevents overfitting
    to words that appear next to an entity only once or twice.
    """
    unique_features, counts = np.unique(graph.features, return_counts=True)
    known_features = unique_features[counts >= min_count]
    feature_indices = _index_features(graph, known_features)
    one_hot_labels = np.eye(label_count)[:, labels]

    node_weights = np.zeros((label_count, len(known_features)))
    edge_weights = np.zeros((len(graph.neighbours) + 2, label_count, label_count))
    node_optimizer = Adam(rate=0.5)
    edge_optimizer = Adam(rate=0.3)
    for lr_scale in np.linspace(1, 0, steps, endpoint=False):
        potentials = _node_potentials(node_weights, feature_indices)
        edges, message_weights = _build_edges(graph, potentials, edge_weights)
        marginals, expected_pair_counts = propagate_beliefs(
            potentials, edges, edge_weights, message_weights
        )
        observed_pair_counts = np.array(
            [one_hot_labels[:, a] @ one_hot_labels[:, b].T for a, b in edges]
        )
        residuals = np.tile(marginals - one_hot_labels, len(feature_indices))
        gradient = _sum_by_index(
            feature_indices.ravel(), residuals, len(known_features) + 1
        )[:, :-1]
        node_weights -= lr_scale * node_optimizer.step(
            gradient + l1_penalty * np.sign(node_weights)
        )
        edge_weights -= lr_scale * edge_optimizer.step(
            expected_pair_counts
            - observed_pair_counts
            + l1_penalty * np.sign(edge_weights)
        )
    return SkipChainCRF(known_features, node_weights, edge_weights)
