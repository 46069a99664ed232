"""A skip-chain conditional random field (CRF; Sutton and McCallum, 2004) implemented in NumPy.

In addition to the linear chain between adjacent tokens, *skip edges* connect distant mentions of the same
entity and favour equal labels. These edges create cycles, so marginals are approximated by loopy belief
propagation and then used to compute the likelihood gradient for training. All messages in a batch of
documents are updated in parallel.
"""

from dataclasses import dataclass

import numpy as np

from wetlane.llm.arrays import run_start_mask
from wetlane.llm.learning import Weights, embedding_gradient, softmax

FEATURE_BITS = 16
# The hashed features are followed by one feature per label, set when a token repeats a value known to have that label.
SKIP_FEATURE_OFFSET = 2**FEATURE_BITS

_BP_ITERATIONS = 4
# Initial penalty for assigning different labels to linked mentions; updated during training.
_DISAGREEMENT_PENALTY = 12.0


def initial_weights(n_labels: int) -> Weights:
    """Return CRF weights biased towards label 0 (no entity) and towards equal labels across skip edges."""
    feature_weights = np.zeros((2**FEATURE_BITS, n_labels), np.float32)
    feature_weights[:, 0] = 1
    feature_weights = np.vstack([feature_weights, np.eye(n_labels, dtype=np.float32)])
    skip_weights = _DISAGREEMENT_PENALTY * (np.eye(n_labels, dtype=np.float32) - 1)
    return {
        "features": feature_weights,
        "chain": np.zeros_like(skip_weights),
        "skip": skip_weights,
    }


@dataclass(frozen=True)
class TokenGraph:
    """The ordered tokens of a batch of documents.

    `features` has one row of hashed features per template. `documents` maps each token to its document.
    `mentions` holds token indices, which are linked by skip edges where their surface `forms` are equal.
    """

    features: np.ndarray
    documents: np.ndarray
    mentions: np.ndarray
    forms: np.ndarray

    def skip_edges(self, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hub and spoke token indices of each skip edge, grouped by hub.

        Mentions of the same form within a document are connected as a star graph, so the edge count is linear
        and any two mentions are at most two hops apart. The hub is an observed mention if there is one.
        """
        order = np.lexsort(
            (observed[self.mentions] == 0, self.forms, self.documents[self.mentions])
        )
        tokens = self.mentions[order]
        is_hub = run_start_mask(self.forms[order]) | run_start_mask(
            self.documents[tokens]
        )
        return tokens[is_hub][np.cumsum(is_hub) - 1][~is_hub], tokens[~is_hub]


class Beliefs:
    """Computes `marginals`, indexed by label and token, conditioned on the `observed` labels (0 means unobserved)."""

    def __init__(self, weights: Weights, graph: TokenGraph, observed: np.ndarray):
        self._weights, self._graph = weights, graph
        self._hubs, self._spokes = hubs, spokes = graph.skip_edges(observed)
        self._firsts = doc_starts = np.flatnonzero(run_start_mask(graph.documents))
        hub_starts = np.flatnonzero(run_start_mask(hubs))
        chain_potentials = np.exp(weights["chain"])
        skip_potentials = np.exp(weights["skip"])

        scores = np.ascontiguousarray(
            sum(weights["features"].take(row, axis=0) for row in graph.features).T
        )
        observed_idx = np.flatnonzero(observed)
        scores[:, observed_idx] = -np.inf
        scores[observed[observed_idx], observed_idx] = 0
        local_beliefs = softmax(scores, axis=0)
        forward = np.ones_like(local_beliefs)
        backward = np.ones_like(local_beliefs)
        for _ in range(_BP_ITERATIONS):
            forward[:, 1:] = _normalise(chain_potentials.T @ (local_beliefs * forward))[
                :, :-1
            ]
            backward[:, :-1] = _normalise(
                chain_potentials @ (local_beliefs * backward)
            )[:, 1:]
            forward[:, doc_starts] = backward[:, doc_starts - 1] = 1

            # Keep skip-edge messages in log space to avoid underflow, since a hub may receive many of them.
            self._at_spoke = softmax(
                scores[:, spokes] + np.log(forward[:, spokes] * backward[:, spokes]),
                axis=0,
            )
            to_hub = np.log(skip_potentials @ self._at_spoke)
            hub_scores = scores[:, hubs[hub_starts]] + np.add.reduceat(
                to_hub, hub_starts, axis=1
            )
            leave_one_out_scores = (
                np.repeat(hub_scores, np.diff(hub_starts, append=len(hubs)), axis=1)
                - to_hub
            )
            self._at_hub = softmax(
                leave_one_out_scores + np.log(forward[:, hubs] * backward[:, hubs]),
                axis=0,
            )
            to_spoke = np.log(skip_potentials.T @ self._at_hub)
            local_beliefs[:, hubs[hub_starts]] = softmax(hub_scores, axis=0)
            local_beliefs[:, spokes] = softmax(scores[:, spokes] + to_spoke, axis=0)
        self._rightward = local_beliefs * forward
        self._leftward = local_beliefs * backward
        self.marginals = _normalise(self._rightward * backward)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the negative log-likelihood gradients for the true `labels`: expected minus empirical counts."""
        error = self.marginals.T.copy()
        error[np.arange(len(labels)), labels] -= 1
        right_idx = np.delete(np.arange(len(labels)), self._firsts)
        chain_edges = (
            self._rightward[:, right_idx - 1],
            self._leftward[:, right_idx],
            labels[right_idx - 1],
            labels[right_idx],
        )
        skip_edges = (
            self._at_hub,
            self._at_spoke,
            labels[self._hubs],
            labels[self._spokes],
        )
        features = self._graph.features
        return {
            "features": embedding_gradient(
                self._weights["features"], features, np.tile(error, (len(features), 1))
            ),
            "chain": _edge_gradient(self._weights["chain"], *chain_edges),
            "skip": _edge_gradient(self._weights["skip"], *skip_edges),
        }


def _normalise(probs: np.ndarray) -> np.ndarray:
    probs /= probs.sum(axis=0)
    return probs


def _edge_gradient(
    log_potentials: np.ndarray,
    src_beliefs: np.ndarray,
    dst_beliefs: np.ndarray,
    src_labels: np.ndarray,
    dst_labels: np.ndarray,
) -> np.ndarray:
    """Return the edge weight gradient from the endpoints' true labels and their beliefs excluding that edge."""
    factors = np.exp(log_potentials)
    expected = factors * (
        (src_beliefs / (src_beliefs * (factors @ dst_beliefs)).sum(axis=0))
        @ dst_beliefs.T
    )
    return expected - np.bincount(
        src_labels * len(factors) + dst_labels, minlength=factors.size
    ).reshape(factors.shape)
