"""A gated recurrent network with a class-factored softmax, in NumPy.

It predicts the next of `classes * class_size` units: first the class, then the member of that class
(Goodman, 2001), which takes two small softmaxes instead of a large one. Unit 0 ends a document.
Documents run side by side in *lanes*, one window of steps at a time. The state is carried from window
to window, and cleared only where a document begins.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wetlane.llm.arrays import ranges
from wetlane.llm.learning import Adam, Weights, embedding_gradient, sigmoid, softmax

END_UNIT = 0

_MAX_LANES = 256
_SCORING_WINDOW = 16
# A short stream runs in fewer lanes, so that it still gives about this many updates.
_MIN_UPDATES = 100


def initial_weights(unit_counts: np.ndarray, hidden: int) -> Weights:
    """A network that predicts units by their positive `unit_counts`, given by class and member.

    The last column of an output matrix is its bias.
    """
    random = np.random.default_rng(0)
    weights = {
        "embedding": random.normal(0, 0.3, (unit_counts.size, hidden)),
        "input": random.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "recurrent": random.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        # Update gates start from quick to slow, so that some of the state remembers far back.
        "gate_bias": np.concatenate(
            [np.zeros(hidden), np.linspace(-1, 3, hidden), np.zeros(hidden)]
        )[:, None],
        "classes": random.normal(0, 0.02, (len(unit_counts), hidden + 1)),
        "members": random.normal(0, 0.02, (*unit_counts.shape, hidden + 1)),
    }
    weights["classes"][:, -1] = np.log(unit_counts.sum(axis=1) / unit_counts.sum())
    weights["members"][:, :, -1] = np.log(
        unit_counts / unit_counts.sum(axis=1, keepdims=True)
    )
    return {name: part.astype(np.float32) for name, part in weights.items()}


class Window:
    """One forward pass over `inputs` and `targets`, given by step and lane, from the `state` before them."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self._weights, self._inputs = weights, inputs
        self._embedded = weights["embedding"].take(inputs, axis=0)
        self._steps = []
        hidden = len(state)
        outputs = np.ones((*inputs.shape, hidden + 1), state.dtype)
        for step, continues in enumerate((inputs != END_UNIT).astype(state.dtype)):
            before = state * continues
            driven = weights["input"] @ self._embedded[step].T + weights["gate_bias"]
            recalled = weights["recurrent"] @ before
            gates = sigmoid(driven[: 2 * hidden] + recalled[: 2 * hidden])
            proposal = np.tanh(
                driven[2 * hidden :] + gates[:hidden] * recalled[2 * hidden :]
            )
            state = proposal + gates[hidden:] * (before - proposal)
            outputs[step, :, :hidden] = state.T
            self._steps.append(
                (continues, before, recalled[2 * hidden :], gates, proposal)
            )
        self.state = state
        self._predict(outputs.reshape(-1, hidden + 1), targets.ravel())

    def _predict(self, outputs: np.ndarray, targets: np.ndarray) -> None:
        """Both softmaxes, with the tokens sorted so that those of a class share one matrix product."""
        members = self._weights["members"]
        self._order = np.argsort(targets, kind="stable")
        self._outputs = outputs.take(self._order, axis=0)
        target_class, target_member = np.divmod(targets[self._order], members.shape[1])
        bounds = np.searchsorted(target_class, np.arange(len(members) + 1))
        self._by_class = [
            (number, slice(*span))
            for number, span in enumerate(pairwise(bounds))
            if span[0] < span[1]
        ]
        logits = np.concatenate(
            [
                members[number] @ self._outputs[span].T
                for number, span in self._by_class
            ],
            axis=1,
        )
        self._shares = softmax(
            self._weights["classes"] @ self._outputs.T, axis=0
        ), softmax(logits, axis=0)
        self._chosen = [
            (chosen, np.arange(len(targets)))
            for chosen in (target_class, target_member)
        ]

    def log10_probabilities(self) -> np.ndarray:
        """Of each target, by step and lane."""
        of_class, of_member = (
            shares[chosen]
            for shares, chosen in zip(self._shares, self._chosen, strict=True)
        )
        unsorted = np.empty(len(self._order))
        unsorted[self._order] = np.log10(
            np.maximum(of_class.astype(np.float64) * of_member, 1e-90)
        )
        return unsorted.reshape(self._inputs.shape)

    def gradients(self) -> Weights:
        """Of the summed cross-entropy, propagated back to the window's start. This uses the pass up."""
        weights, hidden = self._weights, len(self.state)
        for shares, chosen in zip(self._shares, self._chosen, strict=True):
            shares[chosen] -= 1
        class_error, member_error = self._shares
        found = {
            name: np.zeros_like(weights[name])
            for name in ("members", "input", "recurrent", "gate_bias")
        }
        found["classes"] = class_error @ self._outputs
        by_sorted_output = class_error.T @ weights["classes"]
        for number, span in self._by_class:
            found["members"][number] = member_error[:, span] @ self._outputs[span]
            by_sorted_output[span] += (
                member_error[:, span].T @ weights["members"][number]
            )
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        by_output = by_sorted_output.take(places.reshape(self._inputs.shape), axis=0)

        by_state = np.zeros_like(self.state)
        by_embedded = np.empty_like(self._embedded)
        for step, (continues, before, recalled, gates, proposal) in reversed(
            list(enumerate(self._steps))
        ):
            by_state += by_output[step, :, :hidden].T
            carried = by_state * gates[hidden:]
            by_proposal = (by_state - carried) * (1 - proposal * proposal)
            by_sum = np.concatenate(
                [by_proposal * recalled, by_state * (before - proposal), by_proposal]
            )
            by_sum[: 2 * hidden] *= gates * (1 - gates)
            found["input"] += by_sum @ self._embedded[step]
            found["gate_bias"] += by_sum.sum(axis=1, keepdims=True)
            by_embedded[step] = by_sum.T @ weights["input"]
            by_sum[2 * hidden :] *= gates[:hidden]
            found["recurrent"] += by_sum @ before.T
            by_state = (carried + weights["recurrent"].T @ by_sum) * continues
        return found | {
            "embedding": embedding_gradient(
                weights["embedding"], self._inputs, by_embedded
            )
        }


@dataclass(frozen=True)
class Gru:
    """A *stream* is the units of some documents one after the other, each closed by `END`."""

    weights: Weights

    def train(
        self, stream: np.ndarray, optimiser: Adam, rate: float, window: int
    ) -> None:
        """One pass over the stream, with backpropagation truncated after `window` steps."""
        lanes = min(len(stream) // (window * _MIN_UPDATES) + 1, _MAX_LANES)
        # The last lane is filled up from the stream's start.
        shape = (lanes, -(-len(stream) // lanes))
        inputs, targets = (
            np.resize(units, shape).T.copy() for units in (np.roll(stream, 1), stream)
        )
        for passed in self._run(inputs, targets, window):
            optimiser.step(passed.gradients(), rate)

    def log10_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Of each unit, given all units before it in its document."""
        lengths = np.diff(np.flatnonzero(stream == END_UNIT), prepend=-1)
        lanes = min(len(stream) // lengths.max(), _MAX_LANES)
        lane_of, step_of = _assign_lanes(lengths, lanes)
        places = ranges(step_of, lengths) * lanes + np.repeat(lane_of, lengths)
        units = np.full(((step_of + lengths).max() + 1, lanes), END_UNIT, stream.dtype)
        units[1:].ravel()[places] = stream
        windows = self._run(
            units[:-1], units[1:], _SCORING_WINDOW * _MAX_LANES // lanes
        )
        return np.concatenate(
            [passed.log10_probabilities() for passed in windows]
        ).ravel()[places]

    def _run(self, inputs: np.ndarray, targets: np.ndarray, window: int):
        recurrent = self.weights["recurrent"]
        state = np.zeros((recurrent.shape[1], inputs.shape[1]), recurrent.dtype)
        for first in range(0, len(inputs), window):
            passed = Window(
                self.weights,
                inputs[first : first + window],
                targets[first : first + window],
                state,
            )
            state = passed.state
            yield passed


def _assign_lanes(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """The lane and first step of each document: longest first, each into the shortest lane."""
    lane_of = np.empty_like(lengths)
    step_of = np.empty_like(lengths)
    ends = [(0, lane) for lane in range(lanes)]
    for document in np.argsort(-lengths).tolist():
        step_of[document], lane_of[document] = step, lane = ends[0]
        heapq.heapreplace(ends, (step + int(lengths[document]), lane))
    return lane_of, step_of
