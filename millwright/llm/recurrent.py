"""The arithmetic that one task does for a gated recurrent language model with a class-factored softmax.

Documents run side by side in lanes, a window of steps at a time. The state passes from window to window and is
cleared only where a document ends; gradients stop at the window's edge. Arrays keep the lanes on their last axis.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from millwright.llm.arrays import expand_runs, lengths_to_offsets

END = 0


@dataclass(frozen=True)
class NetworkShape:
    """A model over ``classes`` times ``class_size`` symbols, where consecutive symbols form a class."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 32
    lanes: int = 128

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def views(self, flat: np.ndarray) -> list[np.ndarray]:
        """The input, recurrent, class and within-class weights in a flat vector. Output weights end in their bias."""
        gates, features = 3 * self.hidden, self.hidden + 1
        shapes = (
            (self.symbols, gates),
            (gates, self.hidden),
            (self.classes, features),
            (-1, self.class_size, features),
        )
        cuts = [
            0,
            *accumulate(rows * columns for rows, columns in shapes[:-1]),
            len(flat),
        ]
        return [
            flat[start:stop].reshape(shape)
            for (start, stop), shape in zip(pairwise(cuts), shapes)
        ]

    def initial_weights(self, masses: np.ndarray, seed: int) -> np.ndarray:
        """Weights that predict each symbol in proportion to its mass, whatever came before."""
        size = (self.symbols + self.hidden) * 3 * self.hidden + (
            self.classes + self.symbols
        ) * (self.hidden + 1)
        flat = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        inputs, _, by_class, within = self.views(flat)
        # Update gates start mostly shut, so that the state remembers more than the last few words.
        inputs[:, : self.hidden] -= 2
        masses = masses.reshape(self.classes, self.class_size)
        by_class[:], within[:] = 0, 0
        by_class[:, -1] = np.log(masses.sum(axis=1) / masses.sum())
        within[:, :, -1] = np.log(masses / masses.sum(axis=1, keepdims=True))
        return flat


class WindowPass:
    """The forward pass over one window, given as steps by lanes, with what its backward pass needs."""

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self.shape = shape
        self.weights = weights
        self.inputs = inputs
        self.state = self._run_cells(state)
        self.log_probabilities = self._predict(targets)

    def _run_cells(self, state: np.ndarray) -> np.ndarray:
        """The loop works in place, because at this size making an array costs as much as filling it."""
        embedding, recurrent, _, _ = self.shape.views(self.weights)
        hidden, (steps, lanes), half = (
            self.shape.hidden,
            self.inputs.shape,
            np.array(0.5, state.dtype),
        )
        self.restarts = [row.nonzero()[0] for row in self.inputs == END]
        self.gates = np.ascontiguousarray(embedding.take(self.inputs, axis=0).mT)
        self.recalled = np.empty_like(self.gates)
        self.before = np.empty((steps + 1, hidden, lanes), state.dtype)
        self.features = np.ones((steps, hidden + 1, lanes), state.dtype)
        self.before[0] = state
        for step, (gates, recalled, restart) in enumerate(
            zip(self.gates, self.recalled, self.restarts)
        ):
            before = self.before[step]
            after = self.before[step + 1]
            if len(restart):
                before[:, restart] = 0
            np.dot(recurrent, before, out=recalled)
            update_and_reset = gates[: 2 * hidden]
            candidate = gates[2 * hidden :]
            update_and_reset += recalled[: 2 * hidden]
            _logistic_in_place(update_and_reset, half)
            candidate += update_and_reset[hidden:] * recalled[2 * hidden :]
            np.subtract(np.tanh(candidate, out=candidate), before, out=after)
            after *= update_and_reset[:hidden]
            after += before
            self.features[step, :-1] = after
        return self.before[-1]

    def _predict(self, targets: np.ndarray) -> np.ndarray:
        """log P(class) + log P(symbol | class), where only the target's own class is evaluated."""
        _, _, by_class, within = self.shape.views(self.weights)
        classes = targets // self.shape.class_size
        self.order = np.argsort(classes, axis=None, kind="stable")
        members = (targets - classes * self.shape.class_size).take(self.order)
        self.sorted_features = self.features.mT.reshape(targets.size, -1).take(
            self.order, axis=0
        )
        bounds = lengths_to_offsets(
            np.bincount(classes.ravel(), minlength=self.shape.classes)
        ).tolist()
        self.runs = [slice(start, stop) for start, stop in pairwise(bounds)]
        member_logits = np.hstack(
            [
                own.dot(self.sorted_features[run].T)
                for own, run in zip(within, self.runs)
            ]
        )
        self.class_choice = _Softmax(by_class @ self.features, classes)
        self.member_choice = _Softmax(member_logits[None], members[None])
        log_probabilities = self.class_choice.log_probabilities.copy()
        log_probabilities.ravel()[self.order] += self.member_choice.log_probabilities[0]
        return log_probabilities

    def gradient(self, target_weights: np.ndarray) -> np.ndarray:
        """The gradient of the weighted negative log-likelihood. It uses up the pass."""
        _, recurrent, by_class, within = self.shape.views(self.weights)
        gradient = np.empty_like(self.weights)
        d_embedding, d_recurrent, d_by_class, d_within = self.shape.views(gradient)
        hidden, (steps, lanes) = self.shape.hidden, self.inputs.shape

        class_errors = self.class_choice.errors(target_weights)
        (member_errors,) = self.member_choice.errors(
            target_weights.take(self.order)[None]
        )
        d_by_class[:] = (class_errors @ self.features.mT).sum(axis=0)
        d_within[:] = [
            member_errors[:, run] @ self.sorted_features[run] for run in self.runs
        ]
        d_sorted = np.vstack(
            [
                member_errors[:, run].T @ own[:, :-1]
                for own, run in zip(within, self.runs)
            ]
        )
        unsorted = np.empty_like(self.order)
        unsorted[self.order] = np.arange(len(unsorted))
        d_states = by_class[:, :-1].T @ class_errors
        d_states += d_sorted.take(unsorted, axis=0).reshape(steps, lanes, hidden).mT

        # Each step's gates and recalled values are overwritten by the slopes at their inputs.
        gates, recalled = (
            values.reshape(steps, 3, hidden, lanes)
            for values in (self.gates, self.recalled)
        )
        d_state = np.zeros_like(self.state)
        for step in reversed(range(steps)):
            update, reset, candidate = gates[step]
            d_state += d_states[step]
            admitted = d_state * update
            d_state -= admitted
            update *= d_state * (candidate - self.before[step])
            np.subtract(admitted, admitted * candidate * candidate, out=candidate)
            d_recall = candidate * reset
            np.multiply(d_recall - d_recall * reset, recalled[step, 2], out=reset)
            recalled[step, :2], recalled[step, 2] = gates[step, :2], d_recall
            d_state += recurrent.T.dot(self.recalled[step])
            if len(self.restarts[step]):
                d_state[:, self.restarts[step]] = 0
        d_recurrent[:] = (self.recalled @ self.before[:-1].mT).sum(axis=0)
        inputs = self.inputs.ravel().astype(np.intp)
        for column in range(3 * hidden):
            d_embedding[:, column] = np.bincount(
                inputs, self.gates[:, column].astype(float).ravel(), len(d_embedding)
            )
        return gradient


class _Softmax:
    """A softmax along the middle axis of ``logits``, which it takes over, at the ``chosen`` place of each column."""

    def __init__(self, logits: np.ndarray, chosen: np.ndarray):
        blocks, options, columns = logits.shape
        self.cells = (
            np.arange(blocks)[:, None] * options + chosen
        ) * columns + np.arange(columns)
        logits -= logits.max(axis=1, keepdims=True)
        picked = logits.take(self.cells)
        self.odds = np.exp(logits, out=logits)
        self.totals = np.ones(options, logits.dtype) @ self.odds
        self.log_probabilities = picked - np.log(self.totals)

    def errors(self, weights: np.ndarray) -> np.ndarray:
        """The slopes of the weighted negative log probabilities at the logits."""
        self.odds *= (weights / self.totals)[:, None]
        self.odds.put(self.cells, self.odds.take(self.cells) - weights)
        return self.odds


def train_on_stream(
    shape: NetworkShape, weights: np.ndarray, stream: np.ndarray, learning_rate: float
) -> np.ndarray:
    """The weights after one pass of Adam over documents laid end to end, with one step per window."""
    lanes = max(1, min(shape.lanes, len(stream) // shape.window))
    padding = -len(stream) % lanes
    inputs, targets, real = (
        np.ascontiguousarray(np.pad(values, (0, padding)).reshape(lanes, -1).T)
        for values in (np.roll(stream, 1), stream, np.ones(len(stream), np.float32))
    )
    weights = weights.copy()
    mean = np.zeros_like(weights)
    square = np.zeros_like(weights)
    for step, (rows, forward) in enumerate(
        _iter_forward_passes(shape, weights, inputs, targets), 1
    ):
        gradient = forward.gradient(real[rows] / (shape.lanes * shape.window))
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        mean += 0.2 * (gradient - mean)
        square += 0.01 * (gradient * gradient - square)
        weights -= (
            learning_rate
            / (1 - 0.8**step)
            * mean
            / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        )
    return weights


def log_likelihoods(
    shape: NetworkShape, weights: np.ndarray, stream: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The natural log probability of each complete document in ``stream``; every document ends in ``END``."""
    loads = [
        (0, lane) for lane in range(min(2 * shape.lanes, len(stream) // lengths.max()))
    ]
    first_cells = np.empty(len(lengths), np.int64)
    for document in np.argsort(-lengths, kind="stable").tolist():
        load, lane = loads[0]
        first_cells[document] = load * len(loads) + lane
        heapq.heapreplace(loads, (load + int(lengths[document]), lane))

    documents, places = expand_runs(lengths)
    cells = first_cells[documents] + places * len(loads)
    grid = np.full((max(loads)[0] + 1, len(loads)), END, stream.dtype)
    grid[1:].ravel()[cells] = stream
    scores = np.concatenate(
        [
            forward.log_probabilities
            for _, forward in _iter_forward_passes(shape, weights, grid[:-1], grid[1:])
        ]
    )
    return np.bincount(documents, scores.ravel()[cells])


def _iter_forward_passes(
    shape: NetworkShape, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, WindowPass]]:
    """Run one window after another, each from the state that the last one left."""
    state = np.zeros((shape.hidden, inputs.shape[1]), weights.dtype)
    for start in range(0, len(inputs), shape.window):
        rows = slice(start, start + shape.window)
        forward = WindowPass(shape, weights, state, inputs[rows], targets[rows])
        state = forward.state
        yield rows, forward


def _logistic_in_place(values: np.ndarray, half: np.ndarray) -> None:
    values *= half
    np.tanh(values, out=values)
    values *= half
    values += half
