"""A small neural network that predicts a masked symbol from its surrounding context window."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np

from pulselake.llm.arrays import group_equal_values


class Layers(NamedTuple):
    """Per-layer weights or gradients. ``embedding`` has one row per symbol, and ``fork`` one per branch node.

    The bias is the last column of ``fork`` and the last row of the ``hidden``, ``group`` and ``member`` matrices.
    """

    embedding: np.ndarray
    hidden: np.ndarray
    group: np.ndarray
    member: np.ndarray
    fork: np.ndarray


class SparseGradient(NamedTuple):
    """Gradients (``slopes``) storing only embedding rows ``symbols`` and branch rows ``forks``; other rows are zero."""

    slopes: Layers
    symbols: np.ndarray
    forks: np.ndarray


class _TreePaths(NamedTuple):
    """Branch nodes (``forks``) and 0/1 directions (``turns``) from targets to their slot roots, bottom-up by level.

    ``cases`` holds the target indices by descending path length, so level i covers the first ``sizes[i]`` of them.
    """

    cases: np.ndarray
    sizes: list[int]
    forks: np.ndarray
    turns: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each target's value for every branch node on its path."""
        return _repeat_by_level(values.take(self.cases, axis=0), self.sizes)

    def add(self, totals: np.ndarray, values: np.ndarray) -> None:
        """Accumulate the per-node ``values`` along each target's path into its row of ``totals``, in place."""
        sums = totals.take(self.cases, axis=0)
        for size, stop in zip(self.sizes, accumulate(self.sizes), strict=True):
            sums[:size] += values[stop - size : stop]
        _put_rows(totals, self.cases, sums)


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds ``reach`` symbols on each side of the target, then applies a tanh layer and a hierarchical softmax.

    Two small softmaxes select a slot: slot s is member ``s % groups`` of group ``s // groups``. It contains symbols
    ``bounds[s]:bounds[s + 1]``, or only symbol s if ``bounds`` is empty. A binary tree of logistic branch nodes
    selects a symbol within the slot, so prediction cost is logarithmic in the vocabulary size.
    """

    reach: int = 2
    embedding: int = 8
    hidden: int = 15
    groups: int = 32
    bounds: tuple[int, ...] = ()

    @property
    def slots(self) -> int:
        return self.groups**2

    @property
    def symbols(self) -> int:
        return self.bounds[-1] if self.bounds else self.slots

    def covering(self, counts: np.ndarray) -> Self:
        """Return a copy whose slots have roughly equal total ``counts``. Requires at least one symbol per slot."""
        cumulative_counts = np.r_[0, np.cumsum(counts)]
        bounds = [0]
        for remaining_slots in range(self.slots, 1, -1):
            start = bounds[-1]
            split_idx = (
                np.searchsorted(
                    cumulative_counts,
                    cumulative_counts[start]
                    + (cumulative_counts[-1] - cumulative_counts[start])
                    / remaining_slots,
                    "right",
                )
                - 1
            )
            bounds.append(
                min(max(int(split_idx), start + 1), len(counts) - remaining_slots + 1)
            )
        return replace(self, bounds=(*bounds, len(counts)))

    def layers(self, flat_params: np.ndarray) -> Layers:
        shapes = self._shapes()
        spans = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return Layers(
            *(
                flat_params[start:stop].reshape(shape)
                for (start, stop), shape in zip(spans, shapes, strict=True)
            )
        )

    def initial_weights(
        self, counts: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Initialize weights to predict the unigram distribution given by ``counts``, regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        slot_probs = np.bincount(self._slot_of, counts / counts.sum()).reshape(
            self.groups, -1
        )
        layers.embedding[:] = 0.3 * rng.standard_normal(
            layers.embedding.shape, np.float32
        )
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        layers.group[-1], layers.member[:, -1] = np.log(slot_probs.sum(axis=1)), np.log(
            slot_probs
        )
        for slot, (start, stop) in enumerate(pairwise(self.bounds)):
            layers.fork[start - slot : stop - slot - 1, -1] = _branch_log_odds(
                counts[start:stop]
            )
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its row of ``contexts``."""
        order = self._group_order(targets)
        result = np.empty(len(targets))
        layers = self.layers(weights)
        slots = self._slot_of[targets[order]]
        example_indices = np.arange(len(targets))
        _, activations, *softmax_levels = self._forward(
            layers, contexts.take(order, axis=0), slots
        )
        slot_probs = np.ones(len(example_indices))
        for (exp_logits, normalizers), target_classes in zip(
            softmax_levels, self._choices(slots), strict=True
        ):
            slot_probs *= (
                exp_logits.take(target_classes * len(example_indices) + example_indices)
                / normalizers
            )
        log_probs = np.log(slot_probs + 1e-60)
        paths = self._paths(targets[order], slots)
        logits = _rowwise_dot(
            layers.fork.take(paths.forks, axis=0), paths.spread(activations)
        )
        losses = np.maximum(logits * (1 - 2 * paths.turns), 0) + np.log1p(
            np.exp(-np.abs(logits))
        )
        paths.add(log_probs[:, None], -losses[:, None])
        result[order] = log_probs
        return result

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the dense gradient of the total negative log-likelihood."""
        (grads, symbol_ids, branch_ids), flat_grad = self.sparse_gradient(
            weights, contexts, targets
        ), np.zeros_like(weights)
        dense_grads = self.layers(flat_grad)
        (
            dense_grads.embedding[symbol_ids],
            dense_grads.hidden[:],
            dense_grads.group[:],
            dense_grads.member[:],
            dense_grads.fork[branch_ids],
        ) = grads
        return flat_grad

    def sparse_gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> SparseGradient:
        """Return a sparse form of ``gradient`` that omits rows unused by this batch."""
        order = self._group_order(targets)
        layers = self.layers(weights)
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        slots = self._slot_of[targets]
        member_grads = np.zeros_like(layers.member)
        inputs, activations, *softmax_levels = self._forward(layers, contexts, slots)
        (group_deltas, _), (member_deltas, _) = softmax_levels
        for (level_deltas, normalizers), target_classes in zip(
            softmax_levels, self._choices(slots), strict=True
        ):
            level_deltas *= 1 / normalizers
            level_deltas.ravel()[
                target_classes * len(targets) + np.arange(len(targets))
            ] -= 1
        hidden_deltas = np.empty_like(activations)
        member_weights_t = layers.member.transpose(0, 2, 1).copy()
        for group, group_slice in self._by_group(slots):
            member_grads[group] = (
                member_deltas[:, group_slice] @ activations[group_slice]
            ).T
            np.matmul(
                member_deltas[:, group_slice].T,
                member_weights_t[group],
                out=hidden_deltas[group_slice],
            )
        hidden_deltas += group_deltas.T @ layers.group.T.copy()
        paths = self._paths(targets, slots)
        branch_weights = layers.fork.take(paths.forks, axis=0)
        branch_inputs = paths.spread(activations)
        branch_deltas = (
            0.5
            + 0.5 * np.tanh(0.5 * _rowwise_dot(branch_weights, branch_inputs))
            - paths.turns
        )
        branch_deltas = _repeat_column(branch_deltas, self.hidden + 1)
        branch_weights *= branch_deltas
        branch_inputs *= branch_deltas
        paths.add(hidden_deltas, branch_weights)
        hidden_deltas *= 1 - activations * activations
        branch_ids, branch_grads = _sum_by_row(paths.forks, branch_inputs, self.symbols)
        input_deltas = (hidden_deltas[:, :-1] @ layers.hidden[:-1].T.copy()).reshape(
            -1, self.embedding
        )
        symbol_ids, embedding_grads = _sum_by_row(
            contexts.ravel(), input_deltas, self.symbols
        )
        hidden_grads = np.vstack(
            [
                inputs.T @ hidden_deltas,
                np.ones(len(hidden_deltas), hidden_deltas.dtype) @ hidden_deltas,
            ]
        )[:, :-1]
        grads = Layers(
            embedding_grads,
            hidden_grads,
            (group_deltas @ activations).T,
            member_grads,
            branch_grads,
        )
        return SparseGradient(grads, symbol_ids, branch_ids)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.array(self.bounds or range(self.slots + 1))

    @cached_property
    def _slot_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.slots, dtype=np.int32), np.diff(self._bounds))

    def _shapes(self) -> tuple[tuple[int, ...], ...]:
        input_dim = 2 * self.reach * self.embedding
        output_shape = (self.hidden + 1, self.groups)
        branch_shape = (self.symbols - self.slots, self.hidden + 1)
        return (
            (self.symbols, self.embedding),
            (input_dim + 1, self.hidden),
            output_shape,
            (self.groups, *output_shape),
            branch_shape,
        )

    def _forward(
        self, layers: Layers, contexts: np.ndarray, slots: np.ndarray
    ) -> tuple:
        """Run the forward pass. ``slots`` must be sorted by group.

        Return inputs and activations (one row per example) and both levels' ``_softmax_terms`` (one column each).
        """
        inputs = layers.embedding.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden_weights = np.zeros((len(layers.hidden), self.hidden + 1), inputs.dtype)
        hidden_weights[:, :-1] = layers.hidden
        activations = inputs @ hidden_weights[:-1]
        activations += hidden_weights[-1]
        np.tanh(activations, out=activations)
        activations[:, -1] = 1
        member_logits = np.empty((self.groups, len(contexts)), inputs.dtype)
        activations_t = activations.T.copy()
        for group, group_slice in self._by_group(slots):
            np.matmul(
                layers.member[group].T,
                activations_t[:, group_slice],
                out=member_logits[:, group_slice],
            )
        return (
            inputs,
            activations,
            _softmax_terms(layers.group.T @ activations_t),
            _softmax_terms(member_logits),
        )

    def _paths(self, targets: np.ndarray, slots: np.ndarray) -> _TreePaths:
        """Build each target's path. In a slot of n symbols, node i has children 2i and 2i + 1; leaves start at n."""
        slot_starts = self._bounds[slots]
        leaves = self._bounds[slots + 1] + targets - 2 * slot_starts
        depths = (np.frexp(leaves)[1] - 1).astype(np.int8)
        level_sizes = (len(depths) - np.bincount(depths).cumsum()).tolist()
        example_indices = np.argsort(-depths, kind="stable")[: level_sizes[0]]
        leaves, tree_offsets = leaves[example_indices], _repeat_by_level(
            (slot_starts - slots - 1)[example_indices], level_sizes
        )
        nodes = np.concatenate(
            [leaves[:size] >> height for height, size in enumerate(level_sizes)]
        )
        return _TreePaths(
            example_indices,
            level_sizes,
            tree_offsets + (nodes >> 1),
            (nodes & 1).astype(np.float32),
        )

    def _choices(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's group and its index within that group."""
        groups = slots // self.groups
        return groups, slots - groups * self.groups

    def _group_order(self, targets: np.ndarray) -> np.ndarray:
        groups = self._slot_of.take(targets) // self.groups
        return np.argsort(groups.astype(np.min_scalar_type(self.groups)), kind="stable")

    def _by_group(self, slots: np.ndarray) -> Iterator[tuple[int, slice]]:
        bounds = np.searchsorted(
            slots, np.arange(self.groups + 1) * self.groups
        ).tolist()
        return (
            (group, slice(start, stop))
            for group, (start, stop) in enumerate(pairwise(bounds))
            if start < stop
        )


class RmsProp:
    """RMSProp optimizer that updates ``layers`` in place, scaling steps by the recent gradient magnitude.

    Embeddings and branch nodes have one accumulator per row, updated lazily when the row is next used.
    """

    def __init__(self, layers: Layers, rate: float, decay: float = 0.99) -> None:
        self._layers = layers
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._squares = {
            name: np.zeros_like(getattr(layers, name))
            for name in ("hidden", "group", "member")
        }
        self._row_squares = {
            name: np.zeros(len(getattr(layers, name)), np.float32)
            for name in ("embedding", "fork")
        }
        self._last_steps = {
            name: np.zeros(len(sum_squares), np.int32)
            for name, sum_squares in self._row_squares.items()
        }

    def step(self, gradient: SparseGradient) -> None:
        self._steps += 1
        bias_correction = (1 - self._decay**self._steps) / (1 - self._decay)
        for name, sum_squares in self._squares.items():
            weights = getattr(self._layers, name)
            grads = getattr(gradient.slopes, name)
            sum_squares *= self._decay
            sum_squares += grads * grads
            weights -= (
                self._rate * grads / np.sqrt(sum_squares / bias_correction + 1e-2)
            )
        for name, row_indices in (
            ("embedding", gradient.symbols),
            ("fork", gradient.forks),
        ):
            weights = getattr(self._layers, name)
            grads = getattr(gradient.slopes, name)
            steps_since_update = (
                self._steps - self._last_steps[name][row_indices]
            ).astype(np.float32)
            sum_squares = self._row_squares[name][row_indices] * np.exp(
                steps_since_update * math.log(self._decay)
            )
            sum_squares += _rowwise_dot(grads, grads) / weights.shape[1]
            (
                self._row_squares[name][row_indices],
                self._last_steps[name][row_indices],
            ) = (sum_squares, self._steps)
            step_sizes = self._rate / np.sqrt(sum_squares / bias_correction + 1e-2)
            updated_rows = _repeat_column(-step_sizes, weights.shape[1])
            updated_rows *= grads
            updated_rows += weights.take(row_indices, axis=0)
            _put_rows(weights, row_indices, updated_rows)


def _branch_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the log-odds of the right child at each branch node of a slot, given its symbol counts."""
    num_leaves = len(counts)
    subtree_counts = np.r_[np.zeros(len(counts)), counts]
    for level in reversed(range((num_leaves - 1).bit_length())):
        nodes = np.arange(2**level, min(2 ** (level + 1), num_leaves))
        subtree_counts[nodes] = (
            subtree_counts[2 * nodes] + subtree_counts[2 * nodes + 1]
        )
    return np.log(subtree_counts[3::2] / subtree_counts[2::2])


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _repeat_by_level(values: np.ndarray, level_sizes: list[int]) -> np.ndarray:
    return np.concatenate([values[:size] for size in level_sizes])


def _repeat_column(column: np.ndarray, width: int) -> np.ndarray:
    """Tile ``column`` into ``width`` columns. NumPy broadcasting is slow for rows this short."""
    return np.dot(column[:, None], np.ones((1, width), column.dtype))


def _put_rows(matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[row_indices] = values``, copying each row as a single element."""
    row_dtype = f"V{matrix.shape[1] * matrix.itemsize}"
    matrix.view(row_dtype).put(
        row_indices, values.astype(matrix.dtype, copy=False).view(row_dtype)
    )


def _scatter_add_rows(
    totals: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    if totals.shape[1] % 2 == 0:
        # View as complex numbers to add two elements at a time.
        totals, values = (
            matrix.view(f"c{2 * matrix.itemsize}") for matrix in (totals, values)
        )
    flat_indices = (
        np.arange(totals.size).reshape(totals.shape).take(row_indices, axis=0)
    )
    np.add.at(totals.ravel(), flat_indices.ravel(), values.ravel())


def _sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``row_indices`` and the sum of ``values`` for each. Indices must be below ``num_rows``."""
    unique_positions, duplicate_positions, group_indices = group_equal_values(
        row_indices, num_rows
    )
    totals = values.take(unique_positions, axis=0)
    _scatter_add_rows(totals, group_indices, values.take(duplicate_positions, axis=0))
    return row_indices[unique_positions], totals


def _softmax_terms(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's softmax numerators and denominator, shifting logits only to avoid overflow or underflow."""
    with np.errstate(over="ignore"):
        exp_logits = np.exp(logits)
        normalizers = exp_logits.sum(axis=0)
    if not np.all((normalizers > 1e-12) & (normalizers < 1e30)):
        exp_logits = np.exp(logits - logits.max(axis=0))
        normalizers = exp_logits.sum(axis=0)
    return exp_logits, normalizers
