"""A binary tree-structured conditional random field (CRF) with exact sum-product inference.

Potentials are computed from each node's features by a network with one hidden layer (Peng, Bo and
Xu, NIPS 2009), so the model can capture feature interactions.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

from linkloom.llm.arrays import run_start_mask

_HIDDEN_UNITS = 32
_BATCH_TREES = 32
_MIN_STEPS = 300

# Adam's initial learning rate and its first and second moment decay rates (beta1, beta2).
_STEP = 0.03
_MEAN_MEMORY = 0.9
_SQUARE_MEMORY = 0.99


@dataclass(frozen=True)
class TreeBatch:
    """A batch of trees as per-node ``parent`` (-1 for roots), ``depth`` and ``features`` arrays."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.flatnonzero(run_start_mask(self.depth[order]))[1:])

    def batches(self, batch_size: int) -> list[tuple[slice, Self]]:
        """Split into mini-batches of ``batch_size`` trees, each paired with its node slice.

        Each tree's nodes must directly follow its root.
        """
        bounds = [*np.flatnonzero(self.parent < 0)[::batch_size], len(self.parent)]
        return [
            (span, self._only(span))
            for span in (slice(*ends) for ends in pairwise(bounds))
        ]

    def _only(self, span: slice) -> Self:
        parent = np.maximum(self.parent[span] - span.start, -1)
        return TreeBatch(parent, self.depth[span], self.features[span])


def sum_product(trees: TreeBatch, potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the marginal probabilities of three events per node, and the log partition function.

    The events are: the node is on; it is on and its parent is off; it is off and its parent is on.
    A root's parent is treated as on. A labelling's unnormalized log probability is the sum of the
    log ``potentials`` of its events.
    """
    belief, off_to_on, on_to_off = np.array(potentials.T, float)
    message_off, message_on = np.zeros((2, len(belief)))
    # Upward pass: compute each subtree's weight under both parent labels and send the log-odds.
    for level in reversed(trees.levels):
        message_off[level] = np.logaddexp(0, belief[level] + off_to_on[level])
        message_on[level] = np.logaddexp(on_to_off[level], belief[level])
        if level is not trees.levels[0]:
            np.add.at(
                belief, trees.parent[level], message_on[level] - message_off[level]
            )
    p_given_off = np.exp(belief + off_to_on - message_off)
    p_given_on = np.exp(belief - message_on)
    # Downward pass: propagate parent marginals. The child's own message was divided out above.
    p_on = np.ones(len(belief) + 1)
    for level in trees.levels:
        p_parent = p_on[trees.parent[level]]
        p_on[level] = p_parent * p_given_on[level] + (1 - p_parent) * p_given_off[level]
    p_parent = p_on[trees.parent]
    marginals = np.column_stack(
        [p_on[:-1], (1 - p_parent) * p_given_off, p_parent * (1 - p_given_on)]
    )
    return marginals, np.where(trees.parent < 0, message_on, message_off).sum()


@dataclass(frozen=True)
class TreeModel:
    """Weights that map a node's features to its unary potential and two pairwise potentials.

    ``direct`` is a linear skip connection; ``inner`` and ``outer`` are the hidden layer's input
    and output weights.
    """

    direct: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def fit(
        cls,
        trees: TreeBatch,
        labels: np.ndarray,
        penalty: float = 1.0,
        epochs: int = 20,
    ) -> Self:
        """Maximize the log-likelihood of the boolean ``labels`` with Adam and an L2 ``penalty``."""
        rng = np.random.default_rng(0)
        n_features = trees.features.shape[1]
        shapes = (n_features, 3), (n_features, _HIDDEN_UNITS), (_HIDDEN_UNITS, 3)
        weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        first_moments, second_moments = (
            [np.zeros_like(matrix) for matrix in weights] for _ in range(2)
        )
        model = cls(*weights)
        batches = trees.batches(_BATCH_TREES)
        steps = max(_MIN_STEPS, epochs * len(batches))
        for step in range(steps):
            span, batch = batches[step % len(batches)]
            gradients = model.gradients(batch, labels[span])
            for matrix, m, v, gradient in zip(
                weights, first_moments, second_moments, gradients
            ):
                gradient += penalty / len(batches) * matrix
                m += (1 - _MEAN_MEMORY) * (gradient - m)
                v += (1 - _SQUARE_MEMORY) * (gradient**2 - v)
                matrix -= _STEP * (1 - step / steps) * m / (np.sqrt(v) + 1e-6)
        return model

    def _forward(self, trees: TreeBatch) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(trees.features @ self.inner, 0)
        return hidden, trees.features @ self.direct + hidden @ self.outer

    def gradients(self, trees: TreeBatch, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the negative log-likelihood of ``labels`` per weight matrix."""
        parent_labels = np.append(labels, True)[trees.parent]
        events = np.column_stack(
            [labels, labels & ~parent_labels, ~labels & parent_labels]
        )
        hidden, potentials = self._forward(trees)
        output_grad = (sum_product(trees, potentials)[0] - events).astype(hidden.dtype)
        hidden_grad = output_grad @ self.outer.T * (hidden > 0)
        return [
            trees.features.T @ output_grad,
            trees.features.T @ hidden_grad,
            hidden.T @ output_grad,
        ]

    def marginals(self, trees: TreeBatch) -> np.ndarray:
        """Return the marginal probability that each node is on."""
        return sum_product(trees, self._forward(trees)[1])[0][:, 0]
