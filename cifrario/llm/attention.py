"""A multiple-instance classifier with gated attention pooling (Ilse et al., 2018).

Instance `x` is encoded as `h = tanh(x E)` and weighted within its bag by the softmax of
`(tanh(h V) * sigmoid(h U)) w`. A logistic unit scores the weighted sum of the encodings.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cifrario.llm.arrays import enumerate_runs, lengths_to_offsets

_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_BAGS_PER_STEP = 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class Bags(NamedTuple):
    """Consecutive rows of `instances` grouped into non-empty bags of the given `sizes`."""

    instances: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        bag_idx, position = enumerate_runs(self.sizes[indices])
        return Bags(
            self.instances[lengths_to_offsets(self.sizes)[indices][bag_idx] + position],
            self.sizes[indices],
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-instance values within each bag."""
        return np.add.reduceat(values, lengths_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-bag value for every instance in that bag."""
        return np.repeat(values, self.sizes, axis=0)


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def forward(weights: Weights, bags: Bags) -> Activations:
    encoded = np.tanh(bags.instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    logits = (content * gate) @ weights.attention
    max_logits = np.maximum.reduceat(logits, lengths_to_offsets(bags.sizes)[:-1])
    exp_logits = np.exp(logits - bags.spread(max_logits))
    attention = exp_logits / bags.spread(bags.sum(exp_logits))
    pooled = bags.sum(attention[:, None] * encoded)
    score = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, score)


def compute_gradient(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss between bag scores and labels."""
    encoded, content, gate, attention, pooled, score = forward(weights, bags)
    grad_output = (score - labels) / len(labels)
    grad_pooled = bags.spread(np.outer(grad_output, weights.output))
    grad_logits = attention * ((encoded - bags.spread(pooled)) * grad_pooled).sum(
        axis=1
    )
    grad_gated = np.outer(grad_logits, weights.attention)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (1 - encoded**2) * (
        attention[:, None] * grad_pooled
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    return Weights(
        encoder=bags.instances.T @ grad_encoded,
        encoder_bias=grad_encoded.sum(axis=0),
        content=encoded.T @ grad_content,
        gate=encoded.T @ grad_gate,
        attention=(content * gate).T @ grad_logits,
        output=pooled.T @ grad_output,
        output_bias=grad_output.sum(keepdims=True),
    )


def init_weights(num_features: int, seed: int = 0) -> Weights:
    """Initialize random weights with a zero output layer, so every bag scores 0.5."""
    rng = np.random.default_rng(seed)

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return Weights(
        encoder=init_layer(num_features, _ENCODING_WIDTH),
        encoder_bias=np.zeros(_ENCODING_WIDTH),
        content=init_layer(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        gate=init_layer(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        attention=init_layer(_ATTENTION_WIDTH),
        output=np.zeros(_ENCODING_WIDTH),
        output_bias=np.zeros(1),
    )


def fit(bags: Bags, labels: np.ndarray, steps: int, seed: int = 0) -> Weights:
    """Train on binary (0/1) bag labels using AdamW with a linearly decaying learning rate."""
    weights = init_weights(bags.instances.shape[1], seed)
    rng = np.random.default_rng(seed)
    if not len(labels):
        return weights
    mean = bags.instances.mean(axis=0, dtype=np.float64)
    scale = bags.instances.std(axis=0, dtype=np.float64) + 0.02
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BAGS_PER_STEP)
        instances, sizes = bags.take(batch_indices)
        grads = compute_gradient(
            weights, Bags((instances - mean) / scale, sizes), labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    # Fold the standardization into the encoder so that the weights apply to raw instances.
    encoder = weights.encoder / scale[:, None]
    return weights._replace(
        encoder=encoder, encoder_bias=weights.encoder_bias - mean @ encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
