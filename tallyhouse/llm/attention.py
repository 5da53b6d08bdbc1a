"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each bag of instances has one label. Each instance is encoded as ``h`` and assigned the attention weight
``softmax(w . (tanh(V h) * sigmoid(U h)))`` within its bag. The bag is scored from the weighted sum of its encodings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for AdamW (Adam with decoupled weight decay)."""

    hidden: int = 32
    attention: int = 16
    steps: int = 1000
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on concatenated bags. ``bag_sizes`` holds their instance counts, each at least 1."""
    offsets = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes))
    attention = exp_logits / np.add.reduceat(exp_logits, offsets).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    return Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["head"] + weights["bias"]),
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean bag-level cross-entropy loss."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, instances, bag_sizes
    )
    grad_bag = (scores - labels) / len(labels)
    grad_instance = grad_bag.repeat(bag_sizes) * attention
    grad_logit = grad_instance * (
        (encoded - pooled.repeat(bag_sizes, axis=0)) @ weights["head"]
    )
    grad_product = np.outer(grad_logit, weights["attention"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_via_attention = (
        grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    )
    grad_preactivation = (
        np.outer(grad_instance, weights["head"]) + grad_via_attention
    ) * (1 - encoded**2)
    return {
        "encoder": instances.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_logit @ (content * gate),
        "head": grad_bag @ pooled,
        "bias": grad_bag.sum(keepdims=True),
    }


def fit(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    training: TrainingConfig,
) -> Weights:
    """Train all weights on bag labels. With fewer than two classes, the model predicts the smoothed label mean."""
    rng = np.random.default_rng(training.seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    weights = {
        "encoder": rng.normal(0, num_features**-0.5, (num_features, training.hidden)),
        "encoder_bias": np.zeros(training.hidden),
        "content": rng.normal(
            0, training.hidden**-0.5, (training.hidden, training.attention)
        ),
        "gate": rng.normal(
            0, training.hidden**-0.5, (training.hidden, training.attention)
        ),
        "attention": np.zeros(training.attention),
        "head": np.zeros(training.hidden),
        "bias": np.array([np.log(prior / (1 - prior))]),
    }
    if len(set(labels)) < 2:
        return weights

    bag_sizes = np.array([len(bag) for bag in bags])
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, training.steps + 1):
        batch_indices = rng.integers(len(bags), size=training.bags_per_step)
        instances = np.concatenate(
            [bags[index] for index in batch_indices], dtype=np.float64
        )
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for name, gradient in compute_gradients(
            weights, instances, bag_sizes[batch_indices], labels[batch_indices]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (
                update + training.weight_decay * weights[name]
            )
    return weights
