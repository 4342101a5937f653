"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each bag of instances has one label. Instances are encoded and weighted by a gated attention
network, and a logistic output layer scores the weighted mean of the bag's encodings.
"""

from typing import NamedTuple

import numpy as np

from rollcall.llm.batches import Ragged, lengths_to_offsets
from rollcall.llm.optimisation import Adam, sigmoid

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
BAGS_PER_BATCH = 64
# Added to each standard deviation, so standardization does not amplify near-constant features.
MIN_FEATURE_STD = 0.1


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the rest are per bag."""

    encodings: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class Network(NamedTuple):
    """Weights of the gated attention network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> "Network":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3 / np.sqrt(shape[0]), shape)

        return cls(
            init_weights(num_features, ENCODING_SIZE),
            np.zeros(ENCODING_SIZE),
            init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            init_weights(ATTENTION_SIZE),
            np.zeros(ENCODING_SIZE),
            np.zeros(1),
        )

    def forward(self, bags: Ragged) -> Activations:
        """Run the forward pass. Every bag must be non-empty."""
        starts = bags.bounds[:-1]
        bag_indices = bags.owners()
        encodings = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        content = np.tanh(encodings @ self.content)
        gates = sigmoid(encodings @ self.gate)
        logits = (content * gates) @ self.attend
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_indices])
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encodings, content, gates, attention, pooled, scores)

    def gradient(self, bags: Ragged, labels: np.ndarray) -> "Network":
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        encodings, content, gates, attention, pooled, scores = self.forward(bags)
        bag_indices = bags.owners()
        grad_output = (scores - labels) / len(labels)
        grad_instance = grad_output[bag_indices] * attention
        grad_logits = grad_instance * ((encodings - pooled[bag_indices]) @ self.output)
        grad_gated = np.outer(grad_logits, self.attend)
        grad_content = grad_gated * gates * (1 - content**2)
        grad_gate = grad_gated * content * gates * (1 - gates)
        grad_encoding = np.outer(grad_instance, self.output)
        grad_encoding += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoding *= 1 - encodings**2
        return Network(
            bags.values.T @ grad_encoding,
            grad_encoding.sum(axis=0),
            encodings.T @ grad_content,
            encodings.T @ grad_gate,
            grad_logits @ (content * gates),
            grad_output @ pooled,
            grad_output.sum(keepdims=True),
        )


def fit_network(bags: Ragged, labels: np.ndarray, steps: int, seed: int) -> Network:
    """Train on random mini-batches of bags. With no training data, the network always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(bags.values.shape[1], rng)
    if not len(labels):
        return network

    mean = bags.values.mean(axis=0)
    std = bags.values.std(axis=0) + MIN_FEATURE_STD
    bag_sizes = bags.lengths()
    optimiser = Adam(network, rate=0.01, steps=steps, decay=0.05)
    for _ in range(steps):
        bag_indices = rng.integers(len(labels), size=BAGS_PER_BATCH)
        offsets = lengths_to_offsets(bag_sizes[bag_indices])
        row_indices = np.arange(offsets[-1]) + np.repeat(
            bags.bounds[bag_indices] - offsets[:-1], bag_sizes[bag_indices]
        )
        batch = Ragged((bags.values[row_indices] - mean) / std, offsets)
        optimiser.step(network.gradient(batch, labels[bag_indices]))
    # Fold the standardization into the encoder weights, so the network accepts raw features.
    encoder = network.encoder / std[:, None]
    return network._replace(
        encoder=encoder, encoder_bias=network.encoder_bias - mean @ encoder
    )
