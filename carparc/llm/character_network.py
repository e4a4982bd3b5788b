"""A small character-level convolutional network that scores a candidate string in its context."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from carparc.llm.arrays import lengths_to_offsets
from carparc.llm.fitting import Adam, sigmoid

CONTEXT_BEFORE, CONTEXT_AFTER = 28, 8

# Longer candidates are split into several windows and take the maximum window score.
_CANDIDATE_WIDTH = 48
_WINDOW_WIDTH = CONTEXT_BEFORE + _CANDIDATE_WIDTH + CONTEXT_AFTER
_EMBEDDING, _KERNEL, _FILTERS = 12, 5, 48
_STEPS, _BATCH, _LEARNING_RATE = 600, 64, 0.01
_WINDOW_BATCH_SIZE = 512


class Candidate(NamedTuple):
    """A potential secret and its surrounding text."""

    before: str
    value: str
    after: str


class Activations(NamedTuple):
    """Forward-pass results for a batch of windows, ordered from the output layer to the input."""

    logits: np.ndarray
    pooled: np.ndarray
    averaging: np.ndarray
    active: np.ndarray
    patches: np.ndarray


@dataclass(frozen=True)
class CharacterNetwork:
    """Character embeddings, one convolution with ReLU, pooling and a linear output.

    Each filter is pooled twice: max pooling over the whole window detects cues such as ``key =``, and
    mean pooling over the candidate measures how random it looks.
    """

    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharacterNetwork":
        """Initialize small random weights, with similar embeddings within each class (digit, uppercase, lowercase)."""
        char_classes = [
            1 * chr(code).isdigit() + 2 * chr(code).isupper() + 3 * chr(code).islower()
            for code in range(128)
        ]
        char_classes = np.concatenate([char_classes, np.add(char_classes, 4)])
        weights = (
            rng.normal(0, 0.3, (8, _EMBEDDING))[char_classes]
            + rng.normal(0, 0.1, (256, _EMBEDDING)),
            rng.normal(
                0, (_KERNEL * _EMBEDDING) ** -0.5, (_KERNEL * _EMBEDDING, _FILTERS)
            ),
            np.zeros(_FILTERS),
            rng.normal(0, 0.1, 2 * _FILTERS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weights, in the same order as ``gradients``."""
        return [
            self.embeddings,
            self.kernels,
            self.kernel_biases,
            self.output,
            self.output_bias,
        ]

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return one logit per candidate. Higher means more likely to be a secret."""
        if not candidates:
            return np.empty(0)
        codes, window_counts = to_windows(candidates)
        batches = np.split(
            codes, range(_WINDOW_BATCH_SIZE, len(codes), _WINDOW_BATCH_SIZE)
        )
        window_logits = np.concatenate(
            [self.forward(batch).logits for batch in batches]
        )
        return np.maximum.reduceat(
            window_logits, lengths_to_offsets(window_counts)[:-1]
        )

    def forward(self, codes: np.ndarray) -> Activations:
        """Run the forward pass on a batch of windows."""
        patches = self.embeddings[sliding_window_view(codes, _KERNEL, axis=1)].reshape(
            -1, _KERNEL * _EMBEDDING
        )
        features = np.maximum(patches @ self.kernels + self.kernel_biases, 0).reshape(
            len(codes), -1, _FILTERS
        )
        candidate_mask = codes[:, _KERNEL // 2 : -(_KERNEL // 2), None] >= 128
        mean_weights = (
            candidate_mask / np.maximum(candidate_mask.sum(axis=1, keepdims=True), 1)
        ).astype(features.dtype)
        pooled = np.hstack(
            [features.max(axis=1), (features * mean_weights).sum(axis=1)]
        )
        return Activations(
            pooled @ self.output + self.output_bias,
            pooled,
            mean_weights,
            features,
            patches,
        )

    def gradients(self, codes: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
        logits, pooled, mean_weights, features, patches = self.forward(codes)
        grad_logits = (sigmoid(logits) - targets) / len(codes)
        grad_max, grad_mean = np.split(grad_logits[:, None] * self.output, 2, axis=1)
        grad_features = mean_weights * grad_mean[:, None, :]
        grad_features[
            np.arange(len(codes))[:, None], features.argmax(axis=1), np.arange(_FILTERS)
        ] += grad_max
        grad_conv = (grad_features * (features > 0)).reshape(-1, _FILTERS)
        grad_patches = (grad_conv @ self.kernels.T).reshape(
            len(codes), -1, _KERNEL, _EMBEDDING
        )
        grad_chars = np.zeros((*codes.shape, _EMBEDDING), grad_patches.dtype)
        for offset in range(_KERNEL):
            grad_chars[:, offset : offset + grad_patches.shape[1]] += grad_patches[
                :, :, offset
            ]
        grad_embeddings = [
            np.bincount(codes.ravel(), column, 256)
            for column in grad_chars.reshape(-1, _EMBEDDING).T
        ]
        return [
            np.column_stack(grad_embeddings),
            patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]


def train_network(
    candidates: Sequence[Candidate], is_secret: np.ndarray, seed: int
) -> CharacterNetwork:
    """Train a network on mini-batches drawn by seeded, class-balanced sampling."""
    rng = np.random.default_rng(seed)
    network = CharacterNetwork.untrained(rng)
    codes, window_counts = to_windows(candidates)
    targets = np.repeat(is_secret, window_counts).astype(np.float32)
    sampling_weights = np.repeat(
        1 / (window_counts * np.where(is_secret, is_secret.sum(), (~is_secret).sum())),
        window_counts,
    )
    optimiser = Adam(network.parameters, _LEARNING_RATE)
    for batch in rng.choice(
        len(codes), (_STEPS, _BATCH), p=sampling_weights / sampling_weights.sum()
    ):
        optimiser.step(network.gradients(codes[batch], targets[batch]))
    return network


def to_windows(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width windows of character codes covering the candidates, and the window count per candidate.

    Non-ASCII characters are replaced with a question mark. Codes within the candidate itself are offset by 128.
    """
    windows, widths, window_counts = [], [], []
    for before, value, after in candidates:
        text = (
            before[-CONTEXT_BEFORE:].rjust(CONTEXT_BEFORE, "\n")
            + value
            + after[:CONTEXT_AFTER]
        )
        width = min(len(value), _CANDIDATE_WIDTH)
        starts = [*range(0, len(value) - width, _CANDIDATE_WIDTH), len(value) - width]
        windows += [
            text[start : start + _WINDOW_WIDTH].ljust(_WINDOW_WIDTH, "\n")
            for start in starts
        ]
        widths += [width] * len(starts)
        window_counts.append(len(starts))
    codes = np.frombuffer(
        "".join(windows).encode("ascii", "replace"), np.uint8
    ).reshape(-1, _WINDOW_WIDTH)
    positions = np.arange(_WINDOW_WIDTH) - CONTEXT_BEFORE
    candidate_mask = (positions >= 0) & (positions < np.array(widths)[:, None])
    return codes | (candidate_mask.view(np.uint8) << 7), np.array(window_counts)
