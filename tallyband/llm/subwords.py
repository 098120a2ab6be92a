"""A linear classifier over averaged embeddings of hashed subwords, trained on a bounded set of examples.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its probabilities are
calibrated by temperature scaling (Guo et al., 2017), with a higher temperature for shorter texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

BUCKET_BITS = 17
DIMENSIONS = 16
LONGEST_SUBWORD = 4
CHUNK_CHARS = 1 << 14
MULTIPLIER = np.uint32(0x9E3779B1)

# Windows per example and consecutive subwords per window. Windows are sampled from across the whole text.
STRETCHES, STRETCH = 8, 64

# Example lengths used for training and calibration, from about one word to the full example.
BAG_SIZES = (16, 32, 64, 128, 256, STRETCHES * STRETCH)

STEPS, BATCH, LEARNING_RATE = 3000, 32, 0.5

IS_LETTER = np.array([chr(code).isalpha() for code in range(128)] + [True])


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's subwords in order, in size-limited chunks.

    A subword is a character n-gram of length one to four within a word, including the separator on either side. Every
    ASCII character other than a letter is a separator.
    """
    for start in range(0, len(text), CHUNK_CHARS):
        codes = np.frombuffer(
            f" {text[start : start + CHUNK_CHARS].lower()} ".encode("utf-32-le"), "<u4"
        )
        in_word = IS_LETTER.take(codes, mode="clip")
        codes = codes * in_word + 1
        hashes = np.zeros((len(codes), LONGEST_SUBWORD), np.uint32)
        is_valid = np.zeros(hashes.shape, bool)
        state = codes * MULTIPLIER
        is_contiguous = np.ones(len(codes) - 1, bool)
        hashes[:, 0], is_valid[:, 0], is_valid[:-1, 1] = (
            state,
            in_word,
            in_word[:-1] | in_word[1:],
        )
        for offset in range(1, LONGEST_SUBWORD):
            state = ((state ^ state >> 15)[:-1] + codes[offset:]) * MULTIPLIER
            hashes[:-offset, offset] = state
            if offset > 1:
                is_valid[:-offset, offset] = is_contiguous = (
                    is_contiguous[:-1] & in_word[offset - 1 : -1]
                )
        if in_word.any():
            yield hashes.compress(is_valid.ravel()) >> (32 - BUCKET_BITS)


def sample_subwords(text: str, seed: int) -> tuple[np.ndarray, int]:
    """Return a fixed-size sample of a text's subwords and its total subword count. The text must contain a letter."""
    rng = np.random.default_rng(seed)
    reservoir = np.zeros((STRETCHES, STRETCH), np.int32)
    total = 0
    for buckets in subword_buckets(text):
        total += len(buckets)
        windows = buckets.take(
            rng.integers(len(buckets), size=(STRETCHES, 1)) + np.arange(STRETCH),
            mode="wrap",
        )
        should_replace = rng.random(STRETCHES) * total <= len(buckets)
        reservoir[should_replace] = windows[should_replace]
    return reservoir.ravel(), total


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """Linear text classifier with length-dependent temperature scaling.

    ``sharpness`` is the inverse temperature for long texts; it is halved for a text with ``half_trust`` subwords.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        """Predict class probabilities from all subwords of a text. The text must contain a letter."""
        embedding_sum, count = np.zeros(DIMENSIONS), 0
        for buckets in subword_buckets(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return _softmax(
            embedding_sum @ self.weights * self.sharpness / (count + self.half_trust)
        )

    def calibrated(
        self, examples: np.ndarray, subword_counts: np.ndarray, labels: np.ndarray
    ) -> "SubwordClassifier":
        """Return a copy with the temperature parameters that minimise negative log-likelihood on these examples."""
        logits = np.stack(
            [
                self.embeddings[examples[:, :size]].mean(axis=1) @ self.weights
                for size in BAG_SIZES
            ]
        )
        counts = np.minimum.outer(BAG_SIZES, subword_counts)[..., None]

        def loss(params: tuple[float, float]) -> float:
            probs = _softmax(logits * (params[0] * counts / (counts + params[1])))
            return -np.log(probs[:, np.arange(len(labels)), labels] + 1e-6).mean()

        inverse_temperature, length_smoothing = min(
            product(np.geomspace(0.25, 4, 9), (0, 4, 16, 64, 256)), key=loss
        )
        return replace(self, sharpness=inverse_temperature, half_trust=length_smoothing)


def fit_classifier(
    examples: np.ndarray, labels: np.ndarray, num_classes: int, seed: int
) -> SubwordClassifier:
    """Train on random bags of subwords using SGD, with cross-entropy loss and a learning rate that decays to zero.

    Embeddings are zero-initialised and there is no bias term, so unseen subwords do not favour any class.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.standard_normal((DIMENSIONS, num_classes), np.float32)
    for step in range(STEPS):
        lr = LEARNING_RATE * (1 - step / STEPS)
        bag_size = BAG_SIZES[step % len(BAG_SIZES)]
        rows = rng.integers(len(examples), size=BATCH)
        start = rng.integers(examples.shape[1] - bag_size + 1)
        bags = examples[rows, start : start + bag_size]
        hidden = embeddings[bags].mean(axis=1)
        grad_logits = _softmax(hidden @ weights)
        grad_logits[np.arange(BATCH), labels[rows]] -= 1
        flat_idx = bags[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        updates = np.broadcast_to(
            (grad_logits @ weights.T * (lr / bag_size))[:, None], flat_idx.shape
        )
        np.subtract.at(embeddings.reshape(-1), flat_idx.ravel(), updates.ravel())
        weights -= lr / BATCH * hidden.T @ grad_logits
    return SubwordClassifier(embeddings, weights)
