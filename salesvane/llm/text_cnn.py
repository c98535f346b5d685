"""A small convolutional text classifier in NumPy.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
word embeddings, filters of several widths, global max pooling, and a logistic output.
Max pooling suits abuse detection, since one insult counts the same regardless of text length.

Feature hashing replaces a word vocabulary. A word's embedding is the sum of the vectors for the
hashes of the word and its prefixes, so an unseen inflection still resembles its stem.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesvane.llm.batches import (
    iter_chunk_slices,
    find_sorted,
    hash_strings,
    split_words,
)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
EMBEDDING_DIM = 8
STEM_LENGTHS = (4, 6)

# A hash must occur in this many training texts to get an embedding. Others map to the zero vector.
MIN_DOC_FREQUENCY = 2

TRAINING_STEPS = 350
BATCH_SIZE = 24

_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.02
_PRIOR_PSEUDOCOUNT = 10
_WINDOW_BATCH_SIZE = 1 << 15
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORD_BYTE_MASK = np.array(
    [value > 127 or chr(value).isalnum() for value in range(256)]
)


@dataclass
class TextCnn:
    """A fitted network. ``embeddings`` has one row per sorted hash, plus a final row of zeros."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, without truncating it."""
        hashes, codes, bounds = _hash_words(texts)
        vectors = self.embeddings[find_sorted(self.hashes, hashes)].sum(axis=1)
        scores = [
            self.forward(_pad_sequence(vectors.take(codes[start:end], axis=0), 0))[0]
            for start, end in pairwise(bounds.tolist())
        ]
        return pa.array(scores, pa.float64())

    def forward(self, vectors: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return one padded text's probability and each filter's pooled value and argmax position."""
        filter_indices = np.arange(len(self.filters))
        max_values = np.full(len(self.filters), -np.inf)
        max_positions = np.zeros_like(filter_indices)
        for start in range(0, len(vectors) - _MAX_FILTER_WIDTH + 1, _WINDOW_BATCH_SIZE):
            chunk = vectors[start : start + _WINDOW_BATCH_SIZE + _MAX_FILTER_WIDTH - 1]
            num_windows = len(chunk) - _MAX_FILTER_WIDTH + 1
            responses = self.filters[:, 0] @ chunk[:num_windows].T
            for tap in range(1, _MAX_FILTER_WIDTH):
                responses += self.filters[:, tap] @ chunk[tap : tap + num_windows].T
            chunk_argmax = responses.argmax(axis=1)
            chunk_max = responses[filter_indices, chunk_argmax]
            max_positions = np.where(
                chunk_max > max_values, start + chunk_argmax, max_positions
            )
            max_values = np.maximum(max_values, chunk_max)
        pooled = np.maximum(max_values + self.filter_bias, 0)
        logit = pooled @ self.weights + self.bias[0]
        return float(0.5 + 0.5 * np.tanh(logit / 2)), pooled, max_positions


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Fit a network. If either class is missing, it predicts the smoothed label mean for all texts."""
    rng = np.random.default_rng(seed)
    examples = dict(_iter_keyed_examples(texts, labels))
    features = [hashes for hashes, _ in examples.values()]
    labels = np.array([label for _, label in examples.values()], np.int64)
    hashes, embedding_ids, counts = _build_hash_vocabulary(features, labels)
    model = _init_model(hashes, rng)
    if not 0 < labels.sum() < len(labels):
        model.weights[:] = 0
        model.bias[:] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        return model

    # Max pooling passes gradients to only a few words per text, so random initialization would
    # rarely find the predictive ones. The first dimension is therefore each hash's log odds ratio.
    # Training uses leave-one-out ratios, so that a training text is treated like an unseen one.
    base_rate = labels.mean()
    model.embeddings[:-1, 0] = _log_odds_ratios(counts, base_rate)
    leave_one_out_ratios = [
        np.append(
            _log_odds_ratios(np.maximum(counts - one_hot[:, None], 0), base_rate), 0
        )
        for one_hot in np.eye(2)
    ]
    optimizer = _Adam([model.filters, model.filter_bias, model.weights, model.bias])
    for step in range(TRAINING_STEPS):
        lr_scale = 1 - step / TRAINING_STEPS
        gradients = [
            _backpropagate(
                model,
                embedding_ids[i],
                leave_one_out_ratios[labels[i]],
                labels[i],
                lr_scale,
            )
            for i in rng.integers(len(labels), size=BATCH_SIZE)
        ]
        optimizer.step(
            [np.mean(param_grads, axis=0) for param_grads in zip(*gradients)], lr_scale
        )
    return model


def _backpropagate(
    model: TextCnn,
    embedding_ids: np.ndarray,
    log_odds_ratios: np.ndarray,
    label: int,
    lr_scale: float,
) -> list[np.ndarray]:
    """Update the embeddings of a text's max-pooled words in place and return the other gradients."""
    vectors = sum(model.embeddings.take(column, axis=0) for column in embedding_ids.T)
    vectors[:, 0] = sum(log_odds_ratios.take(column) for column in embedding_ids.T)
    probability, pooled, max_positions = model.forward(vectors)
    error = probability - label
    activation_grad = error * model.weights * (pooled > 0)
    word_positions = max_positions[:, None] + np.arange(_MAX_FILTER_WIDTH)

    updates = (
        -_EMBEDDING_LEARNING_RATE
        * lr_scale
        * activation_grad[:, None, None]
        * model.filters
    )
    updates[..., 0] = 0
    np.add.at(
        model.embeddings,
        embedding_ids[word_positions],
        updates[:, :, None].astype(np.float32),
    )
    model.embeddings[-1] = 0
    filter_grad = (
        activation_grad[:, None, None] * vectors[word_positions] * _build_filter_mask()
    )
    return [filter_grad, activation_grad, error * pooled, np.array([error])]


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], lr_scale: float) -> None:
        self._steps += 1
        bias_correction = np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, exp_avg, exp_avg_sq), gradient in zip(self._state, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= (
                _LEARNING_RATE
                * lr_scale
                * bias_correction
                * exp_avg
                / (np.sqrt(exp_avg_sq) + 1e-8)
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of 32-bit hashes per distinct word, the word codes, and the text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    words = split_words(normalized, _WORD_BYTE_MASK)
    distinct_words = words.distinct.cast(pa.large_string())
    hashes = [hash_strings(distinct_words)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            distinct_words, 0, stem_length
        ).dictionary_encode()
        hashes.append(
            hash_strings(stems.dictionary, seed=stem_length)[stems.indices.to_numpy()]
        )
    return np.stack(hashes, axis=1).astype(np.uint32), words.codes, words.bounds


def _iter_keyed_examples(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[tuple[tuple, tuple]]:
    """Yield each text's hashes and label under a deduplication key most near-duplicates share.

    Without deduplication, every rare word in a heavily duplicated text would look predictive.
    """
    for chunk in iter_chunk_slices(texts):
        hashes, codes, bounds = _hash_words(texts[chunk])
        for (start, end), label in zip(
            pairwise(bounds.tolist()), labels[chunk].tolist()
        ):
            text_hashes = hashes[codes[start:end]]
            words = text_hashes[:, 0].astype(np.uint64)
            trigrams = (words[:-2] * words[1:-1] + words[2:]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            yield (label, trigrams.min() if len(trigrams) > 20 else words.tobytes()), (
                text_hashes,
                label,
            )


def _build_hash_vocabulary(
    features: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the retained hashes, each text's padded embedding IDs, and document counts per label."""
    unique_per_text = [np.unique(hashes, return_counts=True)[0] for hashes in features]
    hashes, doc_freqs = np.unique(
        np.concatenate([np.empty(0, np.uint32), *unique_per_text]), return_counts=True
    )
    hashes = hashes[doc_freqs >= MIN_DOC_FREQUENCY]
    embedding_ids = []
    counts = np.zeros((2, len(hashes) + 1))
    for text_hashes, unique_hashes, label in zip(features, unique_per_text, labels):
        vocab_ids = find_sorted(hashes, unique_hashes).astype(np.int32)
        counts[label, vocab_ids] += 1
        embedding_ids.append(
            _pad_sequence(vocab_ids[np.searchsorted(unique_hashes, text_hashes)], -1)
        )
    return hashes, embedding_ids, counts[:, :-1]


def _log_odds_ratios(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Return each hash's log odds ratio for label 1, shrunk towards zero for rare hashes."""
    class_priors = np.array([[1 - base_rate], [base_rate]])
    log_negative, log_positive = np.log(counts / class_priors + _PRIOR_PSEUDOCOUNT)
    return (log_positive - log_negative).astype(np.float32)


def _init_model(hashes: np.ndarray, rng: np.random.Generator) -> TextCnn:
    mask = _build_filter_mask()
    filters = rng.normal(0, 0.1, (len(mask), _MAX_FILTER_WIDTH, EMBEDDING_DIM))
    filters[..., 0] += 0.5 / mask.sum(axis=1)
    return TextCnn(
        hashes,
        np.zeros((len(hashes) + 1, EMBEDDING_DIM), np.float32),
        (filters * mask).astype(np.float32),
        rng.uniform(-1, 0, len(mask)),
        rng.uniform(0, 0.2, len(mask)),
        np.array([-3.0]),
    )


def _build_filter_mask() -> np.ndarray:
    """Return a mask of the positions each filter uses, as all are stored at the maximum width."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (np.arange(_MAX_FILTER_WIDTH) < widths[:, None])[:, :, None]


def _pad_sequence(sequence: np.ndarray, pad_value: int) -> np.ndarray:
    """Pad both ends so that every filter covers every word and an empty text still has a window."""
    padded = np.full(
        (len(sequence) + 2 * _MAX_FILTER_WIDTH, sequence.shape[1]),
        pad_value,
        sequence.dtype,
    )
    padded[_MAX_FILTER_WIDTH:-_MAX_FILTER_WIDTH] = sequence
    return padded
