"""A linear-chain conditional random field that labels words with languages (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallycart.llm.batches import TextBuffer, lengths_to_offsets, concat_ranges
from tallycart.llm.hashing import SpanHasher, mix_hash_bits

FEATURE_BITS = 17
# Sizes in bytes, measured on the word padded with a space at both ends.
AFFIX_SIZES = (2, 3, 4, 5)
GRAM_SIZES = (1, 2, 3)
# Minimum occurrences in a language's training text for a word to be included in its lexicon.
LEXICON_MIN_COUNT = 2

# Training chains are concatenated from monolingual segments so that they contain language switches.
_SEGMENT_WORDS = 16
_CHAIN_WORDS = 32
_CHAINS_PER_STEP = 128
_LEARNING_RATE = 0.15

Features = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """Weights for hashed word features and for transitions, and a lexicon of sorted word hashes with their classes."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_words: np.ndarray
    lexicon_classes: np.ndarray

    def features(
        self, padded_words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and corresponding hashed feature ids for each feature family."""
        for family, (word_indices, hashes) in enumerate(
            self._hashed_features(TextBuffer.of(padded_words))
        ):
            yield word_indices, (
                mix_hash_bits(hashes + np.uint64(family))
                >> np.uint64(64 - FEATURE_BITS)
            ).view(np.int64)

    def emissions(self, features: Features, n_words: int) -> np.ndarray:
        """Return emission scores per word and language, scaled so that each word's highest score is 1."""
        scores = np.zeros((len(self.languages), n_words))
        for word_indices, feature_ids in features:
            for language, weights in enumerate(self.weights):
                scores[language] += np.bincount(
                    word_indices, weights[feature_ids], n_words
                )
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)

    def _hashed_features(
        self, words: TextBuffer
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hasher = SpanHasher(words.data)
        word_indices = np.arange(len(words))
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        word_hashes = hasher(starts, ends)
        entries = np.searchsorted(self.lexicon_words, word_hashes) % len(
            self.lexicon_words
        )
        yield word_indices, np.where(
            self.lexicon_words[entries] == word_hashes, self.lexicon_classes[entries], 0
        )
        for size in AFFIX_SIZES:
            yield word_indices, hasher(starts, np.minimum(starts + size, ends))
            yield word_indices, hasher(np.maximum(ends - size, starts), ends)
        for size in GRAM_SIZES:
            counts = np.maximum(ends - starts - size + 1, 0)
            yield np.repeat(word_indices, counts), hasher(
                slice(None, -size), slice(size, None)
            )[concat_ranges(starts, counts)]


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label posteriors and expected transition counts for concatenated chains.

    Words are packed in time-major order, longest chain first, so that each time step is vectorised across chains.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(batch_sizes)
    rows = step_offsets[concat_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        np.argsort(longest_first), lengths
    )
    beliefs = np.empty_like(emissions)
    beliefs[rows] = emissions
    transition_potentials = np.exp(transitions)
    ones = np.ones((len(transitions), 1))
    step_pairs = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
            strict=True,
        )
    )

    initial_beliefs = beliefs[: np.count_nonzero(lengths)]
    initial_beliefs /= initial_beliefs.dot(ones)
    for prev_offset, offset, batch_size in step_pairs:
        filtered = beliefs[offset : offset + batch_size]
        filtered *= beliefs[prev_offset : prev_offset + batch_size].dot(
            transition_potentials
        )
        filtered /= filtered.dot(ones)

    expected = np.zeros_like(transition_potentials)
    for prev_offset, offset, batch_size in reversed(step_pairs):
        filtered = beliefs[prev_offset : prev_offset + batch_size]
        smoothing_ratio = beliefs[offset : offset + batch_size] / filtered.dot(
            transition_potentials
        )
        expected += filtered.T.dot(smoothing_ratio)
        filtered *= smoothing_ratio.dot(transition_potentials.T)
    return beliefs[rows], expected * transition_potentials


def fit(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    languages: Sequence[str],
    steps: int,
    seed: int,
) -> LanguageModel:
    """Fit the model by maximising the conditional likelihood with AdaGrad.

    ``word_ids`` is the training text as ``vocabulary`` indices, sorted by ``labels``. Every language must be present.
    """
    n_labels = len(languages)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        list(languages),
        np.zeros((n_labels, 1 << FEATURE_BITS), np.float32),
        np.zeros((n_labels, n_labels)),
        *_build_lexicon(vocabulary, word_ids, labels),
    )
    weight_sq_grads = np.full_like(model.weights, 1e-2)
    transition_sq_grads = np.full_like(model.transitions, 1e-2)
    label_offsets = np.searchsorted(labels, np.arange(n_labels + 1))
    for _ in range(steps):
        positions = _sample_training_chains(label_offsets, rng)
        features = list(model.features(vocabulary.take(word_ids[positions])))
        emissions = model.emissions(features, len(positions))
        posteriors, expected = forward_backward(
            emissions, np.full(_CHAINS_PER_STEP, _CHAIN_WORDS), model.transitions
        )

        chain_labels = labels[positions].reshape(_CHAINS_PER_STEP, _CHAIN_WORDS)
        observed = np.bincount(
            (chain_labels[:, :-1] * n_labels + chain_labels[:, 1:]).ravel(),
            minlength=n_labels**2,
        )
        _adagrad_update(
            model.transitions,
            transition_sq_grads,
            observed.reshape(expected.shape) - expected,
        )
        word_indices, feature_ids = map(np.concatenate, zip(*features, strict=True))
        for label in range(n_labels):
            errors = (chain_labels.ravel() == label) - posteriors[:, label]
            _adagrad_update(
                model.weights[label],
                weight_sq_grads[label],
                np.bincount(feature_ids, errors[word_indices], 1 << FEATURE_BITS),
            )
    return model


def _build_lexicon(
    vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word hashes and each word's class, a hash of the set of languages whose lexicon contains it."""
    texts = TextBuffer.of(vocabulary)
    hashes = SpanHasher(texts.data)(texts.offsets[:-1], texts.offsets[1:])
    label_word_keys, counts = np.unique(
        labels * len(texts) + word_ids, return_counts=True
    )
    lexicon_labels, lexicon_word_ids = np.divmod(
        label_word_keys[counts >= LEXICON_MIN_COUNT], len(texts)
    )
    classes = np.zeros(len(texts), np.uint64)
    np.add.at(
        classes,
        lexicon_word_ids,
        mix_hash_bits(mix_hash_bits(lexicon_labels.astype(np.uint64) + np.uint64(1))),
    )
    order = np.argsort(hashes)
    return hashes[order], classes[order]


def _sample_training_chains(
    label_offsets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return training text positions for one mini-batch of chains. Languages are sampled uniformly."""
    n_words = _CHAINS_PER_STEP * _CHAIN_WORDS
    segment_ids = np.cumsum(rng.random(n_words) < 1 / _SEGMENT_WORDS)
    labels = rng.integers(len(label_offsets) - 1, size=segment_ids[-1] + 1)
    sizes = np.diff(label_offsets)[labels]
    return (
        label_offsets[labels][segment_ids]
        + (rng.integers(sizes)[segment_ids] + np.arange(n_words)) % sizes[segment_ids]
    )


def _adagrad_update(
    parameters: np.ndarray, sum_sq_grads: np.ndarray, gradient: np.ndarray
) -> None:
    gradient = gradient.astype(parameters.dtype)
    sum_sq_grads += gradient**2
    parameters += _LEARNING_RATE * gradient / np.sqrt(sum_sq_grads)
