"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallycart.llm.batches import (
    TextBuffer,
    build_byte_lookup,
    lengths_to_offsets,
    concat_ranges,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# An encoder clears its cache once the cached pieces and their token ids exceed this size.
MEMORY_BYTES = 48 << 20
_PIECES_PER_STRING = 128
_STRINGS_PER_CALL = 32

_BLANK = build_byte_lookup(r"[ \n]")
_ASCII_LETTER = build_byte_lookup("[A-Za-z]")
_VISIBLE_ASCII = build_byte_lookup(r"[!-~]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_NEAR_WIDE_SPACE = build_byte_lookup(r"[\x80\x81\x9A\xA0\xC2]")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not tokenizer_dir:
        raise ValueError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return str(Path(tokenizer_dir, name))


class Encoder:
    """Caching batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a visible character with trailing whitespace, or a letter with punctuation.
    Texts are split at these boundaries and the pieces are deduplicated before encoding. For any other kind of
    tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _respects_word_boundaries(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._punctuation = build_byte_lookup(
            "|".join(map(re.escape, set(string.punctuation).difference(*added_tokens)))
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[[vocabulary[token] for token in added_tokens]] = [
            len(token.encode()) for token in added_tokens
        ]
        self._forget()

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pieces = texts.cut(self._word_ends(texts))
        unique_pieces, inverse_indices = pieces.distinct()
        cache_indices = self._entries(unique_pieces)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[inverse_indices]
        return (
            self._ids[concat_ranges(starts[inverse_indices], lengths)],
            lengths_to_offsets(lengths)[pieces.first],
        )

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if self._known.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        cache_indices = pc.index_in(pieces, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pieces = pieces.take(cache_misses)
        ids, lengths = (
            self._encode_joined(TextBuffer.of(new_pieces))
            if self._cuts_words
            else self._encode(new_pieces)
        )
        self._known = pa.concat_arrays([self._known, new_pieces])
        self._ids = np.concatenate([self._ids, ids])
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(lengths)]
        )
        return cache_indices

    def _encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the strings and return the concatenated ids and the token count per string."""
        texts = strings.cast(pa.large_string()).to_pylist()
        id_arrays = []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
            id_arrays.extend(
                np.array(encoding.ids, np.uint32) for encoding in encodings
            )
        return np.concatenate([np.zeros(0, np.uint32), *id_arrays]), np.fromiter(
            map(len, id_arrays), np.int64
        )

    def _encode_joined(self, pieces: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Run ``_encode`` on fewer strings: concatenate pieces at word boundaries, then split the ids by byte length."""
        boundaries = pieces.offsets[1:-1]
        split_mask = ~self._word_ends(pieces)[boundaries - 1]
        split_mask[::_PIECES_PER_STRING] = True
        ids, _ = self._encode(
            TextBuffer(
                pieces.data, np.r_[0, boundaries[split_mask], len(pieces.data)]
            ).to_arrow()
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), pieces.offsets)
        )

    def _word_ends(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask of the bytes guaranteed to end a token, regardless of the rest of the text."""
        ends_multibyte_char = texts.data >= 0x80
        ends_multibyte_char[1:] &= ~texts.marks(_NEAR_WIDE_SPACE)[:-1]
        before_whitespace = (texts.marks(_VISIBLE_ASCII) | ends_multibyte_char)[
            :-1
        ] & texts.marks(_BLANK)[1:]
        before_punctuation = (
            texts.marks(_ASCII_LETTER)[:-1] & texts.marks(self._punctuation)[1:]
        )
        return (before_whitespace | before_punctuation) & self._cuts_words

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(re.search(r"\s", token.content) for token in added_tokens)
    )
