"""Word-level language identification that supports mixed-language documents.

A conditional random field is fitted on a bounded sample of labelled documents. Tasks then run forward-backward over
every word of every document. Inference needs no shuffle, and only the model is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.llm import crf
from tallycart.llm.batches import (
    TextBuffer,
    build_byte_lookup,
    changes,
    list_array,
    lengths_to_offsets,
    segment_sums,
    iter_text_batches,
)
from tallycart.llm.corpus import select_text_columns
from tallycart.llm.crf import LanguageModel
from tallycart.plans.ranking import top_k_per_group

UNDETERMINED = "und"

MAX_TRAINING_DOCUMENTS = 2_000
EXCERPT_CHARS = 2_000
MAX_LANGUAGES = 256
TRAINING_STEPS = 200

# Limit on text bytes times languages per batch, which bounds the size of the forward-backward arrays.
_BATCH_CELLS = 16 << 20
_WORD_BYTES = build_byte_lookup(r"[A-Za-z\x80-\xFF]")
_LETTER_PATTERN = r"\p{L}"
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    excerpt_chars: int = EXCERPT_CHARS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel | None:
    """Fit a model on the ``text`` and ``lang`` of a sample, or return None if no row has both a language and a letter.

    The stratified sample has at most ``max_documents`` rows, with an equal quota per language. Each row contributes up
    to ``excerpt_chars`` characters from a random offset. Sampling is independent of row order and partitioning.
    """
    valid_docs = select_text_columns(labelled_docs, "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(
        valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > min(MAX_LANGUAGES, max_documents):
        raise ValueError(
            f"a model takes at most {min(MAX_LANGUAGES, max_documents)} languages"
        )
    if not doc_counts:
        return None

    # Pre-sample each language with a margin above its quota, so that the top-k input stays small at any corpus size.
    quota = max_documents // len(doc_counts)
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in doc_counts.items()
            for x in (lang, (2 * quota + 20) / count)
        )
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    start = F.pmod(
        "draw", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    excerpts = (
        valid_docs.withColumn("draw", sample_hash)
        .filter(F.col("draw") / 2.0**63 < fractions[F.col("lang")])
        .select(
            "lang",
            "draw",
            F.make_valid_utf8(F.substring("text", start + 1, excerpt_chars)).alias(
                "text"
            ),
        )
    )
    sample = top_k_per_group(
        excerpts, ["lang"], "draw", "text", quota, "place"
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])

    words = _TokenizedTexts.of(TextBuffer.of(sample["text"].combine_chunks()))
    n_words = np.diff(words.first)
    if not n_words.any():
        return None
    languages, labels = np.unique(
        sample["lang"].to_numpy()[n_words > 0], return_inverse=True
    )
    return crf.fit(
        words.vocabulary,
        words.which,
        np.repeat(labels, n_words[n_words > 0]),
        languages,
        steps,
        seed,
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Label every word in ``text`` and assign each document the language with the highest expected word count.

    Returns one row per input row with ``doc_id``, ``lang_pred``, ``score`` (that language's expected fraction of the
    words) and ``spans`` (monolingual segments as UTF-8 byte ranges). Predictions depend only on the text.

    Texts that are null, empty or have no letters are labelled ``und`` with score 0, as are all texts if ``model`` is
    None. Texts are never truncated. Ties go to the first language in code point order. Rows with a null or duplicate id
    are labelled normally, empty input yields no rows, and other columns are ignored.
    """
    texts = select_text_columns(docs).withColumn("text", F.make_valid_utf8("text"))
    if model is None:
        default_columns = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "spans": F.array().cast(_SPANS_TYPE),
        }
        return texts.select("doc_id").withColumns(default_columns)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_buffer in iter_text_batches(
            batches, _BATCH_CELLS // max(4, len(model.languages))
        ):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | _predict(model, text_buffer)
            )

    return texts.mapInArrow(
        predict_batches,
        f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}",
    )


@dataclass(frozen=True)
class _TokenizedTexts:
    """Tokens that contain a letter, encoded as indices into a ``vocabulary`` of lowercased, space-padded words."""

    vocabulary: pa.Array
    which: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(texts: TextBuffer) -> _TokenizedTexts:
        tokens = texts.words(_WORD_BYTES)
        distinct_tokens, token_ids = tokens.distinct()
        vocabulary = pc.utf8_replace_slice(
            pc.utf8_lower(distinct_tokens.cast(pa.large_string())), 0, 0, " "
        )
        is_word = pc.match_substring_regex(vocabulary, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )[token_ids]
        starts = tokens.origins
        ends = tokens.origins + np.diff(tokens.offsets) - 1
        return _TokenizedTexts(
            vocabulary,
            token_ids[is_word],
            lengths_to_offsets(is_word)[tokens.first],
            starts[is_word],
            ends[is_word],
        )


def _predict(model: LanguageModel, texts: TextBuffer) -> dict[str, pa.Array]:
    words = _TokenizedTexts.of(texts)
    n_words = np.diff(words.first)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    emissions = model.emissions(model.features(words.vocabulary), len(words.vocabulary))
    posteriors, _ = crf.forward_backward(
        emissions[words.which], n_words, model.transitions
    )
    lang_fractions = (
        segment_sums(posteriors, words.first, np.float64)
        / np.maximum(n_words, 1)[:, None]
    )

    text_indices = np.repeat(np.arange(len(texts)), n_words)
    labels = posteriors.argmax(axis=1)
    is_span_start = changes(text_indices, labels)
    text_offsets = texts.offsets[text_indices[is_span_start]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[is_span_start] - text_offsets,
            words.ends[np.roll(is_span_start, -1)] - text_offsets,
            lang_codes.take(labels[is_span_start]),
        ],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": lang_codes.take(
            np.where(n_words > 0, lang_fractions.argmax(axis=1), len(model.languages))
        ),
        "score": pa.array(lang_fractions.max(axis=1).round(6)),
        "spans": list_array(
            np.searchsorted(text_indices[is_span_start], np.arange(len(texts) + 1)),
            spans,
        ),
    }
