"""Test quality metrics against a pure-Python reference, and filtering against labels and synthetic low-quality text."""

import math
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallycart.llm import queries
from tallycart.llm.quality import (
    _word_counts,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tallycart.plans.ranking import top_k_per_group
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    spaced_words,
    read_parquet_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

CLEAN_DOCS = [
    make_document(100 + n, generate_text(200, n, lang), lang)
    for n, lang in enumerate([*LANGUAGES] * 12)
]


def reference_quality_metrics(rows):
    for doc_id, text, *_ in rows:
        words, lines = spaced_words(text), [
            line for line in (text or "").split("\n") if spaced_words(line)
        ]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(8)
            }
        )
        n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
            words
        ) < 20 or 100 * n_repeat_words > 30 * len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, failed


def test_metrics_match_reference_on_edge_case_rows_and_at_thresholds(spark):
    rng = random.Random(1)
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        *(" ".join(distinct_words[:size]) for size in (7, 8, 19, 20)),
        *(" ".join(distinct_words[:size] + distinct_words[:9]) for size in (50, 51)),
        "a\n \na\n \na \na\r\n\n<a> & #b | 5% $*",
        *(" ".join(rng.choices("ab", k=size)) for size in range(9, 70, 3)),
    ]
    rows = EDGE_CASE_ROWS + make_documents(texts)
    result = collect_sorted_rows(
        evaluate_quality(make_corpus_df(spark, rows)).drop(
            "character_distance", "word_distance"
        )
    )
    assert [row[:7] for row in result] == sort_rows(reference_quality_metrics(rows))
    assert [failed for doc_id, *_, failed, _ in result if doc_id in range(2, 6)] == [
        True,
        False,
        True,
        False,
    ]
    assert not any(failed and kept for *_, failed, kept in result)


def test_long_document_with_repeated_passage_avoids_quadratic_runtime(spark):
    words = [f"w{i}" for i in range(200_000)]
    rows = make_documents([" ".join(words + words[5:25])])
    quality_df = evaluate_quality(make_corpus_df(spark, rows)).select(
        "n_words", "n_repeat_words"
    )
    start = time.monotonic()
    assert collect_sorted_rows(quality_df) == [(200_020, 40)]
    assert time.monotonic() - start < 60


def test_word_counts_match_exact_tokens_with_or_without_commas(spark):
    words = ["a", "b", "a,", "a,b", ",", "b", "ab", "é", "A", "a,", "b,"]
    vocabularies = [["b", "a", "é"], ["a,", "b", ",", "a,b", "é"], ["a,b"], ["c"]]
    cases_df = make_df(
        spark,
        "words array<string>, common array<string>",
        [(words, vocabulary) for vocabulary in vocabularies],
    )
    for vocabulary, counts in cases_df.select(
        "common", _word_counts(F.col("words"), F.col("common"))
    ).collect():
        assert counts == [
            *map(words.count, vocabulary),
            sum(word not in vocabulary for word in words),
        ]


def test_word_counts_plan_uses_find_in_set(spark, capsys):
    cases_df = make_df(
        spark, "words array<string>, common array<string>", [(["a"], ["a"])]
    ).repartition(2)
    cases_df.select(
        _word_counts(F.col("words"), F.col("common")).alias("counts")
    ).explain(extended=True)
    assert "find_in_set" in capsys.readouterr().out


def test_jensen_shannon_distance_corrects_for_sampling_bias(spark):
    cases = [
        ([500, 500], [0.5, 0.5]),
        ([1000, 0], [0.0, 1.0]),
        ([1000, 0], [0.5, 0.5]),
        ([0, 0], [1, 0]),
        ([1], None),
    ]
    histograms_df = make_df(spark, "counts array<int>, shares array<double>", cases)
    distances = histograms_df.select(
        jensen_shannon_distance(F.col("counts"), F.col("shares"))
    ).collect()
    bias = 1 / (8000 * math.log(2))
    uniform_divergence = 1.5 - 0.75 * math.log2(3)
    assert [row[0] for row in distances] == pytest.approx(
        [0, (1 - bias) ** 0.5, (uniform_divergence - bias) ** 0.5, None, None]
    )


def test_histogram_filters_reject_outliers_and_exempt_short_texts(spark):
    words = generate_text(200, "junk").split()
    keywords = [word for word in words if len(word) > 4]
    cases = [
        (make_document(0, " ".join(f"{word}$$$" for word in words)), False),
        (make_document(1, " ".join(words).upper(), lang=None), False),
        (make_document(2, " ".join(keywords)), False),
        (make_document(3, " ".join(keywords[:30])), True),
        (make_document(4, " ".join(words), lang=None), True),
        (make_document(5, " ".join(words), lang="rare"), True),
        (make_document(6, generate_text(25, "short", "ru"), "ru"), True),
    ]
    quality_df = evaluate_quality(
        make_corpus_df(spark, [row for row, _ in cases] + CLEAN_DOCS)
    )
    assert [
        kept for _, kept in collect_sorted_rows(quality_df.select("doc_id", "kept"))
    ] == [expected for _, expected in cases] + [True] * len(CLEAN_DOCS)


def test_language_references_ignore_heavily_duplicated_spam(spark):
    references_df = build_language_references(
        make_corpus_df(
            spark, CLEAN_DOCS + [make_document(1, "BUY!! NOW!! " * 50)] * 100
        ),
        common_words=8,
    )
    for lang, class_shares, common_words, word_shares in collect_sorted_rows(
        references_df
    ):
        assert set(common_words) == set(LANGUAGES[lang][0])
        assert [sum(class_shares), sum(word_shares)] == pytest.approx([1, 1], abs=1e-4)
    assert references_df.count() == len(LANGUAGES)


def test_prunes_rare_words_before_ranking(spark, monkeypatch):
    common_words = LANGUAGES["en"][0]
    ranked_words = set()
    rows = make_documents(generate_text(2000, seed) for seed in range(10))

    def top_k_spy(counts_df, *args):
        if "word" in counts_df.columns:
            ranked_words.update(collect_sorted_rows(counts_df.select("word")))
        return top_k_per_group(counts_df, *args)

    monkeypatch.setattr("tallycart.llm.quality.top_k_per_group", top_k_spy)
    assert set(
        build_language_references(
            make_corpus_df(spark, rows), len(common_words)
        ).first()["common_words"]
    ) == set(common_words)
    assert (
        0
        < len(ranked_words)
        < len({word for _, text, *_ in rows for word in spaced_words(text)}) / 20
    )


@pytest.mark.parametrize(
    ("session", "buckets"),
    [("spark", 8192), ("spark", 16), ("large_scale_spark", 8192)],
)
def test_common_words_are_exact_despite_ties_edge_case_rows_and_dominant_spam(
    request, monkeypatch, session, buckets
):
    # Both the valid texts and the spam are synthetic.
    valid_texts = {
        "plain": [generate_text(150, seed) for seed in (1, 1, 2, 3)],
        "outvoted": [generate_text(150, seed) for seed in range(3)],
        "half outvoted": ["one two three " + "four five " * 9],
        "tied": [" ".join(first + second for first in "zyxwvu" for second in "abcdef")],
        "few words": ["la\tla\nlo"],
    }
    spam_texts = {
        "outvoted": "BUY NOW 4 $$$",
        "half outvoted": "one two three " + "#" * 30,
        "junk": "1 2 3",
        None: "a b",
    }
    rows = [
        make_document(7, text, lang)
        for lang, texts in valid_texts.items()
        for text in texts
    ]
    rows += [make_document(None, text, lang) for lang, text in spam_texts.items()] * 50
    rows += [make_document(None, text, "plain") for text in (None, "", " \n")]
    monkeypatch.setattr("tallycart.llm.quality._WORD_BUCKETS", buckets)
    references = collect_sorted_rows(
        build_language_references(
            make_corpus_df(request.getfixturevalue(session), rows), 3, min_documents=1
        )
    )
    assert [lang for lang, *_ in references] == sorted(valid_texts)
    for lang, class_shares, common_words, word_shares in references:
        word_weights = Counter()
        for words in map(spaced_words, valid_texts[lang]):
            word_weights.update(
                {
                    word: n * math.ceil(1 / len(words) * 1e6)
                    for word, n in Counter(words).items()
                }
            )
        assert (
            common_words
            == sorted(word_weights, key=lambda word: (-word_weights[word], word))[:3]
        )
        assert word_shares[:-1] == [
            word_weights[word] / (len(valid_texts[lang]) * 1e6) for word in common_words
        ]
        assert sum(class_shares) == pytest.approx(1, abs=1e-4)


def test_handles_empty_corpus(spark):
    assert collect_sorted_rows(evaluate_quality(make_corpus_df(spark, []))) == []


def test_query_agrees_with_held_out_labels(spark, medium_shop):
    result = collect_sorted_rows(
        queries.document_quality(spark, medium_shop).drop(
            "character_distance", "word_distance"
        )
    )
    assert [row[:7] for row in result] == sort_rows(
        reference_quality_metrics(read_parquet_rows(medium_shop))
    )
    kept_by_doc = {doc_id: kept for doc_id, *_, failed, kept in result if not failed}
    confusion_matrix = Counter(
        (label, kept_by_doc.get(doc_id))
        for doc_id, label, _ in read_parquet_rows(medium_shop, "labels")
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
