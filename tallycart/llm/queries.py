"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.llm import corpus
from tallycart.llm.decontamination import find_benchmark_passages
from tallycart.llm.language_id import identify_languages, train_language_model
from tallycart.llm.license_texts import CORE_PHRASES, DEFAULT_TEMPLATES
from tallycart.llm.licenses import scan_licenses
from tallycart.llm.line_dedup import deduplicate_lines
from tallycart.llm.mixing import plan_mixture
from tallycart.llm.quality import evaluate_quality
from tallycart.llm.simhash_dedup import near_duplicate_groups
from tallycart.llm.suffix_dedup import remove_repeated_passages
from tallycart.llm.token_counts import count_tokens, load_sentencepiece_scores
from tallycart.llm.token_shards import read_token_shards, write_token_shards
from tallycart.llm.tokenizing import resolve_tokenizer_path
from tallycart.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"
MIXTURE = {"weights": (3, 1, 2), "total_share": 1.5, "max_repeats": 2.0}
# Number of folds; one is held out when training the language identification model.
FOLDS = 5


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token shards, and read back each document's offset, length and checksum."""
    return export_tokens(
        corpus.documents(spark, data_dir), new_scratch_path(spark, "tokens")
    )


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write ``docs`` as token shards to a new directory and return the same summary as ``token_shards``."""
    write_token_shards(docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)
    stored = read_token_shards(docs.sparkSession, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages of at least 200 bytes and return removal statistics per document."""
    return remove_repeated_passages(
        corpus.documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    matches = find_benchmark_passages(
        corpus.documents(spark, data_dir), corpus.read_benchmark(spark, data_dir)
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 3:1:2 to 150% of the corpus size, sampling each document at most twice."""
    plan = plan_mixture(corpus.documents(spark, data_dir), **MIXTURE)
    sampled_size = F.col("copies") * F.col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on four of five folds and predict the language of every document."""
    docs = corpus.documents(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True)
    )
    predicted = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    n_switches = F.greatest(F.size("spans") - 1, F.lit(0)).cast("long")
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        n_switches.alias("n_switches"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    groups = near_duplicate_groups(corpus.documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over a SentencePiece vocabulary."""
    return count_tokens(
        corpus.documents(spark, data_dir),
        load_sentencepiece_scores(resolve_tokenizer_path(PIECE_MODEL)),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical or similar lines, keeping one occurrence per group, and return the cleaned texts."""
    cleaned = deduplicate_lines(corpus.documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices per document, reporting matches of the three core phrases and all matched labels."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    core_template_ids = [DEFAULT_TEMPLATES.index(phrase) for phrase in CORE_PHRASES]
    matches = F.col("matches")
    core_matches = F.filter(
        matches, lambda match: match["template"].isin(core_template_ids)
    )
    return scan_licenses(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(core_matches).cast("long").alias("n_base"),
        F.array_min(core_matches["first_word"]).alias("first_word"),
        F.array_max(core_matches["first_word"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and distance from its language's reference distributions."""
    return evaluate_quality(corpus.documents(spark, data_dir))
