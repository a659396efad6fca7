"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, format_string, length

from martwright.llm import (
    decontamination,
    language,
    main_text,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from martwright.llm.corpus import DOC_ID_COL, TEXT_COL, read_corpus_table
from martwright.llm.learning import assign_fold
from martwright.llm.warc_files import read_chunks, write_chunks
from martwright.llm.words import text_or_empty
from martwright.scratch import materialize, new_scratch_path

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
SHARDS = 24
MAX_EPOCHS = 3

# The pages have no capture timestamp, so their WARC records use the Unix epoch.
CAPTURED_AT = "1970-01-01T00:00:00Z"

# A serialized document consists of its text and a length prefix of this many bytes.
LENGTH_PREFIX_BYTES = 8


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, without menus, adverts, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_extractor(main_text.label_by_markup(pages))
    )
    return extracted.select(
        "page_id",
        "url",
        TEXT_COL,
        length(TEXT_COL).cast("bigint").alias("n_chars"),
        "n_blocks",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its cluster of exact and near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters = simhash.near_duplicate_classes(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of five folds."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        assign_fold(DOC_ID_COL, 5) != 0
    )
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its toxic spans and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        DOC_ID_COL,
        (assign_fold(DOC_ID_COL, 5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back in chunks, and return each page's record metadata."""
    archive_path = new_scratch_path(spark, "warc")
    write_chunks(
        warc.pages_to_chunks(read_corpus_table(spark, data_dir, "pages"), CAPTURED_AT),
        archive_path,
    )
    records = warc.list_records(read_chunks(spark, archive_path))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_chunks",
        "digest_ok",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count and stratified by source."""
    text_bytes = text_or_empty(TEXT_COL).cast("binary")
    size = length(text_bytes).cast("bigint") + LENGTH_PREFIX_BYTES
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_metadata = materialize(
        docs.select(
            DOC_ID_COL,
            "source",
            size.alias("size"),
            crc32(text_bytes).alias("text_crc32"),
        )
    )
    return sharding.assign_shards(doc_metadata, SHARDS).selectExpr(
        DOC_ID_COL,
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def rotating_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Assign the weights 1, 2 and 3 to the sources round-robin."""
    return dict(zip(sources, cycle((1.0, 2.0, 3.0))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a reweighted mix of the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, rotating_weights, max_epochs=MAX_EPOCHS).accounts()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds, and flag the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(DOC_ID_COL, 4) == 2
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        DOC_ID_COL, held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_signals = array_join("failed_signals", ",").alias("failed_signals")
    return evaluated.select(
        DOC_ID_COL, *metric_cols, "base_failed", "kept", failed_signals
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item, with the matching item and its position."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)
