"""Derive token labels from document labels (weak supervision), for corpora without span annotations.

A cue is a word or a word prefix. It is toxic if it is significantly overrepresented in toxic documents and is not
confounded by a much stronger cue in the same documents, as happens to the ordinary words of a heavily duplicated
toxic text. There is no built-in lexicon, so the method is language-independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    inline,
    left,
    lit,
    log,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.corpus import TEXT_COL, spread
from martwright.llm.words import strided_offsets, extract_terms
from martwright.scratch import materialize_with_metrics

STEM_LENGTHS = (4, 5, 6, 7)
PASSAGE_TOKENS = 32

# Minimum number of toxic documents containing a cue, and minimum ratio of its toxic rate to its clean rate.
MIN_DOCUMENTS = 3
MIN_RATE_RATIO = 15

# Minimum strength of a cue, as a fraction of the average strength of the strongest co-occurring cue.
MIN_RELATIVE_STRENGTH = 0.1


def label_tokens(labelled_docs: DataFrame, max_cues: int = 5000) -> DataFrame:
    """Split documents (``text``, boolean ``toxic``) into passages of ``tokens`` and their ``tags``.

    A token is tagged if its document is toxic and it matches one of the ``max_cues`` strongest toxic cues.
    """
    tokenized = spread(labelled_docs).select(
        xxhash64(TEXT_COL).alias("doc"),
        "toxic",
        extract_terms(TEXT_COL).alias("tokens"),
    )
    vocab_size = size(array_distinct("tokens"))
    docs, word_counts = materialize_with_metrics(
        tokenized,
        toxic=F.sum(when(col("toxic"), vocab_size)),
        clean=F.sum(when(~col("toxic"), vocab_size)),
    )
    lexicon = (
        _select_toxic_cues(docs, word_counts["toxic"], word_counts["clean"], max_cues)
        if all(word_counts.values())
        else []
    )

    starts = strided_offsets(size("tokens") - 1, PASSAGE_TOKENS)
    passages = transform(
        starts, lambda start: F.slice("tokens", start + 1, PASSAGE_TOKENS)
    )
    tags = transform(
        "tokens",
        lambda token: col("toxic")
        & exists(_hash_word_and_stems(token), lambda cue: cue.isin(lexicon)),
    )
    return docs.select("toxic", explode(passages).alias("tokens")).select(
        "tokens", tags.alias("tags")
    )


def _hash_word_and_stems(token: Column) -> Column:
    """Hash the whole word and its stems. A trailing space keeps a short word from being mistaken for a stem."""
    word = concat(token, lit(" "))
    return array(
        xxhash64(word), *(xxhash64(left(word, lit(length))) for length in STEM_LENGTHS)
    )


def _select_toxic_cues(
    docs: DataFrame, toxic_word_count: int, clean_word_count: int, max_cues: int
) -> list[int]:
    """Return the toxic cue hashes. A cue counts once per distinct matching word in a document, so repeats add nothing."""
    words = docs.select("doc", "toxic", explode(array_distinct("tokens")).alias("word"))
    doc_cues = words.select(
        "doc",
        "toxic",
        explode(array_distinct(_hash_word_and_stems(col("word")))).alias("cue"),
    )
    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic"))

    def llr_term(observed: Column, class_word_count: int) -> Column:
        expected = (
            (toxic_count + clean_count)
            * class_word_count
            / (toxic_word_count + clean_word_count)
        )
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    cue_stats = doc_cues.groupBy("cue").agg(
        (toxic_count + clean_count).alias("uses"),
        (
            toxic_count / toxic_word_count
            >= MIN_RATE_RATIO * clean_count / clean_word_count
        ).alias("is_specific"),
        (
            llr_term(toxic_count, toxic_word_count)
            + llr_term(clean_count, clean_word_count)
        ).alias("strength"),
    )
    cue_stats, metrics = materialize_with_metrics(
        cue_stats.filter(col("uses") >= MIN_DOCUMENTS), cues=count("*")
    )
    # Strength is a log-likelihood ratio, so this threshold allows about one false positive across all tested cues.
    significant_cues = cue_stats.filter(
        col("is_specific") & (col("strength") >= math.log(max(metrics["cues"], 2)))
    )
    candidates = broadcast(
        significant_cues.orderBy(desc("strength"), "cue").limit(max_cues)
    )

    by_doc = doc_cues.filter("toxic").join(candidates, "cue").groupBy("doc")
    doc_stats = by_doc.agg(
        F.max("strength").alias("rival"),
        collect_set(struct("cue", "strength")).alias("cues"),
    )
    by_cue = doc_stats.select("rival", inline("cues")).groupBy("cue", "strength")
    is_toxic = (count("*") >= MIN_DOCUMENTS) & (
        col("strength") >= MIN_RELATIVE_STRENGTH * avg("rival")
    )
    return sorted(
        row.cue
        for row in by_cue.agg(is_toxic.alias("is_toxic")).filter("is_toxic").collect()
    )
