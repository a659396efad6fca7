"""Tests for toxic span detection and toxicity scoring. The toxic terms are made-up nonsense words."""

from random import Random

import pytest

from martwright.llm import queries, toxicity
from martwright.llm.corpus import TABLES, read_corpus_table
from tests.comparison import collect_sorted_rows, scale_folder
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)

TOXIC_WORDS = ["zörkling", "zörkface", "zörkhead", "blarg"]


def generate_toxic_text(seed, word_count=60):
    rng = Random(seed)
    words = generate_text(seed, word_count).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 3):
        words.insert(rng.randrange(word_count), toxic_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(200)]
    edge_case_rows = [(200, None), (None, "x"), rows[0]]
    edge_case_labels = [(200, 1, 0), (1, 1, None), (999, 1, 1), (None, 1, 1)]
    docs_df = with_colliding_columns(documents(spark, rows + edge_case_rows))
    return toxicity.fit_toxicity(
        docs_df, table(spark, TABLES["labels"], labels + edge_case_labels + labels[:3])
    )


def test_spans_locate_toxic_words_including_unseen_variants(model):
    text = f"😀 {generate_text(900, 20)} ZÖRKFACE, blarg! {generate_text(901, 20)} (zörklings) {generate_text(902, 5)}"
    predictions = model([text])
    assert [text[span["start"] : span["end"]] for span in predictions["spans"][0]] == [
        "ZÖRKFACE, blarg",
        "zörklings",
    ]
    assert predictions["score"][0] > 0.5


def test_score_is_independent_of_batch_composition(model):
    texts = [
        generate_toxic_text(500),
        "",
        generate_text(501, 300),
        generate_toxic_text(502, 20),
    ]
    assert model(texts)["score"] == pytest.approx(
        [model([text])["score"][0] for text in texts]
    )


def test_long_clean_text_is_not_toxic(model):
    assert model([f"{generate_text(600, 1000)} " * 300])["score"][0] < 0.1


def test_edge_case_rows_and_empty_input(spark, model):
    text_with_toxic_suffix = f"{generate_text(1, 50_000)} {' '.join(generate_toxic_text(seed, 5) for seed in range(40))}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(700, 80)),
        (4, text_with_toxic_suffix),
        *[(5, generate_toxic_text(9))] * 2,
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [False] * 4 + [True] * 3
    assert (
        all(0 <= row.score <= 1 for row in scored_rows)
        and scored_rows[0].spans == []
        and scored_rows[5] == scored_rows[6]
    )
    assert_colliding_columns_preserved(scored_rows, "score", "spans")

    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(None,), (1,), (2,), (3,)]
    assert_colliding_columns_preserved(filtered_df.collect())
    assert toxicity.score_toxicity(docs_df.limit(0), model).collect() == []


def test_model_fit_without_labels_predicts_non_toxic(spark):
    untrained_model = toxicity.fit_toxicity(
        documents(spark, []), table(spark, TABLES["labels"], [])
    )
    predictions = untrained_model([generate_toxic_text(1), ""])
    assert max(predictions["score"]) < 0.5 and predictions["spans"] == [[], []]


def test_tagger_learns_context_from_human_labelled_tokens(spark):
    passages = [
        (["you", "rotten", "egg"], [False, True, True]),
        (["one", "boiled", "egg"], [False] * 3),
    ] * 30
    tagger = toxicity.fit_tagger(
        table(spark, {"tokens": "array<string>", "tags": "array<boolean>"}, passages)
    )
    _, spans_per_text = tagger.tag(["You rotten egg", "One boiled egg"])
    assert [
        [(span["start"], span["end"]) for span in spans] for spans in spans_per_text
    ] == [[(4, 14)], []]


def test_recall_and_precision_on_held_out_sample_documents(spark):
    folder = scale_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, folder, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert (
        true_positives / sum(row.toxic for row in rows) > 0.9
        and true_positives / sum(row.predicted for row in rows) > 0.95
    )
