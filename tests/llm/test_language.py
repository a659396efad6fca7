"""Tests for language identification, using two small synthetic languages."""

import numpy as np
import pytest

from martwright.llm import language, queries
from martwright.llm.corpus import read_corpus_table
from tests.comparison import scale_folder
from tests.llm.samples import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

# Both languages use the same letters in a different order, so only multi-byte filters can distinguish them.
SYLLABLES_BY_LANGUAGE = {
    "open": SYLLABLES,
    "shut": [syllable[::-1] for syllable in SYLLABLES],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(20)
    ]
    edge_case_rows = [
        (90, None, "void"),
        (91, "123", "digits"),
        (None, generate_text(1, 9), None),
        rows[0],
    ]
    return language.fit_language_model(
        with_colliding_columns(documents(spark, rows + edge_case_rows)), steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [
        rng.normal(0, 0.3, (width, 256, language.FILTERS_PER_WIDTH)) for width in (2, 3)
    ]
    model = language.LanguageModel(
        list("abc"), filters, rng.normal(0, 0.3, (32, 3)), np.zeros(3)
    )
    windows = rng.integers(256, size=(4, language.WINDOW_BYTES), dtype=np.uint8)
    labels = np.array([0, 2, 1, 2])

    def loss():
        return -np.log(
            model.classify(model.pool(model.convolve(windows)))[np.arange(4), labels]
        ).mean()

    for parameter, gradient in zip(
        [*filters, model.output, model.bias], model.gradients(windows, labels)
    ):
        loss_before = loss()
        step = rng.normal(0, 1e-7, parameter.shape)
        parameter += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    mixed_text = f"{generate_text(1, 2000)} {generate_text(2, 100_000, SYLLABLES_BY_LANGUAGE['shut'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² ?"),
        (None, generate_text(50, 6).upper(), "shut"),
        (4, mixed_text),
        (4, mixed_text),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    predictions = language.identify_languages(docs_df, model).collect()
    assert model.languages == ["open", "shut"]
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "open",
        "shut",
        "shut",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and all(
        0.5 < row.score <= 1 for row in predictions[3:]
    )
    assert_colliding_columns_preserved(predictions, "score")
    assert language.identify_languages(docs_df.limit(0), model).collect() == []


def test_fits_on_empty_or_single_language_corpus(spark):
    assert language.fit_language_model(documents(spark, []))(["text"])["lang_pred"] == [
        "und"
    ]
    assert language.fit_language_model(documents(spark, [(1, "a", "x")]))(["b"]) == {
        "lang_pred": ["x"],
        "score": [1],
    }


def test_accuracy_on_held_out_supplied_documents(spark):
    folder = scale_folder("sf0.01")
    held_out_df = queries.document_languages(spark, folder).filter("held_out")
    rows = held_out_df.join(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    ).collect()
    assert (
        len(rows) > 200
        and sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.98
    )
