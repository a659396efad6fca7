"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags tokens, and forward-backward gives each token's marginal probability of being toxic. Runs of
high-probability tokens form the toxic spans. The document score comes from a logistic regression, trained on the
document labels, over the expected number of toxic tokens, their share of the text and the maximum probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, col, struct

from martwright.llm.corpus import DOC_ID_COL, TEXT_COL
from martwright.llm.crf import ChainCrf, HashedFeatures, fit_crf
from martwright.llm.inference import with_model_columns
from martwright.llm.learning import balanced_sample, fit_logistic, sigmoid
from martwright.llm.toxic_labels import STEM_LENGTHS, label_tokens
from martwright.scratch import materialize

SPANS_TYPE = "array<struct<start:int,end:int,probability:double>>"

_WEIGHT_BITS = 21

# Token probabilities are never exactly 0. Ignore those below this threshold, or any long enough text would look toxic.
_BACKGROUND_RATE = 0.05

# Code points at or above this limit, mostly rare ideographs, are clipped to the last one below it.
_CODE_POINTS = 0x20001


class TokenFeaturizer:
    """Tokenizes text and hashes token features without allocating a string per token.

    A token's hash is the sum of its code points, each multiplied by a fixed random factor for its position. A prefix
    sum over the text therefore gives the hash of any word or stem with one subtraction.
    """

    def __init__(self) -> None:
        characters = map(chr, range(_CODE_POINTS))
        folded = (
            ord(char.lower()[0]) if f"a{char}".isidentifier() else 0
            for char in characters
        )
        self._folded = np.fromiter(folded, np.uint32)
        self._factors = np.random.RandomState(0).randint(
            2**32, size=256, dtype=np.uint32
        ) | np.uint32(1)
        self._reach = np.array([0, *STEM_LENGTHS, 2**30, 2**30])

    def read(self, text: str) -> tuple[np.ndarray, HashedFeatures]:
        """Return the (start, end) code point offsets and the features of each run of letters, marks and digits."""
        characters = self._characters(text)
        in_token = np.zeros(len(characters) + 2, bool)
        in_token[1:-1] = characters
        bounds = np.flatnonzero(in_token[1:] != in_token[:-1]).reshape(-1, 2)
        return bounds, self._features(characters, bounds)

    def read_tokens(self, tokens: list[str]) -> HashedFeatures:
        """Return the features of pre-tokenized text."""
        lengths = np.fromiter(map(len, tokens), np.int64)
        ends = np.cumsum(lengths)
        return self._features(
            self._characters("".join(tokens)), np.column_stack([ends - lengths, ends])
        )

    def _characters(self, text: str) -> np.ndarray:
        return self._folded.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )

    def _features(self, characters: np.ndarray, bounds: np.ndarray) -> HashedFeatures:
        """Hash each token's features: a bias term, its stems, the word itself and the previous word."""
        starts, ends = bounds[:, :1], bounds[:, 1:]
        offsets = np.concatenate([[0], starts[:, 0], [len(characters)]])
        positions = np.arange(len(characters)) - np.repeat(
            offsets[:-1], offsets[1:] - offsets[:-1]
        )
        prefix_sums = np.zeros(len(characters) + 1, np.uint32)
        np.cumsum(characters * self._factors.take(positions & 255), out=prefix_sums[1:])

        hashes = prefix_sums.take(
            np.minimum(starts + self._reach, ends)
        ) - prefix_sums.take(starts)
        hashes[1:, -1], hashes[:1, -1] = hashes[:-1, -2], 0
        hashes += self._factors[-len(self._reach) :]
        return HashedFeatures(
            (hashes >> (32 - _WEIGHT_BITS)).ravel(),
            np.full(len(bounds), len(self._reach)),
        )


@dataclass(frozen=True, eq=False)
class SpanTagger:
    """A fitted CRF and its featurizer."""

    reader: TokenFeaturizer
    crf: ChainCrf

    def tag(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict]]]:
        """Return, for each text, a feature vector summarising its token probabilities, and its toxic spans."""
        bounds, emissions = [], []
        for token_bounds, features in map(self.reader.read, texts):
            bounds.append(token_bounds.astype(np.int32))
            emissions.append(self.crf.evidence(features))
        lengths = list(map(len, bounds))
        marginals = np.split(
            self.crf.marginals(np.concatenate(emissions), lengths),
            np.cumsum(lengths)[:-1],
        )

        expected_counts = np.array(
            [probs.sum(where=probs > _BACKGROUND_RATE) for probs in marginals]
        )
        max_probs = np.array([probs.max(initial=0) for probs in marginals])
        toxic_pct = 100 * expected_counts / np.maximum(lengths, 1)
        summaries = np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(expected_counts),
                np.log1p(toxic_pct),
                max_probs,
            ]
        )
        return summaries, [
            _build_spans(*args) if max_prob >= 0.5 else []
            for max_prob, *args in zip(max_probs, bounds, marginals)
        ]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A span tagger and the logistic regression ``weights`` that map its document summary to log-odds."""

    tagger: SpanTagger
    weights: np.ndarray

    def __call__(self, texts: list[str]) -> dict:
        summaries, spans = self.tagger.tag(texts)
        return {"score": sigmoid(summaries @ self.weights), "spans": spans}


def fit_tagger(passages: DataFrame, max_passages: int = 8000) -> SpanTagger:
    """Fit the CRF on at most ``max_passages`` short rows of ``tokens`` and ``tags``, up to half of them toxic."""
    labelled_passages = materialize(
        passages.filter("size(tokens) > 0").withColumn(
            "toxic", array_contains("tags", True)
        )
    )
    sample = balanced_sample(
        labelled_passages, "toxic", ["tokens", "tags"], max_passages
    ).toArrow()
    featurizer = TokenFeaturizer()
    features = [
        featurizer.read_tokens([]),
        *(featurizer.read_tokens(tokens.as_py()) for tokens in sample["tokens"]),
    ]
    tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    lengths = [len(passage_features.counts) for passage_features in features]
    all_features = HashedFeatures(*map(np.concatenate, zip(*features)))
    return SpanTagger(
        featurizer, fit_crf(all_features, tags, lengths, _WEIGHT_BITS, penalty=0.1)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 8000,
) -> ToxicityModel:
    """Train on the full text of at most ``max_documents`` documents in ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels with no matching document are ignored. Identical texts are deduplicated and count as toxic
    if any copy is. Without toxic examples, the model classifies nothing as toxic.
    """
    valid_labels = (
        labels.select(DOC_ID_COL, col("toxic").cast("boolean"))
        .dropna()
        .join(docs.select(DOC_ID_COL), DOC_ID_COL, "left_semi")
    )
    sampled_docs = docs.select(DOC_ID_COL, TEXT_COL).join(
        broadcast(balanced_sample(valid_labels, "toxic", [DOC_ID_COL], max_documents)),
        DOC_ID_COL,
    )
    labelled_docs = materialize(
        sampled_docs.groupBy(TEXT_COL).agg(F.max("toxic").alias("toxic"))
    )
    tagger = fit_tagger(label_tokens(labelled_docs), max_passages)

    def summarise(texts: list[str]) -> dict:
        return {"summary": tagger.tag(texts)[0].tolist()}

    summaries = with_model_columns(
        labelled_docs, TEXT_COL, {"summary": "array<double>"}, summarise
    )
    empty_example = (summarise([""])["summary"][0], False)
    inputs, is_toxic = zip(
        empty_example, *sorted(summaries.select("summary", "toxic").collect())
    )
    return ToxicityModel(
        tagger, fit_logistic(np.array(inputs), np.array(is_toxic), penalty=0.3)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the toxic ``spans``, as end-exclusive code point offsets.

    Only the text is scored, without truncation. Null and empty texts have no spans and score below 0.5.
    """
    return with_model_columns(
        docs, TEXT_COL, {"score": "double", "spans": SPANS_TYPE}, model
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), TEXT_COL), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _build_spans(bounds: np.ndarray, marginals: np.ndarray) -> list[dict]:
    runs = np.flatnonzero(
        np.diff(marginals > 0.5, prepend=False, append=False)
    ).reshape(-1, 2)
    return [
        {
            "start": bounds[start, 0],
            "end": bounds[stop - 1, 1],
            "probability": marginals[start:stop].max(),
        }
        for start, stop in runs
    ]
