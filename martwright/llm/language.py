"""Language identification with a byte-level convolutional network (Kim, 2014; Zhang, Zhao and LeCun, 2015).

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's one-hot encoded
bytes, so each filter tap is a table lookup. The activations are max-pooled, and a softmax layer maps them to language
probabilities. A document's prediction is the mean over all its windows, weighted by byte count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, substring, transform

from martwright.llm.corpus import TEXT_COL
from martwright.llm.inference import with_model_columns
from martwright.llm.learning import Adam, balanced_sample
from martwright.llm.words import strided_offsets

UNDETERMINED = "und"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

# Sized so that a batch's activations fit in one CPU core's cache.
_BATCH_WINDOWS = 96


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained classifier: its ``languages``, a (tap, byte, filter) filter bank per width, and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def __call__(self, texts: list[str]) -> dict:
        predictions = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        valid_indices = [
            i
            for i, text in enumerate(texts)
            if self.languages and any(map(str.isalpha, text))
        ]
        if valid_indices:
            padded = [_encode_and_pad(texts[i]) for i in valid_indices]
            windows = np.frombuffer(b"".join(padded), np.uint8).reshape(
                -1, WINDOW_BYTES
            )
            batches = (
                windows[i : i + _BATCH_WINDOWS]
                for i in range(0, len(windows), _BATCH_WINDOWS)
            )
            probs = np.concatenate(
                [self.classify(self.pool(self.convolve(batch))) for batch in batches]
            )
            window_counts = np.array([len(data) // WINDOW_BYTES for data in padded])
            totals = np.add.reduceat(
                probs * np.count_nonzero(windows, axis=1)[:, None],
                np.cumsum(window_counts) - window_counts,
            )
            for i, label, score in zip(
                valid_indices,
                totals.argmax(axis=1),
                totals.max(axis=1) / totals.sum(axis=1),
            ):
                predictions[i], scores[i] = self.languages[label], score
        return {"lang_pred": predictions, "score": scores}

    def convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return the activations for each filter width, with shape (position, window, filter)."""
        bytes_by_position = windows.T.astype(np.intp, order="C")
        activations = []
        for bank in self.filters:
            num_positions = WINDOW_BYTES - len(bank) + 1
            activations.append(bank[0].take(bytes_by_position[:num_positions], axis=0))
            for tap in range(1, len(bank)):
                activations[-1] += bank[tap].take(
                    bytes_by_position[tap : tap + num_positions], axis=0
                )
        return activations

    def pool(self, activations: list[np.ndarray]) -> np.ndarray:
        """Max-pool each filter's activations over each window and apply ReLU."""
        return np.hstack(
            [activation.max(axis=0, initial=0) for activation in activations]
        )

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Return the softmax language probabilities for each window."""
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the filters, output weights and bias."""
        activations = self.convolve(windows)
        pooled = self.pool(activations)
        logit_grads = self.classify(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.output.T) * (pooled > 0), len(self.filters)
        )

        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        for bank_grad, activation, pooled_grad in zip(
            filter_grads, activations, pooled_grads
        ):
            max_positions = activation.argmax(axis=0)
            for tap, tap_grad in enumerate(bank_grad):
                input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
                np.add.at(
                    tap_grad, (input_bytes, np.arange(FILTERS_PER_WIDTH)), pooled_grad
                )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def fit_language_model(
    docs: DataFrame, max_windows: int = 40_000, steps: int = 500, seed: int = 0
) -> LanguageModel:
    """Train on at most ``max_windows`` windows, sampled from anywhere in the texts and balanced by ``lang``.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model always predicts ``und``.
    """
    labelled = docs.filter(col("lang").isNotNull() & col(TEXT_COL).rlike(r"\p{L}"))
    encoded = labelled.select("lang", col(TEXT_COL).cast("binary").alias("bytes"))
    starts = strided_offsets(length("bytes") - 1, WINDOW_BYTES)
    doc_windows = transform(
        starts, lambda start: substring("bytes", start + 1, WINDOW_BYTES)
    )
    all_windows = encoded.select("lang", explode(doc_windows).alias("window"))
    sample = balanced_sample(
        all_windows, "lang", ["window", "lang"], max_windows
    ).toArrow()

    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    texts = (window.decode(errors="ignore") for window in sample["window"].to_pylist())
    windows = np.frombuffer(
        b"".join(_encode_and_pad(text)[:WINDOW_BYTES] for text in texts), np.uint8
    )
    return _train(
        windows.reshape(-1, WINDOW_BYTES),
        labels,
        languages.tolist(),
        steps,
        np.random.default_rng(seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its probability, ``score``, using only each row's full text.

    Texts that are null or have no letters get ``und`` with a score of 0. Ties are broken by language name.
    """
    return with_model_columns(
        docs, TEXT_COL, {"lang_pred": "string", "score": "double"}, model
    )


def _encode_and_pad(text: str) -> bytes:
    """Lowercase the text, surround it with spaces, encode it as UTF-8 and zero-pad it to a whole number of windows."""
    data = f" {text.lower()} ".encode()
    return data + bytes(-len(data) % WINDOW_BYTES)


def _train(
    windows: np.ndarray,
    labels: np.ndarray,
    languages: list[str],
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    filters = [init_weights(width, 256, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS]
    output = init_weights(len(FILTER_WIDTHS) * FILTERS_PER_WIDTH, len(languages))
    model = LanguageModel(
        languages, filters, output, np.zeros(len(languages), np.float32)
    )
    optimiser = Adam([*model.filters, model.output, model.bias])
    for step in range(steps if len(languages) > 1 else 0):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        # Randomly truncate some windows to mimic the partial window at the end of a text.
        lengths = rng.integers(8, 3 * WINDOW_BYTES, size=(_BATCH_WINDOWS, 1))
        batch = windows[batch_indices] * (np.arange(WINDOW_BYTES) < lengths)
        optimiser.step(
            model.gradients(batch, labels[batch_indices]),
            rate=0.03 * (1 - step / steps),
        )
    return model
