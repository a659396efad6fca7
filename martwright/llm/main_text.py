"""Extract the main text of web pages with a linear-chain conditional random field (CRF) over their leaf blocks.

The CRF tags each block as article or boilerplate based on its ancestors and text. Viterbi decoding selects the best
tag sequence for the whole page, so ambiguous blocks tend to take their neighbours' tag. A labelled page consists of
``html`` and ``main_text``, with one block per line. Extraction reads each page once and requires no shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from martwright.llm.crf import ChainCrf, HashedFeatures, fit_crf
from martwright.llm.inference import with_model_columns
from martwright.llm.learning import bounded_sample
from martwright.llm.page_blocks import parse_blocks
from martwright.llm.page_features import extract_block_features, trace_ancestry
from martwright.llm.page_layouts import generate_synthetic_pages
from martwright.scratch import materialize

_WEIGHT_BITS = 18


@dataclass(frozen=True, eq=False)
class MainTextExtractor:
    """A CRF fitted on the block features from ``page_features``."""

    crf: ChainCrf

    def __call__(self, pages: list[str]) -> dict:
        block_texts, emission_scores = [], []
        for blocks, elements in map(parse_blocks, pages):
            block_texts.append([block.text for block in blocks])
            emission_scores.append(
                self.crf.evidence(
                    _hash_features(extract_block_features(blocks, elements))
                )
            )
        block_counts = list(map(len, block_texts))
        tags = np.split(
            self.crf.viterbi(np.concatenate(emission_scores), block_counts),
            np.cumsum(block_counts)[:-1],
        )
        return {
            "text": ["\n".join(compress(*page)) for page in zip(block_texts, tags)],
            "n_blocks": block_counts,
        }


def label_by_markup(
    pages: DataFrame, max_pages: int = 300, max_page_bytes: int = 200_000
) -> DataFrame:
    """Build training data for an unlabelled crawl by sampling pages that mark their text with an ``article`` tag."""
    sample = _sample_pages(
        pages.select("html").filter(col("html").contains("<article")),
        max_pages,
        max_page_bytes,
    )

    def label_batch(html_batch: list[str]) -> dict:
        return {
            "main_text": [
                "\n".join(_extract_article_blocks(html)) for html in html_batch
            ]
        }

    return materialize(
        with_model_columns(sample, "html", {"main_text": "string"}, label_batch).filter(
            "main_text != ''"
        )
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 200_000,
    layouts: int = 300,
) -> MainTextExtractor:
    """Fit on at most ``max_pages`` labelled pages of up to ``max_page_bytes``, plus ``layouts`` synthetic pages.

    Rows with nulls are ignored. The synthetic pages alone give a working extractor, so ``labelled_pages`` may be empty.
    """
    sample = _sample_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages, max_page_bytes
    ).collect()
    feature_names, tags, block_counts = [], [], []
    for html, main_text in chain(sample, generate_synthetic_pages(layouts)):
        blocks, elements = parse_blocks(html)
        main_text_lines = set(main_text.split("\n"))
        feature_names += extract_block_features(blocks, elements)
        tags += [block.text in main_text_lines for block in blocks]
        block_counts.append(len(blocks))
    return MainTextExtractor(
        fit_crf(
            _hash_features(feature_names),
            np.array(tags, bool),
            block_counts,
            _WEIGHT_BITS,
            penalty=1.0,
        )
    )


def extract_main_text(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Add each page's main ``text``, one block per line in page order, and its total block count, ``n_blocks``.

    Only ``html`` is used, and it is parsed in full even if long or malformed. If it is null or contains no article,
    the text is empty.
    """
    return with_model_columns(
        pages, "html", {"text": "string", "n_blocks": "int"}, extractor
    )


def _sample_pages(pages: DataFrame, max_pages: int, max_bytes: int) -> DataFrame:
    return bounded_sample(pages.filter(octet_length("html") <= max_bytes), max_pages)


def _extract_article_blocks(html: str) -> Iterable[str]:
    blocks, elements = parse_blocks(html)
    ancestry_by_element = trace_ancestry(blocks, elements)
    for block in blocks:
        ancestry = ancestry_by_element[block.element]
        if (
            "article" in ancestry.tags
            and ancestry.in_article
            and (block.element.tag == "h1" or not ancestry.in_furniture)
        ):
            yield block.text


def _hash_features(feature_names: list[list[str]]) -> HashedFeatures:
    hashes = map(zlib.crc32, map(str.encode, chain.from_iterable(feature_names)))
    return HashedFeatures(
        np.fromiter(hashes, np.int64), np.fromiter(map(len, feature_names), np.int64)
    )
