"""Block features for main-text extraction: ancestor tags, text statistics and position relative to the main content."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from martwright.llm.page_blocks import (
    ARTICLE_TAGS,
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    Block,
    Element,
)

# Ancestor tags that are used as features.
STRUCTURAL_TAGS = (
    ARTICLE_TAGS
    | BOILERPLATE_TAGS
    | {"blockquote", "dl", "figure", "ol", "pre", "section", "table", "ul"}
)

# Phrases typical of legal text, notices and sign-up prompts.
NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie",
    "log in",
    "newsletter",
    "privacy",
    "sign up",
    "sponsored",
)

_FRAME_TAGS = ("document", "html", "body", "tr")
_SENTENCE_ENDS = (".", "!", "?", "…", "。", '"', "”")
_SHORT_BLOCK_CHARS = 200


class Ancestry(NamedTuple):
    """The structural ``tags`` on the path from the root to an element, and flags for the roles found on that path.

    ``in_furniture`` means inside boilerplate, and ``in_core`` means inside the main content container.
    """

    tags: frozenset[str] = frozenset()
    in_furniture: bool = False
    in_article: bool = False
    in_core: bool = False


def trace_ancestry(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, Ancestry]:
    """Return the ancestry of every element.

    An element that contains the headline and most of the page's non-link text is treated as a wrapper rather than
    boilerplate, even if it is a form or is named like a sidebar.
    """
    text_chars, headline_counts = Counter(), Counter()
    for block in blocks:
        text_chars[block.element] += (
            len(block.text) - block.link_chars if block.element.tag != "h1" else 0
        )
        headline_counts[block.element] += block.element.tag == "h1"
    for element in reversed(elements):
        text_chars[element.parent] += text_chars[element]
        headline_counts[element.parent] += headline_counts[element] + (
            element.tag == "main"
        )

    ancestry = {None: Ancestry()}
    for element in elements:
        inherited = ancestry[element] = ancestry[element.parent]
        if element.role or element.tag in STRUCTURAL_TAGS:
            role = element.role
            if (
                role == "furniture"
                and headline_counts[element]
                and 2 * text_chars[element] > text_chars[None]
            ):
                if element.tag not in ARTICLE_TAGS:
                    continue
                role = "article"
            ancestry[element] = Ancestry(
                inherited.tags | (STRUCTURAL_TAGS & {element.tag}),
                inherited.in_furniture or role == "furniture",
                inherited.in_article
                or role == "article"
                and not inherited.in_furniture,
            )

    main_container = _find_main_container(
        [block for block in blocks if not ancestry[block.element].in_furniture],
        headline_counts,
    )
    for element in elements:
        if element is main_container or ancestry[element.parent].in_core:
            ancestry[element] = Ancestry(*ancestry[element][:3], in_core=True)
    return ancestry


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> list[list[str]]:
    """Return the feature names for each block."""
    ancestry = trace_ancestry(blocks, elements)
    contexts = [ancestry[block.element] for block in blocks]
    page_marks_article = any(
        context.in_article and not context.in_furniture for context in contexts
    )
    page_has_article_tag = any(
        "article" in context.tags and not context.in_furniture for context in contexts
    )

    features = []
    for block, context in zip(blocks, contexts):
        text, tag = block.text, block.element.tag
        if context.in_furniture:
            region = "headline" if tag == "h1" and context.in_article else "furniture"
        elif context.in_article:
            region = (
                "beside"
                if page_has_article_tag and "article" not in context.tags
                else "article"
            )
        else:
            region = "outside" if page_marks_article else "unmarked"
        is_notice = len(text) < _SHORT_BLOCK_CHARS and any(
            map(text.lower().__contains__, NOTICE_PHRASES)
        )
        features.append(
            [
                region,
                f"{region} tag {tag}",
                f"{region} core {context.in_core}",
                f"{region} length {min(len(text).bit_length(), 10)}",
                f"{region} links {round(2 * block.link_chars / len(text))}",
                f"{region} sentence {text.endswith(_SENTENCE_ENDS)}",
                f"{region} notice {is_notice}",
                *(f"under {ancestor_tag}" for ancestor_tag in sorted(context.tags)),
            ]
        )
    return features


def _find_main_container(
    blocks: list[Block], headline_counts: Counter
) -> Element | None:
    """Return the container whose own paragraphs have the most non-link text, or its parent if only that has the headline."""
    direct_text_chars = Counter()
    for block in blocks:
        element = block.element
        parent = block.element.parent
        is_own_container = (
            not parent
            or parent.tag in _FRAME_TAGS
            and (element.tag in CONTAINER_TAGS or element.tag == "td")
        )
        direct_text_chars[element if is_own_container else parent] += (
            len(block.text) - block.link_chars
        )
    container = max(direct_text_chars, key=direct_text_chars.get, default=None)
    wrapper = container and container.parent
    return (
        wrapper
        if wrapper
        and wrapper.tag not in _FRAME_TAGS
        and headline_counts[wrapper]
        and not headline_counts[container]
        else container
    )
