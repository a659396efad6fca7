"""Synthetic labelled training pages in common site layouts.

Pages that can be labelled from their markup all use semantic tags, so they provide no training data for sites built
from class-named or plain divs. These pages put filler text in such layouts, with typical boilerplate around and
inside the article.
"""

from __future__ import annotations

from random import Random

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()

# Maps each boilerplate type to its semantic tag and a typical class name.
_BOILERPLATE_MARKUP = {
    "masthead": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "ad"),
    "sidebar": ("aside", "sidebar"),
    "signup": ("form", "newsletter"),
    "comments": ("section", "comments"),
    "footer": ("footer", "footer"),
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, cycling through semantic tags, class-named divs and plain divs."""
    rng = Random(seed)
    return [
        _SyntheticPage(rng, ("semantic", "named", "bare")[index % 3]).compose()
        for index in range(count)
    ]


class _SyntheticPage:
    def __init__(self, rng: Random, style: str):
        self._random = rng
        self._style = style
        self._main: list[str] = []

    def compose(self) -> tuple[str, str]:
        is_bare = self._style == "bare"
        header = self._some("masthead", "menu", "notice", "advert")
        footer = self._some("notice", "footer")
        unmarked_boilerplate = self._unnamed() if self._style == "semantic" else ""
        content = (
            self._article()
            + unmarked_boilerplate
            + self._some("sidebar", "advert", "signup", "comments")
        )
        if self._random.random() < 0.4:
            content = self._box(
                "main", "content", self._links() * (not is_bare) + content
            )
        body = header + self._unnamed() + content + self._unnamed() + footer
        return f"<html><body>{body}</body></html>", "\n".join(self._main)

    def _article(self) -> str:
        body = self._kept("h1", self._words(2, 10))
        if self._style != "bare" and self._random.random() < 0.3:
            body = self._box(
                "header", "entry-header", f"{body}<p>{self._words(2, 6)}</p>"
            )
        body += self._kept("p", self._prose(60 if self._style == "bare" else 1, 150))
        for _ in range(self._random.randint(0, 9)):
            body += self._article_part()
        return self._box("article", "post", body)

    def _article_part(self) -> str:
        kind = self._random.choice(
            [
                "p",
                "p",
                "p",
                "h2",
                "h3",
                "div",
                "pre",
                "blockquote",
                "ul",
                "table",
                "inset",
            ]
        )
        if kind == "inset":
            return (
                ""
                if self._style == "bare"
                else self._some("advert", "sidebar", "signup", "comments", "footer")
            )
        if kind == "ul":
            return f"<ul>{''.join(self._kept('li', self._words(1, 15)) for _ in range(3))}</ul>"
        if kind == "table":
            return f"<table><tr>{''.join(self._kept('td', self._words(1, 4)) for _ in range(3))}</tr></table>"
        if kind in ("h2", "h3"):
            return self._kept(kind, self._words(1, 8))
        text = self._random.choice([self._words, self._prose, self._prose])(
            1, self._random.choice([6, 40, 120])
        )
        if self._style != "bare" and self._random.random() < 0.1:
            self._main.append(text)
            return f"<p><a href='/'>{text}</a></p>"
        return self._kept(
            kind, "© " * (self._style != "bare" and self._random.random() < 0.1) + text
        )

    def _some(self, *kinds: str) -> str:
        sampled_kinds = [kind for kind in kinds if self._random.random() < 0.6]
        return "".join(
            self._box(*_BOILERPLATE_MARKUP[kind], self._furniture(kind))
            for kind in sampled_kinds
        )

    def _unnamed(self) -> str:
        """Randomly generate unmarked boilerplate, which appears even on sites that mark up their articles."""
        kind = self._random.choice(["menu", "advert", "sidebar", "footer"])
        return (
            f"<div>{self._furniture(kind)}</div>" if self._random.random() < 0.3 else ""
        )

    def _furniture(self, kind: str) -> str:
        max_words = 25 if self._style == "bare" else 90
        if kind == "masthead":
            tag = self._random.choice(["h1", "div", "p"])
            return f"<{tag}>{self._words(1, 5)}</{tag}>"
        if kind == "menu":
            return self._links()
        if kind == "sidebar":
            return f"<h3>{self._words(1, 3)}</h3>{self._links()}<p>{self._prose(4, max_words)}</p>"
        if kind == "comments":
            tag = (
                self._random.choice(["div", "article"])
                if self._style == "semantic"
                else "div"
            )
            comments = (
                f"<{tag}><b>{self._words(1, 2)}</b><p>{self._prose(3, max_words)}</p></{tag}>"
                for _ in range(3)
            )
            return f"<h2>{self._words(1, 2)}</h2>{''.join(comments)}"
        text = {"notice": "Cookies ", "footer": "© "}.get(kind, "") + self._prose(
            2, max_words
        )
        return self._random.choice([text, f"<p>{text}</p>"])

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        if self._style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        return f"<div class='{class_name}'>{inner_html}</div>"

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _links(self) -> str:
        links = [
            f"<a href='/'>{self._words(1, 4)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "."

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(
            "".join(self._random.choices(_SYLLABLES, k=3)) for _ in range(count)
        ).capitalize()
