"""A small labelled dataset of synthetic pages for training the default block classifier.

The pages consist of filler words in common site layouts. Only their structure matters, since no
block feature depends on word meaning. Comments and sidebars can be as long as the article, so the
decision tree learns to rely on word counts only when the markup provides no signal.
"""

from functools import cache
from random import Random

import pyarrow as pa

N_PAGES = 480

# Page section -> (semantic tag, CSS class) that a site may use to identify it.
_SECTION_MARKUP = {
    "menu": ("nav", "menu"),
    "header": ("header", "masthead"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "footer"),
    "article": ("article", "post"),
}
# Sections use semantic tags, CSS classes, a random mix, plain divs, or no wrapper element.
_STYLES = ("tags", "classes", "mixed", "mixed", "unmarked", "flat", "flat", "flat")


@cache
def starter_pages(n_pages: int = N_PAGES, seed: int = 1) -> pa.Table:
    """Generate a table of synthetic ``html`` pages and their expected ``main_text``."""
    rng = Random(seed)
    pages = [
        _PageBuilder(rng, _STYLES[n % len(_STYLES)]).page() for n in range(n_pages)
    ]
    return pa.Table.from_pylist(pages)


class _PageBuilder:
    """Builds one page and tracks which of its blocks belong to the article."""

    def __init__(self, rng: Random, style: str):
        self._dice = rng
        self._style = style
        self._is_flat = style == "flat"
        self._written: list[str] = []

    def page(self) -> dict[str, str]:
        article = self._marked("article", self._article())
        main_text = "\n".join(self._written)
        menu = self._links(1, 2) if self._is_flat else self._some_of("menu")
        top_sections = (
            self._some_of("notice", "header") + menu + self._some_of("advert")
        )
        body = (
            top_sections
            + article
            + self._some_of("advert", "comments", "sidebar", "form", "footer")
        )
        if self._is_flat and self._dice.random() < 0.3:
            body = self._links(1, 2) + body + self._links(1, 2)
        if self._dice.random() < 0.3:
            body = f'<div id="page">{body}</div>'
        return {"html": f"<html><body>{body}</body></html>", "main_text": main_text}

    def _article(self) -> str:
        has_title = self._style in ("mixed", "unmarked") or self._dice.random() < 0.7
        parts = [self._title()] if has_title else []
        parts += [self._passage() for _ in range(self._dice.randint(0, 3))]
        parts.append(self._block("p", self._words(40, 120) + "."))
        parts += [self._passage() for _ in range(self._dice.randint(0, 6))]
        if self._is_flat:
            return "".join(parts)
        for boilerplate in (
            f'<div class="ad">{self._phrase(3, 90)}</div>',
            self._links(1, 8),
        ):
            if self._dice.random() < 0.4:
                parts.insert(self._dice.randint(1, len(parts)), boilerplate)
        if self._dice.random() < 0.4:
            parts.insert(self._dice.randint(1, len(parts)), "<div>")
            parts.append("</div>")
        return "".join(parts)

    def _title(self) -> str:
        title = self._phrase(1, 14)
        self._written.append(title)
        has_permalink = self._style in ("tags", "classes") and self._dice.random() < 0.3
        return (
            f'<h1><a href="/">{title}</a></h1>'
            if has_permalink
            else f"<h1>{title}</h1>"
        )

    def _passage(self) -> str:
        match self._dice.choice(
            "long long long long short short link heading list quote".split()
        ):
            case "long":
                return self._block(
                    self._dice.choice(["p", "p", "div"]), self._phrase(20, 160)
                )
            case "short":
                return self._block("p", self._phrase(1, 12))
            case "link":
                tag, punctuation = self._dice.choice(
                    [("p", "."), ("p", ""), ("div", ".")]
                )
                text = self._words(1, self._dice.choice([2, 40]))
                link_text = self._words(1, 16)
                self._written.append(f"{text} {link_text}{punctuation}")
                return f'<{tag}>{text} <a href="/">{link_text}</a>{punctuation}</{tag}>'
            case "heading":
                return self._block("h2", self._phrase(1, 8)) + self._block(
                    "p", self._phrase(3, 90)
                )
            case "list":
                items = (self._block("li", self._phrase(1, 30)) for _ in range(3))
                return f"<ul>{''.join(items)}</ul>"
        return f"<blockquote>{self._block('p', self._phrase(5, 100))}</blockquote>"

    def _furniture(self, section: str) -> str:
        def build_filler() -> str:
            if self._is_flat:
                return self._block(
                    self._dice.choice(["p", "p", "div"]), self._phrase(2, 24)
                )
            return self._passage()

        match section:
            case "menu":
                return self._links(1, 2)
            case "header":
                tag = "div" if self._is_flat else self._dice.choice(["h1", "div"])
                return f"<div>{self._link(1, 3)}</div>{self._block(tag, self._words(2, 8))}"
            case "sidebar":
                return (
                    f"<h3>{self._words(1, 3)}</h3>{self._links(2, 9)}{build_filler()}"
                )
            case "comments":
                comments = (
                    f"<div><div>{self._link(1, 2)}</div>{build_filler()}</div>"
                    for _ in range(2)
                )
                return f"<h3>{self._words(1, 2)}</h3>{''.join(comments)}"
        return self._dice.choice(
            [build_filler(), f"<div>{self._phrase(2, 24)} {self._link(1, 4)}</div>"]
        )

    def _some_of(self, *sections: str) -> str:
        selected = [section for section in sections if self._dice.random() < 0.5]
        return "".join(
            self._marked(section, self._furniture(section)) for section in selected
        )

    def _marked(self, section: str, inner_html: str) -> str:
        (tag, css_class), style = _SECTION_MARKUP[section], self._style
        if style == "mixed":
            style = self._dice.choice(["tags", "classes", "unmarked", "unmarked"])
        return {
            "tags": f"<{tag}>{inner_html}</{tag}>",
            "classes": f'<div class="{css_class}">{inner_html}</div>',
            "unmarked": f"<div>{inner_html}</div>",
            "flat": inner_html,
        }[style]

    def _block(self, tag: str, text: str) -> str:
        self._written.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._dice.randint(2, 4))
        ]
        if self._dice.random() < 0.4:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _phrase(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._dice.choice([".", ".", ""])

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self._dice.randint(min_words, max_words)
        return " ".join([f"w{self._dice.getrandbits(32):x}"] + ["word"] * (n_words - 1))
