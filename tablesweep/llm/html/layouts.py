"""Generate synthetic training pages with random layouts, for use when no labeled data exists.

The model uses structure and text length but not the words themselves, so all text is filler. Sites
vary in how they mark up their sections: semantic tags, descriptive class names, both or neither.
Some names are deliberately misleading: article sections get topic names that resemble boilerplate,
and boilerplate gets names that resemble content.
"""

import random
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablesweep.llm.batches import rows_to_batch
from tablesweep.llm.html.dom import HINT_GROUPS, BOILERPLATE_TERMS

_PAGE_SCHEMA = pa.schema({"html": pa.string(), "text": pa.string()})
# Uninformative class names, and potentially misleading ones for wrappers around the article.
_NEUTRAL_NAMES = ("", "", "box", "col", "container", "inner", "row", "wrap", "x1")
_WRAPPER_NAMES = (
    "page",
    "content",
    "main",
    "layout has-sidebar",
    "page with-ads",
    "site nav-open",
)
_TOPIC_WORDS = [
    word
    for words in HINT_GROUPS.values()
    for word in words.split()
    if word not in BOILERPLATE_TERMS
]
_ADVERT_WORDS = [
    word for word in HINT_GROUPS["advert"].split() if word in BOILERPLATE_TERMS
]


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` rows of synthetic ``html`` and its main ``text``, one per seed."""
    seeds_df = spark.range(first_seed, first_seed + n_pages, numPartitions=8)
    return seeds_df.mapInArrow(_generate_page_batches, "html string, text string")


def _generate_page_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield rows_to_batch(
            [_SyntheticSite(seed).page() for seed in batch["id"].to_pylist()],
            _PAGE_SCHEMA,
        )


class _SyntheticSite:
    def __init__(self, seed: int) -> None:
        self._rng = random.Random(seed)
        self._semantic = self._rng.choice([0, 0.6, 1, 1])
        self._named = self._rng.choice([0, 0.7, 1, 1, 1])
        self._lines = []

    def page(self) -> tuple[str, str]:
        if self._chance(0.02):
            return self._several(lambda: self._kept("p", 60)), "\n".join(self._lines)
        prefix_builders = [
            self._header,
            self._menu,
            self._notice,
            self._advert,
            self._sidebar,
        ]
        suffix_builders = [
            self._comments,
            self._sidebar,
            self._advert,
            self._form,
            self._menu,
        ]
        html = self._article()
        if self._chance(0.06):
            return html, "\n".join(self._lines)
        for _ in range(self._rng.choice([0, 0, 1, 1, 2, 3])):
            html = (
                self._some(prefix_builders[1:], 0.12)
                + html
                + self._some(suffix_builders, 0.25)
            )
            tag = "main" if self._chance(self._semantic / 2) else "div"
            name = self._rng.choice(
                _WRAPPER_NAMES if self._chance(0.4) else _NEUTRAL_NAMES
            )
            html = f'<{tag} class="{name}">{html}</{tag}>'
        html = (
            self._some(prefix_builders, 0.45) + html + self._some(suffix_builders, 0.15)
        )
        html += self._some([self._footer], 0.85) + self._some([self._notice], 0.15)
        if self._chance(0.04):
            html = f"<form>{html}</form>"
        return f"<html><body>{html}</body></html>", "\n".join(self._lines)

    def _article(self) -> str:
        if self._chance(0.03):
            return ""
        title = ""
        if self._chance(0.85):
            title = self._kept(self._rng.choice(["h1", "h1", "h1", "h2"]), 8)
        use_article_tag = self._chance(self._semantic)
        if use_article_tag and self._chance(0.2):
            title = self._part("header", "header", title)
        tag = "div" if self._chance(0.12) else "p"
        n_blocks = self._rng.choice([1, 1, 2, 3, 5, 8, 14])
        avg_words = self._rng.choice([8, 40, 60, 150])
        boilerplate_builders = [
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._comments,
        ]
        uses_hints = self._named == 1
        body = "".join(
            self._passage(tag, avg_words)
            + self._some(boilerplate_builders, 0.03 * uses_hints)
            for _ in range(n_blocks)
        )
        if self._chance(0.3):
            body = self._part("section", "content", body)
        suffix_builders = [self._comments, self._menu, self._footer]
        html = title + body + self._some(suffix_builders, 0.15 * uses_hints)
        if use_article_tag:
            return f"<article>{html}</article>"
        return html if self._chance(0.15) else self._part("main", "content", html)

    def _passage(self, tag: str, avg_words: int) -> str:
        random_value = self._rng.random()
        if random_value < 0.6:
            return self._kept(tag, avg_words) + self._some([self._inline_advert], 0.06)
        if random_value < 0.82:
            is_section = self._chance(0.6)
            id_attr = self._topic("id") * self._chance(0.7)
            passage = self._kept(
                self._rng.choice(["h2", "h3"]), 5, "" if is_section else id_attr
            )
            passage += "".join(
                self._kept(tag, avg_words)
                for _ in range(self._rng.choice([1, 1, 2, 3]))
            )
            return f"<section{id_attr}>{passage}</section>" if is_section else passage
        if random_value < 0.88:
            return f"<ul>{self._several(lambda: self._kept('li', 10))}</ul>"
        if random_value < 0.91:
            rows = self._several(
                lambda: f"<tr>{self._kept('td', 3)}{self._kept('td', 6)}</tr>"
            )
            return f"<table>{rows}</table>"
        if random_value < 0.94:
            return f"<blockquote>{self._kept('p', 25)}</blockquote>"
        return (
            self._kept("pre", 20)
            if random_value < 0.97
            else f"<hr>{self._kept('span', avg_words)}<hr>"
        )

    def _kept(self, tag: str, avg_words: int, attributes: str = "") -> str:
        text = self._filler(avg_words)
        inline_content = self._filler(2) if self._chance(0.3) else ""
        tail_text = self._filler(avg_words) if self._chance(0.1) else ""
        self._lines.append(" ".join(filter(None, [text, inline_content, tail_text])))
        if inline_content:
            inline_tag = self._rng.choice(["a", "a", "b", "em", "span"])
            inline_content = f"<{inline_tag}{self._topic('class') * self._chance(0.3)}>{inline_content}</{inline_tag}>"
        advert = self._some([self._inline_advert], 0.3 if tail_text else 0.02)
        return (
            f"<{tag}{attributes}>{text} {inline_content} {advert} {tail_text}</{tag}>"
        )

    def _topic(self, attribute: str) -> str:
        name = "-".join(self._rng.sample(_TOPIC_WORDS, self._rng.randint(1, 2)))
        return f' {attribute}="{name}"'

    def _inline_advert(self) -> str:
        tag = self._rng.choice(["a", "ins", "span", "span"])
        return f'<{tag} class="{self._rng.choice(_ADVERT_WORDS)}">{self._filler(8)}</{tag}>'

    def _header(self) -> str:
        site_title = self._plain(self._rng.choice(["h1", "div", "a", "p"]), 3)
        return self._part(
            "header", "header", site_title + self._some([self._menu, self._form], 0.4)
        )

    def _menu(self) -> str:
        return self._part("nav", "navigation", self._links(2))

    def _footer(self) -> str:
        return self._part(
            "footer", "frame", self._blurb(15) + self._links(2) * self._chance(0.5)
        )

    def _sidebar(self) -> str:
        content = self._links(6) if self._chance(0.7) else self._blurb(30)
        return self._part(
            "aside", "aside", self._plain("h3", 2) * self._chance(0.6) + content
        )

    def _advert(self) -> str:
        content = self._blurb(12) + self._plain("a", 2) * self._chance(0.4)
        return self._part("div", "advert", content)

    def _notice(self) -> str:
        return self._part("div", "notice", self._blurb(20) + "<button>ok</button>")

    def _form(self) -> str:
        return f"<form>{self._blurb(8)}{self._plain('label', 2)}<input></form>"

    def _comments(self) -> str:
        tag = self._rng.choice(["div", "div", "li", "article"])
        avg_words = self._rng.choice([15, 60])
        has_author = self._chance(0.7) or self._named < 1

        def build_comment() -> str:
            author = self._plain(self._rng.choice(["a", "b", "div"]), 2) * has_author
            return self._part(tag, "comment", author + self._blurb(avg_words))

        heading = self._plain("h3", 2) * self._chance(0.6)
        if self._named and self._chance(0.35):
            # Only the id or class attribute distinguishes this from an article section.
            attribute = self._rng.choice(
                ["id=comments", "id=replies", "class=comment-list"]
            )
            paragraphs = self._several(lambda: self._plain("p", avg_words))
            return f"<section {attribute}>{heading}{paragraphs}</section>"
        comments = (
            heading + self._several(build_comment) + self._some([self._form], 0.3)
        )
        return self._part("section", "comment", comments)

    def _part(self, semantic_tag: str, hint_group: str, content: str) -> str:
        tag = semantic_tag if self._chance(self._semantic) else "div"
        name = self._rng.choice(_NEUTRAL_NAMES)
        if self._chance(self._named):
            prefix = self._rng.choice(["", "", "", "", "site-", "post-", "main-"])
            name = prefix + self._rng.choice(HINT_GROUPS[hint_group].split())
        if tag not in ("div", "section", "li", "article") and self._chance(0.6):
            name = ""
        attribute = "id" if self._chance(0.3) else "class"
        return f'<{tag} {attribute}="{name}">{content}</{tag}>'

    def _links(self, avg_words: int) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._plain("a", avg_words) + " | ")
        return (
            "<ul>"
            + self._several(lambda: f"<li>{self._plain('a', avg_words)}</li>")
            + "</ul>"
        )

    def _blurb(self, avg_words: int) -> str:
        return self._plain(self._rng.choice(["p", "span"]), avg_words)

    def _plain(self, tag: str, avg_words: int) -> str:
        return f"<{tag}>{self._filler(avg_words)}</{tag}>"

    def _filler(self, avg_words: int) -> str:
        n_words = 1 + int(self._rng.expovariate(1 / avg_words))
        return self._rng.randbytes(3 * n_words - self._rng.randrange(2)).hex(" ", 3)

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._rng.randint(1, 5)))

    def _some(self, builders: list[Callable[[], str]], probability: float) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
