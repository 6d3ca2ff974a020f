"""Synthetic labelled pages in common layouts, for training the HTML extractor until you have your own data."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crosswake.llm.html_blocks import BOILERPLATE_PHRASES, SECTION_KEYWORDS

# Semantic HTML tag for each page section.
_SECTION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class _PageWriter:
    """Generates one page and records its main text in ``lines``.

    Sections are identified by semantic tags, by class or id attributes, or not at all.
    """

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._markup = self._random.choices(["semantic", "named", "bare"], [4, 4, 2])[0]
        self._clutter = self._random.choice([0.0, 0.4, 1.0, 1.0, 1.0, 1.0])
        self._in_article = False
        self.lines: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = [
            self._random.randint(2, 9)
            for _ in range(self._random.randint(min_words, max_words))
        ]
        return " ".join(
            "".join(self._random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _prose(self) -> str:
        return self._words(
            1, self._random.choice([3, 15, 40, 90])
        ) + self._random.choice([*"......?:", "", ""])

    def _links(self) -> str:
        max_words = self._random.choice([2, 8])
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._random.randint(1, 6))
        ]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _marked(self, section: str, inner_html: str) -> str:
        if self._markup == "bare" or (
            not self._in_article
            and section != "content"
            and self._random.random() < 0.06
        ):
            return f"<div>{inner_html}</div>"
        if self._markup == "semantic" and section in _SECTION_TAGS:
            return f"<{_SECTION_TAGS[section]}>{inner_html}</{_SECTION_TAGS[section]}>"
        tag = self._random.choice(["div", "div", "section"])
        attribute = self._random.choice(["class", "id"])
        tag = "p" if "<" not in inner_html and self._random.random() < 0.3 else tag
        return f'<{tag} {attribute}="{self._random.choice(SECTION_KEYWORDS[section].split())}">{inner_html}</{tag}>'

    def _boilerplate(self, section: str) -> str:
        if self._markup != "bare" and self._random.random() < 0.3:
            return self._marked(
                section, self._random.choice(["{}", "<p>{}</p>"]).format(self._prose())
            )
        if section == "menu" or (self._markup == "bare" and self._in_article):
            return self._marked(
                section,
                self._links()
                + (f"© {self._words(2, 9)}" if section == "footer" else ""),
            )
        heading_tag = self._random.choice(
            ["h1", "h2"] if section == "header" else ["h2", "h3", "h4"]
        )
        template = self._random.choice(
            [
                "<article><p>{}</p></article>",
                '<div class="text">{}</div>',
                "<ol><li>{}</ol>",
            ]
        )
        template = "<div><p>{}</p></div>" if self._markup == "bare" else template
        fragments = [
            f"<{heading_tag}>{self._words(1, 5)}</{heading_tag}>",
            f"<p>{self._prose()}</p>",
            f"<p>{self._random.choice(BOILERPLATE_PHRASES)} {self._words(0, 12)}</p>",
            ("© " if section == "footer" else "") + self._prose(),
            (
                "".join(template.format(self._prose()) for _ in range(3))
                if section in ("comments", "sidebar")
                else ""
            ),
            self._links(),
        ]
        return self._marked(
            section,
            "".join(html for html in fragments if self._random.random() < 0.45)
            or self._prose(),
        )

    def _some(self, probability: float, *sections: str) -> str:
        probability *= self._clutter
        selected = [
            section
            for section in self._random.sample(sections, len(sections))
            if self._random.random() < probability
        ]
        return "".join(map(self._boilerplate, selected))

    def _line(self, tag: str, text: str) -> str:
        self.lines.append(text)
        if " " in text and self._random.random() < 0.15:
            text = '<a href="/">{}</a> {}'.format(*text.split(" ", 1))
        return f"<{tag}>{text}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        [kind] = self._random.choices(
            ["prose", "heading", "quote", "list", "table", "insert"],
            [24, 3, 2, 2, 1, 3],
        )
        if kind == "heading":
            return self._line(
                self._random.choice(["h2", "h3", "h4"]), self._words(1, 8)
            )
        if kind == "quote":
            return self._line(self._random.choice(["blockquote", "pre"]), self._prose())
        if kind == "list":
            tag = self._random.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self._line('li', self._prose()) for _ in range(3))}</{tag}>"
        if kind == "table":
            rows = [
                "".join(self._line(cell_tag, self._words(1, 4)) for _ in range(2))
                for cell_tag in ("th", "td", "td")
            ]
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if kind == "insert":
            return self._some(0.3, "advert", "sidebar", "form", "notice")
        # Main content can also mention cookies or contain a copyright line.
        prefix = self._random.choice(["©", self._random.choice(BOILERPLATE_PHRASES)])
        return self._line(
            paragraph_tag, f"{prefix} " * (self._random.random() < 0.05) + self._prose()
        )

    def _article(self) -> str:
        self._in_article = True
        [heading_tag] = self._random.choices(
            ["h1", "h2", "p"], [16, 2, 0 if self._markup == "bare" else 2]
        )
        title = self._line(
            heading_tag, self._random.choice([self._words(2, 12), self._prose()])
        )
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        body = "".join(
            self._passage(paragraph_tag)
            for _ in range(self._random.choice([0, 1, 2, 4, 6, 9, 12]))
        )
        body = self._random.choice(
            [body, body, f"<section>{body}</section>", self._marked("content", body)]
        )
        trailing_boilerplate = self._some(0.12, "menu", "form", "footer", "comments")
        self._in_article = False
        if self._markup != "semantic":
            if self._random.random() < 0.2:
                return title + self._marked("content", body + trailing_boilerplate)
            return self._marked("content", title + body + trailing_boilerplate)
        tag = self._random.choice(["article", "article", "main"])
        title = (
            f"<header>{title}</header>"
            if tag == "article" and self._random.random() < 0.3
            else title
        )
        return f"<{tag}>{title}{body}{trailing_boilerplate}</{tag}>"

    def page(self) -> str:
        """Generate the page's HTML."""
        middle = [self._some(0.2, "menu", "sidebar", "advert"), self._article()]
        middle.append(self._some(0.35, "comments", "sidebar", "form", "advert"))
        table_layout = f"<table><tr><td>{'<td>'.join(middle)}</table>"
        layouts = [
            "".join(middle),
            f"<div>{''.join(middle)}</div>",
            self._marked("content", "".join(middle)),
            table_layout,
        ]
        [layout] = self._random.choices(layouts, [4, 2, 3, 1])
        top = self._some(0.7, "header", "menu") + self._some(0.3, "notice", "advert")
        bottom = self._some(0.85, "footer") + self._some(0.15, "notice")
        title = self._random.choice(
            [self.lines[0], f"{self.lines[0]} | {self._words(1, 2)}", self._words(1, 4)]
        )
        return f"<html><title>{title}</title><body>{top}{layout}{bottom}</body></html>"


def generate_starter_pages(
    spark: SparkSession, n_pages: int = 900, first_seed: int = 0
) -> DataFrame:
    """Generate pages with their ``html`` and main ``text``, deterministic per seed."""
    writers = [_PageWriter(seed) for seed in range(first_seed, first_seed + n_pages)]
    html = [writer.page() for writer in writers]
    return spark.createDataFrame(
        pa.table(
            {"html": html, "text": ["\n".join(writer.lines) for writer in writers]}
        )
    )
