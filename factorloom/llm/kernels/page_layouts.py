"""Generate synthetic HTML pages with varied layouts and known main text.

These serve as training data when no labelled pages are available. The text is filler because the
model uses only lengths, links, nesting, and tag and class names.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa

from factorloom.llm.kernels.html_terms import CUE_WORDS

# Semantic HTML tags for the page regions that have one.
_SEMANTIC_TAGS = {
    "article": "article",
    "content": "main",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PARAGRAPH_TAGS = (["p"], [], ["div"], ['div class="block"'], ["p", "div", "div"])


def lay_out_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Generate one (html, text) row for each `seed`."""
    for batch in batches:
        layouts = [_Layout(seed) for seed in batch["seed"].to_pylist()]
        pages = [layout.page() for layout in layouts]
        texts = ["\n".join(layout.main_blocks) for layout in layouts]
        yield pa.record_batch({"html": pages, "text": texts})


class _Layout:
    """A random page with all, some or none of its regions marked by semantic tags or classes."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._named = self._random.choice((0, 0.6, 1, 1, 1))
        self._by_tag = self._random.choice((0, 0.5, 1))
        self._paragraph_tags = self._random.choices(_PARAGRAPH_TAGS, (12, 2, 1, 2, 1))[
            0
        ]
        self.main_blocks: list[str] = []

    def page(self) -> str:
        header = self._some(0.5, self._masthead, self._menu, self._notice, self._advert)
        preamble = self._some(0.15, self._menu, self._advert, self._notice)
        column = preamble + (
            self._article() + self._after_article() if self._chance(0.97) else ""
        )
        if self._chance(0.5):
            column = self._part("content", column)
        columns = [
            column,
            *(self._sidebar() for _ in range(self._random.choice((0, 0, 1, 1, 2)))),
        ]
        self._random.shuffle(columns)
        footer = self._some(0.85, self._footer) + self._some(
            0.15, self._notice, self._form
        )
        if self._chance(0.04):
            body = column
        elif self._chance(0.1):
            rows = ([header], columns, [footer])
            body = _wrap_in_tag(
                "table",
                "".join(
                    _wrap_in_tag("tr", _wrap_each_in_tag("td", cells)) for cells in rows
                ),
            )
        else:
            body = self._wrapped(header + self._wrapped("".join(columns)) + footer)
        return (
            _wrap_in_tag("html", _wrap_in_tag("body", body))
            if self._chance(0.9)
            else body
        )

    def _article(self) -> str:
        title = ""
        if self._chance(0.9):
            [title_tag] = self._random.choices(
                ("h1", "h2", 'div class="title"'), (8, 2, 1)
            )
            title = _wrap_in_tag(title_tag, self._main(1, 14))
            if self._chance(0.2):
                title += _wrap_in_tag(
                    self._random.choice(("p", "div")), self._main(3, 40)
                )
            if self._chance(0.25):
                title = self._part("header", title)
        max_words = self._random.choice((15, 60, 120, 300))
        if self._chance(0.15):
            title, body = self._sections(title, max_words)
            if not title and self._chance(0.5):
                return body
        else:
            body = self._flow(30, max_words)
        if self._chance(0.4):
            body = self._part(
                self._random.choice(("article", "content")), body, may_use_tag=False
            )
        if self._chance(0.35 * self._named):
            body += self._one_named(
                self._share, self._footer, self._comments, self._form
            )
        if self._chance(0.1):
            return title + self._part("article", body)
        cue = self._random.choices(("article", "content"), (4, 1))[0]
        return self._part(cue, title + body) if self._chance(0.92) else title + body

    def _sections(self, title: str, max_words: int) -> tuple[str, str]:
        """Build a body of sections that share a tag. The title may move into the first section."""
        heading_prob = self._random.choice((0, 0.7, 1))
        sections = [
            self._some(heading_prob, lambda: _wrap_in_tag("h2", self._main(1, 8)))
            + (
                self._other_content()
                if i and self._chance(0.2)
                else self._flow(6, max_words)
            )
            for i in range(self._random.randint(2, 5))
        ]
        if self._chance(0.4):
            title, sections[0] = "", title + sections[0]
        tag = (
            "section"
            if self._chance(0.4)
            else self._opening("article", may_use_tag=False)
        )
        elements = (
            _wrap_in_tag(tag, html) + self._some(0.2, self._insert) for html in sections
        )
        return title, "".join(elements)

    def _flow(self, max_blocks: int, max_words: int) -> str:
        """Generate paragraphs interleaved with other content and boilerplate."""
        blocks = [self._paragraph(self._main(3, max_words))]
        interleave_prob = self._random.choice((0, 0.15, 0.4))
        for _ in range(self._size(1, max_blocks) - 1):
            if self._chance(interleave_prob):
                blocks.append(self._other_content())
            if self._chance(interleave_prob / 2):
                blocks.append(self._insert())
            blocks.append(
                self._paragraph(self._main(self._random.choice((1, 10)), max_words))
            )
        return "".join(blocks)

    def _insert(self) -> str:
        """Generate boilerplate within the article.

        It needs semantic markup or links to be distinguishable from the main text.
        """
        if self._chance(self._named):
            other_builders = (self._sidebar, self._share, self._form, self._notice)
            return self._one_named(self._advert, self._advert, *other_builders)
        return _wrap_in_tag(
            f'div class="{self._word()}"', self._links(self._size(1, 5), 10)
        )

    def _one_named(self, *builders: Callable[[], str]) -> str:
        saved_prob, self._named = self._named, 1
        part = self._random.choice(builders)()
        self._named = saved_prob
        return part

    def _other_content(self) -> str:
        def build_lines(tag: str, max_words: int, n_lines: int) -> str:
            return _wrap_each_in_tag(
                tag, [self._main(1, max_words) for _ in range(n_lines)]
            )

        n_items = self._random.randint(2, 5)
        builders = (
            lambda: build_lines(self._random.choice(("h2", "h3")), 9, 1),
            lambda: build_lines(self._random.choice(("blockquote", "pre")), 60, 1),
            lambda: _wrap_in_tag("blockquote", build_lines("p", 60, n_items // 2)),
            lambda: _wrap_in_tag("figure", build_lines("figcaption", 20, 1)),
            lambda: _wrap_in_tag(
                "ul", build_lines("li", self._random.choice((5, 25, 80)), n_items)
            ),
            lambda: _wrap_in_tag(
                "table",
                _wrap_each_in_tag(
                    "tr", [build_lines("td", 5, 3) for _ in range(n_items)]
                ),
            ),
        )
        return self._random.choices(builders, (4, 1, 1, 1, 3, 1))[0]()

    def _after_article(self) -> str:
        extras = self._some(0.15, self._share, self._sidebar, self._advert, self._form)
        if self._chance(0.15):
            tag = self._random.choice(("section", "div"))
            extras += _wrap_in_tag(tag, self._heading() + self._teasers())
        return extras + self._some(0.45, self._comments)

    def _masthead(self) -> str:
        name = self._random.choice((self._links(1, 3), self._words(1, 3)))
        slogan = self._some(
            0.4, lambda: _wrap_in_tag("p", self._words(3, 20)), self._menu
        )
        return self._part(
            "header", _wrap_in_tag(self._random.choice(("div", "h1")), name) + slogan
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(self._size(2, 12), 2))

    def _share(self) -> str:
        return self._part("social", self._links(self._size(1, 5), 2))

    def _notice(self) -> str:
        return self._part("notice", self._blurb(60))

    def _advert(self) -> str:
        if self._named and self._chance(0.15):
            class_name = self._random.choice(CUE_WORDS["advert"].split())
            return _wrap_in_tag(f'p class="{class_name}"', self._words(1, 40))
        return self._part("advert", self._blurb(40))

    def _form(self) -> str:
        return self._part(
            "form", self._blurb(30) + _wrap_in_tag("label", self._words(1, 3))
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(0.4, self._menu) + self._blurb(60))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            builders = (
                lambda: self._links(self._size(2, 8), 10),
                lambda: _wrap_each_in_tag(
                    "p", [self._words(10, 100) for _ in range(self._size(1, 3))]
                ),
                self._teasers,
            )
            return self._heading() + self._random.choices(builders, (2, 1, 1))[0]()

        widgets = [build_widget() for _ in range(self._size(1, 3))]
        return self._part(
            "sidebar", _wrap_each_in_tag(self._random.choice(("", "div")), widgets)
        )

    def _teasers(self) -> str:
        tag = self._random.choice(("h2", "h3"))
        titles = (
            _wrap_in_tag(tag, self._links(1, 10)) for _ in range(self._size(1, 6))
        )
        return self._records(
            "article",
            [title + _wrap_in_tag("p", self._words(8, 50)) for title in titles],
        )

    def _comments(self) -> str:
        author_tag = self._random.choice(("b", "div", "p", "h4", 'a href="/"', None))
        paragraph_tag = self._random.choice(("p", "p", "div", ""))
        reply_link = self._links(1, 1) if self._chance(0.4) else ""

        def build_comment() -> str:
            author = _wrap_in_tag(author_tag, self._words(1, 5)) if author_tag else ""
            paragraphs = [self._words(5, 150) for _ in range(self._size(1, 2))]
            return (
                f"{author} {_wrap_each_in_tag(paragraph_tag, paragraphs)} {reply_link}"
            )

        thread = self._records(
            "comment", [build_comment() for _ in range(self._size(1, 10))]
        )
        return self._part(
            "comment", self._heading() + thread + self._some(0.2, self._form)
        )

    def _records(self, cue: str, records: list[str]) -> str:
        if self._chance(0.25):
            return _wrap_in_tag("ol", _wrap_each_in_tag("li", records))
        tags = ("div", "article" if self._by_tag else "div", *[self._opening(cue)] * 3)
        return _wrap_each_in_tag(self._random.choice(tags), records)

    def _heading(self) -> str:
        tag = self._random.choice(("h2", "h3", "h4"))
        return _wrap_in_tag(tag, self._words(1, 4)) if self._chance(0.6) else ""

    def _blurb(self, max_words: int) -> str:
        if self._chance(0.15):
            return self._links(1, max_words // 2)
        text = self._words(2, max_words) + (
            f" {self._links(1, 3)}" if self._chance(0.4) else ""
        )
        return _wrap_in_tag(self._random.choice(("", "p")), text)

    def _links(self, n_links: int, max_words: int) -> str:
        links = [
            _wrap_in_tag('a href="/"', self._words(1, max_words))
            for _ in range(n_links)
        ]
        if n_links > 1 and self._chance(0.65):
            return _wrap_in_tag("ul", _wrap_each_in_tag("li", links))
        return self._random.choice((" ", " | ", "<br>")).join(links)

    def _paragraph(self, text: str) -> str:
        for tag in self._paragraph_tags:
            text = _wrap_in_tag(tag, text)
        return text if self._paragraph_tags else f"{text}<br><br>"

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate and record a block of main text, occasionally adding a link."""
        self.main_blocks.append(self._words(min_words, max_words))
        words = self.main_blocks[-1].split()
        if self._chance(0.15):
            n_linked = self._size(1, 40)
            words[:n_linked] = [_wrap_in_tag('a href="/"', " ".join(words[:n_linked]))]
        return " ".join(words)

    def _wrapped(self, inner_html: str) -> str:
        """Randomly add layout-only wrappers, whose class names may be misleading."""
        while self._chance(0.3):
            class_names = (
                "wrap",
                "page",
                "row",
                "main",
                "content",
                "has-sidebar",
                "below-header",
            )
            inner_html = _wrap_in_tag(
                f'div class="{self._random.choice(class_names)}"', inner_html
            )
        return _wrap_in_tag("form", inner_html) if self._chance(0.02) else inner_html

    def _part(self, cue: str, inner_html: str, may_use_tag: bool = True) -> str:
        inner_html = (
            _wrap_in_tag("div", inner_html) if self._chance(0.15) else inner_html
        )
        return _wrap_in_tag(self._opening(cue, may_use_tag), inner_html)

    def _opening(self, cue: str, may_use_tag: bool = True) -> str:
        if not self._chance(self._named):
            tag = "section" if self._chance(self._by_tag / 3) else "div"
            return self._random.choice((tag, f'{tag} class="{self._word()}"'))
        if may_use_tag and cue in _SEMANTIC_TAGS and self._chance(self._by_tag):
            return _SEMANTIC_TAGS[cue]
        class_name = self._random.choice(CUE_WORDS[cue].split())
        prefix = self._random.choices(("", "post-", "main-"), (20, 1, 1))[0]
        return f'div class="{prefix}{class_name}"'

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        parts = [build() for build in builders if self._chance(probability)]
        self._random.shuffle(parts)
        return "".join(parts)

    def _words(self, min_words: int, max_words: int) -> str:
        filler = self._random.choices(
            ("a", "of", "the", "word", "filler", "paragraph"), k=max_words
        )
        return " ".join([self._word(), *filler[: self._size(min_words, max_words) - 1]])

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._size(2, 10))
        )

    def _size(self, min_size: int, max_size: int) -> int:
        """Sample a size from a log-uniform distribution, which favors small values."""
        return int(min_size * ((max_size + 1) / min_size) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap_in_tag(start_tag: str, inner_html: str) -> str:
    return (
        f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
        if start_tag
        else inner_html
    )


def _wrap_each_in_tag(start_tag: str, fragments: list[str]) -> str:
    return "".join(_wrap_in_tag(start_tag, fragment) for fragment in fragments)
