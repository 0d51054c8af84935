"""Parse HTML pages into trees of block-level elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from factorloom.kernels.arrays import lengths_to_offsets
from factorloom.llm.kernels import html_terms as terms

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(?P<raw>{'|'.join(terms.RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# These character references are invalid and may exceed Python's digit limit for int conversion.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Forest:
    """DOM nodes for a batch of pages, in document order, so the subtree of node i is `i:ends[i]`.

    A root is its own parent. Elements without visible text are omitted.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        builder = _ForestBuilder()
        for page in pages:
            builder.read(page or "")
        columns = np.array(builder.nodes, dtype=np.int64).reshape(-1, 7).T.copy()
        self.ends, self.parents, self.kinds, self.cues, self.sorts = columns[:5]
        self.chars, self.link_chars = columns[5:]
        self.texts = builder.texts
        self.nodes = np.arange(len(self.texts))
        self.roots = np.flatnonzero(self.parents == self.nodes)
        self.pages = np.searchsorted(self.roots, self.nodes, side="right") - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums_by_end = np.bincount(self.ends, values, len(values) + 1)[:-1]
        return np.cumsum(values - sums_by_end).astype(np.int64)

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's children."""
        return np.bincount(
            self.parents, values * (self.parents != self.nodes), len(self.nodes)
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where `mask` is true, or else its root."""
        ancestors = np.where(mask, self.nodes, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the first node in its page with the maximum value."""
        return np.lexsort((-values, self.pages))[self.roots][self.pages]

    def holds(self, ancestors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (ancestors <= nodes) & (nodes < self.ends[ancestors])


class _OpenElement(NamedTuple):
    """An open element, with the node ID and stack index of its nearest block ancestor-or-self."""

    tag: str
    node: int
    block: int
    flags: int


class _ForestBuilder:
    """Single-pass HTML parser. Like a browser, it auto-closes elements and ignores stray tags."""

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._descriptions: dict[tuple[str, str], tuple[int, str]] = {}
        self._sorts: dict[str, int] = {}
        self._stack: list[_OpenElement] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._block_cues = terms.ALL_CUES

    def read(self, page: str) -> None:
        self._places[""].append(0)
        self._stack.append(
            _OpenElement("", self._add(len(self.nodes), terms.BOX, 0, -1), 0, 0)
        )
        offset = int(page.startswith("\ufeff"))
        for markup in _MARKUP.finditer(page):
            if markup.start() > offset:
                self._text(page[offset : markup.start()])
            offset = markup.end()
            if markup["closes"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._text(page[offset:])
        self._close(0)

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag not in terms.INLINE_TAGS
        if is_block and tag not in terms.VOID_TAGS:
            self._end_implied(tag)
        parent = self._stack[-1]
        if is_block and not parent.flags & terms.HIDDEN and tag not in ("link", "meta"):
            self._end_block()
        if tag in terms.VOID_TAGS or attributes.endswith("/") and tag != "a":
            return

        if (description := self._descriptions.get((tag, attributes))) is None:
            description = self._descriptions[tag, attributes] = terms.describe_element(
                tag, attributes
            )
        flags = parent.flags | description[0]
        self._places[tag].append(len(self._stack))
        if is_block:
            signature_id = self._sorts.setdefault(description[1], len(self._sorts))
            node = self._add(
                parent.node, terms.KINDS.get(tag, terms.BOX), flags, signature_id
            )
            self._stack.append(
                _OpenElement(tag, node, len(self._stack), flags & ~terms.ALL_CUES)
            )
        else:
            self._stack.append(_OpenElement(tag, parent.node, parent.block, flags))

    def _end_implied(self, tag: str) -> None:
        if any(
            self._places[scope_tag]
            for scope_tag in ("svg", "select", "button", "template")
        ):
            return
        tags_to_close = ("p", "head", *terms.IMPLIED_END_TAGS.get(tag, ()))
        while self._stack[block := self._stack[-1].block].tag in tags_to_close:
            self._close(block)

    def _end_tag(self, tag: str) -> None:
        if not self._places[tag]:
            if tag in ("p", "br"):
                self._end_block()
        elif tag not in terms.INLINE_TAGS or tag in terms.NON_CONTENT_TAGS:
            self._close(self._places[tag][-1])
        elif self._places[tag][-1] > self._stack[-1].block:
            self._close(self._places[tag][-1])

    def _close(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack[-1]
            if element.block == len(self._stack) - 1:
                if not element.flags & terms.HIDDEN:
                    self._end_block()
                self.nodes[element.node][0] = len(self.nodes)
                if element.tag and element.node == len(self.nodes) - 1:
                    del self.nodes[-1], self.texts[-1]
            self._places[self._stack.pop().tag].pop()

    def _text(self, fragment: str) -> None:
        flags = self._stack[-1].flags
        if flags & terms.HIDDEN:
            return
        if "&" in fragment:
            fragment = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", fragment))
        self._pieces.append(fragment)
        if n_chars := len(fragment.strip()):
            self._block_cues &= flags
            self._link_chars += n_chars if flags & terms.LINKED else 0

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._add(self._stack[-1].node, terms.TEXT, self._block_cues, -1, text)
        self._pieces.clear()
        self._link_chars, self._block_cues = 0, terms.ALL_CUES

    def _add(
        self, parent: int, kind: int, flags: int, signature_id: int, text: str = ""
    ) -> int:
        node = len(self.nodes)
        link_chars = min(self._link_chars, len(text))
        cues = flags & terms.ALL_CUES
        self.nodes.append(
            [node + 1, parent, kind, cues, signature_id, len(text), link_chars]
        )
        self.texts.append(text)
        return node
