"""Tag categories and attribute keywords used to classify HTML elements."""

from __future__ import annotations

import re

# Standard HTML elements by category: void (no end tag), inline (no line break), raw text (content
# is not parsed as markup) and non-content (text is not part of the page's visible prose).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark math mi mn mo nobr picture q rp rt ruby s samp select small source span strike strong "
    "sub sup svg time tt u var wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements implicitly closed by each start tag. Block-level elements also close a paragraph.
_CELL_TAGS = ("td", "th")
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": (*_CELL_TAGS, "tr"),
    "tbody": (*_CELL_TAGS, "tr", "thead", "tbody"),
}

# Node kinds that the model distinguishes. All other elements default to BOX.
(
    TEXT,
    BOX,
    PARAGRAPH,
    TITLE,
    HEADING,
    CAPTION,
    LIST,
    ITEM,
    TABLE,
    CELL,
    QUOTE,
    SECTION,
) = range(12)
_KIND_TAGS = {
    PARAGRAPH: "p",
    TITLE: "h1",
    HEADING: "h2",
    CAPTION: "h3 h4 h5 h6",
    LIST: "dl ol ul",
    ITEM: "dd dt li",
    TABLE: "table tbody tfoot thead tr",
    CELL: "td th",
    QUOTE: "blockquote caption figcaption figure pre",
    SECTION: "section",
}
KINDS = {tag: kind for kind, tags in _KIND_TAGS.items() for tag in tags.split()}

# Keywords that commonly identify page sections in tags, classes, IDs and roles.
CUE_WORDS = {
    "article": "article blogpost entry hentry post prose story",
    "content": "body content copy main primary text",
    "header": "head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle adv advert advertisement banner promo sponsor sponsored",
    "form": "fieldset form label login newsletter search signup subscribe",
    "comment": "comment commentlist comments discussion replies reply respond responses thread",
    "social": "follow share sharing social tags",
}
CUE_BITS = {cue: 1 << index for index, cue in enumerate(CUE_WORDS)}
ALL_CUES = sum(CUE_BITS.values())
BOILERPLATE_CUES = ALL_CUES & ~(CUE_BITS["article"] | CUE_BITS["content"])
LINKED, HIDDEN = ALL_CUES + 1, 2 * (ALL_CUES + 1)

_WORD_BITS = {
    word: CUE_BITS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}
# In compound names such as `margin-top`, these words indicate a direction, not a page section.
_STANDALONE_CUE_WORDS = ("top", "bottom", "side")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def describe_element(tag: str, attribute_text: str) -> tuple[int, str]:
    """Return an element's flags and its signature, made up of its tag and first CSS class."""
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in matches}
    names = " ".join([tag, *(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)])
    flags = 0
    if tag not in ("html", "head", "body"):
        for word in map(str.lower, _NAME_WORD.findall(names)):
            if word not in _STANDALONE_CUE_WORDS or word in names.lower().split():
                flags |= _WORD_BITS.get(word, 0)
        if "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        ):
            flags |= HIDDEN
    flags |= HIDDEN * (tag in NON_CONTENT_TAGS) | LINKED * (
        tag == "a" and "href" in attributes
    )
    return flags, f"{tag} {attributes.get('class', '').partition(' ')[0]}"
