"""Extract text from real-world HTML, which Spark's XPath functions reject as malformed XML."""

import re
from collections.abc import Mapping
from html.parser import HTMLParser
from xml.etree.ElementTree import TreeBuilder

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from crestline.functions.columns import ColumnLike

# Void elements never have content; inline elements do not start a new line.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys("div h1 h2 h3 h4 h5 h6 hr ol p section table ul".split(), ("p",)),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "tbody": ("p", "td", "th", "tr", "thead", "tbody"),
}

# Normalize markup that browsers accept but some Python versions do not: empty comments, unknown
# marked sections and oversized character references.
_MARKUP_REPAIRS = (
    (re.compile("<!---?>"), "<!---->"),
    (re.compile(r"<!\["), "<! ["),
    (re.compile("&#[0-9]{1000,}"), "&#0"),
)


class LenientParser(HTMLParser):
    """An ``HTMLParser`` that tolerates malformed HTML without raising."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def read(self, page: str) -> None:
        """Parse a whole page. As in a browser, a truncated tag or comment is dropped."""
        for pattern, replacement in _MARKUP_REPAIRS:
            page = pattern.sub(replacement, page)
        # Append "<" to flush trailing text; close() would treat a truncated tag as text.
        self.feed(page + "<")


class _ElementTree(LenientParser):
    def __init__(self, page: str) -> None:
        super().__init__()
        self._builder, self._open = TreeBuilder(), [""]
        self.root = self._builder.start("", {})
        self.read(page)
        self._builder.end(self._open.pop())

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while (
            tag in _IMPLIED_END_TAGS
            and (block := self._open_block()) in _IMPLIED_END_TAGS[tag]
        ):
            self.handle_endtag(block)
        self._builder.start(
            tag, {key: value for key, value in reversed(attrs) if key == "id"}
        )
        if tag in VOID_TAGS:
            self._builder.end(tag)
        else:
            self._open.append(tag)

    def handle_endtag(self, tag: str) -> None:
        while tag in self._open and self._builder.end(self._open.pop()).tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        self._builder.data(data)

    def _open_block(self) -> str:
        return next(tag for tag in reversed(self._open) if tag not in INLINE_TAGS)


def extract_texts_at_paths(page: str | None, paths: list[str]) -> list[str | None]:
    """Return the text of each path's first match, including descendants, or None if unmatched."""
    elements = map(_ElementTree(page or "").root.find, paths)
    return [
        None if element is None else "".join(element.itertext()) for element in elements
    ]


def extract_html_fields(page: ColumnLike, paths: Mapping[str, str]) -> Column:
    """Extract a struct with one string field per named ElementTree path, parsing the page once.

    Tag case and attribute quoting do not matter, missing end tags are tolerated, entities are
    decoded, and markup inside comments and scripts is ignored.
    """
    names, xpaths = list(paths), list(paths.values())

    @pandas_udf(", ".join(f"`{name}` string" for name in names))
    def extract_texts(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [extract_texts_at_paths(html, xpaths) for html in pages],
            columns=names,
            dtype=object,
        )

    return extract_texts(page)
