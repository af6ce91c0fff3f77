"""Parse an HTML page into text blocks and the scored containers that hold them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from crestline.functions.html_text import INLINE_TAGS, VOID_TAGS, LenientParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Elements whose content is never article text.
_IGNORED_TAGS = _name_set(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video"
)
# Elements that may hold an article, and those whose text is prose even if all of it is a link.
_CONTAINER_TAGS = _name_set("article div main section td")
_PROSE_TAGS = _name_set("blockquote h1 h2 h3 h4 h5 h6 p pre td th")
# Start tags mapped to the open elements they implicitly close. Any block element closes a <p>.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    **dict.fromkeys(["dd", "dt"], _name_set("dd dt")),
    **dict.fromkeys(["td", "th"], _name_set("td th")),
    "tr": _name_set("td th tr"),
}

# Tags, and words in a class, id or role, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav")
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe toolbar widget"
)
_ARTICLE_WORDS = _name_set("article body content entry main post story text")
# Class names like has-sidebar or tag-social describe the page and not the element.
_PAGE_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMBER_PATTERN = re.compile("[0-9]+")

# Text weight decays at each ancestor level, so the innermost enclosing container scores highest.
_LEVEL_DECAY = 0.75
_TAG_WEIGHTS = {"article": 2.0, "main": 1.5}
_NAMED_WEIGHT = 1.25
_TITLED_WEIGHT = 1.5
_IN_FURNITURE_WEIGHT = 0.05
# Character bonus for <article> and <main> elements, applied even when they are empty.
_SEMANTIC_CHARS = 25


class Block(NamedTuple):
    """A paragraph of text.

    ``floor`` is the depth of its innermost boilerplate ancestor, or 0 if there is none. The block
    is excluded from containers shallower than that depth.
    """

    text: str
    floor: int


@dataclass(slots=True)
class Container:
    """An element that holds the blocks from index ``first`` to ``end`` (exclusive).

    ``path`` is a hash of its normalized DOM path from the root.
    """

    step: str = ""
    parent: "Container | None" = None
    path: int = 0
    depth: int = 0
    floor: int = 0
    first: int = 0
    end: int = 0
    weight: float = 1.0
    chars: float = 0.0
    has_title: bool = False
    unnamed_children: Counter = field(default_factory=Counter)

    def score(self) -> float:
        """Return the content score: non-link text length, weighted by markup hints."""
        chars = self.chars + _SEMANTIC_CHARS * (
            self.step.partition(".")[0] in _TAG_WEIGHTS
        )
        weight = self.weight * (_TITLED_WEIGHT if self.has_title else 1)
        return chars * weight * (_IN_FURNITURE_WEIGHT if self.floor else 1)

    def spelled_path(self) -> str:
        """Return the human-readable path, such as ``/div.page/article.post-#``."""
        steps, node = [], self
        while node.parent:
            steps.append(node.step)
            node = node.parent
        return "/" + "/".join(reversed(steps))


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    block_tag: str = ""
    is_unread: bool = False


class Outline(LenientParser):
    """Parse a page into ``blocks`` and ``containers`` in document order. Accepts malformed HTML."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.containers = [Container()]
        self._open = [_OpenElement("", self.containers[0])]
        self._open_tags = Counter()
        self._parts, self._plain_chars = [], 0
        self.read(html)
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        self.containers[0].end = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = dict(attrs)
        is_block = tag not in INLINE_TAGS and tag not in _IGNORED_TAGS
        while is_block and (
            (open_tag := self._open[-1].block_tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(open_tag)

        _, container, block_tag, is_ignored = self._open[-1]
        hints = _extract_hint_words(attributes)
        is_boilerplate = self._is_furniture(tag, hints)
        is_ignored = is_ignored or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if not is_block:
            is_ignored = is_ignored or (is_boilerplate and not self._open_tags["code"])
        elif not is_ignored:
            self._end_block()
            if is_boilerplate or tag in _CONTAINER_TAGS:
                container = self._enter(
                    container, tag, attributes, hints, is_boilerplate
                )
        block_tag = block_tag if tag in INLINE_TAGS else tag
        self._open.append(_OpenElement(tag, container, block_tag, is_ignored))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closes_blocks = tag not in INLINE_TAGS
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1].tag in INLINE_TAGS
        ):
            if self._pop() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._parts.append(data)
            if not self._open_tags["a"]:
                self._plain_chars += len(data.strip(" \t\r\n|·»>/-"))

    def _is_furniture(self, tag: str, hints: set[str]) -> bool:
        # A header inside an article holds its title; any other header is site boilerplate.
        is_site_header = (tag == "header" or "header" in hints) and not self._open_tags[
            "article"
        ]
        return (
            is_site_header
            or tag in _BOILERPLATE_TAGS
            or not hints.isdisjoint(_BOILERPLATE_WORDS)
        )

    def _enter(
        self,
        parent: Container,
        tag: str,
        attributes: dict,
        hints: set[str],
        is_boilerplate: bool,
    ) -> Container:
        """Open a container. Its path step uses the first class or the id, with numbers masked."""
        if names := (attributes.get("class") or attributes.get("id") or "").split():
            step = f"{tag}.{_NUMBER_PATTERN.sub('#', names[0])}"
        elif tag in _TAG_WEIGHTS:
            step = tag
        else:
            parent.unnamed_children[tag] += 1
            step = f"{tag}[{parent.unnamed_children[tag]}]"
        path = xxh3_64_intdigest(step.encode(), parent.path) >> 1
        depth = parent.depth + 1
        floor = depth if is_boilerplate else parent.floor
        weight = _TAG_WEIGHTS.get(
            tag, 1 if hints.isdisjoint(_ARTICLE_WORDS) else _NAMED_WEIGHT
        )
        container = Container(
            step, parent, path, depth, floor, len(self.blocks), weight=weight
        )
        if not is_boilerplate:
            self.containers.append(container)
        return container

    def _pop(self) -> str:
        tag, container, _, is_ignored = self._open[-1]
        if tag not in INLINE_TAGS and not is_ignored:
            self._end_block()
        self._open.pop()
        self._open_tags[tag] -= 1
        if container is not (parent := self._open[-1].container):
            container.end = len(self.blocks)
            if container.floor == parent.floor:
                parent.chars += _LEVEL_DECAY * container.chars
                parent.has_title |= container.has_title
        return tag

    def _end_block(self) -> None:
        if not self._parts:
            return
        _, container, block_tag, _ = self._open[-1]
        text = " ".join("".join(self._parts).split())
        # Outside prose elements, treat link-only blocks as menu entries and drop them.
        if text and (self._plain_chars or block_tag in _PROSE_TAGS):
            self.blocks.append(Block(text, container.floor))
            container.chars += min(self._plain_chars, len(text))
            container.has_title |= block_tag == "h1"
        self._parts, self._plain_chars = [], 0


def _extract_hint_words(attributes: dict) -> set[str]:
    hints = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return (
        set(
            map(str.lower, _WORD_PATTERN.findall(_PAGE_MODIFIER_PATTERN.sub("", hints)))
        )
        if hints
        else set()
    )


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or "display:none" in style
