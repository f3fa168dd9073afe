"""Parse a web page into text blocks and their containers. Any string is accepted as input."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import xxhash

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Class name modifiers, such as "has-sidebar", that describe the page rather than the element.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")

# Tag categories: candidate article containers, other block elements, and tags without content.
_CONTAINERS = set(
    "article aside center dialog div footer form header main nav section td".split()
)
_LISTS = {"ul", "ol", "menu"}
_BLOCKS = (
    _CONTAINERS
    | _LISTS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
        "hgroup li p pre summary table tbody tfoot th thead tr".split()
    )
)
_IGNORED = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog fieldset footer form header label menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "discussion disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)


class Element:
    """A block-level HTML element.

    ``paths`` holds two hashes of its DOM path: exact, and normalised by removing digits from
    classes and ids. ``prose`` and ``linked`` count the non-link and link characters in its subtree.
    """

    def __init__(self, parent: Element | None, tag: str, attributes: str = ""):
        self.parent, self.tag = parent, tag
        self.step, self.general_step, self.kind, self.marks = _describe_element(
            tag, attributes
        )
        exact, normalized = parent.paths if parent else (0, 0)
        self.paths = _extend_path_hash(exact, self.step), _extend_path_hash(
            normalized, self.general_step
        )
        self.container = self if tag in _CONTAINERS or not parent else parent.container
        self.article = parent and (
            parent.article or (self if tag == "article" else None)
        )
        self.in_main = bool(parent) and (parent.in_main or tag in ("main", "article"))
        self.prose = self.linked = self.score = 0
        self.is_furniture = False

    @property
    def slot(self) -> int:
        """Hash of the normalised path and this element's classes, stable within a page layout."""
        return _extend_path_hash(self.paths[1], self.kind)

    def lineage(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


class Outline:
    """A parsed page, with its non-boilerplate text ``blocks`` and a score for each container."""

    def __init__(self, html: str):
        self.elements = [Element(None, "body")]
        blocks = list(self._read(html))
        self._mark_furniture()
        self.blocks = [block for block in blocks if not block[0].is_furniture]
        self._headline = next(
            (element for element, *_ in self.blocks if element.tag == "h1"), None
        )
        self._score()

    def best_container(self) -> Element | None:
        """Return the highest-scoring container, or its enclosing article if it has one."""
        best = max(reversed(self.elements), key=lambda element: element.score)
        return (best.article or best) if best.score else None

    def container_on(self, paths: list[int]) -> Element | None:
        """Return the highest-scoring container for the first path that matches on this page."""
        for path in paths:
            if matches := [
                el for el in self.elements if path in el.paths and not el.is_furniture
            ]:
                return max(matches, key=lambda element: element.score)
        return None

    def article_blocks(self, container: Element) -> list[tuple[Element, str]]:
        """Return the blocks in a container, in same-kind siblings and around a nearby headline."""
        included = set()
        for element in self.elements:
            is_match = (
                element.parent is container.parent and element.kind == container.kind
            )
            if is_match or element.parent in included:
                included.add(element)
        if self._headline and container.parent:
            root = self.elements[0]
            header = self._headline.container
            if {header, header.parent} & {container.parent, container.parent.parent} - {
                root,
                None,
            }:
                included.update(el for el in self.elements if el.container is header)
            elif header is container.parent:
                included.add(self._headline)
        return [
            (element, text) for element, text, _ in self.blocks if element in included
        ]

    def _read(self, html: str) -> Iterator[tuple[Element, str, int]]:
        """Yield the element, text and non-link character count of each block."""
        # Each stack entry is (open tag, enclosing block element, whether its text is visible).
        stack = [("", self.elements[0], True)]
        depths = defaultdict(list)
        fragments, link_chars = [], 0

        def close_tags(depth: int) -> None:
            while len(stack) > depth:
                depths[stack.pop()[0]].pop()

        parts = [*_MARKUP.split(html), None, "", "br", ""]
        for text, closing, tag, attributes in zip(*(parts[i::5] for i in (0, 2, 3, 4))):
            _, element, is_visible = stack[-1]
            if text and is_visible:
                fragments.append(unescape(text))
                link_chars += len(fragments[-1].strip()) if depths["a"] else 0
            if not tag or (tag := tag.lower()) in _IGNORED:
                continue
            if fragments and (tag in _BLOCKS or tag in ("br", "hr")):
                if block := " ".join("".join(fragments).split()):
                    prose_chars = max(len(block) - link_chars, 0)
                    element.prose, element.linked = (
                        element.prose + prose_chars,
                        element.linked + link_chars,
                    )
                    yield element, block, prose_chars
                fragments, link_chars = [], 0
            if closing:
                if depths[tag] and (
                    tag in _BLOCKS or stack[depths[tag][-1]][1] is element
                ):
                    close_tags(depths[tag][-1])
            elif tag in _BLOCKS:
                while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1][1].tag, ()):
                    close_tags(depths[stack[-1][1].tag][-1])
                self.elements.append(Element(stack[-1][1], tag, attributes))
                depths[tag].append(len(stack))
                stack.append((tag, self.elements[-1], stack[-1][2]))
            elif tag not in ("br", "hr") and (
                tag == "a" or not attributes.endswith("/")
            ):
                is_link_or_code = tag == "a" or depths["code"] or depths["pre"]
                is_boilerplate = (
                    not is_link_or_code and _describe_element(tag, attributes)[-1]
                )
                depths[tag].append(len(stack))
                stack.append((tag, element, is_visible and not is_boilerplate))

    def _mark_furniture(self) -> None:
        """Flag boilerplate by markers and link density, except wrappers of the main content."""
        for element in reversed(self.elements[1:]):
            element.parent.prose += element.prose
            element.parent.linked += element.linked
        half_prose = self.elements[0].prose / 2
        wrappers = set()
        for element in reversed(self.elements[1:]):
            if element in wrappers or element.tag in ("main", "h1"):
                wrappers.add(element.parent)
        for element in self.elements[1:]:
            parent, tag = element.parent, element.tag
            is_group = tag in _LISTS or tag in ("div", "section")
            is_flagged = (
                element.marks - ({"header"} if parent.in_main else set())
                or (
                    is_group
                    and element not in wrappers
                    and element.linked > 3 * element.prose
                )
                or (tag == "article" and parent.article)
            )
            wraps_content = tag == "main" or (
                element in wrappers and element.prose > half_prose
            )
            wraps_content &= tag == "form" or tag not in _BOILERPLATE_TAGS
            element.is_furniture = parent.is_furniture or bool(
                is_flagged and not wraps_content
            )

    def _score(self) -> None:
        """Score containers by non-link text length, weighted 4x at the headline.

        Scores propagate to ancestor containers, halving at each level.
        """
        block_elements = [element for element, *_ in self.blocks]
        start = (
            block_elements.index(self._headline)
            if self._headline
            else len(block_elements)
        )
        boosted = {element.container for element in block_elements[start : start + 2]}
        for el, _, prose_chars in self.blocks:
            el.container.score += prose_chars * (4 if el.container in boosted else 1)
        for element in reversed(self.elements[1:]):
            element.parent.container.score += element.score / 2


def _describe_element(tag: str, attributes: str) -> tuple[str, str, str, set[str]]:
    """Return the exact and normalised path segments, sibling match key and boilerplate markers."""
    if not attributes:
        return tag, tag, tag, {tag} & _BOILERPLATE_TAGS
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = sorted(attrs.get("class", "").split())
    element_id = attrs.get("id", "")
    # Ignore heading ids: they usually repeat the heading text, which may contain any keyword.
    is_heading = tag[0] == "h" and tag[1:].isdigit()
    names = " ".join(
        [*classes, "" if is_heading else element_id, attrs.get("role", "")]
    )
    words = {
        part.lower() for part in _NAME_PART.findall(_MODIFIER_CLASS.sub("", names))
    }
    markers = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(attrs.get("style", "")):
        markers.add("hidden")
    class_part, id_part = (
        "".join(f".{name}" for name in classes),
        element_id and f"#{element_id}",
    )
    normalized_class, normalized_id = (
        re.sub(r"\d+", "", part) for part in (class_part, id_part)
    )
    selectors = (
        class_part + id_part,
        normalized_class + normalized_id,
        class_part + normalized_id,
    )
    return *(tag + selector for selector in selectors), markers


def _extend_path_hash(path_hash: int, segment: str) -> int:
    return xxhash.xxh3_64_intdigest(segment.encode(), path_hash) >> 1
