"""Parse a web page into text blocks and their containers, tolerating malformed HTML as browsers do."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape

PATH_SEPARATOR = ">"

# Each alternative can also end at the end of the input, so unclosed markup is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python's int() rejects strings with thousands of digits, and no valid code point is that long.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{100,});?")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NON_NAME_CHARS_PATTERN = re.compile(r"[^a-z_-]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BREAK_TAGS = {"br", "hr"}
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_LIST_TAGS = {"dl", "ol", "ul"}
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_LINE_TAGS = ("p", *_HEADING_TAGS)
_OTHER_BLOCK_TAGS = "address blockquote caption dd details dt fieldset figcaption figure li pre summary table th tr"
_BLOCK_TAGS = {*_CONTAINER_TAGS, *_LIST_TAGS, *_LINE_TAGS, *_OTHER_BLOCK_TAGS.split()}
# The open blocks that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = set("article body content entry main post story text".split())
# Classes with these prefixes describe a page's topic or state, e.g. category-social or has-sidebar.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Secondary classes with these suffixes also describe state, e.g. comments-open.
_STATE_CLASS_SUFFIXES = ("-closed", "-disabled", "-enabled", "-open")
# Boilerplate words that also often appear in the names of page-level layout wrappers, e.g. sidebar-left.
_LAYOUT_WORDS = {"ad", "ads", "menu", "nav", "navbar", "sidebar"}

_LINK_PENALTY = 1.5
_CHILD_SHARE = 0.7
_MIN_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.8
_MIN_WRAPPED_CHARACTERS = 100


class Container:
    """An element that groups text blocks. ``step`` is its path segment: tag and first class, with numbers masked."""

    def __init__(
        self,
        parent: Container | None,
        step: str,
        *,
        is_clutter: bool = False,
        weight: float = 1.0,
    ):
        self.parent = parent
        self.step = step
        self.is_clutter = is_clutter
        self.weight = weight
        self.depth = parent.depth + 1 if parent else 0
        self.in_clutter = self.may_be_wrapper = self.holds_main = False
        self.value = 0.0
        self.characters = self.link_characters = self.links = 0

    def score(self) -> float:
        """Return the content score. Inside boilerplate it is zero, or heavily reduced if marked as content."""
        if not self.in_clutter:
            return self.value * self.weight
        return 0.1 * self.value if self.weight > 1 and not self.is_clutter else 0.0

    def is_menu(self) -> bool:
        """Return whether the link count and link density indicate a navigation menu."""
        return (
            self.links >= _MIN_MENU_LINKS
            and self.link_characters > _MENU_LINK_DENSITY * self.characters
        )

    def path(self) -> str:
        """Return the path from the page root to this container."""
        steps, container = [], self
        while container:
            steps.append(container.step)
            container = container.parent
        return PATH_SEPARATOR.join(reversed(steps))


class Page:
    """A parsed page: ``containers``, parents first, and ordered text ``blocks``, each with its innermost container."""

    def __init__(self, html: str):
        parser = _PageParser(html)
        self.containers = parser.containers
        self.blocks = parser.blocks
        self._clear_wrappers()
        for container in self.containers:
            container.in_clutter = container.is_clutter or bool(
                container.parent and container.parent.in_clutter
            )
            container.value = (
                container.characters - _LINK_PENALTY * container.link_characters
            )
        for container in reversed(self.containers):
            if container.parent and not container.is_clutter:
                container.parent.value += _CHILD_SHARE * container.value
                container.parent.characters += container.characters
                container.parent.link_characters += container.link_characters
                container.parent.links += container.links

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container (the first on a tie), or None if none contains prose."""
        best = max(self.containers, key=Container.score)
        return best.path() if best.score() > 0 else None

    def at(self, path: str) -> list[Container]:
        """Return the containers at ``path``. A bare ``div`` or ``td`` is ambiguous, so only the top scorer is kept."""
        steps = path.split(PATH_SEPARATOR)
        ancestors = {None}
        matches = []
        for container in self.containers:
            if (
                container.parent in ancestors
                and steps[container.depth] == container.step
            ):
                if container.depth < len(steps) - 1:
                    ancestors.add(container)
                elif not container.is_clutter:
                    matches.append(container)
        return (
            [max(matches, key=Container.score)]
            if matches and steps[-1] in ("div", "td")
            else matches
        )

    def text_of(self, roots: Sequence[Container]) -> str:
        """Return the text under ``roots``, one block per line, excluding nested boilerplate and menus."""
        included = set(roots)
        for container in self.containers:
            if (
                container.parent in included
                and not container.is_clutter
                and not container.is_menu()
            ):
                included.add(container)
        return "\n".join(
            text for container, text in self.blocks if container in included
        )

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on forms and layout elements that wrap the page content.

        A wrapper either contains the ``main`` element or has all of the page's text in its descendant containers.
        """
        threshold = max(
            sum(container.characters for container in self.containers),
            _MIN_WRAPPED_CHARACTERS,
        )
        descendant_chars = dict.fromkeys(self.containers, 0)
        for container in reversed(self.containers[1:]):
            if container.may_be_wrapper and (
                container.holds_main or descendant_chars[container] >= threshold
            ):
                container.is_clutter = False
            descendant_chars[container.parent] += (
                descendant_chars[container] + container.characters
            )
            container.parent.holds_main |= container.holds_main


class _PageParser:
    """Single-pass HTML parser that tracks a stack of open elements and a stack of open block elements."""

    def __init__(self, html: str):
        root = Container(None, "body")
        self.containers, self.blocks = [root], []
        self.open = [("", root, False)]
        self.open_blocks = [""]
        self.open_counts = Counter()
        self.parts: list[str] = []
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in _BREAK_TAGS:
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
                self._open(tag, attributes)
        self._text(html[position:])
        self._end_block()

    def _text(self, raw: str) -> None:
        _, container, skip_text = self.open[-1]
        if not skip_text:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub(_truncate_charref, raw))
                if "&" in raw
                else raw
            )
            self.parts.append(text)
            if self.open_counts["a"]:
                container.link_characters += len(text.strip())

    def _end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                container = self.open[-1][1]
                container.characters += len(text)
                self.blocks.append((container, text))
            self.parts = []

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied in (
                _LINE_TAGS
                if tag in _LINE_TAGS
                else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            ):
                if self.open_blocks[-1] == implied:
                    self._close(implied)
            self.open_blocks.append(tag)
        elif tag == "a":
            self.open[-1][1].links += 1

        in_heading = self.open_blocks[-1] in _HEADING_TAGS
        name, words, is_hidden = (
            _parse_attributes(attributes, in_heading)
            if attributes
            else ("", set(), False)
        )
        if (
            words
            and (self.open_counts["pre"] or self.open_counts["code"])
            and tag not in _BLOCK_TAGS
        ):
            # Ignore syntax highlighting classes such as "comment", which would be mistaken for boilerplate.
            words = set()
        is_page_header = (
            tag == "header" or "header" in words
        ) and not self.open_counts["article"]
        is_clutter = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_clutter |= is_page_header and words.isdisjoint(_CONTENT_WORDS - {"main"})
        _, container, skip_text = self.open[-1]
        if tag not in _BLOCK_TAGS:
            skip_text |= is_clutter
        elif is_clutter or tag in _CONTAINER_TAGS or tag in _LIST_TAGS:
            step = f"{tag}.{name}" if name else tag
            container = Container(
                container,
                step,
                is_clutter=is_clutter,
                weight=_get_content_weight(tag, words),
            )
            container.holds_main = tag == "main"
            container.may_be_wrapper = (
                not is_hidden and not is_page_header and _may_be_wrapper(tag, words)
            )
            self.containers.append(container)
        self.open.append((tag, container, skip_text))
        self.open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline end tag never closes a visible block."""
        while self.open_counts[tag]:
            innermost, _, skip_text = self.open[-1]
            if innermost in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and not skip_text:
                    return
                self._end_block()
                self.open_blocks.pop()
            self.open.pop()
            self.open_counts[innermost] -= 1
            if innermost == tag:
                return


def _truncate_charref(reference: re.Match) -> str:
    return f"&#{reference[1].lstrip('0')[:8] or 0};"


def _may_be_wrapper(tag: str, words: set[str]) -> bool:
    return (
        tag in ("div", "form", "main", "section")
        and words & _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    )


def _parse_attributes(attributes: str, in_heading: bool) -> tuple[str, set[str], bool]:
    """Return an element's normalized name, the words in its class, id and role, and whether it is hidden.

    Ids within headings are ignored because they only repeat the heading text.
    """
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name
        for name in values.get("class", "").split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    names[1:] = [name for name in names[1:] if not name.endswith(_STATE_CLASS_SUFFIXES)]
    names += [] if in_heading else values.get("id", "").split()
    attribute_text = " ".join(
        [*names, values.get("role", ""), values.get("itemprop", "")]
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    name = _NON_NAME_CHARS_PATTERN.sub("#", names[0].lower()) if names else ""
    return (
        name,
        {word.lower() for word in _NAME_PART_PATTERN.findall(attribute_text)},
        is_hidden,
    )


def _get_content_weight(tag: str, words: set[str]) -> float:
    if tag in _LIST_TAGS:
        return 0.0
    if tag == "article":
        return 2.0
    return 1.25 if tag == "main" or words & _CONTENT_WORDS else 1.0
