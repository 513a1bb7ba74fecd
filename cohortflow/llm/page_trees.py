"""Parse HTML into a tree of block elements with their text and boilerplate hints from the markup."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption summary".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select label svg object video audio".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main center details fieldset hgroup table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_PHRASING_TAGS = frozenset("button select label svg object video audio".split())
_CONTAINER_TAGS = _BLOCK_TAGS - PROSE_TAGS - _PHRASING_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Words in a class, id or role that usually indicate boilerplate rather than main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe widget""".split()
)
# Generic name suffixes that do not describe an element's purpose: "comment-list" is classified by "comment".
_STRUCTURAL_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form icons inner item items left links
    list panel posts right section signup slot stories text thread top unit wrap wrapper""".split()
)
# Label suffixes: DECLARED if the tag or name identifies the element as boilerplate, HINTED if it only suggests it.
DECLARED, HINTED = ".!", ".?"

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
           | (?P<closing>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LAYOUT_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|\]')
_NAME_WORD_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]+)\d*(?![a-z0-9])")
_PAGE_MODIFIER_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[-_]|.*[-_](?:with|no)[-_]"
)
# Layouts are only used for alignment, so same-shaped siblings past this limit become numbered copies of the last one kept.
_SIMILAR_SIBLING_THRESHOLD = 8

# A layout slot and its copy path: "/depth.number" for each collapsed sibling on the path from the root, so usually "".
LayoutPosition = tuple[int, str]


class TextBlock(NamedTuple):
    """A run of text with its tree slot and the number of characters inside links."""

    slot: int
    text: str
    linked: int


class Page(NamedTuple):
    """A parsed page. ``tree`` has a slot per container; ``layout`` is its compressed form as JSON ``[label, *children]``.

    ``places`` maps each tree slot to its layout position. Both tree and layout number their slots in document order.
    """

    tree: Tree
    layout: str
    places: list[LayoutPosition]
    blocks: list[TextBlock]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    label: str
    parent: _Element | None
    is_unread: bool = False
    children: list[_Element] = field(default_factory=list)
    slots: int = 1
    offset: int = 0
    shape: int = 0
    repeat: int = 0
    holds_container: bool = False


def parse(html: str) -> Page:
    """Parse any string as HTML, tolerating missing and unmatched end tags.

    Blocks are returned in document order, with character references decoded and whitespace collapsed. All text
    is kept except in scripts, hidden elements and controls.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            builder.close(markup["tag"].lower())
        elif markup["tag"]:
            builder.open(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[position:])
    return builder.finish()


def is_boilerplate_caption(text: str) -> bool:
    """Return whether the text is only a boilerplate caption such as "Advertisement" or "12 comments"."""
    words = re.findall(r"[^\W\d]+", text.lower())
    return bool(words) and _BOILERPLATE_WORDS.issuperset(words)


class _TreeBuilder:
    """Builds the tree incrementally, merging the text between two block boundaries into one block."""

    def __init__(self) -> None:
        self._elements = [_Element("body", "body", None)]
        self._stack = [("", self._elements[0])]
        self._open_tags = Counter()
        self._blocks: list[tuple[_Element, str, int]] = []
        self._pending: list[str] = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if text:
            self._pending.append(text := _decode_entities(text))
            self._linked += len(text.strip()) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._pending.append(" ")
        elif tag not in _VOID_TAGS and (
            classification := _classify_element(tag, attributes)
        ):
            self._end_block()
            ends_paragraph = tag in _BLOCK_TAGS and tag not in _PHRASING_TAGS
            while (
                ends_paragraph
                and self._open_tags["p"]
                or self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            self._push(tag, *classification)

    def close(self, tag: str) -> None:
        if tag == "a" or tag in PROSE_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._end_block()
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def finish(self) -> Page:
        self._end_block()
        layout = _compress_layout(self._elements)
        tree, positions, slot_by_element = _assign_slots(self._elements)
        blocks = [
            TextBlock(slot_by_element[element], *rest)
            for element, *rest in self._blocks
            if not element.is_unread
        ]
        return Page(tree, layout, positions, blocks)

    def _push(self, tag: str, label: str, is_ignored: bool) -> None:
        parent = self._stack[-1][1]
        element = _Element(tag, label, parent, is_ignored or parent.is_unread)
        self._elements.append(element)
        parent.children.append(element)
        self._stack.append((tag, element))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._blocks.append(
                (self._stack[-1][1], text, min(self._linked, len(text)))
            )
        self._pending, self._linked = [], 0


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool] | None:
    """Return an element's label and whether its text is ignored, or None for an inline element that only adds text."""
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # The id of a heading or paragraph is a link anchor, which reflects its text rather than its purpose.
    keys = (
        ("class", "role")
        if tag in HEADING_TAGS or tag == "p"
        else ("class", "id", "role")
    )
    names = " ".join(attrs.get(key, "") for key in keys).split()
    hidden_by_style = re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    )
    is_hidden = (
        "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(hidden_by_style)
    )
    hint = _get_semantic_hint(tag, names)
    if (
        tag not in _BLOCK_TAGS
        and not is_hidden
        and hint != DECLARED
        or tag in _PHRASING_TAGS
        and attributes.endswith("/")
    ):
        return None
    # Strip numbers from ids and long numbers from classes, since they identify instances rather than element types.
    number_pattern = r"[-_]\d{3,}" if attrs.get("class") else r"[-_]?\d+"
    label = ".".join([tag, *(re.sub(number_pattern, "", name) for name in names[:1])])
    return label + hint, is_hidden or tag in _PHRASING_TAGS


def _get_semantic_hint(tag: str, names: list[str]) -> str:
    """Return the label suffix from the tag and each name's head word: "user-comments" is DECLARED, "share-price" HINTED."""
    # On inline elements, "comment" comes from syntax-highlighted source code and is not boilerplate.
    boilerplate_words = (
        _BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _BOILERPLATE_WORDS - {"comment"}
    )
    phrases = [
        _NAME_WORD_PATTERN.findall(name)
        for name in names
        if not _PAGE_MODIFIER_PATTERN.match(name)
    ]
    head_words = [
        word
        for phrase in phrases
        for word in [word for word in phrase if word not in _STRUCTURAL_WORDS][-1:]
    ]
    if tag in _BOILERPLATE_TAGS - {"form"} or boilerplate_words.intersection(
        head_words
    ):
        return DECLARED
    return (
        HINTED
        if tag == "form" or any(map(boilerplate_words.intersection, phrases))
        else ""
    )


def _compress_layout(elements: list[_Element]) -> str:
    """Serialize the layout, collapsing same-shaped paragraphs and long runs of siblings so pages of any length align."""
    shape_ids = {}
    for element in reversed(elements):
        child_shapes, siblings_by_shape = [], {}
        element.holds_container = element.tag in _CONTAINER_TAGS
        for child in element.children:
            matching_siblings = siblings_by_shape.setdefault(child.shape, [])
            if len(matching_siblings) < (
                1 if child.tag in PROSE_TAGS else _SIMILAR_SIBLING_THRESHOLD
            ):
                child_shapes.append(child.shape)
                child.offset = element.slots
                element.slots += child.slots
            else:
                child.offset, child.repeat = (
                    matching_siblings[-1].offset,
                    matching_siblings[-1].repeat + 1,
                )
            matching_siblings.append(child)
            element.holds_container |= child.holds_container
        element.shape = shape_ids.setdefault(
            (element.label, element.holds_container, *child_shapes), len(shape_ids)
        )

    nodes = list(shape_ids)
    parts = []
    stack = [elements[0].shape]
    while stack:
        if (shape_id := stack.pop()) is None:
            parts.append("]")
        else:
            label, _, *children = nodes[shape_id]
            parts.append(f",[{json.dumps(label)}")
            stack += [None, *reversed(children)]
    return "".join(parts)[1:]


def _assign_slots(
    elements: list[_Element],
) -> tuple[Tree, list[LayoutPosition], dict[_Element, int]]:
    """Return the tree, each slot's layout position and each element's slot. Only same-shaped paragraphs share a slot."""
    labels = [elements[0].label]
    parents = [0]
    depths = [0]
    positions = [(0, "")]
    slot_by_element = {elements[0]: 0}
    slot_by_position = {}
    for element in elements[1:]:
        parent = slot_by_element[element.parent]
        offset, copy_path = positions[parent]
        if element.repeat and element.holds_container:
            copy_path += f"/{depths[parent] + 1}.{element.repeat}"
        if (position := (offset + element.offset, copy_path)) not in slot_by_position:
            slot_by_position[position] = len(positions)
            labels.append(element.label)
            parents.append(parent)
            depths.append(depths[parent] + 1)
            positions.append(position)
        slot_by_element[element] = slot_by_position[position]
    return Tree(labels, parents), positions, slot_by_element


class Tree:
    """An element tree indexed by slot number in document order. Slot 0 is the root, the page's body."""

    def __init__(self, labels: list[str], parents: list[int]) -> None:
        self.labels, self.parents = labels, parents
        self.tags = [label.partition(".")[0] for label in labels]
        self.children = [[] for _ in labels]
        self.depths = [0]
        for slot, parent in enumerate(parents[1:], start=1):
            self.children[parent].append(slot)
            self.depths.append(self.depths[parent] + 1)
        self._ends = list(range(1, len(labels) + 1))
        for slot in reversed(range(len(labels))):
            if children := self.children[slot]:
                self._ends[slot] = self._ends[children[-1]]

    def subtree(self, slot: int) -> range:
        return range(slot, self._ends[slot])

    def lineage(self, slot: int) -> list[int]:
        """Return the slot and its ancestors, up to the root."""
        path = [slot]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def below(self, slots: Iterable[int]) -> set[int]:
        """Return the given slots and all their descendants."""
        visited = set()
        for slot in sorted(slots):
            if slot not in visited:
                visited.update(self.subtree(slot))
        return visited

    def nearest(self, predicate: Callable[[int], bool]) -> list[int]:
        """Return each slot's nearest ancestor-or-self that satisfies ``predicate``, defaulting to the root."""
        nearest_matches = [0]
        for slot in self.subtree(0)[1:]:
            nearest_matches.append(
                slot if predicate(slot) else nearest_matches[self.parents[slot]]
            )
        return nearest_matches

    def totals(self, values: Mapping[int, int]) -> list[int]:
        """Return the sum of ``values`` over each slot's subtree."""
        sums = [values.get(slot, 0) for slot in self.subtree(0)]
        for slot in reversed(self.subtree(0)[1:]):
            sums[self.parents[slot]] += sums[slot]
        return sums


@lru_cache(maxsize=256)
def tree_of(layout: str) -> Tree:
    labels, parents, path = [], [], [0]
    for token in _LAYOUT_TOKEN_PATTERN.findall(layout):
        if token == "]":
            path.pop()
        else:
            parents.append(path[-1])
            path.append(len(labels))
            labels.append(json.loads(token))
    return Tree(labels, parents)


def expand_layout(
    layout: str, target_positions: Iterable[LayoutPosition]
) -> tuple[Tree, list[LayoutPosition]]:
    """Expand the collapsed copies containing ``target_positions``, and return the tree and each slot's layout position."""
    compressed_tree = tree_of(layout)
    copies = defaultdict(list)
    seen = set()
    for slot, copy_path in target_positions:
        while copy_path and (slot, copy_path) not in seen:
            seen.add((slot, copy_path))
            parent_path, separator, copy_index = copy_path.rpartition(
                f"/{compressed_tree.depths[slot]}."
            )
            if separator:
                copies[slot, parent_path].append((int(copy_index), copy_path))
                copy_path = parent_path
            slot = compressed_tree.parents[slot]

    positions, parents, stack = [], [], [(0, "", 0)]
    while stack:
        slot, copy_path, parent = stack.pop()
        for child in reversed(compressed_tree.children[slot]):
            child_copies = sorted(
                [(0, copy_path), *copies.get((child, copy_path), ())], reverse=True
            )
            stack += [
                (child, child_path, len(positions)) for _, child_path in child_copies
            ]
        positions.append((slot, copy_path))
        parents.append(parent)
    return (
        Tree([compressed_tree.labels[slot] for slot, _ in positions], parents),
        positions,
    )
