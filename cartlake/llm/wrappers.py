"""Infer a site's page template as a union-free regular expression (based on Crescenzi, Mecca and Merialdo, 2001).

A wrapper starts empty and is aligned with each page in turn, generalising on every mismatch:

- a constant whose text differs becomes a variable slot;
- an element present on only one side becomes optional;
- an element that recurs creates a repeated group, from its first occurrence to the current position.

Two wrappers are merged using the same alignment, so each task can process its own partition of a site's pages.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

from cartlake.llm.html_tree import TEXT, Element, TextRun

_LONG_TEXT_THRESHOLD = 100


@dataclass(eq=False)
class Wrapper:
    """An element or text node of the expression, with its observed statistics.

    Attributes:
        count: Number of occurrences of this node.
        children: Child nodes keyed by label, in order.
        steps: Transition counts between consecutive child labels. An empty label marks the start.
        chars: Total length of the text observed at this node.
        linked: Number of those characters inside links.
        text: Checksum of the text, or None once it has varied.
        story: Checksum of the page's long texts, or None once it has varied. Prevents duplicate pages from making a
            text look constant.
    """

    label: str = "body"
    count: int = 0
    children: dict[str, Self] = field(default_factory=dict)
    steps: Counter = field(default_factory=Counter)
    chars: int = 0
    linked: int = 0
    text: int | None = None
    story: int | None = None

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialise a wrapper written by ``to_json``."""
        return cls._from_lists(*json.loads(text))

    def to_json(self) -> str:
        """Serialise to plain JSON, which is safe to store and to load from external sources."""
        return json.dumps(self._as_lists(), separators=(",", ":"))

    def add_page(self, page: Element) -> None:
        """Generalise the expression so that it matches this page as well."""
        texts = list(_iter_content_texts(page))
        min_length = min(_LONG_TEXT_THRESHOLD, max(map(len, texts), default=0))
        self._add(
            page, _checksum("".join(text for text in texts if len(text) >= min_length))
        )

    def merge(self, other: Self) -> None:
        """Generalise the expression so that it also matches all pages of ``other``."""
        self._observe(other.count, other.chars, other.linked, other.text, other.story)
        self.steps.update(other.steps)
        self._align(other.children)
        for label, child in other.children.items():
            self.children[label].merge(child)

    @property
    def constant(self) -> bool:
        """Whether this node's text is identical across distinct pages."""
        return self.text is not None and self.story is None

    @cached_property
    def repeated(self) -> set[str]:
        """The labels of the children that belong to repeated groups."""
        return {
            label
            for labels, _, repeats in self._groups()
            if repeats
            for label in labels
        }

    def __str__(self) -> str:
        """Render the expression, for example ``<ul>(<li>#slot</li>)+(<p>#constant</p>)?</ul>``."""
        if self.label == TEXT:
            return "#constant" if self.constant else "#slot"
        terms = []
        for labels, entries, repeats in self._groups():
            members = [self.children[label] for label in labels]
            term = "".join(
                str(member) if member.count == entries + repeats else f"({member})?"
                for member in members
            )
            term = f"({term})+" if repeats else term
            terms.append(term if entries == self.count else f"({term})?")
        return f"<{self.label}>{''.join(terms)}</{self.label}>"

    def _as_lists(self) -> list:
        children = [child._as_lists() for child in self.children.values()]
        transitions = [[*transition, count] for transition, count in self.steps.items()]
        return [
            self.label,
            self.count,
            children,
            transitions,
            self.chars,
            self.linked,
            self.text,
            self.story,
        ]

    @classmethod
    def _from_lists(
        cls,
        label: str,
        count: int,
        children: list,
        transitions: list,
        *stats: int | None,
    ) -> Self:
        child_nodes = {child[0]: cls._from_lists(*child) for child in children}
        return cls(
            label,
            count,
            child_nodes,
            Counter({(src, dst): n for src, dst, n in transitions}),
            *stats,
        )

    def _add(self, node: Element | TextRun, page_checksum: int) -> None:
        if node.label == TEXT:
            is_variable = self.count and self.text is None
            self._observe(
                1,
                len(node.text),
                node.linked,
                None if is_variable else _checksum(node.text),
                page_checksum,
            )
            return
        self.count += 1
        labels = [child.label for child in node.children]
        self._align(labels)
        for prev_label, child in zip(["", *labels], node.children):
            self.steps[prev_label, child.label] += 1
            self.children[child.label]._add(child, page_checksum)

    def _observe(
        self,
        count: int,
        chars: int,
        linked: int,
        text_checksum: int | None,
        page_checksum: int | None,
    ) -> None:
        self.text = (
            text_checksum if text_checksum == self.text or not self.count else None
        )
        self.story = (
            page_checksum if page_checksum == self.story or not self.count else None
        )
        self.count, self.chars, self.linked = (
            self.count + count,
            self.chars + chars,
            self.linked + linked,
        )

    def _align(self, labels: Iterable[str]) -> None:
        """Align the children with ``labels``, inserting each new label after the last matched one."""
        if self.children.keys() >= set(labels):
            return
        insertions = {label: [] for label in ("", *self.children)}
        last_match = ""
        for label in labels:
            if label in self.children:
                last_match = label
            else:
                insertions[last_match].append(label)
        order = [
            label
            for existing, new_labels in insertions.items()
            for label in (existing, *new_labels)
            if label
        ]
        self.children = {
            label: self.children.get(label) or Wrapper(label)
            for label in dict.fromkeys(order)
        }

    def _groups(self) -> Iterator[tuple[list[str], int, int]]:
        """Yield groups of child labels with their entry and repeat counts. No backward transition crosses groups."""
        labels = list(self.children)
        positions = {label: i for i, label in enumerate(labels)} | {"": -1}
        incoming = [[] for _ in labels]
        for (prev_label, label), count in self.steps.items():
            incoming[positions[label]].append((positions[prev_label], count))
        first = last = entries = repeats = 0
        for i, transitions in enumerate(incoming):
            last = max(last, i, *(src for src, _ in transitions))
            entries += sum(count for src, count in transitions if src < first)
            repeats += sum(count for src, count in transitions if src >= i)
            if i == last:
                yield labels[first : last + 1], entries, repeats
                first, entries, repeats = i + 1, 0, 0


def _iter_content_texts(element: Element) -> Iterator[str]:
    for child in element.children:
        if child.label == TEXT:
            yield child.text
        elif not child.furniture:
            yield from _iter_content_texts(child)


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())
