"""Wrapper induction: union-free regular expressions over a site's page tokens (after Crescenzi et al., 2001).

A wrapper starts as one page and is generalised by aligning it with the next. On a text mismatch, a constant
becomes a text slot. On a tag mismatch, the extra tokens become a repeated group if they repeat their
neighbours, and an optional group otherwise. Two wrappers align the same way, so partial wrappers can be merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from zlib import crc32

TEXT = "#text"

# Maximum length of a sibling sequence that is recognised as a repeated group.
MAX_PERIOD = 4


@dataclass(slots=True)
class Term:
    """A wrapper tree node: an element, a group labelled with its children's labels in parentheses, or text.

    A text node also holds statistics over the ``pages`` that contain it: character count, link character count, and
    a checksum if the text is ``constant``. In a single page's pattern, ``blocks`` holds its text block indices.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    blocks: list[int] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        if self.label == TEXT:
            body = "#SLOT" if self.constant is None else "#CONSTANT"
        elif not self.is_group:
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "+", "?", "*")[2 * self.optional + self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def to_json(self) -> str:
        return json.dumps(
            self, default=attrgetter(*self.__slots__[:-1]), separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> Term:
        def build_term(label: str, children: list, *rest) -> Term:
            return cls(label, [build_term(*child) for child in children], *rest)

        return build_term(*json.loads(text))


def fold_repeats(siblings: list[Term]) -> list[Term]:
    """Collapse a page's consecutive same-label terms, then its repeating term sequences, into repeated groups."""
    siblings = _fold_runs(siblings)
    for period in range(2, min(MAX_PERIOD, len(siblings) // 2) + 1):
        labels = _labels(siblings)
        repeat_starts = (
            i
            for i in range(len(labels))
            if labels[i : i + period] == labels[i + period : i + 2 * period]
        )
        for pattern in dict.fromkeys(labels[i : i + period] for i in repeat_starts):
            siblings = _group_label_sequence(siblings, pattern)
    return siblings


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> None:
    """Generalise ``wrapper`` in place to also cover ``other``, which must share its label and cannot be reused."""
    children = []
    for wrapper_child, other_child in _align_terms(
        wrapper.children, other.children, regroup_both=True
    ):
        if wrapper_child and other_child:
            generalise(wrapper_child, other_child, same_page)
        else:
            (wrapper_child or other_child).optional = True
        children.append(wrapper_child or other_child)
    wrapper.children = children
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pages = (
        max(wrapper.pages, other.pages) if same_page else wrapper.pages + other.pages
    )
    if wrapper.label != TEXT:
        return
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.blocks += other.blocks
    if same_page and None not in (wrapper.constant, other.constant):
        wrapper.constant = crc32(other.constant.to_bytes(4), wrapper.constant)
    elif wrapper.constant != other.constant:
        wrapper.constant = None


def match_wrapper(page: Term, wrapper: Term) -> None:
    """Align a page with a wrapper and copy the site-wide statistics onto each matching term of the page."""
    page.pages, page.chars, page.link_chars = (
        wrapper.pages,
        wrapper.chars,
        wrapper.link_chars,
    )
    page.constant = wrapper.constant
    for page_child, wrapper_child in _align_terms(
        page.children, wrapper.children, regroup_both=False
    ):
        if page_child and wrapper_child:
            match_wrapper(page_child, wrapper_child)


def _labels(terms: list[Term]) -> tuple[str, ...]:
    return tuple([term.label for term in terms])


def _fold_runs(siblings: list[Term], target_label: str | None = None) -> list[Term]:
    folded = []
    for label, (first, *others) in groupby(siblings, attrgetter("label")):
        folded.append(first)
        if target_label not in (None, label):
            folded += others
            continue
        for other in others:
            generalise(first, other, same_page=True)
            first.repeated = True
    return folded


def _group_label_sequence(siblings: list[Term], pattern: tuple[str, ...]) -> list[Term]:
    """Wrap each occurrence of a label sequence in a group, and merge adjacent occurrences."""
    labels = _labels(siblings)
    group_label = f"({' '.join(pattern)})"
    grouped = []
    i = 0
    while i < len(siblings):
        is_match = labels[i : i + len(pattern)] == pattern
        first = siblings[i]
        grouped.append(
            Term(group_label, siblings[i : i + len(pattern)], pages=first.pages)
            if is_match
            else first
        )
        i += len(pattern) if is_match else 1
    return _fold_runs(grouped, group_label)


def _align_terms(
    left: list[Term], right: list[Term], regroup_both: bool
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences on a longest common subsequence (LCS) of labels, pairing unmatched terms with None."""
    if _labels(left) == _labels(right):
        return list(zip(left, right))
    # A sequence that repeats on one side may occur only once, and therefore ungrouped, on the other.
    for pattern in dict.fromkeys(
        _labels(term.children) for term in right if term.is_group
    ):
        left = _group_label_sequence(left, pattern)
    for pattern in dict.fromkeys(
        _labels(term.children) for term in left if term.is_group and regroup_both
    ):
        right = _group_label_sequence(right, pattern)

    # Bit-parallel LCS (Hyyrö, 2004), one row per suffix of the right side: a set bit marks a skippable left term.
    label_masks: dict[str, int] = {}
    for bit, term in enumerate(reversed(left)):
        label_masks[term.label] = label_masks.get(term.label, 0) | 1 << bit
    lcs_rows = [(1 << len(left)) - 1]
    for term in reversed(right):
        match_bits = lcs_rows[-1] & label_masks.get(term.label, 0)
        lcs_rows.append((lcs_rows[-1] + match_bits) | (lcs_rows[-1] - match_bits))

    pairs, n_left, n_right = [], len(left), len(right)
    while n_left or n_right:
        is_match = n_left and n_right and left[-n_left].label == right[-n_right].label
        advance_left = bool(
            is_match or n_left and lcs_rows[n_right] >> (n_left - 1) & 1
        )
        advance_right = bool(is_match or not advance_left)
        pairs.append(
            (
                left[-n_left] if advance_left else None,
                right[-n_right] if advance_right else None,
            )
        )
        n_left = n_left - advance_left
        n_right = n_right - advance_right
    return pairs
