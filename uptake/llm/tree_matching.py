"""Merge the DOM trees of several pages into one wrapper using simple tree matching.

Simple tree matching (Yang, 1991) finds the maximum matching between two trees that preserves node
order and depth. Each page is matched against the current wrapper and unmatched nodes are inserted,
as in the partial tree alignment of Zhai and Liu (2005). Consecutive siblings with the same label,
such as the paragraphs of an article, are treated as a repetition and map to the same slot.

The matching is exact. Pages with identical structure take linear time; where two sibling sequences
differ, the time grows with the product of their lengths.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from uptake.llm.dom import Node


@dataclass(slots=True, eq=False)
class Shape:
    """A group of page nodes that map to one slot, and the shapes of their children."""

    label: str
    nodes: list[Node]
    children: list["Shape"]

    @classmethod
    def of(cls, nodes: list[Node]) -> "Shape":
        """Build a shape from siblings with the same label, collapsing repeated descendants."""
        shapes = [cls(nodes[0].label, nodes, [])]
        for shape in shapes:
            children = [
                c
                for node in shape.nodes
                if not node.is_furniture
                for c in node.children
            ]
            runs = groupby(children, key=lambda child: child.label)
            shape.children = [cls(label, list(run), []) for label, run in runs]
            shapes += shape.children
        return shapes[0]


@dataclass(slots=True, eq=False)
class Slot:
    """A wrapper node that counts how many pages contain each text at its position."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)

    def align(self, page: Node) -> dict[Node, "Slot"]:
        """Merge a page into the wrapper and return a mapping from its nodes to their slots."""
        slots, shape = {}, Shape.of([page])
        queue = [(self, shape, match(self, shape)[1])]
        for slot, shape, matches in queue:
            slots.update(dict.fromkeys(shape.nodes, slot))
            queue += slot._merge(shape, matches)
        return slots

    def _merge(self, shape: Shape, matches: dict) -> list[tuple["Slot", Shape, dict]]:
        """Assign each child shape a matched or new slot and return ``(slot, child, matches)``."""
        aligned, merged, cursor = [], [], 0
        for shape_idx, child in enumerate(shape.children):
            slot_idx, child_matches = matches.get(shape_idx, (None, {}))
            if slot_idx is None:
                merged.append(Slot(child.label))
            else:
                merged += self.children[cursor : slot_idx + 1]
                cursor = slot_idx + 1
            aligned.append((merged[-1], child, child_matches))
        self.children = merged + self.children[cursor:]
        return aligned


def match(slot: Slot, shape: Shape) -> tuple[int, dict]:
    """Return ``(size, matching)`` for the maximum matching of two trees with equal roots.

    The matching maps each matched child index in ``shape`` to the child index in ``slot`` and the
    nested matching of their subtrees.
    """
    # Prune labels missing from the other tree (e.g. a heading with a unique id); they cannot match.
    slots = _traverse_top_down(slot, {node.label for node in _traverse_top_down(shape)})
    forms = _build_forms(
        slots + _traverse_top_down(shape, {node.label for node in slots})
    )
    sizes = _MatchingSizes(forms[slot], forms[shape])
    matched = [(slot, shape, matching := {})]
    for left, right, matches in matched:
        left_indices = [
            idx for idx, child in enumerate(left.children) if child in forms
        ]
        right_indices = [
            idx for idx, child in enumerate(right.children) if child in forms
        ]
        for i, j in sizes.pairs(forms[left].children, forms[right].children):
            matches[right_indices[j]] = (left_indices[i], nested := {})
            matched.append(
                (
                    left.children[left_indices[i]],
                    right.children[right_indices[j]],
                    nested,
                )
            )
    return len(matched), matching


@dataclass(slots=True, eq=False)
class _Form:
    """An interned subtree structure. Equal subtrees share a form and are compared only once."""

    label: str
    children: tuple["_Form", ...]
    size: int


_Row = tuple[_Form, ...]


def _traverse_top_down(
    root: Slot | Shape, labels: set[str] | None = None
) -> list[Slot | Shape]:
    """List nodes in breadth-first order, following only children in ``labels`` if it is given."""
    nodes = [root]
    for node in nodes:
        nodes += [
            child for child in node.children if labels is None or child.label in labels
        ]
    return nodes


def _build_forms(nodes: list[Slot | Shape]) -> dict[Slot | Shape, _Form]:
    """Map each node to its interned form, ignoring children that are not listed after it."""
    forms, interned = {}, {}
    for node in reversed(nodes):
        child_forms = tuple([forms[child] for child in node.children if child in forms])
        if (key := (node.label, child_forms)) not in interned:
            interned[key] = _Form(*key, 1 + sum([form.size for form in child_forms]))
        forms[node] = interned[key]
    return forms


def _group_by_label(forms: Iterable[_Form]) -> dict[str, list[_Form]]:
    groups = defaultdict(list)
    for form in dict.fromkeys(forms):
        groups[form.label].append(form)
    return groups


class _MatchingSizes:
    """Memoized maximum matching sizes for two forms and the descendant pairs they depend on."""

    def __init__(self, left: _Form, right: _Form) -> None:
        self._known = {}
        stack = [(left, right)]
        while stack:
            if stack[-1] in self._known:
                stack.pop()
            else:
                stack += self._measure(*stack[-1])

    def pairs(self, left: _Row, right: _Row) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of a maximum matching between two sibling sequences.

        Earlier positions are preferred. Uses the divide-and-conquer algorithm of Hirschberg (1975)
        to avoid storing the full dynamic programming table.
        """
        stack = [(0, len(left), 0, len(right))]
        while stack:
            i, i_end, j, j_end = stack.pop()
            while i < i_end and j < j_end and left[i] is right[j]:
                yield i, j
                i, j = i + 1, j + 1
            if i == i_end or j == j_end:
                continue
            mid = (j + j_end + 1) // 2
            forward = self._by_prefix(left[i:i_end], right[j:mid])
            if mid < j_end:
                total = (
                    forward
                    + self._by_prefix(left[i:i_end][::-1], right[mid:j_end][::-1])[::-1]
                )
                split = i + int(np.where(total == total.max(), forward, -1).argmax())
                stack += [(split, i_end, mid, j_end), (i, split, j, mid)]
            elif forward[-1]:
                yield i + int(forward.argmax()) - 1, j

    def _measure(self, a: _Form, b: _Form) -> list[tuple[_Form, _Form]]:
        """Cache the matching size of two forms, or return the pairs that must be computed first."""
        # Matching the common prefix of the two sibling sequences is always optimal.
        prefix_len, size = 0, 1
        for left, right in zip(a.children, b.children):
            if left is not right:
                break
            prefix_len = prefix_len + 1
            size = size + left.size
        if (left := a.children[prefix_len:]) and (right := b.children[prefix_len:]):
            by_label = _group_by_label(left)
            required = (
                (other, form) for form in set(right) for other in by_label[form.label]
            )
            if missing := [pair for pair in required if pair not in self._known]:
                return missing
            size += int(self._by_prefix(left, right)[-1])
        self._known[a, b] = size
        return []

    def _by_prefix(self, left: _Row, right: _Row) -> np.ndarray:
        """Return the maximum matching size between ``right`` and each prefix of ``left``."""
        form_ids = {}
        left_ids = np.array([form_ids.setdefault(form, len(form_ids)) for form in left])
        by_label = _group_by_label(form_ids)
        best = np.zeros(len(left) + 1, np.int64)
        for form in right:
            if form.label in by_label:
                gains = np.zeros(len(form_ids), np.int64)
                for candidate in by_label[form.label]:
                    gains[form_ids[candidate]] = self._known[candidate, form]
                match_sizes = best[:-1] + gains[left_ids]
                np.maximum.accumulate(np.maximum(best[1:], match_sizes), out=best[1:])
        return best
