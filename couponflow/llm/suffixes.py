"""Order of byte strings by deep-shallow sorting.

Multikey quicksort compares one byte at a time down to a small depth. Strings that still agree are
likely to agree for long, so a blind trie orders them: it stores only the places where strings
branch, and compares each new string once with one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

SHALLOW = 8


def _first_difference(a: bytes, b: bytes) -> int:
    """First place where two different strings of equal length differ, by halving."""
    low, high = 0, len(a)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Branch:
    def __init__(self, place: int, children: dict[int, _Branch | list[int]]):
        self.place, self.children = place, children


def _blind_trie(strings: list[bytes], group: list[int]) -> Iterator[list[int]]:
    root: _Branch | list[int] = [group[0]]
    for i in group[1:]:
        text, node = strings[i], root
        while isinstance(node, _Branch):
            node = node.children.get(text[node.place]) or next(iter(node.children.values()))
        other = strings[node[0]]
        if other == text:
            node.append(i)
            continue
        place, above, node = _first_difference(text, other), None, root
        while isinstance(node, _Branch) and node.place < place:
            above, node = node, node.children[text[node.place]]
        if isinstance(node, _Branch) and node.place == place:
            node.children[text[place]] = [i]
            continue
        branch = _Branch(place, {text[place]: [i], other[place]: node})
        if above is None:
            root = branch
        else:
            above.children[text[above.place]] = branch
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [node.children[byte] for byte in sorted(node.children, reverse=True)]
        else:
            yield node


def equal_runs(strings: list[bytes]) -> Iterator[list[int]]:
    """Indexes of equal strings together, the groups in ascending order. All strings have one length."""
    stack = [(list(range(len(strings))), 0)] if strings else []
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            yield group
        elif depth == min(SHALLOW, len(strings[group[0]])):
            yield from _blind_trie(strings, group)
        else:
            pivot = strings[group[len(group) // 2]][depth]
            more = [i for i in group if strings[i][depth] > pivot]
            less = [i for i in group if strings[i][depth] < pivot]
            if more:
                stack.append((more, depth))
            stack.append(([i for i in group if strings[i][depth] == pivot], depth + 1))
            if less:
                stack.append((less, depth))
