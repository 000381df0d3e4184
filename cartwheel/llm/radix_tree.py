"""An adaptive radix tree over byte strings.

A node stands for all strings that go on from it; its path holds every byte that
they share there. Up to 16 children are kept as a sorted list, up to 48 behind a
table of 256 small numbers, and more in a table of 256 places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from cartwheel.llm.repeats import common_prefix

LISTED, INDEXED = 16, 48
ABSENT = 255


class Node:
    __slots__ = ("path", "value", "sample", "index", "children", "held")

    def __init__(self, path: bytes, value=None):
        self.path = path
        self.value = self.sample = value
        self.index, self.children, self.held = bytearray(), [], 0

    def child(self, byte: int) -> Node | None:
        if self.held <= LISTED:
            at = self.index.find(byte)
            return self.children[at] if at >= 0 else None
        if self.held <= INDEXED:
            at = self.index[byte]
            return self.children[at] if at != ABSENT else None
        return self.children[byte]

    def add(self, byte: int, child: Node) -> None:
        """Add a child for a new first byte; the node takes its next layout when the present one is full."""
        if self.held == LISTED:
            table = bytearray([ABSENT]) * 256
            for at, key in enumerate(self.index):
                table[key] = at
            self.index = table
        elif self.held == INDEXED:
            self.children = [self.children[at] if at != ABSENT else None for at in self.index]
        if self.held < LISTED:
            at = bisect_left(self.index, byte)
            self.index.insert(at, byte)
            self.children.insert(at, child)
        elif self.held < INDEXED:
            self.index[byte] = self.held
            self.children.append(child)
        else:
            self.children[byte] = child
        self.held += 1

    def ordered(self) -> Iterator[Node]:
        """The children by their first byte."""
        if LISTED < self.held <= INDEXED:
            return (self.children[at] for at in self.index if at != ABSENT)
        return (child for child in self.children if child is not None)

    def cut(self, size: int) -> None:
        """Keep ``size`` bytes of the path here and move the rest below."""
        lower = Node(self.path[size:], self.value)
        lower.sample, lower.index, lower.children, lower.held = self.sample, self.index, self.children, self.held
        self.path, self.value = self.path[:size], None
        self.index, self.children, self.held = bytearray(), [], 0
        self.add(lower.path[0], lower)


def insert(root: Node, key: bytes, value) -> None:
    """Store ``value`` under ``key``. Every node knows the value of one key below it as its sample."""
    node, at = root, 0
    if root.sample is None:
        root.sample = value
    while True:
        if not key.startswith(node.path, at):
            node.cut(common_prefix(node.path, key[at:at + len(node.path)]))
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.add(key[at], Node(key[at:], value))
            return
        node = below
