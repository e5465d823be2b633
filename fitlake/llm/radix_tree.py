"""An adaptive radix tree over byte strings.

Each node holds the bytes that all its keys share (path compression) and
keeps its children in a layout that grows with their number.  Keys may be
prefixes of other keys and may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator


class Sparse:
    """Up to 16 children, found by searching their bytes."""

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Sparse | Indexed:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == 16:
            return Indexed(self).put(byte, node)
        self.bytes.append(byte)
        self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, found through a place for each byte."""

    def __init__(self, smaller: Sparse) -> None:
        self.place, self.nodes = bytearray(b"\xff" * 256), list(smaller.nodes)
        for at, byte in enumerate(smaller.bytes):
            self.place[byte] = at

    def get(self, byte: int) -> Node | None:
        at = self.place[byte]
        return None if at == 255 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Indexed | Full:
        at = self.place[byte]
        if at != 255:
            self.nodes[at] = node
            return self
        if len(self.nodes) == 48:
            return Full(self).put(byte, node)
        self.place[byte] = len(self.nodes)
        self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Full:
    """A child for every byte."""

    def __init__(self, smaller: Indexed) -> None:
        self.nodes: list[Node | None] = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """``path``: the bytes below the one that leads here.  ``values``: what
    was inserted under keys that end here.  ``sample``: what was inserted
    here or below first."""

    __slots__ = ("path", "children", "values", "sample", "found")

    def __init__(self, path: bytes, sample: object) -> None:
        self.path, self.children, self.values, self.sample, self.found = path, Sparse(), [], sample, None


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"", None)

    def insert(self, key: bytes, value: object) -> None:
        above, node, at = None, self.root, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = next((k for k, byte in enumerate(path) if at + k == len(key) or key[at + k] != byte), len(path))
                upper = Node(path[:same], node.sample)
                node.path = path[same + 1 :]
                upper.children = upper.children.put(path[same], node)
                above.children = above.children.put(key[at - 1], upper)
                node, path = upper, upper.path
            at += len(path)
            if at == len(key):
                if node.sample is None:
                    node.sample = value
                node.values.append(value)
                return
            child = node.children.get(key[at])
            if child is None:
                child = Node(key[at + 1 :], value)
                child.values.append(value)
                node.children = node.children.put(key[at], child)
                return
            above, node, at = node, child, at + 1

    def nodes(self) -> Iterator[tuple[Node, int, int]]:
        """Every node after the one above it, with the number of key bytes at
        the end of the node above (-1 for the root) and at its own end."""
        stack = [(self.root, -1, 0)]
        while stack:
            node, above, end = stack.pop()
            yield node, above, end
            stack.extend((child, end, end + 1 + len(child.path)) for child in node.children)
