"""A compressed radix trie over byte strings that spills subtrees to disk."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

# What Python takes for a node beside its label, for the end of a string, and for
# each further place.
NODE_BYTES = 300
END_BYTES = 400
PLACE_BYTES = 40


class Copies:
    """What an end node stores of the documents with its text: the smallest id, their
    number, the text's digest and the places that ask for them."""

    __slots__ = ("smallest", "count", "digest", "places")

    def __init__(self, smallest: int | None, count: int, digest: bytes, places: list[int]):
        self.smallest, self.count, self.digest, self.places = smallest, count, digest, places

    def add(self, other: Copies) -> None:
        if self.smallest is None or other.smallest is not None and other.smallest < self.smallest:
            self.smallest = other.smallest
        self.count += other.count
        self.places += other.places

    def held(self) -> int:
        return END_BYTES + PLACE_BYTES * len(self.places)


class _Node:
    __slots__ = ("label", "children", "copies", "spilled")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.copies: Copies | None = None  # of exactly this string
        self.spilled = None


def _shared_length(label: bytes, text: bytes, start: int) -> int:
    """Length of the common prefix of ``label`` and ``text[start:]``."""
    low, high = 0, min(len(label), len(text) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Groups equal byte strings.

    ``add(text, copies)`` files documents under their full byte string;
    ``groups()`` then yields one ``Copies`` for each distinct string.  Edges hold
    whole runs of bytes, so a string costs a few steps however long it is.
    When nodes, labels and ends exceed ``memory_bytes``, the heaviest subtrees move
    to temporary files: later strings that reach such a subtree are appended to
    its file, and ``groups()`` builds each file's own trie in turn.  Without
    ``memory_bytes`` everything is held, and ``held`` says how much that is.
    """

    def __init__(self, memory_bytes: int | None = None):
        self._memory = memory_bytes
        self._root = _Node(b"")
        self.held = 0
        self._spilled: list = []

    def add(self, text: bytes, copies: Copies) -> None:
        node, at = self._root, 0
        while node.spilled is None and at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += NODE_BYTES + len(child.label)
            elif not text.startswith(child.label, at):
                shared = _shared_length(child.label, text, at)
                fork = node.children[text[at]] = _Node(child.label[:shared])
                self.held += NODE_BYTES
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        if node.spilled is not None:
            pickle.dump((text[at:], copies), node.spilled)
            return
        if node.copies is None:
            node.copies = copies
            self.held += copies.held()
        else:
            node.copies.add(copies)
            self.held += PLACE_BYTES * len(copies.places)
        if self._memory is not None and self.held > self._memory:
            self._spill()

    def _weight(self, top: _Node) -> int:
        total, stack = 0, [top]
        while stack:
            node = stack.pop()
            total += NODE_BYTES + len(node.label) + (node.copies.held() if node.copies else 0)
            stack.extend(node.children.values())
        return total

    def _spill(self) -> None:
        """Write out the heaviest subtrees of the first fork until half the
        memory is free.  A single path has no subtree to split off."""
        fork = self._root
        while len(fork.children) == 1 and fork.copies is None:
            fork = next(iter(fork.children.values()))
        if not fork.children or fork.spilled is not None:
            return
        weights = sorted(((self._weight(c), key) for key, c in fork.children.items() if c.spilled is None), reverse=True)
        for weight, key in weights:
            if self.held <= self._memory // 2:
                break
            top = fork.children[key]
            file = tempfile.TemporaryFile()
            for entry in self._strings(top, b""):
                pickle.dump(entry, file)
            top.children, top.copies, top.spilled = {}, None, file
            self._spilled.append(file)
            self.held -= weight - NODE_BYTES - len(top.label)

    @staticmethod
    def _strings(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, Copies]]:
        """Each string at or below ``top``, after ``prefix`` in place of what leads there."""
        stack = [(top, prefix)]
        while stack:
            node, prefix = stack.pop()
            if node.copies is not None:
                yield prefix, node.copies
            stack.extend((c, prefix + c.label) for c in node.children.values())

    def strings(self) -> Iterator[tuple[bytes, Copies]]:
        """Each distinct string with its copies, of a trie that holds everything."""
        return self._strings(self._root, b"")

    def groups(self) -> Iterator[Copies]:
        stack = [self._root]
        while stack:
            node = stack.pop()
            if node.copies is not None:
                yield node.copies
            stack.extend(node.children.values())
        self._root = _Node(b"")
        for file in self._spilled:
            file.seek(0)
            part = PatriciaTrie(self._memory)
            with file:
                while True:
                    try:
                        part.add(*pickle.load(file))
                    except EOFError:
                        break
            yield from part.groups()
