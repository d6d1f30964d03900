"""Phrase counts of one task in a trie over word ids with hash tables as leaves.

Phrases start in one hash table. A table that holds too many of them bursts: a
node takes its place, which branches on the next bits of the word ids and has a
table under each branch. So the trie grows deep only below frequent beginnings,
and counting itself happens in hash tables. When the trie outgrows its budget,
its largest subtrees leave it whole.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

WORD_BITS = 21
MAX_WORDS = 3
BRANCH_BITS = 7
BURST = 30_000


def _size(node) -> int:
    return len(node) if isinstance(node, Counter) else sum(map(_size, node.values()))


class PhraseTrie:
    """Counts of phrases of ``length`` words; a phrase is its word ids packed into one integer."""

    def __init__(self, length: int, burst: int = BURST):
        self.top, self.burst = WORD_BITS * length - BRANCH_BITS, burst
        self.root: Counter | dict = Counter()
        self.size = 0

    def add(self, phrases: np.ndarray) -> None:
        self.root = self._add(self.root, np.sort(phrases), self.top)

    def _add(self, node, phrases: np.ndarray, shift: int):
        """Count sorted phrases below a node that branches at ``shift``; the node, or what takes its place."""
        if isinstance(node, Counter):
            before = len(node)
            node.update(phrases.tolist())
            self.size += len(node) - before
            if shift < 0 or len(node) <= self.burst:
                return node
            table, node = node, defaultdict(Counter)
            for phrase, count in table.items():
                node[phrase >> shift][phrase] = count
            return node
        branches = phrases >> shift
        first = np.flatnonzero(np.diff(branches, prepend=-1))
        for branch, low, high in zip(branches[first].tolist(), first.tolist(), [*first[1:].tolist(), len(phrases)]):
            node[branch] = self._add(node[branch], phrases[low:high], shift - BRANCH_BITS)
        return node

    def take(self, keep: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove subtrees, largest first, until ``keep`` phrases are left; phrases and counts of all removed."""
        taken: list[Counter | dict] = []
        if isinstance(self.root, Counter):
            taken, self.root = [self.root], Counter()
        else:
            left = self.size
            for size, branch in sorted(((_size(node), branch) for branch, node in self.root.items()), reverse=True):
                if left <= keep:
                    break
                taken.append(self.root.pop(branch))
                left -= size
        while taken:
            node = taken.pop()
            if isinstance(node, Counter):
                self.size -= len(node)
                yield np.fromiter(node.keys(), np.int64, len(node)), np.fromiter(node.values(), np.int64, len(node))
            else:
                taken += node.values()
