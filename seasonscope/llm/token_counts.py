"""Token counts that follow edits without encoding whole documents again.

The text of a document is cut into leaves of ``LEAF_FRAGMENTS`` short fragments,
always between a word and the white space after it, where no token can reach
across. A segment tree keeps the token count of every leaf and the sums above
them. An edit encodes only the leaves that it touches and their neighbours again,
and corrects the sums on the way to the root. Trees are stored as two arrays beside
the text, so that a later edit goes on from them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seasonscope.llm.bpe import Codec, codec, fragments

LEAF_FRAGMENTS = 64
# An edit replaces the characters from start up to end.
Edit = tuple[int, int, str]


class CountTree:
    """Token counts of one text's leaves and their sums; node 1 is the root."""

    def __init__(self, text: str, own: Codec, ends: np.ndarray | None = None, counts: np.ndarray | None = None):
        """Encode a text, or go on from the leaf ends and leaf counts of a stored tree."""
        self._own = own
        if ends is None or counts is None:
            pieces = fragments(text) or [""]
            leaves = [pieces[at:at + LEAF_FRAGMENTS] for at in range(0, len(pieces), LEAF_FRAGMENTS)]
            ends = np.cumsum([sum(map(len, leaf)) for leaf in leaves])
            counts = np.array([sum(map(len, map(own.__getitem__, leaf))) // 4 for leaf in leaves] if text else [0])
        self.ends = ends
        self.size = 1 << (len(ends) - 1).bit_length()
        self.sums = np.zeros(2 * self.size, dtype=np.int64)
        self.sums[self.size:self.size + len(ends)] = counts
        level = self.size
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2).sum(axis=1)
            level //= 2
        self.text, self.encoded = text, 0

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Ends and token counts of the leaves that hold text, for storing."""
        filled = np.diff(self.ends, prepend=0) > 0
        filled[0] |= not filled.any()
        return self.ends[filled], self.sums[self.size:self.size + len(self.ends)][filled]

    def _around(self, start: int, end: int) -> tuple[int, int]:
        """The leaves an edit touches and the nearest ones on both sides that hold text."""
        last = len(self.ends) - 1
        low = int(np.searchsorted(self.ends, start, side="right"))
        high = min(last, int(np.searchsorted(self.ends, end, side="left")))
        if low:
            low = int(np.searchsorted(self.ends, self.ends[low - 1], side="left"))
        return low, min(last, int(np.searchsorted(self.ends, self.ends[high], side="right")))

    def _set(self, leaf: int, count: int) -> None:
        node = self.size + leaf
        change = count - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2

    def edit(self, edits: list[Edit]) -> None:
        """Apply edits given in character positions of the text as it is now; they must not overlap."""
        regions: list[tuple[int, int, list[Edit]]] = []
        for edit in sorted(edits):
            low, high = self._around(edit[0], edit[1])
            if regions and low <= regions[-1][1]:
                regions[-1] = (regions[-1][0], max(high, regions[-1][1]), [*regions[-1][2], edit])
            else:
                regions.append((low, high, [edit]))
        parts, at = [], 0
        lengths = np.diff(np.r_[0, self.ends])
        for low, high, own in regions:
            begin, end = int(self.ends[low - 1]) if low else 0, int(self.ends[high])
            parts.append(self.text[at:begin])
            new, at = [], begin
            for start, stop, replacement in own:
                new += [self.text[at:start], replacement]
                at = stop
            new = "".join([*new, self.text[at:end]])
            self._set(low, len(self._own.encode(new)) // 4)
            for leaf in range(low + 1, high + 1):
                self._set(leaf, 0)
            lengths[low], lengths[low + 1:high + 1] = len(new), 0
            self.encoded += len(new)
            parts.append(new)
            at = end
        self.text = "".join([*parts, self.text[at:]])
        self.ends = np.cumsum(lengths)


COUNTS = "doc_id bigint, n_tokens bigint, n_tokens_after bigint, n_edits int, n_chars_encoded bigint, leaf_tokens array<int>"
TREES = f"{COUNTS}, leaf_ends array<int>, text string"
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string()]


def _edited(rows: DataFrame, vocabulary: str, edits: Callable[[str], list[Edit]], columns: str) -> DataFrame:
    """Edit the texts of ``rows``: doc_id, text and, where trees are stored, leaf_ends and leaf_tokens."""
    names = [column.split()[0] for column in columns.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            found = []
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            stored = [[None if leaves is None else np.array(leaves) for leaves in column.to_pylist()] for column in batch.columns[2:]]
            for doc_id, text, *tree in zip(batch.column(0).to_pylist(), texts, *stored):
                tree = CountTree(text, own, *tree)
                before, changes = tree.total, edits(text)
                tree.edit(changes)
                ends, counts = tree.leaves()
                row = (doc_id, before, tree.total, len(changes), tree.encoded, counts.astype(np.int32), ends.astype(np.int32), tree.text)
                found.append(row[:len(names)])
            values = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(values, _KINDS)], names=names)
    return rows.mapInArrow(count, columns)


def edited_token_counts(docs: DataFrame, vocabulary: str, edits: Callable[[str], list[Edit]]) -> DataFrame:
    """Token counts of every document before and after the edits that ``edits`` returns for its text.

    Returns doc_id, n_tokens, n_tokens_after, n_edits, n_chars_encoded (characters
    encoded again for the edits) and leaf_tokens (the tree's leaves after them),
    one row per row of ``docs``. Null texts count as empty. Only the columns
    doc_id and text are read.
    """
    return _edited(docs.select("doc_id", "text"), vocabulary, edits, COUNTS)


def token_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The tree of every document, to be stored: as ``edit_trees`` returns it, before any edit."""
    return _edited(docs.select("doc_id", "text"), vocabulary, lambda text: [], TREES)


def edit_trees(trees: DataFrame, vocabulary: str, edits: Callable[[str], list[Edit]]) -> DataFrame:
    """Edit stored trees, encoding only what the edits touch.

    Takes and returns doc_id, text, leaf_ends and leaf_tokens; also returns the
    counts of ``edited_token_counts``. A row whose leaves are null is encoded whole.
    """
    return _edited(trees.select("doc_id", "text", "leaf_ends", "leaf_tokens"), vocabulary, edits, TREES)
