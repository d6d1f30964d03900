"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand next to each other in no vocabulary token can
never end up in one token. Such a pair is a certain cut: the pieces on its two
sides are encoded on their own and their ids joined. Cuts between a word and the
white space after it split a text into short fragments that repeat a great deal,
so their ids are kept; a new fragment is cut further wherever the vocabulary
allows it before the merges run.
"""

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Characters that the tokenizers library counts as white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_FRAGMENTS = re.compile(f"[{SPACE}]*+[^{SPACE}]++|[{SPACE}]++")
# The split pattern of the byte-level vocabularies.
_PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + "]+")
# Fragments whose ids a Python worker keeps in each of two generations.
KEPT_FRAGMENTS = 250_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {byte: chr(byte) for byte in plain}
    for number, byte in enumerate(b for b in range(256) if b not in letters):
        letters[byte] = chr(256 + number)
    return [letters[byte] for byte in range(256)]


def fragments(text: str) -> list[str]:
    """A text cut after every word, where white space follows; joined they are the text again."""
    return _FRAGMENTS.findall(text)


class KeptIds(dict):
    """Ids of text fragments as little-endian 32-bit integers, computed on first use.

    When full, the fragments looked up since the last time stay and the others go.
    """

    def __init__(self):
        super().__init__()
        self._older: dict[str, bytes] = {}

    def __missing__(self, fragment: str) -> bytes:
        if len(self) >= KEPT_FRAGMENTS:
            self._older = dict(self)
            self.clear()
        found = self._older.get(fragment)
        if found is None:
            found = self.compute(fragment)
        self[fragment] = found
        return found

    def compute(self, fragment: str) -> bytes:
        raise NotImplementedError


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class Codec(KeptIds):
    """Encoder and decoder of one byte-level vocabulary."""

    def __init__(self, path: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        alphabet = byte_alphabet()
        self._letters = dict(enumerate(alphabet))
        self._model = tokenizer.model
        self._special = {token.content: token_id for token_id, token in tokenizer.get_added_tokens_decoder().items()}
        self._specials = regex.compile("|".join(map(regex.escape, self._special)) or r"(?!)")
        values = {letter: byte for byte, letter in enumerate(alphabet)}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            self._bytes[token_id] = token.encode() if token in self._special else bytes(values[c] for c in token)
        # Pairs of neighbouring letters inside tokens; every other pair is a certain cut.
        self.inside = {pair for token in vocabulary if token not in self._special for pair in zip(token, token[1:])}

    def compute(self, fragment: str) -> bytes:
        if fragment.lstrip(" ").isalpha() and fragment[1:2] != " ":
            return packed(self._merged(fragment))
        special = self._specials.search(fragment)
        if special:
            before, after = fragment[:special.start()], fragment[special.end():]
            return b"".join([self[before] if before else b"", packed([self._special[special[0]]]), self[after] if after else b""])
        words = _PRE_TOKENS.findall(fragment)
        return packed(self._merged(fragment)) if len(words) == 1 else b"".join(map(self.__getitem__, words))

    def _merged(self, word: str) -> list[int]:
        """Cut a word at every pair of bytes that no token holds and merge each piece on its own."""
        letters = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self._letters)
        cuts = [at for at, pair in enumerate(zip(letters, letters[1:]), 1) if pair not in self.inside]
        if not cuts:
            return [token.id for token in self._model.tokenize(letters)]
        return [token.id for low, high in zip([0, *cuts], [*cuts, len(letters)]) for token in self._model.tokenize(letters[low:high])]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; a special token's string becomes its id."""
        return b"".join(map(self.__getitem__, fragments(text)))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, one for each Python worker."""
    return Codec(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoder(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                encoded = [own.encode(text) for text in pc.fill_null(part.column(1), "").to_pylist()]
                offsets = np.cumsum([0, *map(len, encoded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])
    return encode


def _decoder(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            ids = batch.column(1)
            flat, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            texts = [own.decode(flat[low:high]) for low, high in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])
    return decode


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every whole text, as (doc_id, ids), one row per row of ``docs``.

    Null and empty texts have no ids. Only the columns doc_id and text are read.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoder(vocabulary), "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The text of every list of token ids, as (doc_id, ids, text)."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(vocabulary), "doc_id bigint, ids array<int>, text string")
