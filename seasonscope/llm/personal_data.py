"""Personal data in documents: patterns, and a skip-chain random field that follows repeats.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. A
later mention is often cut short or written in another way: the name part of an
address, the last digits of a number. A conditional random field labels the
tokens that look like identifiers. Besides its neighbours, each token is tied to
the next token of the document that shares its key (the same letters and digits,
name part or last digits), and loopy message passing carries what is known about
one mention to the others. Its spans are added to those of the patterns, which
always stay.

The weights are learned by pseudo-likelihood from the pattern matches of a
bounded sample of documents.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Documents whose pattern matches the weights are learned from, and their greatest length in characters.
SAMPLE_DOCUMENTS = 400
SAMPLE_LENGTH = 20_000
CERTAIN = 0.9
SWEEPS = 8
# How much two tied tokens favour one label before anything is learned.
TIE = 8.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\s,;:!?\"'<>|]*[0-9@][^\s,;:!?\"'<>|]*")
_PLAIN = re.compile(r"[^A-Za-z0-9]+")
_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    return sum(doubled[::2] + [d * 2 - 9 * (d > 4) for d in doubled[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Pattern matches as (kind number, start, end), by kind and then start; time grows with the text."""
    if not _MARK.search(text):
        return []
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = at - (len(name) - len(name.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def masks(text: str) -> list[tuple[int, int, str]]:
    """Edits that replace every pattern match by the name of its kind; of overlapping matches the first counts."""
    edits, free = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in pattern_spans(text)):
        if start >= free:
            edits.append((start, end, f"[{KINDS[kind].upper()}]"))
            free = end
    return edits


class Tokens:
    """The identifier-like tokens of a text, their features, known labels and ties."""

    def __init__(self, text: str, spans: list[Span]):
        names = {text[s:e].split("@")[0].lower() for k, s, e in spans if k == 0}
        places = [match.span() for match in _TOKEN.finditer(text)]
        if names:  # a name part without digits is a mention too
            known = re.compile(r"(?<![\w.])(?:" + "|".join(map(re.escape, sorted(names))) + r")(?![\w@])", re.IGNORECASE)
            places = sorted({*places, *(match.span() for match in known.finditer(text))})
        self.places = [(s, s + len(text[s:e].rstrip(".)"))) for s, e in places]
        self.labels = np.zeros(len(places), dtype=np.int64)
        order = sorted((s, e, k + 1) for k, s, e in spans)
        at = 0
        for row, (start, end) in enumerate(self.places):
            while at < len(order) and order[at][1] <= start:
                at += 1
            if at < len(order) and order[at][0] < end:
                self.labels[row] = order[at][2]
        words = [text[s:e] for s, e in self.places]
        self.features = np.array([self._describe(word) for word in words], dtype=float).reshape(len(words), N_FEATURES)
        self.near = [(i, i + 1) for i in range(len(places) - 1) if self.places[i + 1][0] - self.places[i][1] < 3]
        self.ties, last = [], {}
        keys = [self._keys(word) for word in words]
        known = {key for own, label in zip(keys, self.labels) if label for key in own}
        self.mentions = np.array([bool(own & known) for own in keys], dtype=bool)  # share a key with a pattern match
        for row, own in enumerate(keys):
            for key in own:
                if key in last and last[key] != row:
                    self.ties.append((last[key], row))
                last[key] = row

    @staticmethod
    def _describe(word: str) -> list[float]:
        digits, letters = sum(map(str.isdigit, word)), sum(map(str.isalpha, word))
        return [1, "@" in word, "@" in word and "." in word.split("@")[-1], word.startswith("+"), "(" in word, word.count(".") == 3,
                word.count("-") > 0, digits < 3, 3 <= digits < 6, 6 <= digits < 13, digits >= 13, letters > 0, letters > digits, "=" in word]

    @staticmethod
    def _keys(word: str) -> set[str]:
        """What makes another token a likely mention of the same thing."""
        digits = _DIGITS.sub("", word)
        keys = {_PLAIN.sub("", word.split("@")[0]).lower()}
        if len(digits) >= 7:
            keys.add(digits[-7:])
        return {key for key in keys if len(key) >= 5}


N_FEATURES = 14
N_LABELS = len(KINDS) + 1


class SkipChainField:
    """Weights of token features, of neighbouring labels and of labels of tied tokens."""

    def __init__(self):
        self.token = np.zeros((N_FEATURES, N_LABELS))
        self.near = np.zeros((N_LABELS, N_LABELS))
        self.tie = TIE * np.eye(N_LABELS)

    def fit(self, documents: list[Tokens], steps: int = 200) -> "SkipChainField":
        """Gradient ascent on the probability of each label given its token and the linked labels."""
        documents = [d for d in documents if len(d.places)]
        if not documents:
            self.token[0, 0] = 5.0
            return self
        base = np.cumsum([0, *(len(d.places) for d in documents)])
        x, y = np.concatenate([d.features for d in documents]), np.concatenate([d.labels for d in documents])
        links = [np.array([(i + b, j + b) for d, b in zip(documents, base) for i, j in getattr(d, name)]).reshape(-1, 2).astype(int)
                 for name in ("near", "ties")]
        truth = np.eye(N_LABELS)[y]
        prior = self.tie.copy()
        for _ in range(steps):
            logits = x @ self.token
            for (i, j), weight in zip((pair.T for pair in links), (self.near, self.tie)):
                np.add.at(logits, i, weight[:, y[j]].T)
                np.add.at(logits, j, weight[y[i]])
            logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = truth - logits / logits.sum(axis=1, keepdims=True)
            self.token += 0.5 * (x.T @ error / len(x) * 10 - 0.002 * self.token)
            for (i, j), name, start in zip((pair.T for pair in links), ("near", "tie"), (0.0, prior)):
                weight = getattr(self, name)
                slope = (error[i].T @ truth[j] + truth[i].T @ error[j]) / len(x) * 10
                setattr(self, name, weight + 0.5 * (slope - 0.002 * (weight - start)))
        return self

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Label probabilities of every token after loopy message passing; pattern matches are fixed."""
        own = tokens.features @ self.token
        known = tokens.labels > 0
        own[known] = np.where(np.eye(N_LABELS)[tokens.labels[known]] > 0, 0.0, -50.0)
        pairs = np.array([*tokens.near, *tokens.ties], dtype=int).reshape(-1, 2)
        weight = np.concatenate([np.repeat(self.near[None], len(tokens.near), 0), np.repeat(self.tie[None], len(tokens.ties), 0)])
        source = np.r_[pairs[:, 0], pairs[:, 1]]
        target = np.r_[pairs[:, 1], pairs[:, 0]]
        weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(pairs)) + len(pairs), np.arange(len(pairs))]
        message = np.zeros((len(source), N_LABELS))
        for _ in range(SWEEPS):
            belief = own.copy()
            np.add.at(belief, target, message)
            sent = (belief[source] - message[back])[:, :, None] + weight
            top = sent.max(axis=1, keepdims=True)
            message = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            message -= message.max(axis=1, keepdims=True)
        belief = own.copy()
        np.add.at(belief, target, message)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def added_spans(self, text: str, spans: list[Span]) -> list[Span]:
        """Further mentions of what the patterns found in the same document."""
        if not spans:
            return []
        tokens = Tokens(text, spans)
        if not (tokens.mentions & (tokens.labels == 0)).any():
            return []
        chance = self.marginals(tokens)
        best = chance.argmax(axis=1)
        return [(int(kind) - 1, *place) for place, label, kind, row, mention
                in zip(tokens.places, tokens.labels, best, chance, tokens.mentions)
                if mention and not label and kind and row[kind] >= CERTAIN]


def train(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Learn the field from the pattern matches of at most ``documents`` texts, the first in hash order."""
    usable = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]") & (F.length("text") <= SAMPLE_LENGTH))
    # Ids are chosen first, so that no task sends texts that are not in the sample.
    chosen = usable.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = usable.join(F.broadcast(chosen.distinct()), "doc_id").orderBy("doc_id", "text").collect()
    return SkipChainField().fit([Tokens(row.text, pattern_spans(row.text)) for row in sample])


SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def _finder(field: SkipChainField) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in pc.fill_null(batch.column(batch.schema.get_field_index("text")), "").to_pylist():
                spans = pattern_spans(text)
                more = field.added_spans(text, spans)
                found.append([{"kind": KINDS[k], "start": s, "end": e, "by_pattern": own} for k, s, e, own in
                              sorted([*((*span, True) for span in spans), *((*span, False) for span in more)])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "spans"])
    return find


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and whether a pattern found it.

    Spans are sorted by kind as in ``KINDS``, then by start. Null and empty
    texts have none. Rows and other columns stay; a column named spans is replaced.
    """
    docs = docs.drop("spans")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_finder(field), f"{columns}, spans {SPANS}")


def redact(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Replace all personal data in ``text`` by the name of its kind, as in ``[EMAIL]``.

    Other columns and null texts stay as they are. Of overlapping spans the one
    that starts first is replaced, and with it what it covers of the others.
    """
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = []
            for text in batch.column(at).to_pylist():
                spans = pattern_spans(text or "")
                parts, free = [], 0
                for start, end, kind in sorted((s, e, k) for k, s, e in [*spans, *field.added_spans(text or "", spans)]):
                    if start >= free:
                        parts += [text[free:start], f"[{KINDS[kind].upper()}]"]
                    free = max(free, end)
                texts.append("".join([*parts, text[free:]]) if spans else text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]],
                                             names=batch.schema.names)
    return docs.mapInArrow(cover, docs.schema)
