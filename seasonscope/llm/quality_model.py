"""Document quality by attention over passages, learned from document labels.

A document is a bag of passages of up to ``PASSAGE_BYTES`` bytes. Each passage is
described by the mix of its character kinds, how they follow each other and how
often its words repeat. A gated attention network weighs the passages: only the
document has a label, and the weights that make the labelled documents come out
right are learned with the encoder. The weighted passage representation is
scored by a logistic layer.

The network has a few thousand weights and is fitted on a bounded sample of
labelled documents; scoring runs over all documents in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.wordhash import hashed_words

PASSAGE_BYTES = 1000
# Labelled documents of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 1500
KEEP_FROM = 0.3
HIDDEN = 16
ATTENTION = 8
STEPS = 300

# Kinds of bytes: space, line break, lower case, upper case, digit, accented, sentence mark, table mark, other sign.
_KINDS = np.full(256, 8, dtype=np.int64)
_KINDS[[32, 9]] = 0
_KINDS[[10, 13]] = 1
_KINDS[ord("a"):ord("z") + 1] = 2
_KINDS[ord("A"):ord("Z") + 1] = 3
_KINDS[ord("0"):ord("9") + 1] = 4
_KINDS[128:] = 5
_KINDS[list(b".,;:'\"?()-")] = 6
_KINDS[list(b"|\\/_=")] = 7
N_KINDS = 9
FEATURES = N_KINDS * N_KINDS + 4


def passages(texts: pa.Array) -> Iterator[np.ndarray]:
    """The feature rows of each text's passages; a text without bytes has one row of zeros."""
    for low, high, words in hashed_words(texts, lowered=True):
        sizes = np.diff(words.offsets)
        counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
        ends = np.cumsum(counts)
        total = int(ends[-1])
        text = np.repeat(np.arange(high - low), sizes)
        passage = (ends - counts)[text] + (np.arange(len(text)) - words.offsets[:-1][text]) // PASSAGE_BYTES
        kinds = _KINDS[words.data]
        pairs = (passage[1:] * N_KINDS ** 2 + kinds[:-1] * N_KINDS + kinds[1:])[text[1:] == text[:-1]]
        pairs = np.bincount(pairs, minlength=total * N_KINDS ** 2).reshape(total, -1).astype(np.float32)
        pairs /= np.maximum(1, pairs.sum(axis=1, keepdims=True))
        found = np.zeros((total, FEATURES), dtype=np.float32)
        found[:, :N_KINDS ** 2] = np.sqrt(pairs)
        if len(words.hashes):
            home = passage[words.starts]
            n = np.maximum(1, np.bincount(home, minlength=total))
            again = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (home[1:] == home[:-1])]
            order = np.lexsort((words.hashes, home))
            seen = np.r_[False, (words.hashes[order][1:] == words.hashes[order][:-1]) & (home[order][1:] == home[order][:-1])]
            found[:, -4] = np.bincount(home, again, total) / n
            found[:, -3] = np.bincount(home[order], seen, total) / n
            found[:, -2] = np.bincount(home, words.ends - words.starts, total) / n / 10
            found[:, -1] = np.log1p(n) / 5
        for begin, end in zip(ends - counts, ends):
            yield found[begin:end]


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the document layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    shift: float = 0.0

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(rows)]))
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["focus"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (t * g) @ w["attend"]
        raw = np.exp(raw - np.maximum.reduceat(raw, first)[bag])
        share = raw / np.add.reduceat(raw, first)[bag]
        z = np.add.reduceat(share[:, None] * h, first)
        return {"bag": bag, "x": x, "h": h, "t": t, "g": g, "share": share, "z": z, "logit": z @ w["out"] + w["out_bias"]}

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.forward(rows, first)["logit"] + self.shift, -30, 30)))


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, positive_share: float | None = None) -> AttentionModel:
    """Fit the network by gradient descent on bags of passage features with one label each.

    ``positive_share`` is the share of label 1 among all labelled documents,
    where the sample's classes are balanced.
    """
    random = np.random.Generator(np.random.PCG64(11))
    if not bags:
        bags, labels = [np.zeros((1, FEATURES), np.float32)] * 2, np.array([0, 1])
    rows, sizes = np.concatenate(bags).astype(np.float64), np.array([len(b) for b in bags])
    first = np.cumsum(sizes) - sizes
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "focus": (HIDDEN, ATTENTION),
              "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "out": (HIDDEN,), "out_bias": (1,)}
    weights = {name: random.normal(0, 0.5 / np.sqrt(shape[0]), shape) for name, shape in shapes.items()}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.02, weights)
    moved = {name: (np.zeros(shape), np.zeros(shape)) for name, shape in shapes.items()}
    for step in range(1, steps + 1):
        f, w = model.forward(rows, first), model.weights
        error = (1 / (1 + np.exp(-f["logit"])) - labels) / len(labels)
        d_z = error[:, None] * w["out"]
        d_share = (f["h"] * d_z[f["bag"]]).sum(axis=1)
        d_raw = f["share"] * (d_share - np.add.reduceat(f["share"] * d_share, first)[f["bag"]])
        d_t = d_raw[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
        d_g = d_raw[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        d_h = f["share"][:, None] * d_z[f["bag"]] + d_t @ w["focus"].T + d_g @ w["gate"].T
        d_e = d_h * (1 - f["h"] ** 2)
        slopes = {"encode": f["x"].T @ d_e, "encode_bias": d_e.sum(axis=0), "focus": f["h"].T @ d_t, "gate": f["h"].T @ d_g,
                  "attend": (f["t"] * f["g"]).T @ d_raw, "out": f["z"].T @ error, "out_bias": error.sum(keepdims=True)}
        for name, slope in slopes.items():
            slope = slope + 1e-4 * w[name]
            first_moment, second_moment = moved[name]
            first_moment += 0.1 * (slope - first_moment)
            second_moment += 0.001 * (slope ** 2 - second_moment)
            w[name] -= 0.02 * first_moment / (1 - 0.9 ** step) / (np.sqrt(second_moment / (1 - 0.999 ** step)) + 1e-8)
    if positive_share is not None and 0 < labels.mean() < 1:
        inside = lambda p: np.log(p / (1 - p))
        model.shift = float(inside(np.clip(positive_share, 1e-3, 1 - 1e-3)) - inside(labels.mean()))
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [found.tobytes() for found in passages(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(rows, pa.binary())], names=["label", "rows"])


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> AttentionModel:
    """Fit the model on at most ``per_class`` labelled documents of each label.

    ``labels`` has doc_id and label (0 or 1). The sample is the documents whose
    ids come first in hash order, so it does not depend on the partitioning.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    sample = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = part if sample is None else sample.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
            .mapInArrow(_bags, "label int, rows binary").collect())
    rows.sort(key=lambda row: (row.label, bytes(row.rows)))
    bags = [np.frombuffer(row.rows, np.float32).reshape(-1, FEATURES) for row in rows]
    total = sum(counts.values())
    return fit(bags, np.array([row.label for row in rows], dtype=float),
               positive_share=counts.get(1, 0) / total if total else None)


def _scored(model: AttentionModel, bags: list[np.ndarray]) -> list[float]:
    if not bags:
        return []
    sizes = np.array([len(bag) for bag in bags])
    return np.round(model.scores(np.concatenate(bags), np.cumsum(sizes) - sizes), 9).tolist()


def scores(model: AttentionModel, text: str = "text") -> Column:
    """The quality of the text in a column, from 0 to 1; higher is better.

    A null text counts as empty and is scored as such. A score depends on its
    own text alone, not on the rows around it.
    """
    def score(texts: pa.Array) -> pa.Array:
        found: list[float] = []
        bags: list[np.ndarray] = []
        for bag in passages(texts):
            bags.append(bag)
            if len(bags) == 500:
                found += _scored(model, bags)
                bags = []
        return pa.array(found + _scored(model, bags), pa.float64())
    return F.arrow_udf(score, "double")(text)


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``quality_score`` to every document (see ``scores``).

    Rows and other columns stay; a column named quality_score is replaced.
    """
    return docs.withColumn("quality_score", scores(model))
