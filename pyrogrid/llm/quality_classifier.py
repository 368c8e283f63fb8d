"""Quality classifier: attention-based multiple-instance learning on labelled documents.

Only whole documents are labelled, but what makes one bad may be a single passage. So a text is a
bag of passages. Each is encoded by the shapes of its characters; gated attention weighs the
passages; and the weighted mean of their codes is scored. All of it is learned from the documents'
labels. The model is small and is trained on the driver, on a bounded sample of labelled
documents; every passage of every text is scored, in one narrow pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pyrogrid.llm.words import text_chunks

#: Bytes in a passage.
PASSAGE = 1024
#: Labelled documents to learn from, and passages of each, evenly spread if it has more.
SAMPLE_DOCS, SAMPLE_PASSAGES = 4000, 32
#: Sizes of a passage's code and of the attention gates; training steps and their length.
CODE, GATE, STEPS, RATE = 16, 8, 250, 0.02

#: Kinds of characters that passages are described by; all further ones are the last kind.
_SHAPES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",", ";:'\"-()", "!?",
           "#", "$", "%", "&", "*", "|", "<>{}[]=/\\_+@~^`"]
_KINDS = len(_SHAPES) + 1
_KIND_OF = np.full(256, _KINDS - 1, dtype=np.int64)
for _kind, _chars in enumerate(_SHAPES):
    _KIND_OF[list(_chars.encode())] = _kind
_GRAM_SLOTS = 1024
FEATURES = _KINDS * _KINDS + 2


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the rows, and where each row's passages begin; an empty row has one.

    They are the shares of pairs of character kinds, the variety of four-byte runs, and the length.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[row] + (np.arange(len(data)) - offsets[row]) // PASSAGE
    length = np.bincount(passage, minlength=first[-1]).astype(np.float32)
    kinds = _KIND_OF[data]
    same = passage[1:] == passage[:-1]
    pairs = (passage[:-1] * _KINDS + kinds[:-1]) * _KINDS + kinds[1:]
    pairs = np.bincount(pairs[same], minlength=first[-1] * _KINDS * _KINDS).reshape(first[-1], -1)
    seen = np.zeros(first[-1] * _GRAM_SLOTS, dtype=bool)
    if len(data) > 3:
        grams = data[:-3] * np.uint32(0x9E3779B1) + data[1:-2] * np.uint32(0x85EBCA6B) + data[2:-1] * np.uint32(0xC2B2AE35) + data[3:] * np.uint32(0x27D4EB2F)
        seen[passage[:-3] * _GRAM_SLOTS + (grams >> np.uint32(22))] = True
    variety = seen.reshape(first[-1], -1).sum(axis=1)
    expected = _GRAM_SLOTS * (1 - np.exp(-length / _GRAM_SLOTS))
    features = np.hstack([np.sqrt(pairs / np.maximum(length, 1)[:, None]), (variety / np.maximum(expected, 1))[:, None],
                          (np.log1p(length) / np.log1p(PASSAGE))[:, None]])
    return features.astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """A score for bags of passages: ``first[k]:first[k + 1]`` are the passages of bag k."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "encode": draw(0, FEATURES**-0.5, (FEATURES, CODE)), "bias": np.zeros(CODE),
            "tanh": draw(0, CODE**-0.5, (CODE, GATE)), "gate": draw(0, CODE**-0.5, (CODE, GATE)), "attend": draw(0, GATE**-0.5, GATE),
            "score": draw(0, CODE**-0.5, CODE), "prior": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        code = np.tanh(x @ w["encode"] + w["bias"])
        up, gate = np.tanh(code @ w["tanh"]), _sigmoid(code @ w["gate"])
        attention = np.exp(np.clip((up * gate) @ w["attend"], -30, 30))
        attention /= np.repeat(np.add.reduceat(attention, first[:-1]), np.diff(first))
        bags = np.add.reduceat(attention[:, None] * code, first[:-1])
        return code, up, gate, attention, bags, _sigmoid(bags @ w["score"] + w["prior"])

    def predict(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The score of each bag, 0 to 1."""
        return self._forward(x, first)[-1]

    def _gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        code, up, gate, attention, bags, score = self._forward(x, first)
        error = (score - labels) / len(labels)
        of_bag = np.repeat(np.arange(len(labels)), np.diff(first))
        d_bag = (error[:, None] * w["score"])[of_bag]
        d_attention = ((code - bags[of_bag]) * d_bag).sum(axis=1) * attention
        d_up = d_attention[:, None] * w["attend"] * gate * (1 - up**2)
        d_gate = d_attention[:, None] * w["attend"] * up * gate * (1 - gate)
        d_code = (attention[:, None] * d_bag + d_up @ w["tanh"].T + d_gate @ w["gate"].T) * (1 - code**2)
        return {"encode": x.T @ d_code, "bias": d_code.sum(axis=0), "tanh": code.T @ d_up, "gate": code.T @ d_gate,
                "attend": (up * gate).T @ d_attention, "score": bags.T @ error, "prior": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Fit all weights to the bags' labels by Adam on the whole sample."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            for k, slope in self._gradient(x, first, labels).items():
                slope = slope + 1e-4 * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - RATE * change).astype(np.float32)
        return self


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> AttentionModel | None:
    """Learn from ``labels`` (doc_id, quality) of documents that aren't held out.

    The ``sample`` documents with the least hashed ids are used. Of a repeated id, labels are
    averaged and one text is taken. Returns None if nothing is labelled.
    """
    chosen = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg("quality").cast("float").alias("quality"))
    chosen = chosen.filter("quality is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in text_chunks(batch.column("text")):
                x, first = passage_features(data, offsets)
                for a, b in zip(first, first[1:], strict=False):
                    found.append(x[np.unique(np.linspace(a, b - 1, SAMPLE_PASSAGES).astype(int))].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())], ["doc_id", "quality", "x"])

    bags = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    kind = bags.schema["doc_id"].dataType.simpleString()
    bags = bags.mapInArrow(encode, f"doc_id {kind}, quality float, x binary").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("x").alias("x"))
    bags = bags.toArrow().sort_by("doc_id")
    if not len(bags):
        return None
    x = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in bags["x"].to_pylist()]
    return AttentionModel().fit(np.vstack(x), np.cumsum([0, *map(len, x)]), bags["quality"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Add ``score`` to each row of ``docs`` (text, ...): 0 to 1, higher for better documents.

    Null and empty texts are one empty passage. Without a model, every score is 0.5. All columns
    stay; one named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in text_chunks(batch.column("text")):
                bags = passage_features(data, offsets)
                scores.append(shared.value.predict(*bags) if shared.value else np.full(len(offsets) - 1, 0.5))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores), pa.float64())], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
