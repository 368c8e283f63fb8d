"""Benchmark decontamination: find the documents that contain passages of evaluation items.

An item is cut into windows of consecutive words. A window can only occur in a text if its rarest
word does, so each is filed under that word, by counts over the whole corpus. A text's words are
joined with those few prefix words; the window's place around the word must lie within the text;
then all its words are compared.

The items are the query set: they reach the tasks as index blocks of bounded size, one narrow pass
over the documents each, so documents are never shuffled and the number of items is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.llm.words import ALPHANUMERIC, find_words, text_chunks

#: Words in a window; an item of fewer words is one window.
WINDOW = 10
#: Characters of items in an index block, which takes about 20 times as many bytes.
BLOCK_CHARS = 4_000_000


class _Lookup:
    """Finds 64-bit hashes in a sorted array; most misses cost one read of a small bit table."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` whose value is a key, and which key each is."""
        at = np.flatnonzero(self.present[hashes >> np.uint64(44)])
        key = np.searchsorted(self.keys, hashes[at])
        key[key == len(self.keys)] = 0
        same = self.keys[key] == hashes[at] if len(self.keys) else np.zeros(len(at), dtype=bool)
        return at[same], key[same]


@dataclass(frozen=True)
class _Windows:
    """Distinct windows of a block of items, sorted by their rarest word.

    Windows ``first[k]:first[k + 1]`` have prefix word ``k``, at place ``offset``. ``items`` holds
    each window's items, from ``item_first`` on.
    """

    prefix: _Lookup
    first: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    words: np.ndarray
    items: np.ndarray
    item_first: np.ndarray


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    found = []
    for _, _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets, ALPHANUMERIC)
        found += [words.hashes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]
    return found


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Occurrences of each word of ``vocabulary`` (sorted hashes) in all documents."""
    lookup = docs.sparkSession.sparkContext.broadcast(_Lookup(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                _, key = lookup.value.find(find_words(data, offsets, ALPHANUMERIC).hashes)
                counts += np.bincount(key, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(counts[at], pa.int64())], ["word", "n"])

    totals = np.zeros(len(vocabulary), dtype=np.int64)
    counted = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    for word, n in counted.collect():  # at most the block's vocabulary
        totals[word] = n
    return totals


def _index(item_words: list[np.ndarray], docs: DataFrame, window: int) -> _Windows:
    vocabulary = np.unique(np.concatenate([*item_words, np.zeros(0, np.uint64)]))
    counts = _count_words(docs, vocabulary)
    items_of: dict[tuple[int, ...], set[int]] = {}
    for item, words in enumerate(item_words):
        places = np.searchsorted(vocabulary, words).tolist()
        size = min(window, len(places))
        for start in range(len(places) - size + 1 if size else 0):
            items_of.setdefault(tuple(places[start : start + size]), set()).add(item)
    filed = []
    for places in items_of:
        offset = min(range(len(places)), key=lambda k: (counts[places[k]], places[k]))
        filed.append((places[offset], offset, places))
    filed.sort()
    prefix, first = np.unique(np.array([f[0] for f in filed], dtype=np.int64), return_index=True)
    words = np.zeros((len(filed), window), dtype=np.uint64)
    for k, (_, _, places) in enumerate(filed):
        words[k, : len(places)] = vocabulary[list(places)]
    items = [sorted(items_of[f[2]]) for f in filed]
    return _Windows(
        _Lookup(vocabulary[prefix]), np.append(first, len(filed)), np.array([f[1] for f in filed], dtype=np.int64),
        np.array([len(f[2]) for f in filed], dtype=np.int64), words,
        np.array([x for i in items for x in i], dtype=np.int64), np.cumsum([0, *map(len, items)]))


def _occurrences(hashes: np.ndarray, first: np.ndarray, index: _Windows) -> tuple[np.ndarray, np.ndarray]:
    """Start word and window of every occurrence in rows whose words begin at ``first``."""
    at, key = index.prefix.find(hashes)
    many = index.first[key + 1] - index.first[key]
    window = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(index.first[key], many)
    at = np.repeat(at, many)
    start = at - index.offset[window]
    row = np.searchsorted(first, at, side="right") - 1
    fits = (start >= first[row]) & (start + index.length[window] <= first[row + 1])
    start, window = start[fits], window[fits]
    for k in range(index.words.shape[1]):
        inside = index.length[window] > k
        same = ~inside
        same[inside] = hashes[start[inside] + k] == index.words[window[inside], k]
        start, window = start[same], window[same]
    return start, window


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to each row of ``docs`` (text, ...).

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased. ``hits`` are the stretches of words, from 0, end exclusive, that windows of
    ``benchmark`` (item_id, text) cover; ``items`` are those windows' item ids as strings, each
    once. Null or empty texts have no words, and such items no windows. An item without an id has
    the empty string as its id. All columns stay; those with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    found = docs.drop("n_words", "hits", "items").selectExpr(
        "*", "0L n_words", "cast(array() as array<struct<start: bigint, end: bigint>>) hits", "cast(array() as array<string>) items")

    for block in range(blocks):
        items = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks() if len(items) else pa.array([], pa.string())
        index = spark.sparkContext.broadcast((ids, _index(_item_words(texts), docs, window)))

        def mark(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            ids, windows = index.value
            for batch in batches:
                n_words, hits, items = [], batch.column("hits").to_pylist(), [set(x) for x in batch.column("items").to_pylist()]
                for row, _, data, offsets in text_chunks(batch.column("text")):
                    words = find_words(data, offsets, ALPHANUMERIC)
                    n_words += np.diff(words.first).tolist()
                    starts, which = _occurrences(words.hashes, words.first, windows)
                    rows = np.searchsorted(words.first, starts, side="right") - 1
                    for k in np.unique(rows).tolist():
                        here = rows == k
                        covered = np.zeros(words.first[k + 1] - words.first[k] + 2, dtype=np.int64)
                        np.add.at(covered, starts[here] - words.first[k] + 1, 1)
                        np.add.at(covered, starts[here] - words.first[k] + 1 + windows.length[which[here]], -1)
                        for hit in hits[row + k]:
                            covered[hit["start"] + 1] += 1
                            covered[hit["end"] + 1] -= 1
                        edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0)).tolist()
                        hits[row + k] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                        for w in np.unique(which[here]):
                            items[row + k].update(ids[i] for i in windows.items[windows.item_first[w] : windows.item_first[w + 1]])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-3], pa.array(n_words, pa.int64()),
                     pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))], batch.schema.names)

        found = found.mapInArrow(mark, found.schema)
    return found
