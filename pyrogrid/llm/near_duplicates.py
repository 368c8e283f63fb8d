"""Near-duplicate documents: an exact Jaccard join of word shingle sets by token-combination prefixes.

Two sets can only be similar if they share a token among the first few of each, in any order that
both follow; with rare tokens first, few sets share one of those by chance. Every text is read
three times, and only small tables are shuffled:

1. Count all shingles of the corpus, as a table of fixed size (``key_counts``).
2. Order each document's shingles by that count and index those of its prefix that occur
   elsewhere. A rare shingle is a key of its own. Of frequent ones, which would lead to long
   lists, small sets index every pair of a prefix longer by one: similar sets share two there.
3. Fetch the whole sets of documents that share a key with another, and compare them.

Documents with equal sets are one node throughout. To find components, not all pairs of a large
group need comparing: each key's documents are first compared with one centre, and then only pairs
that are still in different components, with nothing left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.llm.components import connected_components
from pyrogrid.llm.key_counts import classes_of, count_classes
from pyrogrid.llm.words import SPACED, find_words, mix, shingles, text_chunks
from pyrogrid.session import ensure_checkpoint_dir

#: Words in a shingle, and the least similarity of linked documents, in percent.
WIDTH = 5
PERCENT = 80
#: Shingles are frequent from this class on: 2**10 occurrences.
FREQUENT = 11
#: Sets of up to so many shingles index pairs of frequent ones. Larger sets index them singly, and
#: so do those that are small but can be similar to a larger one.
SMALL_SET = 100

_CLASS_SHIFT = np.uint64(58)


def _sets(batch: pa.RecordBatch, width: int, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """Row, shingle set and node of each row that has words.

    A set is a sorted array; its elements begin with their class, so rare ones come first. The
    node is a hash of the set.
    """
    for row, _, data, offsets in text_chunks(batch.column("text")):
        hashes, first = shingles(find_words(data, offsets, SPACED), width)
        tokens = (classes_of(table, hashes).astype(np.uint64) << _CLASS_SHIFT) | (hashes >> np.uint64(6))
        nodes = []
        sets = []
        for k in range(len(first) - 1):
            found = np.sort(tokens[first[k] : first[k + 1]])
            if len(found):
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
                sets.append((row + k, found))
                nodes.append(found.sum(dtype=np.uint64) + np.uint64(len(found)))
        nodes = mix(np.array(nodes, dtype=np.uint64)).view(np.int64).tolist()
        for (at, found), node in zip(sets, nodes, strict=True):
            yield at, found, node


def _prefix_keys(found: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is indexed, and the place of each: how many tokens surely precede it."""
    n = len(found)
    length = n - (percent * n + 99) // 100 + 1
    classes = found[: length + 1] >> _CLASS_SHIFT
    if classes[-1] < 2:  # all of them occur once in the corpus
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    single = (classes >= 2) & ((classes < FREQUENT) | (100 * n >= percent * SMALL_SET))
    places = np.flatnonzero(single[:length])
    keys = mix(found[places])
    if n <= SMALL_SET:
        frequent = np.flatnonzero(classes >= FREQUENT)
        a, b = np.triu_indices(len(frequent), 1)
        a, b = frequent[a], frequent[b]
        keys = np.concatenate([keys, mix(found[a] * np.uint64(3) + found[b])])
        places = np.concatenate([places, b - 1])
    return keys.view(np.int64), places.astype(np.int32)


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("set_a")), "a")
    with_b = with_a.join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("set_b")), "b")
    return with_b.select("a", "b", "set_a", "set_b").mapInArrow(similar, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Words are runs of anything but white space, with A-Z lower-cased. Two documents are linked if
    ``100 * intersection >= percent * union`` of their sets of ``width``-word shingles; a shorter
    text is one shingle. ``component_id`` is the least ``doc_id`` that links lead to. Documents
    that are null, empty or blank have no shingles and are their own component. Rows without a
    ``doc_id`` take part, but lend a component no id. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def all_shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            yield shingles(find_words(data, offsets, SPACED), width)[0]

    table = count_classes(docs.select("text"), all_shingles)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = len(batch)
            sizes, nodes, keys, places = [0] * rows, [None] * rows, [None] * rows, [None] * rows
            for at, found, node in _sets(batch, width, table.value):
                sizes[at], nodes[at] = len(found), node
                if node not in seen:  # a copy has the same keys
                    seen.add(node)
                    keys[at], places[at] = _prefix_keys(found, percent)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "node", "keys", "places"])

    indexed = docs.mapInArrow(
        index, "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>, places array<int>").checkpoint()

    # Documents of keys that several nodes have, each with the key's centre: the node in which the
    # fewest tokens precede it, as in the text that others were copied from.
    postings = indexed.select("node", F.col("n_shingles").alias("n"), F.explode(F.arrays_zip("keys", "places")).alias("k"))
    postings = postings.select("node", "n", F.col("k.keys").alias("key"), F.col("k.places").alias("place"))
    shared = postings.groupBy("key").agg(
        F.min("node").alias("least"), F.max("node").alias("most"), F.min(F.struct("place", "node", "n")).alias("centre"))
    shared = shared.filter("least < most").select("key", "centre")
    postings = postings.join(shared, "key").distinct().checkpoint()

    def can_be_similar(x: str, y: str) -> str:
        return f"{100 + percent} * least({x}.n - {x}.place, {y}.n - {y}.place) >= {percent} * ({x}.n + {y}.n)"

    members = count_classes(
        postings.select("node").distinct(), lambda batch: iter([mix(batch.column("node").to_numpy().view(np.uint64))]), slot_bits=22)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for _, found, node in _sets(batch, width, table.value):
                if node not in seen and classes_of(members.value, mix(np.array([node]).view(np.uint64)))[0]:
                    seen.add(node)
                    rows.append((node, found.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["node", "tokens"])

    sets = docs.mapInArrow(fetch, "node bigint, tokens binary").dropDuplicates(["node"]).checkpoint()

    to_centre = postings.alias("x").filter("x.node <> x.centre.node").filter(can_be_similar("x", "x.centre"))
    to_centre = to_centre.select(F.col("x.node").alias("a"), F.col("x.centre.node").alias("b")).distinct()
    links = _compare(to_centre, sets, percent).checkpoint()
    labels = connected_components(links)

    # What the centres left apart: each key's nodes outside its centre's component, with all others.
    placed = postings.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_centre = labels.select(F.col("node").alias("c"), F.col("component").alias("main"))
    placed = placed.join(of_centre, F.col("centre.node") == F.col("c"), "left")
    placed = placed.withColumn("main", F.coalesce("main", "centre.node")).select("key", "node", "n", "place", "component", "main").checkpoint()
    apart = placed.filter("component <> main").alias("x").join(placed.alias("y"), F.expr("x.key = y.key and x.component <> y.component"))
    apart = apart.filter(can_be_similar("x", "y")).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    more = _compare(apart, sets, percent).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.unionAll(more))

    rows = indexed.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_first_of_each(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its component; all columns stay.

    Rows that repeat a kept ``doc_id``, or have none, stay as well.
    """
    found = near_duplicate_components(docs, width, percent)
    repeats = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("__repeat")).distinct()
    return docs.join(repeats, docs["doc_id"] == repeats["__repeat"], "left_anti")
