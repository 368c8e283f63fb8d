"""Line dedup across a corpus: drop lines that repeat an earlier one but for one word.

Words stand between white space; in scripts without spaces every character is one. A word that makes up
much of its line says something new, so lines only count as near if the words that differ are a small part.

Two lines are an edit of one word apart if deleting one word from either, at the same place, or
from the longer, leaves the same words. So each line's hash and those of all its variants with a
word deleted are keys, and an equal key finds every near line without comparing pairs: of each
key, only the earliest line matters.

Most lines have no near line, and need no variants. One edit leaves the first or the last half of a
line as it was, so halves are counted first, in a table of fixed size, and only lines with a half
that occurs elsewhere go on. Their keys are counted in the same way before any becomes a row. That
leaves out no near line, as the tables never count too low.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.llm.key_counts import classes_of, count_classes, keep_members
from pyrogrid.llm.words import SPACED, find_words, mix, powers, text_chunks, unspaced_characters
from pyrogrid.session import ensure_checkpoint_dir

#: Lines of fewer characters, white space aside, are never dropped.
LEAST_CHARS = 15
#: A word that differs between near lines is at most one part in so many of its line's characters.
CHANGED_PART = 5
#: Words as ``find_words`` and ``unspaced_characters`` see them.
_WORD = re.compile("[\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u3000-\u9fff]|[^\\x20\\x09-\\x0d\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u3000-\u9fff]+")

_SAME_PLACE = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class _Lines:
    """Lines of at least ``LEAST_CHARS`` characters: their row and number in it, first word and length.

    ``sums`` and ``chars`` are running totals over all words, of hashes and of characters.
    """

    row: np.ndarray
    number: np.ndarray
    first: np.ndarray
    length: np.ndarray
    sums: np.ndarray
    chars: np.ndarray

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Order-sensitive sums of the words from ``start`` to ``end``, as if they stood at place 0."""
        return (self.sums[end] - self.sums[start]) * powers(len(self.sums), inverse=True)[start]

    def whole(self) -> np.ndarray:
        """A hash of each line."""
        return mix(self.part(self.first, self.first + self.length) + self.length.astype(np.uint64))

    def halves(self) -> list[np.ndarray]:
        """Hashes of each line's halves; a line and one that is a word longer have a size in common."""
        found = []
        for size in (self.length // 2, (self.length - 1) // 2):
            end = self.first + self.length
            found += [mix(self.part(self.first, self.first + size) * np.uint64(2) + size.astype(np.uint64)),
                      mix(self.part(end - size, end) * np.uint64(2) - size.astype(np.uint64))]
        return found

    def near_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, key and role of every key that near lines share.

        Keys of role 0 are a line without one word, together with its place; lines that have one in
        common differ in that word. Role 1 is a whole line, and role 2 a line without one word
        wherever it stood; one of each makes the second line a word longer.
        """
        every = np.arange(len(self.length))
        line = np.repeat(every, self.length)
        place = np.arange(len(line)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        word = self.first[line] + place
        size = self.chars[self.first + self.length] - self.chars[self.first]
        small = CHANGED_PART * (self.chars[word + 1] - self.chars[word]) <= size[line]
        line, place = line[small], place[small]
        first, length = self.first[line], self.length[line]
        rest = self.sums[first + place] - self.sums[first]
        inverse = powers(len(self.sums) + 1, inverse=True)
        rest = rest * inverse[first] + (self.sums[first + length] - self.sums[first + place + 1]) * inverse[first + 1]
        less = mix(rest + (length - 1).astype(np.uint64))
        same = mix(less + _SAME_PLACE * (place + 1).astype(np.uint64))
        return (np.concatenate([line, every, line]), np.concatenate([same, self.whole(), less]),
                np.repeat(np.arange(3, dtype=np.int32), [len(line), len(every), len(line)]))


def _find_lines(data: np.ndarray, offsets: np.ndarray) -> _Lines:
    words = find_words(data, offsets, SPACED, unspaced_characters(data))
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(offsets, words.starts, side="right") - 1
    before = np.searchsorted(breaks, words.starts)
    line = row + before  # grows with every break and every row
    first = np.flatnonzero(np.diff(line, prepend=-1))
    length = np.diff(first, append=len(line))
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((SPACED[data] != 0) & (data & 0xC0 != 0x80), out=chars[1:])  # each character's first byte
    chars = np.append(chars[words.starts], chars[-1])
    keep = chars[first + length] - chars[first] >= LEAST_CHARS
    first, length = first[keep], length[keep]
    row = row[first]
    sums = np.zeros(len(line) + 1, dtype=np.uint64)
    np.cumsum(words.hashes * powers(len(line)), out=sums[1:])
    return _Lines(row, before[first] - np.searchsorted(breaks, offsets)[row], first, length, sums, chars)


def _one_word_apart(x: list[str], y: list[str]) -> bool:
    """Whether the word lists are equal, or one insertion, deletion or exchange of a small word apart."""
    most_x, most_y = (sum(map(len, words)) / CHANGED_PART for words in (x, y))
    same = 0
    while same < min(len(x), len(y)) and x[same] == y[same]:
        same += 1
    x, y = x[same:], y[same:]
    small_x, small_y = not x or len(x[0]) <= most_x, not y or len(y[0]) <= most_y
    return x == y or (small_x and x[1:] == y) or (small_y and x == y[1:]) or (small_x and small_y and x[1:] == y[1:])


def _near_pairs(pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (whole, text, near_text, ...) whose texts really are one word apart."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def split(text: str) -> list[str]:
            return _WORD.findall(text.encode().lower().decode())

        for batch in batches:
            texts = zip(batch.column("text").to_pylist(), batch.column("near_text").to_pylist(), strict=True)
            yield batch.filter(pa.array([_one_word_apart(split(x), split(y)) for x, y in texts], pa.bool_()))

    return pairs.mapInArrow(near, pairs.schema)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, lines): numbers, from 0, of lines that repeat an earlier one, per document.

    ``docs`` are doc_id, version and text; the two ids together name a text. Earlier means a smaller
    doc_id, or the same text further up.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def halves(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            lines = _find_lines(data, offsets)
            a, b, c, d = lines.halves()
            even = lines.length % 2 == 0  # else both sizes are the same
            yield np.concatenate([a, b, c[even], d[even]])

    table = count_classes(docs.select("text"), halves)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch.column("text")):
                lines = _find_lines(data, offsets)
                shared = np.flatnonzero(np.max([classes_of(table.value, h) for h in lines.halves()], axis=0) > 1)
                whole = lines.whole().view(np.int64)[shared].tolist()
                texts = [None] * len(shared)
                for k, (line, key) in enumerate(zip(shared.tolist(), whole, strict=True)):
                    if key in seen:
                        continue
                    seen.add(key)
                    at = lines.row[line]
                    text = data[offsets[at] : offsets[at + 1]].tobytes().split(b"\n", lines.number[line] + 1)[lines.number[line]]
                    texts[k] = text.decode()
                rows = pa.array(lines.row[shared] + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("version").take(rows), pa.array(lines.number[shared], pa.int32()),
                     pa.array(whole, pa.int64()), pa.array(texts, pa.string())],
                    ["doc_id", "version", "line", "whole", "text"])

    lines = docs.filter("doc_id is not null").mapInArrow(
        emit, "doc_id bigint, version bigint, line int, whole bigint, text string").checkpoint()

    # Equal lines are one from here on, which stands where the first of them does.
    earliest = lines.groupBy("whole").agg(F.min(F.struct("doc_id", "version", "line")).alias("first"))
    distinct = lines.filter("text is not null").dropDuplicates(["whole"]).join(earliest, "whole").checkpoint()

    def all_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            yield _find_lines(data, offsets).near_keys()[1]

    key_table = count_classes(distinct.select("text"), all_keys)

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch.column("text")):
                lines = _find_lines(data, offsets)
                line, keys, roles = lines.near_keys()
                shared = classes_of(key_table.value, keys) > 1
                rows = batch.select(["whole", "first"]).take(pa.array(lines.row[line[shared]] + row))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(keys[shared].view(np.int64)), pa.array(roles[shared])], ["whole", "first", "key", "role"])

    keyed = distinct.select("whole", "first", "text").mapInArrow(
        emit_keys, "whole bigint, first struct<doc_id: bigint, version: bigint, line: int>, key bigint, role int")
    entry = F.struct("first", "whole")
    firsts = keyed.groupBy("key").agg(
        F.min("whole").alias("low"), F.max("whole").alias("high"), *[F.min(F.when(F.col("role") == r, entry)).alias(f"of_{r}") for r in range(3)])
    near = keyed.join(firsts.filter("low < high").drop("low", "high"), "key")
    near = near.withColumn("near", F.when(F.col("role") == 0, F.col("of_0")).when(F.col("role") == 1, F.col("of_2")).otherwise(F.col("of_1")))
    near = near.filter("near.first < first").groupBy("whole").agg(F.min("near").alias("near"))
    near = near.select("whole", "near.first", F.col("near.whole").alias("near_whole")).checkpoint()
    texts = keep_members(distinct.select("whole", "text"), "whole", near.select("whole").unionAll(near.select("near_whole")))
    pairs = near.join(texts, "whole").join(texts.select(F.col("whole").alias("near_whole"), F.col("text").alias("near_text")), "near_whole")
    near = _near_pairs(pairs.select("whole", "first", "text", "near_text")).select("whole", F.col("first").alias("near"))

    repeats = lines.select("doc_id", "version", "line", "whole").join(earliest, "whole").join(near, "whole", "left")
    repeats = repeats.filter(F.struct("doc_id", "version", "line") > F.least("first", F.coalesce("near", "first")))
    return repeats.groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated lines taken out of ``text``, and ``n_dropped`` lines.

    Lines end at newlines; A-Z and a-z are the same, as is all white space. A line of ``LEAST_CHARS`` or
    more characters goes if it equals an earlier line, or does so after one word was put in, left out or
    exchanged that is at most one part in ``CHANGED_PART`` of its line. Texts of any length are read whole.
    Null texts, and documents without an id, stay
    as they are; rows that repeat both id and text count as one document. All columns stay; one named
    ``n_dropped`` is replaced.
    """
    version = F.xxhash64("text")
    repeats = repeated_lines(docs.select(F.col("doc_id").cast("long"), version.alias("version"), "text"))
    repeats = repeats.select(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"), F.col("lines").alias("__lines"))
    joined = docs.join(repeats, (docs["doc_id"] == repeats["__doc"]) & (version == repeats["__version"]), "left")
    lines = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("__lines", at))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    n_dropped = F.coalesce(F.size("__lines"), F.lit(0)).cast("long")
    return joined.withColumns({"text": text, "n_dropped": n_dropped}).drop("__doc", "__version", "__lines")
