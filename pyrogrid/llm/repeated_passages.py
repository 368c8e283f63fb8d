"""Substring dedup: take out passages that an earlier document of the corpus has word for word.

Every window of a fixed number of words gets a Rabin-Karp hash, and a window whose hash also occurs
in a document with a smaller id goes. Windows that overlap merge into the longest passages.

A corpus has about as many windows as words, so what is shuffled for each must be small. Tasks take
documents in runs, settle windows that repeat within the run, and pack the others by ranges of the
hash into binary columns, which hold the same bytes of all values together: those that hardly change,
as of documents and places, compress well. Each range is compared in one pass of numpy and answers
every run with the places of its repeated windows. A passage of any number of documents comes once
from each run, so no range grows with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.llm.key_counts import classes_of, count_classes
from pyrogrid.llm.words import SPACED, find_words, mix, powers, text_chunks
from pyrogrid.session import ensure_checkpoint_dir

#: Words in a window.
WIDTH = 13
#: Words in a run of documents, unless a single text has more.
RUN_WORDS = 1_000_000
#: Bytes of text whose windows share a range of hashes, on average.
RANGE_BYTES = 1 << 22

#: Words are runs of anything but white space, and unlike in ``SPACED`` letters keep their case.
EXACT = SPACED.copy()
EXACT[65:91] = np.arange(65, 91)


def pack(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(column: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    """The values of all packed ones; null has none."""
    size = np.dtype(dtype).itemsize
    rows = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T for x in column if x.is_valid]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *rows])).view(dtype)[:, 0]


def _window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin among the words of consecutive texts, and their hashes."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(len(hashes)), out=sums[1:])
    whole = np.arange(len(hashes)) + width <= np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(whole)
    return starts, mix((sums[starts + width] - sums[starts]) * powers(len(hashes) + 1, inverse=True)[starts])


def _first_of_each(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each place, whether its key occurs with no smaller id."""
    order = np.argsort(keys)
    ordered = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(ids[order], heads)
    is_first = np.empty(len(keys), dtype=bool)
    is_first[order] = ids[order] == np.repeat(least, np.diff(heads, append=len(keys)))
    return is_first


def _covered(starts: np.ndarray, words: int, width: int) -> np.ndarray:
    """Which of so many words lie in a window that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=words + 1) - np.bincount(starts + width, minlength=words + 1)
    return np.cumsum(steps[:words]) > 0


def repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, version, passages): runs of words, [start, end), that an earlier document has too.

    ``docs`` are doc_id and version, both bigint, and text. Rows without a ``doc_id`` are left out, and
    rows of one ``doc_id`` never count as earlier than each other.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "version", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max(int(size // RANGE_BYTES).bit_length(), 3)

    def pack_run(run: int, held: list[tuple]) -> pa.RecordBatch:
        ids, versions, lengths, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
        first = np.concatenate([[0], np.cumsum(lengths)])
        starts, keys = _window_hashes(hashes, first, width)
        of = np.repeat(ids, lengths)[starts]
        rows = []
        if len(starts):
            fresh = _first_of_each(keys, of)
            known, starts, keys, of = starts[~fresh], starts[fresh], keys[fresh], of[fresh]
            parts = keys >> np.uint64(64 - range_bits)
            order = np.argsort(parts, kind="stable")
            cuts = np.flatnonzero(np.diff(parts[order], prepend=np.uint64(1 << 63), append=np.uint64(1 << 63)))
            starts, keys, of = starts[order].astype(np.uint32), keys[order], of[order]
            rows = [(int(parts[order[a]]), run, pack(keys[a:b]), pack(of[a:b]), pack(starts[a:b]), None, None)
                    for a, b in zip(cuts, cuts[1:], strict=False)]
            documents = [pack(x) for x in (ids, versions, lengths)]
            rows.append(((run + (run >> 32)) % (1 << range_bits), run, None, None, None, pack(known.astype(np.uint32)), documents))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "run", "keys", "ids", "starts", "repeats", "documents"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
            for row, end, data, offsets in text_chunks(batch.column("text")):
                words = find_words(data, offsets, EXACT)
                if size and size + len(words.hashes) > RUN_WORDS:
                    yield pack_run(run, held)
                    run, held, size = run + 1, [], 0
                held.append((ids[row:end], versions[row:end], np.diff(words.first), words.hashes))
                size += len(words.hashes)
        if held:
            yield pack_run(run, held)

    def compare(group: pa.Table) -> pa.Table:
        """Answer every run that has windows in this range of hashes with those that are repeated."""
        told = group.filter(group["documents"].is_valid()).select(["run", "repeats", "documents"])
        windows = group.filter(group["keys"].is_valid())
        if not len(windows):
            return told
        keys, ids, starts = unpack(windows["keys"], np.uint64), unpack(windows["ids"], np.int64), unpack(windows["starts"], np.uint32)
        repeated = ~_first_of_each(keys, ids)
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in windows["keys"]])
        runs, repeats = [], []
        for run, a, b in zip(windows["run"].to_pylist(), np.concatenate([[0], ends]), ends, strict=False):
            found = starts[a:b][repeated[a:b]]
            if len(found):
                runs.append(run)
                repeats.append(pack(found))
        answers = pa.table([pa.array(runs, pa.int64()), pa.array(repeats, pa.binary()), pa.nulls(len(runs), pa.list_(pa.binary()))], told.schema)
        return pa.concat_tables([told, answers])

    def merge(group: pa.Table) -> pa.Table:
        """Merge a run's repeated windows into passages of its documents."""
        described = next(x for x in group["documents"].to_pylist() if x)
        ids, versions, lengths = (unpack([pa.scalar(x, pa.binary())], np.int64) for x in described)
        first = np.concatenate([[0], np.cumsum(lengths)])
        inside = np.append(_covered(unpack(group["repeats"], np.uint32).astype(np.int64), int(first[-1]), width), False)
        new_text = np.zeros(len(inside), dtype=bool)
        new_text[first] = True  # a passage ends with its document
        starts = np.flatnonzero(inside[:-1] & (~np.roll(inside, 1)[:-1] | new_text[:-1]))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text[1:])) + 1
        row = np.searchsorted(first, starts, side="right") - 1
        owners, counts = np.unique(row, return_counts=True)
        passages = pa.StructArray.from_arrays([pa.array((x - first[row]).astype(np.int32)) for x in (starts, stops)], ["start", "end"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), passages)
        return pa.table([pa.array(ids[owners]), pa.array(versions[owners]), lists], ["doc_id", "version", "passages"])

    windows = docs.mapInArrow(
        emit, "part long, run long, keys binary, ids binary, starts binary, repeats binary, documents array<binary>")
    answers = windows.groupBy("part").applyInArrow(compare, "run long, repeats binary, documents array<binary>")
    return answers.groupBy("run").applyInArrow(merge, "doc_id long, version long, passages array<struct<start: int, end: int>>")


def drop_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages of ``width`` words or more that an earlier document has.

    Words are runs of anything but white space, and case matters. Each word goes that lies in ``width``
    consecutive ones which also stand in a document with a smaller ``doc_id``, a whole number; whether
    they stay there plays no part. What is left of such a text is joined by single spaces; other texts
    stay as they are. Texts of fewer words, null and empty texts and rows without a ``doc_id`` have
    nothing to lose. Rows that repeat a ``doc_id`` don't count as earlier than each other. Long texts are
    handled whole. Adds ``n_words`` and ``n_removed``; columns of these names are replaced, others stay.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(*kept, F.col("doc_id").cast("long").alias("__doc"), F.xxhash64("text").alias("__version"))
    found = repeated_passages(docs.select(F.col("__doc").alias("doc_id"), F.col("__version").alias("version"), "text"), width)
    found = found.select(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"), F.col("passages").alias("__passages"))
    found = found.dropDuplicates(["__doc", "__version"]).checkpoint()  # repeated rows lose the same

    # Only texts that may lose something are shuffled; the table never takes one of them for another.
    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        return mix(batch.column("__version").to_numpy().view(np.uint64))

    table = count_classes(found.select("__version"), lambda batch: iter([hashes(batch)]), slot_bits=22)

    def choose(batches: Iterator[pa.RecordBatch], touched: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array((classes_of(table.value, hashes(batch)) > 0) == touched))

    column = kept.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            found = batch.column("__passages").to_pylist() if "__passages" in batch.schema.names else [None] * len(batch)
            for text, passages in zip(batch.column("text"), found, strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []  # splits at ASCII white space
                stay, at = [], 0
                for passage in passages or ():
                    stay += words[at : passage["start"]]
                    at = passage["end"]
                stay += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(stay))
                texts.append(b" ".join(stay).decode() if passages else text.as_py())
            columns = batch.select(kept).columns
            columns[column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*kept, "n_words", "n_removed"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    whole = docs.mapInArrow(lambda batches: remove(choose(batches, False)), schema)
    cut = docs.mapInArrow(lambda batches: choose(batches, True), docs.schema).join(found, ["__doc", "__version"], "left")
    return whole.unionAll(cut.select(*kept, "__passages").mapInArrow(remove, schema))
