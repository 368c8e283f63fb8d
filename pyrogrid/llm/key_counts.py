"""How often hashed keys occur in a whole corpus, as a table of fixed size.

Set joins on text want to know which of the corpus's keys are rare, common or unique before they
emit a row for any. Counting them as rows would shuffle a row for every word, so tasks pack
their sorted keys into binary runs, dealt out by the key's leading bits, and each run of the
key space is counted in one pass of numpy. What comes back is one byte for each slot of the key
space: its size is a parameter and does not grow with the corpus. Keys that share a slot take
the higher count; whoever uses the table must stay right if a key's class is too high.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pyrogrid.llm.words import mix

#: log2 of the table's slots, a byte each.
SLOT_BITS = 25
#: Keys that a task gathers before it writes them out.
KEYS_AT_ONCE = 2_000_000


def _pack(keys: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """One row for each range of the key space: its distinct keys without leading bits, and counts."""
    keys = np.sort(keys >> np.uint64(32 - range_bits))  # the range, then 32 bits
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(heads, append=len(keys)).astype(np.uint32)
    keys = keys[heads]
    cuts = np.searchsorted(keys, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(32))
    low = keys.astype(np.uint32)
    rows = [(r, low[a:b].tobytes(), counts[a:b].tobytes()) for r, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
        ["part", "keys", "counts"],
    )


def count_classes(
    frame: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], slot_bits: int = SLOT_BITS
) -> Broadcast[np.ndarray]:
    """Broadcast a table of each key's class: the bit length of its count over all of ``frame``.

    So 0 means absent, 1 once, 2 two or three times, 3 four to seven times.

    ``keys_of`` turns a batch of ``frame`` into arrays of 64-bit hashes. Look keys up with
    :func:`classes_of`.
    """
    spark = frame.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = min(max(6, (2 * partitions - 1).bit_length()), 16, slot_bits)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= KEYS_AT_ONCE:
                    yield _pack(np.concatenate(held), range_bits)
                    held, size = [], 0
        if size:
            yield _pack(np.concatenate(held), range_bits)

    def classes(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group["keys"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group["counts"]])
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        totals = np.add.reduceat(counts[order].astype(np.int64), heads)
        slots = np.zeros(1 << (slot_bits - range_bits), dtype=np.uint8)
        at = keys[heads] >> np.uint32(32 - slot_bits + range_bits)
        np.maximum.at(slots, at, 1 + np.log2(totals).astype(np.uint8))
        return pa.table({"part": group["part"][:1], "slots": pa.array([slots.tobytes()], pa.binary())})

    packed = frame.mapInArrow(emit, "part int, keys binary, counts binary")
    table = np.zeros((1 << range_bits, 1 << (slot_bits - range_bits)), dtype=np.uint8)
    for part, slots in packed.groupBy("part").applyInArrow(classes, "part int, slots binary").collect():
        table[part] = np.frombuffer(slots, np.uint8)
    return spark.sparkContext.broadcast(table.reshape(-1))


def classes_of(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The class of each key, or more where another key shares its slot."""
    return table[keys >> np.uint64(65 - len(table).bit_length())]


def keep_members(frame: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop most rows of ``frame`` whose ``column`` isn't among the only column of ``keys``, both bigint.

    None that belongs is lost, so an inner join after this has the same result and shuffles less.
    """

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        return mix(batch.column(column).to_numpy().view(np.uint64))

    table = count_classes(keys.toDF(column), lambda batch: iter([hashes(batch)]), slot_bits=22)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(classes_of(table.value, hashes(batch)) > 0))

    return frame.mapInArrow(keep, frame.schema)
