"""Byte-level BPE: encode whole texts to token ids by a rank file, and decode them again.

A task cuts its texts into units at spaces, and splits and encodes each distinct unit once. Pieces of
similar length are the rows of a padded matrix of token ids. In each round every row merges its leftmost pair of
the lowest rank and closes the gap; rows without a pair that merges leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging; no token crosses a piece. Part of the vocabulary's format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text encoded at once, and distinct units of text that a task remembers.
CHARS_AT_ONCE = 500_000
KNOWN_UNITS = 500_000
#: Pieces of more bytes are merged alone, so that one of them does not widen a matrix.
LONG_PIECE = 64

_NONE = np.int32(2**31 - 1)


class BytePairMerges:
    """The tokens of a rank file, and a hash table from pairs of ids to the id that they merge to."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs.keys(), np.uint64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, dtype=np.uint64)
        self.merged = np.full(1 << self.bits, _NONE, dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):  # those whose slot is taken go to the next one
            free = self.merged[slots] == _NONE
            self.keys[slots[free]] = keys[free]
            self.merged[slots[free]] = merged[free]
            left = self.keys[slots] != keys
            keys, merged, slots = keys[left], merged[left], (slots[left] + 1) & (len(self.keys) - 1)

    @classmethod
    def from_file(cls, path: str) -> BytePairMerges:
        """Read a file of lines ``base64(token) rank``."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is also its rank, or else ``_NONE``."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.merged[slots], _NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.merged[slots] != _NONE))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            at = slots[open_]
            same = self.keys[at] == keys[open_]
            out[open_[same]] = self.merged[at[same]]
            open_ = open_[~same & (self.merged[at] != _NONE)]
        return out

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as bytes of 32-bit integers."""
        out = [b""] * len(pieces)
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        for low, high in ((1, 4), (5, 8), (9, 12), (13, 16), (17, 24), (25, 32), (33, LONG_PIECE)):
            rows = np.flatnonzero((lengths >= low) & (lengths <= high))
            if len(rows):
                self._merge_matrix([pieces[r] for r in rows], rows, lengths[rows], high, out)
        for row in np.flatnonzero(lengths > LONG_PIECE):
            out[row] = self._merge_long(self.of_byte[np.frombuffer(pieces[row], np.uint8)]).tobytes()
        return out

    def _merge_matrix(self, pieces: list[bytes], rows: np.ndarray, sizes: np.ndarray, width: int, out: list[bytes]) -> None:
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.of_byte[padded]
        columns = np.arange(width)
        ranks = np.full(ids.shape, _NONE, dtype=np.int32)  # of each id with the one after it
        paired = columns < (sizes - 1)[:, None]
        ranks[paired] = self.look_up(ids[paired], np.roll(ids, -1, axis=1)[paired])
        while len(rows):
            at = ranks.argmin(axis=1)  # the first of equal ones
            every = np.arange(len(rows))
            merged = ranks[every, at]
            done = merged == _NONE
            if done.any():
                for row, size, found in zip(rows[done].tolist(), sizes[done].tolist(), ids[done], strict=True):
                    out[row] = found[:size].tobytes()
                ids, ranks, rows, sizes, at, merged = (x[~done] for x in (ids, ranks, rows, sizes, at, merged))
                every = np.arange(len(rows))
            ids[every, at] = merged
            after = np.minimum(columns + (columns > at[:, None]), width - 1)  # without the merged pair's second id
            ids = np.take_along_axis(ids, after, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), width - 1), axis=1)
            sizes = sizes - 1
            ranks[every, sizes - 1] = _NONE
            for place in (at - 1, at):
                here = np.flatnonzero((place >= 0) & (place + 1 < sizes))
                place = place[here]
                ranks[here, place] = self.look_up(ids[here, place], ids[here, place + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece; equal pairs at once, unless a pair that this makes would come before them."""
        while len(ids) > 1:
            ranks = self.look_up(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == _NONE:
                break
            at = np.flatnonzero(ranks == lowest)
            if len(at) > 1:
                run = np.cumsum(np.diff(at, prepend=at[0] - 2) != 1)  # of overlapping pairs, every second one merges
                begins = np.flatnonzero(np.diff(run, prepend=0))
                at = at[(np.arange(len(at)) - begins[run - 1]) % 2 == 0]
                before, behind = at[at > 0], at[at + 2 < len(ids)]
                left = np.where(np.isin(before - 2, at), lowest, ids[before - 1])
                made = np.concatenate([self.look_up(left, np.full(len(left), lowest)), self.look_up(np.full(len(behind), lowest), ids[behind + 2])])
                if len(made) and made.min() < lowest:
                    at = at[:1]
            ids = ids.copy()
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
        return ids


#: White space next to a space, where a text can't be cut: both may belong to one piece.
_SPACES = [chr(c) for c in range(0x3001) if regex.match(r"\s", chr(c))]
_JOINED = [pair for c in _SPACES if c.isascii() for pair in {c + " ", " " + c}]
_JOINED_BEYOND_ASCII = [pair for c in _SPACES if not c.isascii() for pair in (c + " ", " " + c)]


def cut_at_spaces(text: str, split: Callable[[str], list[str]]) -> list[str]:
    """Units of ``text`` that ``split`` takes to the same pieces as the whole: words with the space before them."""
    joined = _JOINED if text.isascii() else _JOINED + _JOINED_BEYOND_ASCII
    if text[:1] == " " or text[-1:] == " " or "\0" in text or any(pair in text for pair in joined):
        return split(text)
    return text.replace(" ", "\0 ").split("\0")


def encode_batches(batches: Iterator[pa.RecordBatch], merges: BytePairMerges, pattern: str) -> Iterator[pa.RecordBatch]:
    """Turn (doc_id, text) into (doc_id, ids); see :func:`encode_texts`."""
    split = regex.compile(pattern).findall
    known: dict[str, bytes] = {}

    def learn(units: set[str]) -> None:
        pieces = {unit: split(unit) for unit in units}
        distinct = list(set().union(*pieces.values()))
        ids = dict(zip(distinct, merges.encode_pieces([p.encode() for p in distinct]), strict=True))
        known.update((unit, b"".join(map(ids.__getitem__, found))) for unit, found in pieces.items())

    for batch in batches:
        texts = batch.column("text")
        row = 0
        while row < len(batch):
            first, size, units = row, 0, []
            while row < len(batch) and (not size or size < CHARS_AT_ONCE):
                text = texts[row].as_py() or ""
                units.append(cut_at_spaces(text, split))
                size += len(text)
                row += 1
            new = set().union(*units).difference(known)
            if len(known) + len(new) > KNOWN_UNITS:
                known.clear()
                new = set().union(*units)
            learn(new)
            ids = [b"".join(map(known.__getitem__, u)) for u in units]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:row], pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Add ``data`` to (doc_id, ids); see :func:`decode_ids`."""
    for batch in batches:
        data = [b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])


def _id_type(frame: DataFrame) -> str:
    return frame.schema["doc_id"].dataType.simpleString()


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text): the whole text's token ids.

    ``ranks_file`` holds lines of a base64 token and its rank; ``pattern`` splits texts like
    :data:`SPLIT_PATTERN`, at least before a space between two words. Strings of special tokens are ordinary
    text. Null and empty texts have no ids. Other columns are ignored.
    """
    merges = docs.sparkSession.sparkContext.broadcast(BytePairMerges.from_file(ranks_file))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encode_batches(batches, merges.value, pattern), f"doc_id {_id_type(docs)}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``data``, the bytes that ``ids`` stand for, to each row of ``encoded`` (doc_id, ids).

    These are UTF-8 if the ids are those of a whole text. Null ids give no bytes.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(BytePairMerges.from_file(ranks_file).tokens)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: decode_batches(batches, tokens.value), f"doc_id {_id_type(encoded)}, ids array<int>, data binary")


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded, and decoded again in the same task."""
    merges = docs.sparkSession.sparkContext.broadcast(BytePairMerges.from_file(ranks_file))

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode_batches(encode_batches(batches, merges.value, SPLIT_PATTERN), merges.value.tokens)

    decoded = docs.select("doc_id", "text").mapInArrow(round_trip, f"doc_id {_id_type(docs)}, ids array<int>, data binary")
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(joined, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
