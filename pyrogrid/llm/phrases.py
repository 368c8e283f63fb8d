"""Phrase mining: two or three words that follow one another far more often than chance would have it.

The counts are stripes: every prefix, of up to two words, keys a counter of the words that come next.
Stripes of one prefix merge by adding their counters word by word. A phrase's own count is an entry
of its prefix's stripe, the prefix's total is an entry of a shorter one, and the largest entry shows
which longer phrase may take a phrase's place.

Most phrases are far too rare to matter, so all are counted first, in a table of fixed size that never
counts too low, and only those that may be frequent enter a stripe. A frequent prefix has a long
stripe; it is cut into slices by next word, the more the more often the prefix occurs, so that none
has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrogrid.llm.key_counts import classes_of, count_classes
from pyrogrid.llm.words import SPACED, find_words, mix, text_chunks
from pyrogrid.session import ensure_checkpoint_dir

#: Words in the longest phrases.
LONGEST = 3
#: Phrases that occur less often are no candidates.
LEAST_COUNT = 10
#: A phrase goes if a longer one that holds it has at least this share of its count, in percent.
SUBSUMED_PERCENT = 50
#: Phrases returned for each language.
TOP = 2000
#: Language of documents without one.
UNKNOWN = "und"

#: Entries that a task gathers before it writes them out.
ENTRIES_AT_ONCE = 400_000
#: log2 of the occurrences of a prefix from which on its stripe is cut into slices.
WHOLE_STRIPE = 16

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: Words are runs of anything but spaces, tabs and the characters that end a piece of text.
_WORDS = np.where(_BREAKS, 0, SPACED).astype(np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Phrases:
    """All phrases of up to ``LONGEST`` words within the pieces of consecutive texts, as hashes.

    ``keys[k]`` are those of k + 1 words, and ``starts[k]`` the number of each one's first word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.words = find_words(data, offsets, _WORDS)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.first))
        piece = np.cumsum(_BREAKS[data])[self.words.starts] + row  # grows with every break and every row
        self.language = languages[row]
        self.row_ends = offsets[row + 1]
        every = np.arange(len(row))
        self.keys, self.starts = [mix(self.words.hashes + self.language)], [every]
        for size in range(1, LONGEST):
            starts = every[: max(len(every) - size, 0)]
            starts = starts[piece[starts] == piece[starts + size]]
            before = np.searchsorted(self.starts[-1], starts)  # the phrase without its last word
            self.keys.append(mix(self.keys[-1][before] * _FACTOR + self.words.hashes[starts + size]))
            self.starts.append(starts)

    def frequent(self, table: np.ndarray, least_class: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, which phrases may be frequent, all their parts included, and where these are without their last word."""
        known = None
        for size, (keys, starts) in enumerate(zip(self.keys, self.starts, strict=True)):
            often = classes_of(table, keys) >= least_class
            before = starts if not size else np.searchsorted(self.starts[size - 1], starts)
            if size:
                often &= known[before] & words[starts + size]
            else:
                words = often
            known = often
            yield np.flatnonzero(often), before[often]


def _with_language(docs: DataFrame) -> DataFrame:
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    return docs.select(language.alias("lang"), F.xxhash64(language).alias("hash"), "text")


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, _Phrases]]:
    languages = batch.column("hash").to_numpy().view(np.uint64)
    for row, end, data, offsets in text_chunks(batch.column("text")):
        yield row, data, _Phrases(data, offsets, languages[row:end])


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, prefix, next, n): how often each frequent phrase occurs, as entries of its prefix's stripe.

    ``docs`` are lang and text. The prefix of single words is empty. With a null ``next``, ``n`` is the
    number of all words of the language.
    """
    docs = _with_language(docs)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = count_classes(docs.select("hash", "text"), lambda batch: (k for _, _, p in _phrases(batch) for k in p.keys))
    least_class = least_count.bit_length()

    def stripes(names: dict[int, str], texts: dict[int, bytes], held: list[tuple], totals: dict[int, int]) -> pa.RecordBatch:
        """One row for each language and part of the prefixes.

        A line of ``stripes`` is a prefix and the words that come next, with tabs between, as no word holds
        either; ``n`` has the counts of these words. Rows without stripes count all words.
        """
        language, prefix, key, counts, *words = (np.concatenate(x) for x in zip(*held, strict=True))
        classes = np.where(words[0] == 0, 64, classes_of(table.value, prefix).astype(np.int64))  # single words have the longest stripes
        slices = np.uint64(1) << np.clip(classes - WHOLE_STRIPE, 0, 12).astype(np.uint64)
        part = (mix(prefix + (key >> np.uint64(20)) % slices) % np.uint64(4 * partitions)).astype(np.int32)
        order = np.lexsort((key, prefix, language, part))
        part, language, prefix, key = part[order], language[order], prefix[order], key[order]

        new_row = _changes(part) | _changes(language)
        new_stripe = new_row | _changes(prefix)
        new_word = new_stripe | _changes(key)
        counts = np.add.reduceat(counts[order], np.flatnonzero(new_word))
        known = np.array([0, *texts], dtype=np.uint64)
        by_hash = np.argsort(known)
        vocabulary = pa.array([b"", *texts.values()], pa.binary()).cast(pa.string()).take(pa.array(by_hash))

        def name(hashes: np.ndarray) -> pa.Array:
            return vocabulary.take(pa.array(np.searchsorted(known[by_hash], hashes)))

        def group(values: pa.Array, inner: np.ndarray, outer: np.ndarray) -> pa.ListArray:
            """``values``, one for each change in ``inner``, as a list for each in ``outer``."""
            return pa.ListArray.from_arrays(pa.array(np.append(np.cumsum(inner)[outer] - 1, len(values)).astype(np.int32)), values)

        nexts = pc.binary_join(group(name(words[-1][order[new_word]]), new_word, new_stripe), "\t")
        prefixes = pc.ascii_ltrim(pc.binary_join_element_wise(*[name(w[order[new_stripe]]) for w in words[-2::-1]], " "), " ")
        lines = pc.binary_join(group(pc.binary_join_element_wise(prefixes, nexts, "\t"), new_stripe, new_row), "\n")
        return pa.RecordBatch.from_arrays(
            [pa.array([*part[new_row].tolist(), *range(len(totals))], pa.int32()),
             pa.array([names[x] for x in (*language[new_row].tolist(), *totals)], pa.string()),
             pa.concat_arrays([lines, pa.nulls(len(totals), pa.string())]),
             pa.concat_arrays([group(pa.array(counts, pa.int64()), new_word, new_row), pa.array([[n] for n in totals.values()], pa.list_(pa.int64()))])],
            ["part", "lang", "stripes", "n"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, held, totals, size = {}, {}, [], {}, 0
        for batch in batches:
            names.update(zip(batch.column("hash").to_numpy().view(np.uint64).tolist(), batch.column("lang").to_pylist(), strict=True))
            for _, data, found in _phrases(batch):
                for language, n in zip(*np.unique(found.language, return_counts=True), strict=True):
                    totals[int(language)] = totals.get(int(language), 0) + int(n)
                for k, (frequent, before) in enumerate(found.frequent(table.value, least_class)):
                    keys, at, counts = np.unique(found.keys[k][frequent], return_index=True, return_counts=True)
                    first = found.starts[k][frequent[at]]
                    prefix = found.keys[k - 1][before[at]] if k else found.language[first]
                    # The words before the last, nearest first, and then the last.
                    words = [found.words.hashes[first + k - 1 - j] if j < k else np.zeros(len(first), np.uint64) for j in range(LONGEST - 1)]
                    last = found.words.hashes[first + k]
                    held.append((found.language[first], prefix, keys, counts, *words, last))
                    size += len(keys)
                    if not k:
                        for word, start, end in zip(last.tolist(), found.words.starts[first].tolist(), found.row_ends[first].tolist(), strict=True):
                            if word not in texts:
                                texts[word] = _word_at(data[start:end])
                if size >= ENTRIES_AT_ONCE:
                    yield stripes(names, texts, held, totals)
                    texts, held, totals, size = {}, [], {}, 0
        if totals:
            yield stripes(names, texts, held, totals)

    def merge(group: pa.Table) -> pa.Table:
        """Add up the counters of equal prefixes word by word."""
        whole = group.filter(pc.is_null(group["stripes"]))
        rows = group.filter(pc.is_valid(group["stripes"])).combine_chunks()
        lines = pc.split_pattern(rows["stripes"], "\n").combine_chunks()
        words = pc.split_pattern(pc.list_flatten(lines), "\t")
        nexts = pc.list_slice(words, 1)
        of = pc.list_parent_indices(nexts)
        entries = pa.table({
            "lang": rows["lang"].take(pc.list_parent_indices(lines)).take(of), "prefix": pc.list_element(words, 0).take(of),
            "next": pc.list_flatten(nexts), "n": pc.list_flatten(rows["n"])})
        entries = pa.concat_tables([entries, pa.table(
            [whole["lang"], pa.array([""] * len(whole), pa.string()), pa.nulls(len(whole), pa.string()), pc.list_flatten(whole["n"])], entries.schema)])
        merged = entries.group_by(["lang", "prefix", "next"]).aggregate([("n", "sum")])
        merged = merged.rename_columns(["lang", "prefix", "next", "n"])
        return merged.filter(pc.or_(pc.greater_equal(merged["n"], least_count), pc.is_null(merged["next"])))

    rows = docs.mapInArrow(emit, "part int, lang string, stripes string, n array<long>")
    return rows.groupBy("part").applyInArrow(merge, "lang string, prefix string, next string, n long")


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before; the first does."""
    return np.concatenate([np.ones(min(len(values), 1), dtype=bool), values[1:] != values[:-1]])


def _word_at(data: np.ndarray) -> bytes:
    """The lower-case word that a text begins with."""
    size = 64
    while _WORDS[data[:size]].all() and size < len(data):
        size *= 4
    ends = np.flatnonzero(_WORDS[data[:size]] == 0)
    return data[: ends[0] if len(ends) else len(data)].tobytes().lower()


def mine_phrases(
    docs: DataFrame, least_count: int = LEAST_COUNT, subsumed_percent: int = SUBSUMED_PERCENT, top: int = TOP
) -> DataFrame:
    """The phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text; other columns play no part. Texts are split into pieces at punctuation
    and line breaks and those into words at spaces and tabs, with A-Z lower-cased. A phrase of two or three
    words that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times, and scores a million
    times ``a * a / (l * r)``, rounded down, at its worst cut. One that mostly occurs within a longer phrase
    goes. Null texts have no words, and documents without a language have ``UNKNOWN``. Repeated rows count
    as often as they occur. An empty table has no phrases.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    entries = phrase_counts(docs, least_count).checkpoint()
    totals = entries.filter("next is null").groupBy("lang").agg(F.sum("n").alias("n"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    counts = entries.filter("next is not null").select("lang", phrase.alias("phrase"), F.col("n").alias("a"))
    words = F.split("phrase", " ")
    longer = counts.filter(F.size(words) == LONGEST)
    inner = longer.select("lang", "a", F.explode(F.array(*[F.array_join(F.slice(words, k, LONGEST - 1), " ") for k in (1, 2)])).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    phrases = counts.filter(F.size(words) > 1).join(inner, ["lang", "phrase"], "left")
    phrases = phrases.filter(F.col("most").isNull() | (100 * F.col("most") < subsumed_percent * F.col("a")))

    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(words, k + 1, F.size(words) - k), " ").alias("right")))
    cut = phrases.select("lang", "phrase", "a", F.inline(cuts))
    cut = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(18, 0)") for c in "alr"}
    cut = cut.withColumns({"square": wide["a"] * wide["a"] * 1_000_000, "product": wide["l"] * wide["r"]})
    cut = cut.withColumn("score", F.expr("square div product"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
    scored = scored.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
    # Every task drops what can't be among its first before any row is sent, so no language has to fit into one.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
