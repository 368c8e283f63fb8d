"""Repeated passages, mined phrases and conversation prefixes against brute force; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from pyrogrid.llm import phrases, repeated_passages
from pyrogrid.llm.conversation_prefixes import conversation_prefixes
from pyrogrid.llm.phrases import mine_phrases
from pyrogrid.llm.queries import mined_phrases, repeated_passages_removed
from pyrogrid.llm.repeated_passages import drop_repeated_passages
from tests.conftest import data_dir

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def copied_texts(width: int) -> list[tuple[int | None, str | None]]:
    """Texts that share passages just short of a window, just long enough and longer, and odd rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abAé字", k=draw.randint(1, 5))) for _ in range(300)]
    passages = [draw.choices(vocabulary, k=n) for n in (width - 1, width, width + 1, 3 * width, 90)]
    rows: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, " \n"), (903, "x" * 9000), (904, "a b " * 2000), (905, "a b " * 50)]
    for doc in range(60):
        words = draw.choices(vocabulary, k=draw.randint(0, 40))
        for passage in draw.sample(passages, k=draw.randint(0, 2)):
            at = draw.randint(0, len(words))
            words[at:at] = passage
        rows.append((doc - 20, draw.choice([" ", "\n", "\t "]).join(words)))
    return rows + [rows[30], (rows[30][0], rows[31][1]), (None, rows[40][1]), (None, rows[40][1])]


def without_repeats(rows, width):
    def words(text):
        return [w for w in SPACE.split(text or "") if w]

    first: dict[tuple[str, ...], int] = {}
    for doc, text in rows:
        for i in range(len(words(text)) - width + 1 if doc is not None else 0):
            window = tuple(words(text)[i : i + width])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, text in rows:
        own, hit = words(text), set()
        for i in range(len(own) - width + 1 if doc is not None else 0):
            if first[tuple(own[i : i + width])] < doc:
                hit.update(range(i, i + width))
        out.append((doc, " ".join(w for i, w in enumerate(own) if i not in hit) if hit else text, len(own), len(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("width", "run_words"), [(13, repeated_passages.RUN_WORDS), (4, 50)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, width, run_words):
    monkeypatch.setattr(repeated_passages, "RUN_WORDS", run_words)
    rows = copied_texts(width)
    docs = spark.createDataFrame([(d, "clash", t, 7) for d, t in rows], "doc_id long, __text string, text string, n_removed int").repartition(5)
    found = drop_repeated_passages(docs, width)
    assert found.columns == ["doc_id", "__text", "text", "n_words", "n_removed"]
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()), key=str) == without_repeats(rows, width)


def test_repeated_passages_of_a_landed_table(spark):
    root = data_dir("sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    wanted = {}
    for doc, text, n_words, n_removed in without_repeats(rows, 13):
        kept = " ".join(w for w in SPACE.split(text or "") if w)
        wanted[doc] = (n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages_removed(spark, root).collect()} == wanted


def best_phrases(rows, least, top):
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        ranked = []
        for phrase, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(phrase) and phrase in (q[:2], q[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("entries", [phrases.ENTRIES_AT_ONCE, 40])
def test_phrases_equal_brute_force(spark, monkeypatch, entries):
    monkeypatch.setattr(phrases, "ENTRIES_AT_ONCE", entries)
    monkeypatch.setattr(phrases, "WHOLE_STRIPE", 3)  # frequent prefixes have several slices
    draw = random.Random(11)
    vocabulary = ["the", "The", "of", "New", "york", "city", "é", "字字", "x" * 300, "#", "\x00"]
    rows = [(None, None), ("de", ""), ("en", ". , \n"), ("only", "one")]
    for _ in range(120):
        words = draw.choices(vocabulary, weights=[9, 3, 6, 1, 1, 1, 2, 2, 1, 1, 1], k=draw.randint(1, 60))
        text = "".join(w + draw.choice([" ", " ", " ", "\t", " new york city ", ". ", ",", "\n"]) for w in words)
        rows += [(draw.choice(["de", "en", None]), text)] * draw.choice([1, 1, 2])
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(4)
    for top in (2000, 5):
        assert sorted(map(tuple, mine_phrases(docs, 3, top=top).collect())) == best_phrases(rows, 3, top)


def test_phrases_of_a_landed_table(spark):
    root = data_dir("sf0.01")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, mined_phrases(spark, root).collect())) == best_phrases(rows, 10, 2000)


def prefix_tree(turns, conversations):
    listed = {c: [] for c in conversations if c is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            listed.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(v)] for c, v in listed.items()}
    members = defaultdict(list)
    for conv, own in told.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] += not children[prefix]
        if prefix:
            saved[prefix] += (len(members[prefix]) - 1) * len(prefix[-1][1])
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    out = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(prefix))
        out.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children[prefix],
                    leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("shards", [1, 9])
def test_conversation_prefixes_equal_brute_force(spark, shards):
    draw = random.Random(2)
    turns = [(None, 0, "user", "of no conversation"), (500, None, None, None), (501, 3, "user", "x" * 5000), (501, 3, "user", "x" * 5000)]
    for conv in range(150):
        length = draw.choice([1, 2, 3, 4, 30])
        turns += [(conv, k or None, ("user", "assistant")[k % 2], draw.choice(["yes", "no", "Größe"])) for k in range(length)]
    conversations = [7, 7, 800, 801, None]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small shards stay apart
    try:
        found = conversation_prefixes(table, named).collect()
        alone = conversation_prefixes(table).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == prefix_tree(turns, conversations)
    assert sorted(map(tuple, alone), key=lambda r: r[:2]) == prefix_tree(turns, [])


def test_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert drop_repeated_passages(docs).count() == 0
    assert mine_phrases(docs).count() == 0
    assert conversation_prefixes(turns).count() == 0
