"""Near duplicates, benchmark passages and repeated lines against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from pyrogrid.llm import decontamination, key_counts, line_dedup, near_duplicates
from tests.conftest import data_dir

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, node string, version string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented_texts(seed: int = 1) -> list[str | None]:
    """Originals of several lengths, exact copies, copies with a few words changed, and odd texts."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two three", "x" * 5000, "a b c d e f " * 300]
    for size in (6, 12, 40, 120, 300):
        for _ in range(6):
            words = draw.choices(vocabulary, k=size)
            texts.append(" ".join(words))
            for changes in (0, 1, 2, size // 20, size // 10):
                copy = list(words)
                for _ in range(changes):
                    copy[draw.randrange(size)] = draw.choice(vocabulary)
                texts.append("\n".join([" ".join(copy[: size // 2]), " ".join(copy[size // 2 :])]))
    return texts


def table(spark, texts):
    return spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def expected_components(texts) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))

    def root(x: int) -> int:
        while component[x] != x:
            x = component[x]
        return x

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {k: (len(sets[k]), root(k)) for k in range(len(texts))}


@pytest.mark.parametrize("frequent", [near_duplicates.FREQUENT, 2])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)  # 2: all shared shingles are indexed in pairs
    texts = invented_texts()
    found = near_duplicates.near_duplicate_components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_components(texts)


def test_near_duplicates_of_a_landed_table(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    ids = sorted(texts)
    wanted = {ids[k]: (n, ids[c]) for k, (n, c) in expected_components([texts[i] for i in ids]).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect()} == wanted


def test_one_document_of_each_group_stays(spark):
    texts = invented_texts()
    kept = near_duplicates.keep_first_of_each(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "node", "version"]
    assert {r.doc_id for r in kept.collect()} == {c for _, c in expected_components(texts).values()}


def test_count_classes_are_never_too_low(spark):
    import numpy as np

    keys = [7 << 40, 7 << 40, 9 << 50, 5 << 60 & (1 << 63) - 1] + [11 << 45] * 9
    frame = spark.createDataFrame([(k,) for k in keys], "k long").repartition(3)
    table = key_counts.count_classes(frame, lambda b: iter([b.column("k").to_numpy().view(np.uint64)]), slot_bits=16).value
    wanted = np.array([keys.count(k).bit_length() for k in keys])
    assert (key_counts.classes_of(table, np.array(keys, dtype=np.uint64)) >= wanted).all()
    assert key_counts.classes_of(table, np.array([1 << 62], dtype=np.uint64))[0] == 0


@pytest.mark.parametrize("block_chars", [4_000_000, 300])
def test_benchmark_passages_equal_brute_force(spark, block_chars):
    draw = random.Random(3)
    vocabulary = ["the", "of", "Zug", "été", *("".join(draw.choices("abc", k=3)) for _ in range(60))]
    items = [(str(k), " ".join(draw.choices(vocabulary, k=n))) for k, n in enumerate([0, 1, 3, 10, 11, 25, 40, 40])]
    items += [("7", items[7][1]), (None, "no id of its own at all but ten words long"), ("null", None)]
    texts = [None, "", "...", items[5][1].upper(), items[3][1].replace(" ", "--")]
    for _ in range(60):
        words = draw.choices(vocabulary, k=draw.randint(1, 80))
        passage = (draw.choice(items)[1] or "").split()
        start, cut = draw.randint(0, len(words)), draw.randint(0, 12)
        texts.append(" ".join(words[:start] + passage[cut : cut + draw.randint(5, 30)] + words[start:]))
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item or "")
    wanted = {}
    for k, text in enumerate(texts):
        words, hit, of = ALPHANUMERIC.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    of |= names
        wanted[k] = (len(words), hit, sorted(of))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = table(spark, texts).withColumnRenamed("node", "hits")
    found = decontamination.find_benchmark_passages(docs, benchmark, block_chars=block_chars).collect()
    assert {r.doc_id: (r.n_words, {i for h in r.hits for i in range(h.start, h.end)}, r["items"]) for r in found} == wanted


def test_repeated_lines_equal_brute_force(spark):
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcd", k=4)) for _ in range(50)]
    lines = [draw.choices(vocabulary, k=n) for n in (2, 3, 4, 5, 6, 8, 11, 12, 30) for _ in range(4)]
    lines += [["copyright", "2023", "example", "incorporated"], ["internationalization"], list("生きた言葉は町の中で毎日少しずつ変わる"), ["see", *"ราคานี้รวมภาษีแล้ว"]]
    texts: list[str | None] = [None, "", "\n\n"]
    for _ in range(50):
        own = []
        for line in draw.choices(lines, k=4):
            line, change, at = list(line), draw.choice("===xid"), draw.randrange(len(line))
            if change != "=":
                line[at : at + (change != "i")] = [] if change == "d" else [draw.choice(vocabulary)]
            if max(line, default="") > "z":
                own.append("".join(line))
                continue
            own.append(" ".join(line).upper() if draw.random() < 0.1 else "  ".join(line))
        texts.append("\n".join(own))

    def near(x: list[str], y: list[str]) -> bool:
        if x == y:
            return True
        short, long = sorted((x, y), key=len)
        if len(short) == len(long):
            differ = [i for i in range(len(x)) if x[i] != y[i]]
            return len(differ) == 1 and all(5 * len(line[differ[0]]) <= len("".join(line)) for line in (x, y))
        return any(long[:i] + long[i + 1 :] == short and 5 * len(long[i]) <= len("".join(long)) for i in range(len(long)))

    before: list[list[str]] = []
    wanted = {}
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = re.findall(r"[\u0e00-\u0eff\u3000-\u9fff]|[^\s\u0e00-\u0eff\u3000-\u9fff]+", line.lower())
            long = len("".join(words)) >= 15
            if not long or not any(near(words, b) for b in before):
                kept.append(line)
            if long:
                before.append(words)
        wanted[k] = None if text is None else "\n".join(kept)
    found = line_dedup.drop_repeated_lines(table(spark, texts))
    assert found.columns == ["doc_id", "text", "node", "version", "n_dropped"]
    assert {r.doc_id: r.text for r in found.collect()} == wanted


def test_empty_tables(spark):
    none = table(spark, ["x"]).filter("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert decontamination.find_benchmark_passages(none, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(table(spark, ["a b"]), benchmark).first()["hits"] == []


def test_rows_without_an_id_or_repeated(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text), (None, None)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.n_shingles) == [(0, 4), (4, 4), (4, 4), (9, 4)]
    assert sorted((r.doc_id or 0, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()) == [(0, 0), (0, 0), (4, 0), (4, 0), (9, 1)]
