"""Tokens, secrets, personal data, licenses, quality and URLs on small rows. All names, numbers and keys are made up."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrogrid.llm import byte_bpe, licenses, personal_data, quality_classifier, quality_rules, secrets, url_filter
from tests.conftest import data_dir

ODD = [None, "", " ", "\n\n", "x" * 20_000, "a  b\t c \n", "\x00", "日本語 😀 é́", "it's <|endoftext|>", " lead and trail "]


def rows(spark, texts):
    """Texts with a column whose name clashes with those that operators add."""
    return spark.createDataFrame([(k, t, "en", "s", 0.5) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, score double").repartition(2)


def test_tokens_equal_a_reference_library_and_decode_again(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    texts = ODD + ["ab" * 300, "the" * 200, "=-" * 150, "".join(draw.choices("etaoinshr", k=2000))]
    texts += ["".join(draw.choices("abst' \n.1é\x1d\u3000", k=60)) for _ in range(500)]
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(rows(spark, texts), path), path).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.data) == text.encode()


def test_secrets_by_shape_and_by_assignment(spark):
    texts = [*ODD, 'a = "x1y2z3w4"\ndb_password = a', "token: short", "PassWord = 'hunter22x'", "AKIA" + "Q7" * 8, "id " + "0a" * 12 + "g",
             'width = "x1y2z3w4"', "url: http://host/a?b=c", '{"apiKey": "Zx81!kfj20"}', "password=changeme"]
    found = {r.doc_id - len(ODD): [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(rows(spark, texts)).collect()}
    assert all(found[k] == [] for k in found if k < 0)
    assert found[0] == [("literal", 5, 13)]
    assert found[1] == []
    assert found[2] == [("assign", 0, 21), ("literal", 12, 21)]
    assert found[3] == [("access", 0, 20)]
    assert found[4] == [("hex", 3, 27)]
    assert found[5] == found[6] == []
    assert found[7] == [("literal", 12, 22)]
    assert found[8] == [("assign", 0, 17)]


@pytest.mark.parametrize(("text", "literals"), [  # all invented for this test
    ('password: str = "Zx81kfj20Q!"', ["Zx81kfj20Q!"]),
    ('const password: string = "Zx81kfj20Q!";', ["Zx81kfj20Q!"]),
    ("tokens: dict[str, int] = {}", []),
    (r'db_password = "ab\"c9Zx81kf"', [r'ab\"c9Zx81kf']),
    ('passphrase = "correct horse battery staple"', ["correct horse battery staple"]),
    ('password = "Please enter your password"', []),
    ('key = "correct horse battery staple"', []),
    ("token = get_token(user)", []),
    ('x.password = os.environ["DB_PASS_1"]', []),
    ("password = settings.database.password", []),
    ("DB_PASSWORD=s3cr3tvalue", ["s3cr3tvalue"]),
    ('a = "x1y2z3w4"\na = load(1)\npassword = a', []),
    ('a = "x1y2z3w4"\nb = a\npassword = b', ["x1y2z3w4"]),
    ("secret: " + '"' + "\\" * 9999, []),
])
def test_literals_of_sensitive_names(text, literals):
    assert [text[start:end] for start, end, _ in secrets.assigned_literals(text)] == literals


def digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def test_personal_data_patterns_equal_plain_expressions():
    draw = random.Random(4)
    texts = ["".join(draw.choices("a1.@-+ 25", k=70)) for _ in range(3000)] + ["9" * 5000, "a" * 5000 + "@b.c", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111"]
    for text in texts:
        wanted = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if len(text) < 99 else None
        spans = list(personal_data.fixed_spans(text))
        if wanted is not None:
            wanted += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
            wanted += [(2, *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
            wanted += [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
            assert spans == wanted, text


def test_reliability_estimate_trusts_labelers_that_agree():
    draw = np.random.default_rng(0)
    truth = draw.random(4000) < 0.4
    votes = np.stack([np.where(draw.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.9, 0.85, 0.8, 0.5)], axis=1)
    likely = personal_data.estimate_reliability(votes, np.ones(4000))
    assert ((likely > 0.5) == truth).mean() > 0.9


def test_personal_data_beyond_the_patterns(spark):
    texts = [*ODD, "Please call Mr John Smith at (415) 555-0199.", "Mail me at jo@example.com", "Version 1.2 of part 12-34"]
    found = {r.doc_id - len(ODD): [s.kind for s in r.spans] for r in personal_data.find_personal_data(rows(spark, texts)).collect()}
    assert all(found[k] == [] for k in found if k < 0)
    assert set(found[0]) == {"person", "local_phone"} and found[1] == ["email"] and found[2] == []
    assert personal_data.find_personal_data(rows(spark, ["x"]).filter("doc_id < 0")).count() == 0


def test_quality_model_on_held_out_documents(spark):
    root = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.score_quality(docs, quality_classifier.train_quality_model(docs, labels))
    judged = scored.join(labels, "doc_id").filter(quality_classifier.held_out(F.col("doc_id")))
    right = judged.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_scores_of_odd_texts(spark):
    docs = rows(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.train_quality_model(docs, none) is None
    assert {r.score for r in quality_classifier.score_quality(docs, None).collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (4, 1)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, quality_classifier.train_quality_model(docs, labels)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    once = quality_classifier.train_quality_model(docs, labels)
    often = quality_classifier.train_quality_model(docs.unionAll(docs), labels)
    assert all(np.array_equal(once.weights[k], often.weights[k]) for k in once.weights)


def statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_count_and_find_outliers(spark):
    draw = random.Random(5)
    plain = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(60, 200))) for _ in range(120)]
    odd = [t.replace(" ", "### ") for t in plain[:6]]
    texts = [*ODD, "a b c a b c\nx\nx", *plain, *odd]
    found = {r.doc_id: r for r in quality_rules.judge_quality(rows(spark, texts)).collect()}
    for k, text in enumerate(texts):
        assert tuple(found[k])[1:6] == statistics(text)
    first = len(texts) - len(plain) - len(odd)
    assert not any(found[k].kept for k in range(first))
    assert all(found[k].kept for k in range(first, first + len(plain)))
    assert not any(found[k].kept for k in range(first + len(plain), len(texts)))
    alone = quality_rules.judge_quality(rows(spark, plain[:3]).withColumn("lang", F.lit(None).cast("string"))).collect()
    assert all(r.kept and r.distance is None for r in alone)


def test_licenses_named_and_quoted(spark):
    mit = dict(licenses.NOTICES)["mit"]
    changed = mit.replace("free of charge", "at no charge whatsoever").replace("associated", "related")
    texts = [*ODD, "MIT License, mit-license! and the CC BY", "GNU General Public", "apache", mit.upper(), f"so: {changed}", "the license of the software"]
    docs = rows(spark, texts)
    found = {r.doc_id - len(ODD): r for r in licenses.find_licenses(docs).collect()}
    assert all(found[k]["spans"] == [] for k in found if k < 0)
    assert [(s.label, s.first) for s in found[0].spans] == [("mit", 0), ("mit", 2), ("cc-by", 6)]
    assert found[1].spans == found[2].spans == found[5].spans == []
    assert [(s.label, s.phrase, s.share) for s in found[3].spans] == [("mit", False, 1.0)]
    assert [s.label for s in found[4].spans] == ["mit"] and found[4].spans[0].share < 1
    assert licenses.find_licenses(docs.unionAll(docs)).filter("size(spans) > 3").count() == 0
    nameless = licenses.find_licenses(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert sorted(len(r.spans) for r in nameless) == sorted(len(r.spans) for r in found.values())


def test_url_parts_rules_and_reputation(spark):
    urls = [(0, "http://A.Example.net/en/x?y#z"), (1, "https://b.net"), (2, "https://b.net/"), (3, "http://x.example.com/de/1"), (4, "https://w.org/fr/"),
            (5, None), (6, "no scheme"), (7, "http://u@good.co.uk:80/a"), (8, "x://y://z/p"), (9, "")]
    urls += [(100 + k, "http://spam.example.org/") for k in range(60)] + [(200 + k, "http://fine.example.org/") for k in range(60)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    judged = url_filter.filter_urls(pages, F.when(F.col("page_id") >= 100, F.col("page_id") < 200))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert len(found) == len(urls)
    assert found[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[1] == ("b.net", "", None, "allow")
    assert found[2] == ("b.net", "/", "net/", "block")
    assert found[3][2:] == ("example.com/de/", "block") and found[4][2:] == ("org/fr/", "allow")
    assert found[5] == found[6] == found[9] == ("", "", None, "allow")
    assert found[7][0] == "u@good.co.uk:80" and found[8][:2] == ("y:", "//z/p")
    assert found[100][3] == "block" and found[200][3] == "allow"
    assert url_filter.filter_urls(pages.filter("page_id < 0"), F.lit(True)).count() == 0


def test_hosts_much_worse_than_the_corpus_are_blocked(spark):
    pages = [(f"http://h{h}.example.org/{k}", k % 20 == 0 or h == 0 and k % 5 < 2) for h in range(10) for k in range(60)]
    pages += [(f"http://cheap-pills.example.org/{k}", None) for k in range(20)] + [("http://spillsbury.example.org/Poker/", None)]
    table = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, bad boolean")
    judged = url_filter.filter_urls(table, F.coalesce("bad", F.lit(False)) | url_filter.spam_address(F.col("url")), rules=())
    blocked = {r.host: r.n for r in judged.filter("verdict = 'block'").groupBy("host").agg(F.count("*").alias("n")).collect()}
    assert blocked == {"h0.example.org": 60, "cheap-pills.example.org": 20}
    spam = table.filter(url_filter.spam_address(F.col("url"))).count()
    assert spam == 21


def test_outliers_of_small_groups_and_of_single_statistics(spark):
    draw = random.Random(6)

    def sentences(n: int) -> list[str]:
        return [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(10)) for _ in range(n)]

    plain = ["\n".join(sentences(draw.randint(8, 20))) for _ in range(120)]
    lines = "\n".join(f"{x}\nso" for x in sentences(12))  # no three words repeat
    half = sentences(20)
    words = "\n".join([*half, f"{half[0]} {half[1]}", f"{half[4]} {half[5]}"])  # no line repeats
    symbols = plain[0].replace(" ", "### ")
    texts = [*plain, lines, words, symbols]
    # Sources of about 20 documents, and a language of 4.
    docs = rows(spark, texts).withColumns({"source": (F.col("doc_id") % 6).cast("string"), "lang": F.when(F.col("doc_id") % 40 == 0, "xx").otherwise("en")})
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert all(r.distance is not None for r in found.values())
    assert all(found[k].kept for k in range(len(plain)))
    for k in range(len(plain), len(texts)):
        assert not found[k].base_failed and not found[k].kept, (k, found[k])
