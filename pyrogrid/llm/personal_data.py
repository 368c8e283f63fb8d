"""Personal data scan by weak supervision: several unsure labelers, weighed by how they agree.

E-mail and IP addresses, card and phone numbers of fixed patterns are always reported. Looser
patterns give further candidates: names, national numbers, written-out addresses, accounts. For
every candidate of either sort, labelers vote for or against personal data, or abstain: by its
shape, by word lists, and by the words around it. Expectation maximisation over all votes of the
corpus estimates how far each labeler can be trusted, and with that, how likely each candidate is
personal. A logistic classifier of the candidates' own features is then trained on these
likelihoods, and decides.

Texts are read once. Votes and features are a few bits, so the corpus reaches the driver as one
count for each combination of them, however large it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.session import ensure_checkpoint_dir

#: Kinds in the order of their spans. The first four are fixed patterns.
KINDS = ("email", "ip", "card", "phone", "person", "national_id", "local_phone", "written_email", "account")
FIXED = 4

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_BEFORE_AT = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = {
    "person": re.compile(r"\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?\x20[A-Z]\w+(?:\x20[A-Z]\w+)?|\b(?:[Mm]y\x20name\x20is|[Ii]ch\x20hei\xdfe|[Jj]e\x20m'appelle|[Mm]e\x20llamo)\x20[A-Z]\w+(?:\x20[A-Z]\w+)?"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "local_phone": re.compile(r"(?<![+0-9().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])"),
    "written_email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,63}\x20?(?:[\[(]\x20?dot\x20?[\])]|\.)\x20?[A-Za-z]{2,24}\b"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
}

#: Words of the gazetteer labeler: given names and mail domains that people use.
GIVEN_NAMES = set("""anna carlos david elena emma hans james jean john juan jürgen laura luis maria marie mary michael paul peter
    pierre robert sarah sofia susan thomas""".split())
MAIL_WORDS = set("gmail yahoo outlook hotmail gmx icloud mail web proton".split())
#: Words of the context labelers, within so many characters before a span.
CONTEXT = 40
PERSONAL_CONTEXT = re.compile(r"(?i)\b(?:call|phone|tel|fax|mobile|contact|e?-?mail|reach|write|name|ssn|social|card|account|iban|address|born|ip)\b")
OTHER_CONTEXT = re.compile(r"(?i)\b(?:version|build|figure|table|isbn|issn|doi|part|item|order|invoice|model|release|section|page)\b")
#: Address ranges that belong to no person: private, loopback and documentation networks.
NO_ONES_IP = re.compile(r"(?:10|127|0|255)\.|192\.168\.|192\.0\.2\.|198\.51\.100\.|203\.0\.113\.|172\.(?:1[6-9]|2[0-9]|3[01])\.")

LABELERS = ("shape", "gazetteer", "personal context", "other context", "checksum")
#: Features of the classifier, besides the kind: what a span itself and its surroundings look like.
FEATURES = ("has digits", "many digits", "has letters", "separated", "context", "line start")
#: Candidates are personal data from this likelihood on.
LEAST = 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as in card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind number, start and end of each match of the fixed patterns, by kind and place."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at  # the text before an @ is read backwards, to read no part twice
        while start > last and not _BEFORE_AT.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield 0, start, last
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield 1, *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield 2, *m.span()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield 3, *m.span()


def _iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _votes(kind: str, span: str, before: str) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for personal data, -1 against it, 0 for neither."""
    words = {w.lower() for w in re.findall(r"[^\W\d_]+", span)}
    digits = re.sub("[^0-9]", "", span)
    shape = {"email": 1, "ip": -1 if NO_ONES_IP.match(span) else 1, "phone": 1, "written_email": 1, "national_id": 1}.get(kind, 0)
    if len(digits) > 5 and len(set(digits)) < 3:
        shape = -1
    checksum = {"card": lambda: luhn(digits), "account": lambda: _iban(span)}.get(kind)
    return (
        shape,
        1 if words & GIVEN_NAMES or kind in ("email", "written_email") and words & MAIL_WORDS else 0,
        1 if PERSONAL_CONTEXT.search(before) else 0,
        -1 if OTHER_CONTEXT.search(before) else 0,
        0 if checksum is None else 1 if checksum() else -1,
    )


def candidates(text: str) -> list[dict]:
    """Every span that may be personal data, with votes and features packed as numbers."""
    fixed = list(fixed_spans(text))
    loose = [(number, *m.span()) for number, kind in enumerate(KINDS[FIXED:], FIXED) for m in _LOOSE[kind].finditer(text)]
    if fixed and loose:
        taken = bytearray(len(text))
        for _, start, end in fixed:
            taken[start:end] = b"\1" * (end - start)
        loose = [s for s in loose if not any(taken[s[1] : s[2]])]
    spans = fixed + loose
    found = []
    for number, start, end in spans:
        span, before = text[start:end], text[max(0, start - CONTEXT) : start]
        votes = _votes(KINDS[number], span, before)
        digits = sum(c.isdigit() for c in span)
        features = (digits > 0, 2 * digits > len(span), any(c.isalpha() for c in span), bool(re.search(r"[\x20.-]", span)),
                    votes[2] > 0, not before or before[-1] == "\n")
        found.append({
            "kind": number, "start": start, "end": end, "votes": sum((v + 1) * 3**k for k, v in enumerate(votes)),
            "features": number << len(features) | sum(f << k for k, f in enumerate(features))})
    return found


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Likelihood that each combination of votes (rows; -1, 0, 1) marks personal data.

    Expectation maximisation of a model in which labelers vote independently given the truth. It
    starts from the majority of votes.
    """
    likely = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1) - 0.5))
    for _ in range(rounds):
        prior, odds = (likely @ counts + 1) / (counts.sum() + 2), np.zeros(len(votes))
        for column in votes.T:
            for vote in (-1, 1):  # an abstention says nothing
                said = (column == vote).astype(float)
                voted = (column != 0).astype(float)
                yes = (likely * counts @ said + (2 if vote > 0 else 0.5)) / (likely * counts @ voted + 2.5)
                no = ((1 - likely) * counts @ said + (0.5 if vote > 0 else 2)) / ((1 - likely) * counts @ voted + 2.5)
                odds += said * np.log(yes / no)
        likely = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return likely


def train_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Likelihoods of a logistic regression on 0/1 ``features``, fitted to soft labels by Newton steps."""
    x = np.hstack([np.ones((len(features), 1)), features.astype(float)])
    weights, weight = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (weight * (likely - p)) - 1e-3 * weights
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights += np.linalg.solve(bend, slope)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def find_personal_data(docs: DataFrame, least: float = LEAST) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text).

    ``spans`` are kind, start, end and score, by kind and start, in characters of the text, end
    exclusive. All matches of the fixed patterns are among them, other candidates if the classifier
    gives them ``least`` or more. Null and empty texts have none. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    fields = ("kind", "start", "end", "votes", "features")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(f, pa.int64()) for f in fields]))
        for batch in batches:
            found = pa.array([candidates(text.as_py() or "") for text in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "found"])

    found = docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                  f"found array<struct<{', '.join(f + ': bigint' for f in fields)}>>").checkpoint()

    seen = found.select(F.explode("found").alias("f")).groupBy("f.votes", "f.features").count().orderBy("votes", "features").collect()
    scores = {}
    if seen:
        counts = np.array([r["count"] for r in seen], dtype=float)
        votes = np.array([[r["votes"] // 3**k % 3 - 1 for k in range(len(LABELERS))] for r in seen])
        likely = estimate_reliability(votes, counts)
        bits = np.array([[r["features"] >> k & 1 for k in range(len(FEATURES))] + [r["features"] >> len(FEATURES) == k for k in range(len(KINDS))]
                         for r in seen])
        scores = dict(zip((r["features"] for r in seen), train_classifier(bits, likely, counts).tolist(), strict=True))

    # One score for each of the few combinations of features, looked up by place.
    table = F.array(*[F.lit(float(scores.get(k, 0.0))) for k in range(max(scores, default=0) + 1)])
    names = F.array(*map(F.lit, KINDS))
    scored = F.transform("found", lambda f: F.struct(
        f["kind"].alias("number"), f["start"].alias("start"), f["end"].alias("end"), F.get(names, f["kind"].cast("int")).alias("kind"),
        F.get(table, f["features"].cast("int")).alias("score")))
    kept = F.filter(scored, lambda f: (f["number"] < FIXED) | (f["score"] >= least))
    return found.select("doc_id", F.transform(F.array_sort(kept), lambda f: F.struct(
        f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"), f["score"].alias("score"))).alias("spans"))
