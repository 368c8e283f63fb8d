"""Secret scan: literals that source code, configuration or prose assigns to sensitive names.

Fixed patterns find tokens by their shape alone. Beside them, each text is read as assignments,
``name = literal`` in the syntax of common languages and configuration files. A literal is scored
by the names it is assigned to, also by way of other names: in ``a = "x1y2z3"`` and ``password = a``
the literal belongs to both. Texts are independent, so this is one narrow pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of fixed patterns, in the order of their spans at one place. The first one's second group
#: and the others' whole match must have so many characters.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_LEAST, ACCESS_LEAST = 6, 20
KINDS = ("assign", "access", "hex", "literal")

#: An assignment: a name, perhaps its type, an operator, then a quoted literal or something bare, which is
#: code if a bracket follows.
_PAIR = re.compile(
    r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["'\]]{0,2}"""
    r"""(?:[\x20\t]*+:[\x20\t]*+[A-Za-z_][\w.]*+(?:[\[<][\w.,|?\x20\[\]<>]{0,60}[\]>])?[?]?(?=[\x20\t]*+=[^=]))?"""
    r"""[\x20\t]*+(?::=|=>|=(?!=)|:(?![:/]))[\x20\t]*+"""
    r"""(?:"((?:[^"\n\\]|\\.)*+)"|'((?:[^'\n\\]|\\.)*+)'|([^\s"',;(){}\[\]]++)(?P<code>[(\[{]?))""", re.ASCII)
_SIGN = re.compile("[=:]")
_DIGIT = re.compile("[0-9]")
_NAME = re.compile(r"[$]?\{?([A-Za-z_][\w.-]*)\}?", re.ASCII)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "apikey": 1.0, "api": 0.3, "bearer": 0.8, "private": 0.5, "auth": 0.5, "key": 0.5, "access": 0.3, "signature": 0.3, "salt": 0.5,
}
#: Values that stand for a secret to be filled in.
PLACEHOLDERS = {"changeme", "example", "password", "secret", "none", "null", "true", "false", "undefined", "placeholder", "required"}
#: A literal is reported from this score on.
LEAST_SCORE = 0.6


def name_score(name: str) -> float:
    """0 to 1: the parts of ``name``, as in ``db_password`` or ``apiKey``, taken together."""
    miss = 1 - SENSITIVE.get(re.sub("[^a-z]", "", name.lower()), 0.0)
    for part in _PARTS.findall(name):
        miss *= 1 - SENSITIVE.get(part.lower(), 0.0)
    return 1 - miss


def literal_score(value: str) -> float:
    """0 to 1: how much ``value`` looks like a secret rather than a word, a number or a placeholder.

    A phrase counts as a passphrase, which only strongly sensitive names make a secret, unless it speaks
    of secrets itself, as prompts and messages do.
    """
    if len(value) < 6 or value.lower() in PLACEHOLDERS or len(set(value)) < 4:
        return 0.0
    if " " in value:
        return 0.0 if any(part.lower() in SENSITIVE for part in _PARTS.findall(value)) else 0.62
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return {1: 0.4, 2: 0.8}.get(kinds, 1.0) if not value.isdigit() else 0.3


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of each literal that is assigned to a sensitive name, directly or not."""
    literals: dict[tuple[int, int], set[str]] = {}
    of_name: dict[str, tuple[int, int]] = {}
    at = 0
    while sign := _SIGN.search(text, at):
        begin, end = max(at, text.rfind("\n", at, sign.start()) + 1), text.find("\n", sign.end())
        end = len(text) if end < 0 else end
        for pair in _PAIR.finditer(text, begin, end):
            bare = pair[4]
            if bare is None:
                span = pair.span(2 if pair[2] is not None else 3)
            else:
                source = _NAME.fullmatch(bare)
                span = of_name.get(source[1]) if source and not pair["code"] else None  # a name that holds a constant
                if span is None and not pair["code"] and _DIGIT.search(bare):
                    span = pair.span(4)
            if span is None:  # an expression, another name or a word: the name holds no known literal now
                of_name.pop(pair[1], None)
                continue
            of_name[pair[1]] = span
            literals.setdefault(span, set()).add(pair[1])
        at = end
    found = []
    for (start, end), names in literals.items():
        score = max(map(name_score, names)) * literal_score(text[start:end])
        if score >= LEAST_SCORE:
            found.append((start, end, score))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, by start and then by kind."""
    spans = [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    if "AKIA" in text:
        spans += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LEAST]
    spans += [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    spans += [("literal", *found) for found in assigned_literals(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text).

    ``spans`` are kind, start, end and score, in characters of the text, end exclusive. Kinds assign,
    access and hex are fixed patterns; literal is a value assigned to a sensitive name. Null and
    empty texts have none. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in secret_spans(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                 "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>")
