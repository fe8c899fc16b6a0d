"""Secrets in documents: credential patterns and assignments to sensitive names."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of span in the order in which equal starts are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,name:string,score:double>>"

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_TERM = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"'+;,(){}\[\]]++)"""
_PAIR = re.compile(rf"""(?<![\w.\-$])([A-Za-z_][\w.\-]*+)["'\]]{{0,2}}[ \t]*(?::=|=>|=(?!=)|:(?!//))[ \t]*({_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)""")
_TERMS = re.compile(_TERM)

#: How strongly a word in a name suggests that its value is secret.
SENSITIVE_NAMES = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 1.0, "credentials": 1.0, "privatekey": 1.0, "apikey": 1.0, "accesskey": 1.0, "token": 0.9, "bearer": 0.9, "auth": 0.7, "signature": 0.6, "salt": 0.6, "dsn": 0.6, "key": 0.5}
_PLACEHOLDER = re.compile(r"(?i)^(?:changeme|example|placeholder|password|secret|none|null|true|false|todo|x+|\*+|your[_-].*|<.*>|\$\{?.*|%\(?.*|\{\{.*)$")


def name_score(name: str) -> float:
    """Sensitivity of a target name, from its parts and pairs of parts
    (``dbPassword`` and ``DB_PASSWORD`` read alike)."""
    parts = [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    return max([SENSITIVE_NAMES.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]], default=0.0)


def literal_score(value: str) -> float:
    """0 for placeholders, short values and prose; towards 1 the more bits the
    characters of the value carry."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.match(value):
        return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values()) * n
    return min(1.0, bits / 24)


def assigned_literals(text: str, threshold: float = 0.5) -> list[tuple[int, int, str, float]]:
    """Literals that reach a sensitive name, as (start, end, name, score).

    Reads ``name = value``, ``name: value``, ``"name": "value"`` and similar
    pairs in text order. A value is a literal, a name assigned before, or a sum
    of these, so ``a = "..."; password = a + "..."`` reports both literals."""
    constants: dict[str, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], tuple[str, float]] = {}
    for pair in _PAIR.finditer(text):
        name, spans = pair[1], []
        for term in _TERMS.finditer(text, pair.start(2), pair.end(2)):
            if term[0][0] in "\"'":
                spans.append((term.start() + 1, term.end() - 1))
            else:
                spans += constants.get(term[0], [term.span()])
        constants[name] = spans
        sensitive = name_score(name)
        if sensitive:
            score = sensitive * literal_score("".join(text[a:b] for a, b in spans))
            if score >= threshold:
                for span in spans:
                    if span[0] < span[1] and found.get(span, ("", 0.0))[1] < score:
                        found[span] = name, score
    return [(a, b, name, score) for (a, b), (name, score) in found.items()]


def find_secrets(text: str | None) -> list[dict[str, object]]:
    """All spans of one text by start, then kind; positions are code points."""
    if not text:
        return []
    spans: list[tuple[int, int, int, str | None, float]] = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        spans += [(m.start(), 0, m.end(), m[1], 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), None, 1.0) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), None, 1.0) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(a, 3, b, name, score) for a, b, name, score in assigned_literals(text)]
    return [{"kind": KINDS[k], "start": a, "end": b, "name": name, "score": score} for a, k, b, name, score in sorted(spans, key=lambda s: s[:3])]


def _secret_spans(texts: pd.Series) -> pd.Series:
    return texts.map(find_secrets)


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``secrets``: every secret-like span of the whole text.

    Three kinds are patterns: ``assign`` (a password, secret, token or API key
    given a value of 12 or more characters), ``access`` (an access key id) and
    ``hex`` (16 or more hexadecimal digits). The fourth, ``literal``, comes from
    reading assignments: a literal that reaches a name like ``db_password``,
    directly or through constants. ``name`` is the target's name and ``score``
    how sensitive it is.

    Null and empty texts have no spans. An existing column ``secrets`` is
    replaced; all others stay.
    """
    return documents.withColumn("secrets", F.pandas_udf(_secret_spans, SPAN_TYPE)(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, in their order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
