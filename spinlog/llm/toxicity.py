"""Toxicity scores from a weighted lexicon."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of other scripts that look like Latin letters.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһкмтвнοανρτυικ", "aeopcyxijsdhkmtbhoavptuik", strict=True))
#: Digits and signs that stand in for letters inside words.
SUBSTITUTES = dict(zip("0134578@$!", "oieastbasi", strict=True))
_FOLD = str.maketrans(HOMOGLYPHS)
_LOOKALIKE = re.compile(f"[{''.join(HOMOGLYPHS)}]")
_INSIDE_WORD = re.compile(r"[0134578@$!](?:(?=[^\W\d_])|(?<=[^\W\d_].)(?=\w))")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class Lexicon(NamedTuple):
    """Entries begin with a space, so they match where a word begins; those that
    also end with one match whole words only. ``weights`` are log ratios of the
    entries' rates in toxic and other texts."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    per_word: float
    logistic: tuple[float, float, float]


def fold(text: str) -> str:
    """Lower-case words between single spaces, with look-alike letters and
    digits inside words written as the letters they stand for."""
    text = text.lower()
    if _LOOKALIKE.search(text):
        text = text.translate(_FOLD)
    text = _INSIDE_WORD.sub(lambda m: SUBSTITUTES[m[0]], text)
    return f" {_NOT_LETTERS.sub(' ', text).strip()} "


def _entries(word: str) -> list[str]:
    return [f" {word} ", *(f" {word[:n]}" for n in range(4, min(len(word), 8) + 1))]


@lru_cache(maxsize=4)
def _automaton(entries: frozenset[str], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for entry in entries:
        out.add_word(entry, (entry, False))
    for phrase in exceptions:
        out.add_word(phrase, (phrase, True))
    out.make_automaton()
    return out


def matches(folded: str, lexicon: Lexicon) -> list[tuple[int, str]]:
    """Entries found in a folded text, with the position after each, except
    those inside an exception phrase."""
    if not lexicon.weights:
        return []
    hits, spared = [], []
    for last, (entry, exception) in _automaton(frozenset(lexicon.weights), lexicon.exceptions).iter(folded):
        (spared if exception else hits).append((last + 1, entry))
    return [(end, e) for end, e in hits if not any(b - len(p) <= end - len(e) and end <= b for b, p in spared)] if spared else hits


def evidence(text: str | None, lexicon: Lexicon) -> tuple[float, float]:
    """How much likelier the matches are in a toxic text of this length, as a log
    ratio, and the log of its length. Both count each different word once, so a
    repeated word is no more evidence than a single one."""
    folded = fold(text or "")
    words = len(set(folded.split()))
    found = {(e, folded[end : folded.find(" ", end)] if e[-1] != " " else "") for end, e in matches(folded, lexicon)}
    return float(np.clip(sum(lexicon.weights[e] for e, _ in found) - words * lexicon.per_word, -30, 30)), float(np.log1p(words))


def toxicity(text: str | None, lexicon: Lexicon) -> float:
    """Probability that a text is toxic."""
    x, length = evidence(text, lexicon)
    a, b, c = lexicon.logistic
    return float(1 / (1 + np.exp(-np.clip(a + b * x + c * length, -50, 50))))


def choose_entries(counts: dict[str, tuple[int, int, int]], words: tuple[int, int], min_texts: int, size: int) -> dict[str, float]:
    """The entries that tell most, from the words with them in other and toxic
    texts and the number of toxic texts with them. Of entries that overlap, only
    the one that tells more is kept."""
    ranked = []
    for entry, (clean, toxic, texts) in counts.items():
        rates = (clean + 0.5) / (words[0] + 1), (toxic + 0.5) / (words[1] + 1)
        weight = float(np.log(rates[1] / rates[0]))
        gain = toxic * weight - words[1] * (rates[1] - rates[0])
        if texts >= min_texts and weight > 1 and gain > 12:
            ranked.append((gain, entry, weight))
    chosen: dict[str, float] = {}
    for _, entry, weight in sorted(ranked, key=lambda r: (-r[0], r[1])):
        stem = entry.rstrip()
        if len(chosen) < size and not any(stem.startswith(e.rstrip()) or e.startswith(stem) for e in chosen):
            chosen[entry] = weight
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method."""
    beta, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
    return tuple(map(float, beta))


def fit_lexicon(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 6000, size: int = 500) -> Lexicon:
    """Learn entries, exceptions and the final scale from up to ``sample_rows``
    labelled documents, chosen by a hash of their id.

    Candidates are whole words and word beginnings of 4 to 8 letters. An
    exception is a pair of neighbouring words that holds an entry and occurs in
    three or more clean texts and no toxic one. Without labelled documents the
    lexicon is empty and every score is 0.5."""
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = defaultdict(lambda: [0, 0, 0])
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["label"], strict=True):
                words = set(fold(text or "").split())
                seen[""][toxic] += len(words)
                for entry, n in Counter(e for word in words for e in _entries(word)).items():
                    seen[entry][toxic] += n
                    seen[entry][2] += toxic
        yield pd.DataFrame([(k, *v) for k, v in seen.items()], columns=["entry", "clean", "toxic", "texts"])

    total = texts.mapInPandas(occurrences, "entry string, clean long, toxic long, texts long").groupBy("entry").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "texts")))
    counts = {r.entry: (r.clean, r.toxic, r.texts) for r in total.where("entry = '' OR texts >= 4 AND toxic > clean / 8").collect()}
    clean, toxic, _ = counts.pop("", (0, 0, 0))
    weights = choose_entries(counts, (clean, toxic), 4, size)
    per_word = sum((counts[e][1] + 0.5) / (toxic + 1) - (counts[e][0] + 0.5) / (clean + 1) for e in weights)
    lexicon = Lexicon(weights, (), per_word, (0.0, 0.0, 0.0))

    def contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = defaultdict(lambda: [0, 0])
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["label"], strict=True):
                folded, pairs = fold(text or ""), set()
                for end, entry in matches(folded, lexicon):
                    start = end - len(entry)
                    end = folded.index(" ", start + 1)  # the whole word's
                    pairs |= {folded[folded.rfind(" ", 0, start) : end + 1] if start else "", folded[start : folded.find(" ", end + 1) + 1]}
                for pair in pairs - {""}:
                    seen[pair][toxic] += 1
        yield pd.DataFrame([(k, *v) for k, v in seen.items()], columns=["phrase", "clean", "toxic"])

    phrases = texts.mapInPandas(contexts, "phrase string, clean long, toxic long").groupBy("phrase").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    exceptions = tuple(sorted(r.phrase for r in phrases.where("clean >= 3 AND toxic = 0").collect()))
    lexicon = lexicon._replace(exceptions=exceptions)

    def evidence_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [evidence(t, lexicon) for t in frame["text"]]
            yield pd.DataFrame({"x": [f[0] for f in found], "length": [f[1] for f in found], "label": frame["label"].to_numpy()})

    rows = np.array([tuple(r) for r in texts.mapInPandas(evidence_of, "x double, length double, label int").collect()]).reshape(-1, 3)
    if not len(rows):
        return lexicon
    return lexicon._replace(logistic=_logistic(np.column_stack([np.ones(len(rows)), rows[:, :2]]), rows[:, 2]))


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """Adds ``score``, the probability that the whole text is toxic.

    Matches are weighed against what a text of this length would hold anyway, so
    long clean texts don't add up to a high score. Null and empty texts get the
    score of a text without words. A column of the same name is replaced."""
    model = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: toxicity(t, model.value)).astype("float64")

    return documents.withColumn(score, scored(F.col(text)))
