"""Text statistics and learned quality rules as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = "[\\x20\\x09-\\x0D]+"
FEATURES = ("n_words", "chars_per_word", "symbols_per_word", "capitals_per_word", "repeated_lines", "repeated_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often the
    lambdas inside ``body`` read it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated hash go
    on: sorted by hash, equal windows are neighbours; the positions of these,
    sorted again, give the words covered."""

    def hashes(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(at, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def repeated(s: Column) -> Column:
        same = lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])
        return F.sort_array(F.filter(F.transform(s, lambda x, j: F.when(same(x, j), x["i"])), lambda i: i.isNotNull()))

    def covered(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))
        return F.aggregate(_let(by_hash, repeated), start, step, lambda a: a["n"])

    none = F.lit(0).cast("long")
    counted = _let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))
    return F.when(F.size(words) < 4, none).otherwise(counted)


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``n_capitals`` of the whole text to each document.

    Words are runs of anything but space, tab, \\n, \\v, \\f and \\r. Symbols
    are ``#*$%&|<>``. A repeated line has a word and equals an earlier line. Null
    texts count as empty, and all statistics of an empty text are 0. Columns of
    these names are replaced; others stay."""
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.char_length(whole) - F.char_length(F.regexp_replace(whole, pattern, ""))

    def measured(w: Column) -> Column:
        lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
            without("[#*$%&|<>]+").cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            without("[A-Z]+").cast("long").alias("n_capitals"),
        )

    words = F.filter(F.split(whole, _GAP, -1), lambda x: x != "")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
    kept = [c for c in documents.columns if c not in names]
    return documents.select(*(F.col(f"`{c}`") for c in kept), F.inline(F.array(_let(words, measured))))


def features() -> dict[str, Column]:
    """What rules test, from the columns of ``text_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "capitals_per_word": F.col("n_capitals") / words,
        "repeated_lines": F.col("n_dup_lines").cast("double"),
        "repeated_words": F.col("n_repeat_words") / words,
    }


class Condition(NamedTuple):
    """``feature >= threshold``, or ``feature < threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    """A conjunction of conditions, and the share of poor texts it found."""

    conditions: tuple[Condition, ...]
    precision: float


def _holds(rows: np.ndarray, conditions: Sequence[Condition]) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for c in conditions:
        x = rows[:, FEATURES.index(c.feature)]
        out &= x >= c.threshold if c.above else x < c.threshold
    return out


def _best_condition(rows: np.ndarray, poor: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the most information gain over the rows it keeps,
    among all thresholds between values."""
    best, p0, n0 = (0.0, None), poor.sum(), len(poor)
    for k, name in enumerate(FEATURES):
        order = np.argsort(rows[:, k], kind="stable")
        x, y = rows[order, k], poor[order]
        cuts = np.flatnonzero(x[1:] > x[:-1]) + 1
        if not len(cuts):
            continue
        below = np.cumsum(y)[cuts - 1]
        for above, p, n in ((False, below, cuts), (True, p0 - below, n0 - cuts)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - np.log2(p0 / n0)), 0.0)
            i = int(np.argmax(gain))
            if gain[i] > best[0]:
                best = float(gain[i]), Condition(name, above, float((x[cuts[i]] + x[cuts[i] - 1]) / 2))
    return best


def learn_rules(rows: np.ndarray, poor: np.ndarray, min_precision: float = 0.9, min_found: int = 3, seed: int = 7) -> list[Rule]:
    """An ordered list of rules for poor texts, by sequential covering.

    Each rule grows on two thirds of the rows, condition by condition, until it
    covers poor texts only. It is then cut back to the prefix that does best on
    the other third. Rows that it covers are set aside for the next rule. The
    list ends when a new rule is not ``min_precision`` right."""
    rules: list[Rule] = []
    grow = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    left = np.ones(len(rows), bool)
    while poor[left].any():
        conditions: list[Condition] = []
        while True:
            on = left & grow & _holds(rows, conditions)
            if not poor[on].any() or poor[on].all():
                break
            gain, condition = _best_condition(rows[on], poor[on])
            if condition is None or len(conditions) == 4:
                break
            conditions.append(condition)

        def worth(n: int, conditions: Sequence[Condition] = tuple(conditions)) -> tuple[float, int]:
            on = left & ~grow & _holds(rows, conditions[:n])
            p = int(poor[on].sum())
            return (2 * p - on.sum()) / max(on.sum(), 1), p

        best = max(range(1, len(conditions) + 1), key=lambda n: (*worth(n), -n), default=0)
        on = left & _holds(rows, conditions[:best])
        found = int(poor[on].sum())
        if not best or found < min_found or found < min_precision * on.sum():
            break
        rules.append(Rule(tuple(conditions[:best]), found / int(on.sum())))
        left &= ~on
    return rules


def rules_verdict(rules: Sequence[Rule]) -> Column:
    """The rules as one ordered conditional: the number of the first rule that a
    document meets, or null."""
    values, verdict = features(), F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for c in rule.conditions:
            holds &= values[c.feature] >= c.threshold if c.above else values[c.feature] < c.threshold
        verdict = F.when(holds, F.lit(i)).otherwise(verdict)
    return verdict


def fit_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000) -> list[Rule]:
    """Learn rules from up to ``sample_rows`` labelled documents, chosen by a
    hash of their id. Rows without a label are left out; without any labelled
    document there are no rules."""
    chosen = labels.select("doc_id", F.col(label).alias("label")).where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = text_statistics(texts).select(*(c.alias(n) for n, c in features().items()), "label").collect()
    data = np.array([tuple(r) for r in rows], float).reshape(-1, len(FEATURES) + 1)
    return learn_rules(data[:, :-1], data[:, -1] == 0)


def apply_rules(documents: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """Adds the text statistics, ``base_failed`` (under 50 words, or more than
    half of the words repeated), ``rule`` (the first learned rule that the text
    meets, or null) and ``kept`` (neither) to each document."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = text_statistics(documents, text).withColumns({"base_failed": failed, "rule": rules_verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
