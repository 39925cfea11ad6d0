"""Personal data in texts: fixed patterns, and a semi-Markov random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  They miss what is not set apart as they expect, such as two card
numbers side by side.  A semi-Markov conditional random field looks at the
stretches of text with digits or ``@`` again: it scores whole candidate spans
by what they contain, and dynamic programming over spans of bounded length
chooses the boundaries and kinds that are most likely together.  It is trained
on what the patterns find in the same texts, and its spans are added to theirs.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Stretches of text, each of another form, that the field is trained on at most.
TRAINING_STRETCHES = 600
EPOCHS = 60
# Tokens (runs of letters, runs of digits, single other characters) in a span.
LONGEST_SPAN = 20

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match begins inside a run of digits, so none is tried there.  The digit comes
# first, as the search then skips all other text quickly.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKENS = re.compile(r"[^\W\d_]+|[0-9]+|.", re.DOTALL)
MARK = re.compile("[0-9@]")
# Words with a digit or @, and what such words next to each other span.
STRETCH = re.compile(r"[^\s0-9@]*+[0-9@]\S*+(?:\s[^\s0-9@]*+[0-9@]\S*+)*+")

# Made-up stretches that every training includes, so that a field is sound
# however little a table holds: one of each kind, and numbers that are none.
ALWAYS_TRAINED = (
    "4111111111111111", "4111 1111 1111 1111", "4111111111111112", "4111 1111 1111 1112", "1.2.3.4", "1.2.3.400", "3.0.1",
    "jo.doe7@mail.example.com", "jo@localhost", "+1 (017) 555-7713", "+49 30 5550 1234", "555 7713", "12 3456789",
    "9a8b7c6d5e4f99", "2024-11-05 10:42:07", "1 1 1 1 1 1 1 1 1 1 1 1 1 1", "11111111111111111111111111", "1234567890",
)

Span = tuple[int, int, str]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """The check digit test of card numbers."""
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def find_stretches(text: str) -> list[re.Match]:
    """All matches of :data:`STRETCH`, each tried only at the word of the next digit
    or ``@``, as most text has neither."""
    found, end = [], 0
    while mark := MARK.search(text, end):
        start = mark.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        found.append(STRETCH.match(text, start))
        end = found[-1].end()
    return found


def _emails(text: str) -> list[Span]:
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, as (start, end, kind) by start and kind."""
    found = _emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) < 40 else []
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _features(text: str, start: int, end: int) -> list[float]:
    """What a whole candidate span looks like, and whether it breaks off a word."""
    span = text[start:end]
    digits, letters = _digits(span), any(map(str.isalpha, span))
    parts = span.split(".")
    quad = len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)
    before, after = text[start - 1:start], text[end:end + 1]
    number = not letters and "@" not in span and "." not in span and "+" not in span and "(" not in span
    return [1.0, "@" in span and bool(_emails(span)) and _emails(span)[0][:2] == (0, len(span)), quad,
            number and 14 <= len(digits) <= 19 and passes_luhn(digits), number, letters,
            span[0] == "+" and not letters and 10 <= len(digits) <= 15, not letters and 10 <= len(digits) <= 15,
            len(digits) < 7, any(map(str.isspace, span)), before.isalnum() or before in ("@", "+", "_") and before != "",
            after.isalnum() or after in ("@", "_") and after != "",
            after in (".", "-") and text[end + 1:end + 2].isalnum(), before in (".", "-") and text[start - 2:start - 1].isalnum()]


FEATURES = len(_features("0", 0, 1))


class Lattice:
    """The candidate spans of a stretch of text, over its token boundaries."""

    def __init__(self, text: str):
        self.bounds = [m.start() for m in TOKENS.finditer(text)] + [len(text)]
        n = len(self.bounds) - 1
        self.spans, rows = [], []
        for i in range(n):
            if not (text[self.bounds[i]].isalnum() or text[self.bounds[i]] in "+("):
                continue
            for j in range(i + 1, min(n, i + LONGEST_SPAN) + 1):
                a, b = self.bounds[i], self.bounds[j]
                if text[b - 1].isalnum() and (sum(map(str.isdigit, text[a:b])) >= 4 or "@" in text[a:b]):
                    self.spans.append((i, j))
                    rows.append(_features(text, a, b))
        self.features = np.array(rows, float).reshape(len(rows), FEATURES)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each span as each kind; outside spans every token scores 0."""
        return self.features @ weights

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each span as each kind, over all ways to cut the stretch."""
        scores, n = self.scores(weights), len(self.bounds) - 1
        whole = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        ends: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(self.spans):
            ends.setdefault(j, []).append(k)
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[self.spans[k][0]] + whole[k] for k in ends.get(j, ()))])
        starts: dict[int, list[int]] = {}
        for k, (i, _) in enumerate(self.spans):
            starts.setdefault(i, []).append(k)
        for i in reversed(range(n)):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[self.spans[k][1]] + whole[k] for k in starts.get(i, ()))])
        first, last = np.array(self.spans).T
        return np.exp(ahead[first] + behind[last] - ahead[n])[:, None] * np.exp(scores)

    def best(self, weights: np.ndarray) -> list[Span]:
        """The most likely spans together, as (start, end, kind) in the stretch."""
        scores, n = self.scores(weights), len(self.bounds) - 1
        total, choice = [0.0] * (n + 1), [None] * (n + 1)
        by_end: dict[int, list[tuple[int, float, int]]] = {}
        for (i, j), row in zip(self.spans, scores):
            by_end.setdefault(j, []).append((i, float(row.max()), int(row.argmax())))
        for j in range(1, n + 1):
            total[j] = total[j - 1]
            for i, score, kind in by_end.get(j, ()):
                if total[i] + score > total[j]:
                    total[j], choice[j] = total[i] + score, (i, kind)
        found, j = [], n
        while j:
            if choice[j]:
                i, kind = choice[j]
                found.append((self.bounds[i], self.bounds[j], KINDS[kind]))
                j = i
            else:
                j -= 1
        return found[::-1]


def fit_field(stretches: list[str], epochs: int = EPOCHS) -> np.ndarray:
    """Weights (feature, kind) that make the patterns' spans most likely, by
    gradient ascent on their conditional probability.  Without any stretches all
    weights are -1, which finds nothing."""
    weights = np.full((FEATURES, len(KINDS)), -1.0)
    examples = []
    for text in stretches:
        lattice = Lattice(text)
        places = {(lattice.bounds[i], lattice.bounds[j]): k for k, (i, j) in enumerate(lattice.spans)}
        truth = np.zeros((len(lattice.spans), len(KINDS)))
        for start, end, kind in pattern_spans(text):
            if (start, end) in places:
                truth[places[start, end], KINDS.index(kind)] = 1
        if lattice.spans:
            examples.append((lattice, truth))
    squares = np.full_like(weights, 1e-6)
    for _ in range(epochs if examples else 0):
        gradient = sum(x.features.T @ (truth - x.expected(weights)) for x, truth in examples) - 0.05 * weights
        squares += gradient ** 2
        weights = weights + gradient / np.sqrt(squares)
    return weights


def personal_spans(text: str | None, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, found by a pattern) in code points, by start and kind."""
    text = text or ""
    stretches = find_stretches(text)
    if not stretches:
        return []
    base = pattern_spans(text)
    taken = sorted((a, b) for a, b, _ in base)
    added, following = [], 0
    for m in stretches:
        while following < len(taken) and taken[following][1] <= m.start():
            following += 1
        if sum(map(str.isdigit, m[0])) < 4 and "@" not in m[0]:
            continue
        for a, b, kind in Lattice(m[0]).best(weights):
            a, b = a + m.start(), b + m.start()
            near = following
            while near < len(taken) and taken[near][0] < b and taken[near][1] <= a:
                near += 1
            if near == len(taken) or taken[near][0] >= b:
                added.append((a, b, kind))
    both = [(*s, True) for s in base] + [(*s, False) for s in added]
    return [(kind, a, b, by_pattern) for a, b, kind, by_pattern in
            sorted(both, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]


@lru_cache(maxsize=100_000)
def _form(stretch: str) -> str:
    """A stretch with letters and digits made alike, and mixed runs as one."""
    alike = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", stretch))
    kinds = ",".join(s[2] for s in pattern_spans(stretch))
    return kinds + ":" + re.sub(r"(?:a9+|9+a)[a9]*", "x", alike)


def train_field(texts: DataFrame, text_col: str = "text", max_stretches: int = TRAINING_STRETCHES) -> np.ndarray:
    """Train on one stretch of each form that occurs in ``texts``, on at most
    ``max_stretches`` of them, chosen by a hash, and :data:`ALWAYS_TRAINED`;
    stretches of over 200 characters are not used for training."""

    @F.pandas_udf("array<struct<form:string,stretch:string>>")
    def stretches(column: pd.Series) -> pd.Series:
        return pd.Series([[{"form": _form(m[0]), "stretch": m[0]} for m in find_stretches(t or "")
                           if len(m[0]) <= 200] for t in column], dtype=object)

    forms = (texts.select(F.explode(stretches(texts[text_col])).alias("found"))
             .groupBy("found.form").agg(F.min("found.stretch").alias("stretch")))
    chosen = forms.orderBy(F.xxhash64("form"), "form").limit(max_stretches).collect()
    return fit_field([*ALWAYS_TRAINED, *(r.stretch for r in chosen)])


def find_personal_data(text: Column | str, weights: np.ndarray) -> Column:
    """Spans of a text column: an array of (kind, start, end, base), in code
    points with the end exclusive; ``base`` marks those the patterns found.
    Null and empty texts have none."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in personal_spans(t, weights)]
                          for t in texts], dtype=object)

    return find(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle
    brackets, as ``<email>``; overlapping spans become one, named for the first.
    Texts without any, null ones too, and all other columns are unchanged."""
    weights = train_field(docs, text_col)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, weights) if isinstance(t, str) else None)

    return docs.withColumn(text_col, mask(docs[text_col]))


def masked(text: str, weights: np.ndarray) -> str:
    """One text with its personal data replaced."""
    out, end = [], 0
    for kind, a, b, _ in personal_spans(text, weights):
        if a >= end:
            out += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: a count for each kind, a digest of what the
    patterns found, and all spans as kind:start:end."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", find_personal_data("text", train_field(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listed(F.filter("found", lambda s: s["base"])), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
