"""Personal data in text: labelers vote on candidate spans, a classifier trained on them decides.

Patterns propose spans.  Several labelers, each of them fallible, then vote for or against:
the span's shape, its check digits, word lists for the words before it, lists of known
prefixes and endings, and the characters around it.  Expectation-maximisation estimates from
all votes of the corpus how reliable each labeler is for lack of true labels, and its
posteriors train a logistic classifier on votes and length.  Both work on counts of equal vote
patterns, of which there is a fixed number.

Spans of the four basic kinds (``BASIC``) are reported whatever the classifier says; it decides
on the others: data that the basic patterns miss or cannot take apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.llm.rows import packed, unpacked

BASIC = ["email", "ip", "card", "phone"]
KINDS = [*BASIC, "secret", "national_id", "bank_account"]
LABELERS = ["shape", "check_digits", "words_before", "known_part", "surroundings"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A stretch that can hold a number, and the kinds of numbers in it.
DIGITS = re.compile(r"[0-9+][0-9+(). -]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
GROUPED = re.compile(r"(?<![0-9])(?:[0-9]{12,19}|(?:[0-9]{4}[ -]){3}[0-9]{4})(?![0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9])[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Keys of any length: after a sign or the word that sends them, after a sign inside a longer
# value such as a link, and wherever a word begins like a key.
# Each pattern stands by texts of which it needs one, as those are found much faster.
SECRETS = [
    ("=:", re.compile(r"[=:]\s{0,2}[ \t]*+[\"']?([A-Za-z0-9_+/=.-]{16,}+)")),
    ("=", re.compile(r"=(?=([A-Za-z0-9_+/.-]{16,}+=*+))")),
    (["earer", "EARER"], re.compile(r"\b[Bb](?:earer|EARER)\s[ \t]*+[\"']?([A-Za-z0-9_+/=.-]{16,}+)")),
    (["sk_", "sk-", "pk_", "pk-", "gho_", "ghp_", "ghs_", "ghu_", "AKIA", "eyJ"], re.compile(
        r"(?<![A-Za-z0-9])((?:[sp]k[_-]|gh[opsu]_|AKIA|eyJ)[A-Za-z0-9_+/=.-]{12,}+)")),
]
# Words that announce each kind.
WORDS = {
    "email": "mail email e-mail contact write",
    "ip": "ip address host server from client",
    "card": "card visa mastercard credit debit payment",
    "phone": "phone tel telephone call mobile fax",
    "secret": "token key secret password passwd pwd apikey api_key auth bearer credential",
    "national_id": "ssn social security id number",
    "bank_account": "iban account bank transfer",
}
# Beginnings or endings that real values of the kind have.
KNOWN = {
    "email": re.compile(r".*\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)"),
    "ip": re.compile(r"(?!0|127\.|255\.)"),
    "card": re.compile(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)"),
    "phone": re.compile(r"\+(?:1|[2-9][0-9])"),
    "secret": re.compile(r"sk|pk|gh[opsu]_|AKIA|eyJ|[0-9a-f]{32,}"),
    "national_id": re.compile(r"(?!000|666|9)"),
    "bank_account": re.compile(r"AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT"),
}


class Span(NamedTuple):
    """A candidate: kind, code points from ``start`` up to ``end``, and whether it is basic."""

    kind: str
    start: int
    end: int
    basic: bool


def luhn(digits: str) -> bool:
    """True if the digits' checksum ends in 0."""
    odd, even = digits[-1::-2], digits[-2::-2]
    doubled = sum(2 * int(d) - 9 * (d > "4") for d in even)
    return (sum(map(int, odd)) + doubled) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def candidates(text: str) -> list[Span]:
    """All spans that some pattern proposes, also where they overlap."""
    found = [Span("email", s, e, True) for s, e in emails(text)]
    extra, local = [], []
    for stretch in DIGITS.finditer(text):
        low, high = stretch.span()
        if high - low < 7:
            continue
        for m in IP.finditer(text, low, high):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append(Span("ip", *m.span(), True))
        for m in CARD.finditer(text, low, high):
            digits = only_digits(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(Span("card", *m.span(), True))
            elif len(digits) > 19:
                extra += [Span("card", *g.span(), False) for g in GROUPED.finditer(text, *m.span())]
        for m in PHONE.finditer(text, low, high):
            if 9 <= len(only_digits(m[0])) <= 15:
                found.append(Span("phone", *m.span(), True))
        local += [Span("phone", *m.span(), False) for m in LOCAL_PHONE.finditer(text, low, high)]
        extra += [Span("national_id", *m.span(), False) for m in NATIONAL_ID.finditer(text, low, high)]
    extra += [Span("bank_account", *m.span(), False) for m in ACCOUNT.finditer(text)]
    extra += [Span("secret", *ends, False) for ends in {
        m.span(1) for parts, pattern in SECRETS if any(part in text for part in parts)
        for m in pattern.finditer(text)}]
    if local:  # the end of an international number is no number of its own
        extra += outermost([s for s in found if s.kind == "phone"] + local)
    return sorted(found + extra, key=order)


def order(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def outermost(spans: list[Span]) -> list[Span]:
    """The added spans that do not lie within another one of ``spans``.

    Spans that overlap in part all stay, so no character is left uncovered.  Of equal spans a
    secret gives way, as its pattern says least.
    """
    kept, reach = [], -1
    for span in sorted(spans, key=lambda s: (s.start, -s.end, not s.basic, s.kind == "secret")):
        if span.end > reach:
            reach = span.end
            if not span.basic:
                kept.append(span)
    return kept


def reported(text: str, real: Callable[[str, Span], bool]) -> list[Span]:
    """The basic spans and, of those added ones that are ``real``, the outermost."""
    spans = candidates(text)
    added = outermost([s for s in spans if not s.basic and real(text, s)])
    return sorted([s for s in spans if s.basic] + added, key=order)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, read outwards from each ``@`` so that long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def votes(text: str, span: Span) -> tuple[int, ...]:
    """Kind, votes (0 against, 1 for, 2 none) in the order of ``LABELERS``, and a length class."""
    value, kind = text[span.start:span.end], span.kind
    before = re.findall(r"[\w-]+", text[max(0, span.start - 40):span.start].lower())[-4:]
    digits = only_digits(value)
    varied = len(set(digits)) > 3 if kind != "email" else ".." not in value and value[0] not in ".-"
    if kind == "secret":
        varied = bool(digits) and len(set(value)) > 8
    check = 2
    if kind == "card":
        check = int(bool(digits) and luhn(digits))
    elif kind == "bank_account":
        moved = re.sub(" ", "", value)
        check = int(int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1)
    words = 1 if set(before) & set(WORDS[kind].split()) else 0 if kind == "secret" else 2
    around = text[max(0, span.start - 1):span.start] + text[span.end:span.end + 1]
    return (KINDS.index(kind), int(varied), check, words, int(bool(KNOWN[kind].match(value))),
            int(not any(c.isalnum() for c in around)), min(len(value) // 12, 3))


class SpanModel(NamedTuple):
    """Labeler reliabilities (by vote and truth) and the classifier's weights."""

    reliability: np.ndarray
    weights: np.ndarray

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features(patterns) @ self.weights)))


def features(patterns: np.ndarray) -> np.ndarray:
    """One column per kind, per vote for and against, and per length class."""
    kind, ballots, length = patterns[:, 0], patterns[:, 1:-1], patterns[:, -1]
    return np.concatenate([np.eye(len(KINDS))[kind], ballots == 1, ballots == 0,
                           np.eye(4)[length]], axis=1).astype(float)


def fit_span_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> SpanModel:
    """Estimate reliabilities by expectation-maximisation, then train the classifier.

    ``patterns`` are the distinct rows of ``votes`` and ``counts`` how often each occurs.  The
    first guess follows the majority.  The prior counts keep labelers that rarely vote, and
    corpora without any span, near "right three times out of four".
    """
    ballots = patterns[:, 1:-1]
    truth = np.clip(0.5 + 0.2 * ((ballots == 1).sum(1) - (ballots == 0).sum(1)), 0.05, 0.95)
    prior = np.array([[3.0, 1.0], [1.0, 3.0]]) * 5
    for _ in range(rounds):
        weight = np.stack([(1 - truth) * counts, truth * counts])
        seen = np.stack([[[weight[t][ballots[:, k] == v].sum() for v in (0, 1)] for t in (0, 1)]
                         for k in range(len(LABELERS))]) + prior
        rate = seen / seen.sum(axis=2, keepdims=True)
        share = (np.stack([np.bincount(patterns[:, 0], w, len(KINDS)) for w in weight]) + 2)
        odds = np.log(share[1] / share[0])[patterns[:, 0]]
        for k in range(len(LABELERS)):
            for v in (0, 1):
                odds += np.where(ballots[:, k] == v, np.log(rate[k, 1, v] / rate[k, 0, v]), 0)
        truth = 1 / (1 + np.exp(-odds))
    x = features(patterns)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (counts * (truth - chance)) - weights
        curve = (x * (counts * chance * (1 - chance))[:, None]).T @ x + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return SpanModel(rate, weights)


def train(docs: DataFrame) -> SpanModel:
    """Count the vote patterns of all texts of ``docs`` and fit the model on them."""
    width = len(LABELERS) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for value in batch.column("text"):
                text = value.as_py() or ""
                seen.update(votes(text, span) for span in candidates(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())],
            ["pattern", "n"])

    table = (docs.select("text").mapInArrow(count, "pattern array<int>, n long")
             .groupBy("pattern").agg(F.sum("n").alias("n")).toPandas())
    patterns = np.array(table["pattern"].tolist(), np.int64).reshape(-1, width)
    return fit_span_model(patterns, table["n"].to_numpy(float))


def tagged(rows: DataFrame, model: SpanModel, masked: bool = False) -> DataFrame:
    """``row, spans`` from ``row, text``, or ``row, text`` with each span replaced by its kind.

    Spans are structs of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``basic``,
    by start and then kind.  A null text counts as empty for spans and stays null when masked.
    """
    row = rows.schema["row"].dataType.simpleString()

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}

        def real(text: str, span: Span) -> bool:
            pattern = votes(text, span)
            if pattern not in known:
                known[pattern] = model.probability(np.array([pattern]))[0] >= 0.5
            return known[pattern]

        for batch in batches:
            out = []
            for value in batch.column("text"):
                text = value.as_py()
                spans = reported(text or "", real)
                out.append(mask(text, spans) if masked else [s._asdict() for s in spans])
            kind = pa.string() if masked else pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("basic", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, kind)],
                                             ["row", "text" if masked else "spans"])

    spans = "spans array<struct<kind:string,start:int,end:int,basic:boolean>>"
    return rows.select("row", "text").mapInArrow(tag, f"row {row}, {'text string' if masked else spans}")


def mask(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlaps count once."""
    if not spans:
        return text
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def masked(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and other columns stay."""
    rows = packed(docs).withColumn("text", F.col("row.text"))
    return unpacked(tagged(rows, model, masked=True), F.col("text"))
