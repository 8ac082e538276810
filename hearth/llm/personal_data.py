"""Personal data in texts: exact patterns plus a conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers.  A linear-chain conditional random field over word shapes,
trained from the small table below, adds what is written in other ways, such
as local phone numbers.  It reads the words around digits and @ signs, because
every kind it knows contains one of them, and is decoded by Viterbi for many
snippets at once.  Signs close to each other share a snippet, however long it
gets, so no span is ever cut.  Its spans never replace or overlap those of the patterns.

Null and empty texts have no spans.  Spans count characters, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

# Made-up sentences for training; brackets mark personal data and its kind.
LABELLED = """
call me on [phone 555-0142] after lunch
phone [phone 555 0199] and ask for the manager
tel: [phone (020) 7946 0018] , office hours only
my number is [phone 0171 555 0107] or write a letter
you can reach her at [phone (416) 555-0133] today
Tel. [phone 030 5550 1234] , Fax [phone 030 5550 1235]
mobile [phone 07700 900 461] , home [phone 01632 960 077]
telephone [phone 415.555.0170] ext 12
write to [email ana(at)example.org] for details
mail [email j.doe@localhost] now
send it to [email info@intranet] please
contact [email sam[at]example.com] or [email kim[at]example.net] soon
the server at [ip 192.0.2.17:8080] is down
blocked [ip 198.51.100.7/24] since monday
host [ip 203.0.113.9:22] refused the login
paid with card [card 4000 0000 0000 0001] last week
card number [card 5100-0000-0000-0009] expires soon
visa [card 4999.0000.0000.0003] was charged
chapter 12 of 48 pages and 3 tables
version 2.0.1 was released in 2019 with 14 fixes
on 2021-03-04 at 10:15 we met 25 people
licensed under version 2.0 of the terms
the price rose from 1200 to 1350 , or 12.5 %
in 1998 there were 3,400 of them and 1,250 left
room 204 on floor 2 has 16 seats
order 100482 has 3 lines for 24.90
see section 4.2.1 and figure 7
follow @handle and @other for news
score 3-2 after 90 minutes in 2014
token 8f14e45fceea167a5a36dedd4bea2543 was revoked
key AB12CD34EF56GH78 belongs to build 4471
from 9 to 5 on 12/24 and 12/31
id 20240117093015 is in batch 88231
isbn 978-3-16-148410-0 has 320 pages
lat 12.978268 lon 77.594088 at 300 m
1 2 3 4 5 6 7 8 9 10
""".strip().splitlines()

FEATURES = 1 << 12
GROUP_WORDS = 1 << 17
CONTEXT = 60

IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SIGNAL = re.compile(r"[0-9@]")
SIGNALS = re.compile(rf"[0-9@](?:[^0-9@]{{0,{CONTEXT - 1}}}+[0-9@])*+")
REST = re.compile(r"\S*")
WORD = re.compile(r"\S+")

Span = tuple[str, int, int]


class Field(NamedTuple):
    """Weights of hashed features by label, and of one label after another."""

    emissions: np.ndarray
    transitions: np.ndarray


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses, found from their @ signs."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield "email", start, end
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """The spans that the patterns define, by kind and start."""
    spans = list(emails(text))
    spans += [("ip", m.start(), m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text)
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@cache
def shape(word: str) -> str:
    """The word with letters and digits replaced by one sign per class."""
    return re.sub(r"[^\W\d_]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", word[:24])))


def features(words: list[str]) -> np.ndarray:
    """Hashed features of every word: its shape and sizes, and its neighbours."""
    shapes = [shape(w) if SIGNAL.search(w) else w.lower()[:24] for w in words]
    rows = []
    for i, own in enumerate(shapes):
        before = shapes[i - 1] if i else "<"
        after = shapes[i + 1] if i + 1 < len(shapes) else ">"
        short = re.sub(r"(.)\1+", r"\1", own)
        rows.append([crc32(f.encode()) % FEATURES for f in (
            f"own {own}", f"short {short}", f"before {before}", f"after {after}",
            f"digits {sum(c == '9' for c in own)}", f"pair {re.sub(r'(.)\1+', r'\1', before)} {short}")])
    return np.array(rows, np.int64).reshape(-1, 6)


def labelled_rows() -> list[tuple[np.ndarray, np.ndarray]]:
    """The training table as features and labels of every word."""
    rows = []
    for line in LABELLED:
        words, labels, label = [], [], 0
        for word in line.split():
            if word[0] == "[" and word[1:] in KINDS:
                label = LABELS.index(word[1:])
                continue
            # Brackets inside a word belong to it; a last one ends the span.
            closes = label and word[-1] == "]" and word.count("]") > word.count("[")
            words.append(word[:-1] if closes else word)
            labels.append(label)
            label = 0 if closes else label
        rows.append((features(words), np.array(labels)))
    return rows


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@cache
def trained_field(epochs: int = 40, rate: float = 0.2, decay: float = 1e-3) -> Field:
    """Maximises the conditional likelihood of the labelled table by stochastic
    gradient ascent, with expectations from the forward-backward recursions."""
    kinds = len(LABELS)
    emissions, transitions = np.zeros((FEATURES, kinds)), np.zeros((kinds, kinds))
    rows, random = labelled_rows(), np.random.default_rng(3)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            found, labels = rows[i]
            scores = emissions[found].sum(axis=1)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(scores)):
                forward[t] += log_sum(forward[t - 1][:, None] + transitions, 0)
            for t in range(len(scores) - 2, -1, -1):
                backward[t] = log_sum(transitions + scores[t + 1] + backward[t + 1], 1)
            total = log_sum(forward[-1], 0)
            gradient = -np.exp(forward + backward - total)
            gradient[np.arange(len(labels)), labels] += 1
            np.add.at(emissions, found, rate * gradient[:, None, :])
            emissions[found] -= rate * decay * emissions[found]
            for t in range(1, len(scores)):
                transitions -= rate * np.exp(forward[t - 1][:, None] + transitions + scores[t] + backward[t] - total)
                transitions[labels[t - 1], labels[t]] += rate
    return Field(emissions, transitions)


def viterbi(field: Field, snippets: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest labels of many snippets, all decoded step by step together."""
    longest = max(map(len, snippets))
    scores = np.zeros((len(snippets), longest, len(LABELS)))
    for i, found in enumerate(snippets):
        scores[i, :len(found)] = field.emissions[found].sum(axis=1)
        scores[i, len(found):, 1:] = -1e9
    best, back = scores[:, 0], np.zeros((longest, len(snippets), len(LABELS)), np.uint8)
    for t in range(1, longest):
        paths = best[:, :, None] + field.transitions
        back[t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[:, t]
    decoded = np.zeros((len(snippets), longest), np.uint8)
    decoded[:, -1] = best.argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        decoded[:, t - 1] = back[t, np.arange(len(snippets)), decoded[:, t]]
    return [decoded[i, :len(found)] for i, found in enumerate(snippets)]


def snippets_of(text: str) -> Iterator[list[re.Match]]:
    """The whole words around every digit and @ sign; signs whose surroundings
    touch are in one snippet."""
    end = 0
    while signals := SIGNALS.search(text, end):
        start = max(end, signals.start() - CONTEXT)
        while start > end and not text[start - 1].isspace():
            start -= 1
        while signals:
            last = signals.end()
            if last + CONTEXT > end:
                end = REST.match(text, last + CONTEXT).end()
            signals = SIGNALS.search(text, last, end)
        yield list(WORD.finditer(text, start, end))


def groups_of(snippets: list[list[re.Match]]) -> Iterator[list[int]]:
    """Indices of snippets of similar length, of about GROUP_WORDS words together."""
    group: list[int] = []
    for i in sorted(range(len(snippets)), key=lambda i: len(snippets[i])):
        if group and (len(group) + 1) * len(snippets[i]) > GROUP_WORDS:
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def plausible(kind: str, text: str) -> bool:
    """Whether a span read by the model can be what it is taken for."""
    digits = sum(c in "0123456789" for c in text)
    return {"email": "@" in text or "at" in text.lower(), "ip": text.count(".") >= 3 and 4 <= digits <= 17,
            "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}[kind] and len(text) <= 80


def find_spans(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For every text, the spans of the patterns and those with the model's."""
    base = [pattern_spans(text) if SIGNAL.search(text) else [] for text in texts]
    owners, found = [], []
    for i, text in enumerate(texts):
        for words in snippets_of(text):
            owners.append(i)
            found.append(words)
    extra: list[list[Span]] = [[] for _ in texts]
    for group in groups_of(found):
        labels = viterbi(trained_field(), [features([w[0] for w in found[i]]) for i in group])
        for owner, words, own in zip([owners[i] for i in group], [found[i] for i in group], labels):
            # Words of the patterns' spans are taken, and a span begins and ends
            # with a word that holds a digit or @ sign.
            starts, ends = (sorted(span[side] for span in base[owner]) for side in (1, 2))
            taken = (np.searchsorted(starts, [w.end() for w in words])
                     > np.searchsorted(ends, [w.start() for w in words], side="right"))
            own = np.where(taken, 0, own)
            for run in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
                run = [i for i in run if own[i] and SIGNAL.search(words[i][0])]
                if run:
                    start, end = words[run[0]].start(), words[run[-1]].end()
                    inner = texts[owner][start:end]
                    start += len(inner) - len(inner.lstrip(",;:.\"'<"))
                    end -= len(inner) - len(inner.rstrip(",;:.!?\"'>"))
                    extra[owner].append((LABELS[own[run[0]]], start, end))
    result = []
    for text, own, more in zip(texts, base, extra):
        kept = [s for s in more if plausible(s[0], text[s[1]:s[2]])]
        result.append((own, sorted(own + kept, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return result


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every text of ``documents`` (doc_id, text).

    Returns doc_id, base_spans (found by the patterns) and spans (all), each
    an array of (kind, start, end) ordered by kind and start.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                found = find_spans([t or "" for t in part.column(1).to_pylist()])
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side],
                                    pa.list_(span)) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "base_spans", "spans"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return rows.mapInArrow(run, f"doc_id {kind}, base_spans {spans}, spans {spans}")


def merged(spans: list[Span]) -> list[Span]:
    """The spans in text order, with those that overlap joined into one of the
    longest one's kind."""
    whole: list[Span] = []
    longest = 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if whole and start < whole[-1][2]:
            named, first, last = whole[-1]
            whole[-1] = (kind if end - start > longest else named, first, max(last, end))
            longest = max(longest, end - start)
        else:
            whole.append((kind, start, end))
            longest = end - start
    return whole


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in angle
    brackets, once where spans overlap.  ``n_chars``, where there is one, follows
    the new text."""
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                texts = part.column(names.index("text")).to_pylist()
                for i, (_, spans) in enumerate(find_spans([t or "" for t in texts])):
                    for kind, start, end in reversed(merged(spans)):
                        texts[i] = f"{texts[i][:start]}<{kind}>{texts[i][end:]}"
                columns = [pa.array(texts, c.type) if name == "text"
                           else pa.array([None if t is None else len(t) for t in texts], c.type) if name == "n_chars"
                           else c for name, c in zip(names, part.columns)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(run, documents.schema)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: how much the patterns find of each kind,
    a digest of those spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
