"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

Email and IP addresses, card numbers and international phone numbers follow
fixed patterns. Numbers that need their context or a look at the whole span
(bank accounts, national ids and phone numbers without a country code) are found
by the random field: it scores every segment of up to nine neighbouring tokens
as a whole, and dynamic programming over a stretch of tokens chooses boundaries
and types together. It is trained on made-up sentences.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("local_phone", "bank_account", "national_id")
KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)
MAX_TOKENS = 9
SPAN_SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN_END = re.compile(r"\s")
#: How a bank account in groups starts, and groups of letters inside it and at its end.
_ACCOUNT_START = re.compile(r"[A-Z]{2}[0-9]{2}\Z")
_LETTER_GROUPS = re.compile(r"(?:\s[A-Z]{1,4}){1,7}\s")
_LAST_LETTERS = re.compile(r"\s[A-Z]{1,4}(?![^\s.,;:!?)\"'#])")
_LETTER_GROUP = re.compile(r"[A-Z]+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = map(int, digits[-1::-2]), map(int, digits[-2::-2])
    return (sum(odd) + sum(d * 2 - 9 * (d > 4) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the kinds with a fixed pattern, by start and then in the order of the kinds."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def number_stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that hold digits, as (start, end) of each
    token. After the start of a bank account, short groups of capital letters
    belong to the run as well."""

    def in_account() -> bool:
        return any(_ACCOUNT_START.search(text, max(a, b - 4), b) for a, b in run[1 - MAX_TOKENS :])

    def with_last_letters() -> list[tuple[int, int]]:
        letters = _LAST_LETTERS.match(text, run[-1][1]) if in_account() else None
        return [*run, (letters.start() + 1, letters.end())] if letters else run

    run: list[tuple[int, int]] = []
    at, first = 0, _DIGIT.search(text)
    while first:
        start = first.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        stop = _TOKEN_END.search(text, first.end())
        end = stop.start() if stop else len(text)
        if run and start - run[-1][1] != 1:
            if _LETTER_GROUPS.fullmatch(text, run[-1][1], start) and in_account():
                run += [m.span() for m in _LETTER_GROUP.finditer(text, run[-1][1], start)]
            else:
                yield with_last_letters()
                run = []
        run.append((start, end))
        at, first = end, _DIGIT.search(text, end)
    if run:
        yield with_last_letters()


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without quotes and marks around it."""
    inner = text[start:end].lstrip("\"'[<{:;,.!?*#$%&=")
    start = end - len(inner)
    return start, start + len(inner.rstrip("\"'])>}:;,.!?*#$%&="))


def span_features(span: str, before: str) -> list[str]:
    """What the field sees of a whole span and the word before it."""
    plain = re.sub(r"[ ().-]", "", span)
    digits = sum(map(str.isdigit, plain))
    shape = re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), re.sub(r"[A-Za-z]+", "a", span))
    found = [f"digits {min(digits, 20)}", f"shape {shape[:24]}", f"before {before}", f"before {before} {plain.isdigit()} {digits // 4}"]
    if span.startswith("+"):
        found.append("plus")
    if "@" in span:
        found.append("at sign")
    if plain.isdigit() and 12 <= digits <= 19 and luhn(plain):
        found.append("check digit")
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain):
        moved = "".join(str(int(c, 36)) for c in plain[4:] + plain[:4])
        found.append(f"account number {int(moved) % 97 == 1}")
    return found


class SpanField:
    """A semi-Markov conditional random field over the tokens of a stretch. A
    segment is one token outside any entity, or up to nine of one kind."""

    def __init__(self):
        self.weights: Counter = Counter()

    def segments(self, text: str, tokens: list[tuple[int, int]]) -> list[list[tuple[int, str | None, list[str], float]]]:
        """For each end token (first token, kind, features, score) of all segments that end there."""
        out = []
        words = text[max(0, tokens[0][0] - 40) : tokens[0][0]].split()
        for last in range(len(tokens)):
            here = [(last, None, [], 0.0)]
            for first in range(max(0, last - MAX_TOKENS + 1), last + 1):
                start, end = trimmed(text, tokens[first][0], tokens[last][1])
                if start >= end:
                    continue
                previous = text[slice(*tokens[first - 1])] if first else words[-1] if words else ""
                seen = span_features(text[start:end], previous.lower().strip(":.,#"))
                for kind in KINDS:
                    names = [f"{kind} {f}" for f in seen] + [kind]
                    here.append((first, kind, names, sum(self.weights[n] for n in names)))
            out.append(here)
        return out

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The entities of the most probable segmentation."""
        scores, back = [0.0], []
        for last, here in enumerate(self.segments(text, tokens)):
            score, first, kind = max(((scores[f] + s, f, k) for f, k, _, s in here), key=lambda x: x[0])
            scores.append(score)
            back.append((first, kind))
        spans, last = [], len(tokens) - 1
        while last >= 0:
            first, kind = back[last]
            if kind:
                spans.append((*trimmed(text, tokens[first][0], tokens[last][1]), kind))
            last = first - 1
        return spans[::-1]

    def learn(self, text: str, tokens: list[tuple[int, int]], truth: set[Span], rate: float) -> None:
        """One step up the log-likelihood of the true segmentation: its
        features minus those expected under the model."""
        ends = self.segments(text, tokens)
        forward = [0.0]
        for here in ends:
            forward.append(np.logaddexp.reduce([forward[f] + s for f, _, _, s in here]))
        backward = [-np.inf] * len(ends) + [0.0]
        for last in range(len(ends) - 1, -1, -1):
            for first, kind, names, score in ends[last]:
                through = backward[last + 1] + score
                backward[first] = np.logaddexp(backward[first], through)
                if kind:
                    own = (*trimmed(text, tokens[first][0], tokens[last][1]), kind) in truth
                    step = rate * (own - np.exp(forward[first] + through - forward[-1]))
                    if abs(step) > 1e-4:
                        for name in names:
                            self.weights[name] += step


#: Countries and the shapes of their accounts after the check digits.
_ACCOUNT_SHAPES = (
    ("DE", "9" * 18), ("ES", "9" * 20), ("BE", "9" * 12), ("HU", "9" * 24), ("FR", "9" * 10 + "A" + "9" * 12), ("GB", "AAAA" + "9" * 14),
    ("NL", "AAAA" + "9" * 10), ("IE", "AAAA" + "9" * 14), ("MT", "AAAA" + "9" * 23), ("MU", "AAAA" + "9" * 19 + "AAA"), ("LC", "AAAA" + "9" * 24),
    ("RU", "9" * 29),
)


def _made_up(rng: random.Random) -> tuple[str, Span | None]:
    """A made-up sentence for training, and the entity in it, if any."""

    def number(shape: str) -> str:
        return "".join(str(rng.randrange(10)) if c == "9" else rng.choice(string.ascii_uppercase) if c == "A" else c for c in shape)

    def account() -> str:
        country, shape = rng.choice(_ACCOUNT_SHAPES)
        body = country, number(shape)
        value = int("".join(str(int(c, 36)) for c in body[1] + body[0] + "00"))
        plain = f"{body[0]}{98 - value % 97:02d}{body[1]}"
        return plain if rng.random() < 0.5 else " ".join(plain[i : i + 4] for i in range(0, len(plain), 4))

    words = ("the", "of", "und", "que", "report", "from", "with", "la")
    kind = rng.choice((*KINDS, *[None] * 9))
    cue = rng.choice(words)
    if kind == "email":
        entity = f"{rng.choice(words)}.{number('99')}@mail{number('9')}.example.com"
    elif kind == "ip":
        entity = ".".join(str(rng.randrange(1, 256)) for _ in range(4))
    elif kind == "card":
        body = number("9" * 15)
        entity = next(body + str(d) for d in range(10) if luhn(body + str(d)))
    elif kind == "phone":
        entity = number(rng.choice(("+9 (999) 999-9999", "+99 99 9999999", "+9 999 999 9999")))
    elif kind == "local_phone":
        entity, cue = number(rng.choice(("(999) 999-9999", "999-999-9999", "099 9999999"))), rng.choice(("phone", "tel", "call", "mobile", cue))
    elif kind == "bank_account":
        entity, cue = account(), rng.choice(("iban", "account", cue))
    elif kind == "national_id":
        entity, cue = number("999-99-9999"), rng.choice(("ssn", "id", cue))
    else:
        shapes = ("9", "99.9", "9999", "9.9.", "9,999", "99:99", "9999-99-99", "99/99/9999", "#99999", "9999999999999999", "99%", "v9.9.9", "9 9", "99 999", "999 99 9999", "99999999")
        entity = number(rng.choice(shapes))
        if rng.random() < 0.2:
            entity = rng.choice(('"{}"', "password={}", "key:{}", "{}")).format(f"{rng.getrandbits(160):040x}"[: rng.choice((12, 18, 32, 40))])
        if entity.isdigit() and len(entity) == 16 and luhn(entity):
            entity = entity[:-1] + str((int(entity[-1]) + 1) % 10)
    start = len(cue) + 1
    text = f"{cue} {entity}{rng.choice(('', '.', ',', '!!', '###'))} {rng.choice(words)}"
    return text, (start, start + len(entity), kind) if kind else None


@functools.lru_cache(maxsize=1)
def trained_field(sentences: int = 1500, seed: int = 11) -> SpanField:
    """The field fitted on made-up sentences; the same in every process."""
    rng, field = random.Random(seed), SpanField()
    for n in range(sentences):
        text, entity = _made_up(rng)
        for tokens in number_stretches(text):
            field.learn(text, tokens, {entity} if entity else set(), 0.5 / (1 + n / 500))
    return field


class Covered:
    """The places that some spans, sorted by start, cover."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in spans:
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        n = bisect.bisect_right(self.ends, start)
        return n < len(self.ends) and self.starts[n] < end


def learned_spans(text: str, known: list[Span], field: SpanField) -> list[Span]:
    """Entities of the learned kinds that touch none of the `known` spans, which are sorted by start."""
    covered, found = Covered(known), []
    for tokens in number_stretches(text):
        if not all(covered.touches(*t) for t in tokens):
            found += [s for s in field.best(text, tokens) if s[2] in LEARNED_KINDS]
    return [s for s in found if not covered.touches(s[0], s[1])]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    field = trained_field()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            base = pattern_spans(text)
            spans = base
            if _DIGIT.search(text):
                spans = sorted(base + learned_spans(text, base, field), key=lambda s: (s[0], KINDS.index(s[2])))
            counts = Counter(kind for _, _, kind in base)
            rows.append((*(counts[k] for k in PATTERN_KINDS), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        names = [c.split()[0] for c in SPAN_SCHEMA.split(", ")[1:]]
        yield pd.DataFrame(rows, columns=names).assign(doc_id=batch["doc_id"])[["doc_id", *names]]


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, the number of spans
    with a fixed pattern of each kind, base_sha256 of these spans, and all
    spans as kind:start:end in code points, the end exclusive.

    Emails, IP addresses, cards and phones are counted by their pattern alone;
    the random field adds other kinds where no such span lies. Null and empty
    texts have no spans."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    return rows.mapInPandas(_find, SPAN_SCHEMA)
