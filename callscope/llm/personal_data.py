"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give the spans that always count. Broad patterns propose more, overlapping
ones among them; boosted trees judge each by its format and the words around it, and a
threshold calibrated for precision selects what is redacted besides.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callscope.llm import boosting
from callscope.llm.bpe import slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = string.ascii_letters + string.digits + "._%+-"
# All of these take time in proportion to the text: no start is tried inside a run of digits.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# High recall: digits in groups, addresses with the at sign written out, long IP addresses.
NUMBER = re.compile(r"(?<![0-9A-Za-z])[(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+")
SPELLED = re.compile(r"[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]{1,63}){1,8}", re.I)
LONG_IP = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
HINTS = [re.compile(p, re.I) for p in (r"\b(?:e-?mail|contact|write|reach)", r"\b(?:phone|tel|call|fax|mobile|cell)", r"\b(?:card|visa|credit|amex|debit|paid)",
                                       r"\b(?:ip|host|server|address|login|client)", r"\b(?:order|invoice|isbn|serial|version|part|ref|no|id|sku|total|date|time)\b")]
AROUND = 30


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost first and not overlapping within a kind."""
    out, free, sign = [], 0, text.find("@")
    while sign >= 0:
        local = len(text[free:sign]) - len(text[free:sign].rstrip(LOCAL))
        match = DOMAIN.match(text, sign) if local else None
        if match:
            out.append(Span("email", sign - local, match.end()))
        free = match.end() if match else sign + 1
        sign = text.find("@", free)
    out += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))]
    out += [Span("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := only_digits(m[0])) <= 19 and luhn(d)]
    out += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(only_digits(m[0])) <= 15]
    return out


def proposals(text: str) -> list[Span]:
    """Candidate spans of the broad patterns."""
    out = []
    for m in NUMBER.finditer(text):
        if text[m.end():m.end() + 1].isalnum() and text[m.end()].isascii():
            continue  # such as 3kg: tested here, for a pattern that did would start again at every group of the run
        n = len(only_digits(m[0]))
        out += [Span("card", *m.span())] * (13 <= n <= 19) + [Span("phone", *m.span())] * (n <= 15)
    if "at)" in text or "at]" in text or "AT" in text:
        out += [Span("email", *m.span()) for m in SPELLED.finditer(text)]
    if ":" in text:
        out += [Span("ip", *m.span()) for m in LONG_IP.finditer(text)]
    return out


def features(text: str, span: Span) -> list[float]:
    """Format of the span and hints around it."""
    inside = text[span.start:span.end]
    digits, groups = only_digits(inside), re.findall(r"\w+", inside)
    before, after = text[max(0, span.start - AROUND):span.start], text[span.end:span.end + AROUND]
    return [KINDS.index(span.kind), len(inside), len(digits), len(groups), max(map(len, groups)), min(map(len, groups)),
            inside.count("-"), inside.count(" "), inside.count("."), inside.count("/"), inside.count("("), inside.count(":"),
            bool(digits) and luhn(digits), digits[:1] == "0", *(bool(h.search(before)) for h in HINTS), *(bool(h.search(after)) for h in HINTS)]


def labelled_spans(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of invented sentences, some with personal data in odd formats
    and some with numbers that only look like it."""
    rng = random.Random(seed)
    number = lambda *sizes: ["".join(rng.choices(string.digits, k=k)) for k in sizes]
    name = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    def card() -> str:
        body = "".join(number(rng.choice([12, 13, 14, 15])))
        return next(body + d for d in string.digits if luhn(body + d))

    split = lambda d, by: by.join(d[i:i + 4] for i in range(0, len(d), 4))
    personal = [lambda: ("phone", f"{rng.choice(['call', 'phone', 'tel', 'mobile', 'fax:'])} ({number(3)[0]}) {'-'.join(number(3, 4))}"),
                lambda: ("phone", f"{rng.choice(['call us at', 'tel.', 'phone:'])} {rng.choice(' -./').join(number(3, 3, 4))}"),
                lambda: ("phone", f"{rng.choice(['mobile', 'tel', 'call'])} 0{rng.choice([' ', '/']).join(number(3, 7))}"),
                lambda: ("card", f"{rng.choice(['card', 'visa', 'paid by credit card', 'amex'])} {split(card(), rng.choice(['', ' ', '-', '.']))}"),
                lambda: ("email", f"{rng.choice(['contact', 'mail', 'write to', ''])} {name()} (at) {name()}{rng.choice(['.', ' (dot) '])}com"),
                lambda: ("email", f"{name()}.{name()}[at]{name()}.org"),
                lambda: ("ip", f"{rng.choice(['host', 'login from', 'client ip', 'server'])} " + ":".join(f"{rng.randrange(65536):x}" for _ in range(8)))]
    other = [lambda: ("", f"{rng.choice(['order', 'invoice', 'serial', 'ref', 'part no', 'id'])} {'-'.join(number(*rng.choice([(4, 6), (3, 3, 4), (8,), (10,), (16,), (14,)])))}"),
             lambda: ("", f"{name()} {''.join(number(rng.randint(7, 19)))}"), lambda: ("", f"isbn {'-'.join(number(3, 1, 3, 5, 1))}"),
             lambda: ("", f"date 20{rng.randint(10, 30)}-{rng.randint(10, 12)}-{rng.randint(10, 28)} {rng.randint(10, 23)}:{rng.randint(10, 59)}:{rng.randint(10, 59)}"),
             lambda: ("", f"{name()} {' '.join(number(2, 3, 2, 3))} {name()}"), lambda: ("", f"total {'.'.join(number(3, 3, 2))}"),
             lambda: ("", f"time {':'.join(number(2, 2, 2))} {name()}"), lambda: ("", f"version {'.'.join(number(2, 4, 4))}")]
    rows, labels = [], []
    while len(rows) < n:
        kind, middle = rng.choice(rng.choice([personal, other]))()
        text = f"{name()} {name()} {middle}{rng.choice(['', '.', ',', ' '])} {name()} {name()}"
        for span in proposals(text):
            rows.append(features(text, span))
            labels.append(span.kind == kind)
    return np.array(rows, float), np.array(labels, float)


@lru_cache(maxsize=1)
def trained(spans: int = 3000, precision: float = 0.98) -> tuple[boosting.BoostedTrees, float]:
    """The trees, and the least log odds from which on that share of other labelled spans is right."""
    model = boosting.fit(*labelled_spans(spans, seed=1))
    rows, labels = labelled_spans(spans, seed=2)
    odds = model.log_odds(rows)
    order = np.argsort(-odds)
    right = np.flatnonzero(np.cumsum(labels[order]) / np.arange(1, len(order) + 1) >= precision)
    return model, float(odds[order[right[-1]]]) if len(right) else np.inf


def find_spans(text: str, model: boosting.BoostedTrees, threshold: float) -> tuple[list[Span], list[Span]]:
    """The strict spans, and all spans: those and the selected proposals, best first, that overlap nothing kept."""
    base = strict_spans(text)
    order = lambda s: (KINDS.index(s.kind), s.start)
    if candidates := proposals(text):
        taken = sorted((s.start, s.end) for s in base)
        starts, reach = [s for s, _ in taken], np.maximum.accumulate([e for _, e in taken] or [0])
        free = lambda s: not (i := int(np.searchsorted(starts, s.end))) or reach[i - 1] <= s.start
        candidates = [s for s in candidates if free(s)]
    chosen: list[Span] = []
    if candidates:
        odds = model.log_odds(np.array([features(text, s) for s in candidates], float))
        # Proposals come by start within a pattern; each competes with those it overlaps.
        last: Span | None = None
        best = 0.0
        for o, s in sorted(((o, s) for o, s in zip(odds.tolist(), candidates) if o >= threshold), key=lambda x: (x[1].start, -x[0])):
            if last is None or s.start >= last.end:
                chosen.append(s)
            elif o > best:
                chosen[-1] = s
            else:
                continue
            last, best = s, o
    return sorted(base, key=order), sorted(base + chosen, key=order)


def redact(text: str, spans: list[Span]) -> str:
    """text with each span replaced by its kind in brackets; overlapping ones become one."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at:s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text of docs(doc_id, text).

    Returns doc_id, base_spans and spans, each as kind:start:end joined by commas, by kind
    (e-mail, IP, card, phone) and start; offsets count code points and the end is
    exclusive. A null or empty text has none. Rows are judged alone; other columns are ignored.
    """
    model, threshold = trained()
    schema = pa.schema([("doc_id", pa.int64()), ("base_spans", pa.string()), ("spans", pa.string())])
    joined = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = [find_spans(t or "", model, threshold) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *(pa.array([joined(f[i]) for f in found], pa.string()) for i in (0, 1))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, base_spans string, spans string")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """docs with the personal data in text replaced; all other columns and null texts stay."""
    model, threshold = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for rows in slices(batch):
                texts = [t and redact(t, find_spans(t, model, threshold)[1]) for t in rows.column("text").to_pylist()]
                yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
