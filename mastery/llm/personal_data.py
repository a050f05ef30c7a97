"""Personal data in texts, by anchors and the parsers around them.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, schemes of addresses
and words that announce an account. From each anchor a small parser expands to the boundaries of
the address or number and validates it. Text without anchors costs no more than the pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGNED_IN = re.compile(r"[^\s/@<>\"']+@[^\s<>\"']+")
IBAN = re.compile(r"[\x20:=#]{0,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
NUMBERED = re.compile(r"(?:\x20?(?:number|no|nr))?[.:#=\x20]{1,4}([0-9][0-9-]{4,18}[0-9])(?![A-Za-z0-9])", re.I)
SCHEMES = ("http://", "https://", "ftp://", "ssh://", "sftp://")
CUES = ("iban", "IBAN", "Iban", "account", "Account", "ACCOUNT", "acct", "Acct", "konto", "Konto", "cuenta", "compte")

Span = tuple[int, int, int]  # start, place in KINDS, end


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, each with the name of its parser and its length."""
    found = ahocorasick.Automaton()
    for words, parser in ((("@",), "at"), (("+",), "plus"), ("0123456789", "digit"), (SCHEMES, "scheme"), (CUES, "cue")):
        for word in words:
            found.add_word(word, (parser, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an international account number has the right checksum."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans in order of start, then kind. Spans of one kind never overlap; the leftmost wins.

    A candidate that fails its check is passed over as a whole, not tried again from within.
    """
    spans: list[Span] = []
    after = [0] * len(KINDS)  # where the next span of each kind may start

    def take(kind: int, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            spans.append((start, kind, end))

    for last, (parser, length) in automaton.iter(text):
        at = last - length + 1
        if parser == "digit":
            if at >= after[1] and (at == after[1] or not "0" <= text[at - 1] <= "9") and (m := IP.match(text, at)):
                take(1, at, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))))
            if at >= after[2] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take(2, at, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
        elif parser == "at":
            start = at
            while start > after[0] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take(0, start, m.end(), True)
        elif parser == "plus":
            if at >= after[3] and (m := PHONE.match(text, at)):
                take(3, at, m.end(), 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif parser == "scheme":
            if at >= after[4] and (m := SIGNED_IN.match(text, last + 1)):  # an address that names its user
                take(4, at, m.end(), True)
        elif at >= after[5]:
            if m := IBAN.match(text, last + 1):
                take(5, m.start(1), m.end(), iban_valid(m[1]))
            elif m := NUMBERED.match(text, last + 1):
                take(5, m.start(1), m.end(1), True)
    return sorted(spans)


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined; code points, the end exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping ones the first names them all."""
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document: its spans and their numbers by kind.

    ``documents`` needs doc_id and text. Returns doc_id, n_email, n_ip, n_card, n_phone, n_address,
    n_account, base_sha256 (of the first four kinds' spans as text) and spans (all as text). Null
    and empty texts have none. Repeated rows are each reported.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = anchors()
        for batch in batches:
            found = [find_spans(t, automaton) if t else [] for t in batch["text"]]
            out = {"doc_id": batch["doc_id"]}
            for kind, name in enumerate(KINDS):
                out[f"n_{name}"] = [sum(s[1] == kind for s in spans) for spans in found]
            out["base_sha256"] = [hashlib.sha256(written([s for s in spans if s[1] < 4]).encode()).hexdigest() for spans in found]
            yield pd.DataFrame(out | {"spans": [written(spans) for spans in found]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{name} long" for name in KINDS)
    return documents.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in text replaced by its kind; other columns stay as they are."""

    @F.pandas_udf("string")
    def redact(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = anchors()
        for part in parts:
            yield part.map(lambda t: redacted(t, find_spans(t, automaton)) if t else t)

    return documents.withColumn("text", redact("text"))
