"""Personal data in texts, found by anchors that local parsers expand.

One Aho-Corasick automaton finds the anchors: at-signs, plus signs, digits, address
schemes and words that announce an identifier.  A small parser for each kind starts at the
anchor and settles where the data begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import as_text, map_arrow

KINDS = ("email", "ip", "card", "phone", "login", "secret")
#: Kinds that the anchors of plain patterns give; the others need a cue before them.
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
#: user:password@ after a scheme.
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@")
SIGN = r"""["']?[ \t]*[=:][ \t]*"""
#: A key or token: sixteen or more letters and digits, digits among them.
KEY = re.compile(SIGN + r"""["']?((?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,})""")
#: A password goes up to its closing quote, or without quotes to the next white space.
PASSWORD = re.compile(SIGN + r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"']\S*))""")
OF_ACCOUNT = r"""(?:[ _-]?(?:number|no\.?|nr\.?))?["']?[ \t]*[=:#]?[ \t]*["']?"""
ACCOUNT = re.compile(OF_ACCOUNT + r"([0-9]+(?:[ -][0-9]{2,})*)(?![A-Z0-9_]|[.,][0-9])", re.ASCII | re.IGNORECASE)
IBAN = re.compile(OF_ACCOUNT + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Z0-9])", re.ASCII | re.IGNORECASE)
CUES = frozenset(("token", "password", "secret", "api_key", "apikey", "access_key", "account", "iban"))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_length(text: str) -> int:
    """Length of the longest IBAN at the start of ``text`` whose check digits hold; 0 without one."""
    for end in range(len(text), 14, -1):
        if text[end - 1] != " " and not text[end : end + 1].isalnum():
            solid = text[:end].replace(" ", "")
            if 15 <= len(solid) <= 34 and int("".join(str(int(c, 36)) for c in solid[4:] + solid[:4])) % 97 == 1:
                return end
    return 0


def announced(cue: str, text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the value that a cue word ending at ``at`` announces."""
    if cue == "password":
        found = PASSWORD.match(text, at)
        return found and found.span(found.lastindex)
    if cue in ("account", "iban"):
        if (found := IBAN.match(text, at)) and (length := iban_length(found[1])):
            return found.start(1), found.start(1) + length
        if cue == "iban":
            return None
        if (found := ACCOUNT.match(text, at)) and 6 <= sum(map(str.isdigit, found[1])) <= 26:
            return found.span(1)
    found = KEY.match(text, at)
    return found and found.span(1)


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        automaton.add_word(anchor, anchor)
    for cue in CUES:
        for written in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(written, cue)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data as (index of the kind, start, end), sorted; positions are code points.

    Spans of one kind never overlap.  A candidate that fails its check is passed over as a
    whole, and the search goes on behind it.
    """
    email, ip, card, phone, login, secret = range(len(KINDS))
    behind = dict.fromkeys(range(len(KINDS)), 0)  # where the last candidate of a kind ended
    digits_end = 0
    spans = []
    for last, anchor in _anchors().iter(text):
        if anchor == "@":
            start = last
            while start > behind[email] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (found := DOMAIN.match(text, last + 1)):
                behind[email] = found.end()
                spans.append((email, start, found.end()))
        elif anchor == "+":
            if last >= behind[phone] and (found := PHONE.match(text, last)):
                behind[phone] = found.end()
                if 8 <= sum(map(len, DIGITS.findall(found[0]))) <= 15:
                    spans.append((phone, last, found.end()))
        elif anchor == "://":
            if found := LOGIN.match(text, last + 1):
                spans.append((login, last + 1, found.end() - 1))
        elif anchor in CUES:
            if last >= behind[secret] and (found := announced(anchor, text, last + 1)):
                behind[secret] = found[1]
                spans.append((secret, *found))
        elif last >= digits_end:
            digits_end = DIGITS.match(text, last).end()
            if last >= behind[ip] and (found := IP.match(text, last)):
                behind[ip] = found.end()
                if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.groups()):
                    spans.append((ip, last, found.end()))
            if last >= behind[card] and (found := CARD.match(text, last)):
                behind[card] = found.end()
                digits = found[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((card, last, found.end()))
    return sorted(spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: doc_id and spans (kind, start, end), by kind and start.

    Kinds, in this order: e-mail addresses, IPv4 addresses, payment card numbers,
    international phone numbers, logins inside addresses (user:password) and secrets after
    a cue word: keys, passwords and account numbers.  Positions are code points, the end is exclusive.  NULL and empty texts
    have none.  One row per row of ``docs``.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in find_spans(text)] for text in as_text(batch.column(1))]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(rows, kind)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(rows, run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def mask_personal_data(docs: DataFrame, text_col: str = "text", mask: Callable[[str], str] = lambda kind: f"<{kind}>") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by ``mask(kind)``; where spans overlap, the first counts."""

    def masked(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += [text[at:start], mask(KINDS[kind])]
                at = end
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(text_col)
            texts = pa.array([masked(text) for text in batch.column(column).to_pylist()], batch.schema.field(column).type)
            yield batch.set_column(column, batch.schema.field(column), texts)

    return map_arrow(docs, run, docs.schema)
