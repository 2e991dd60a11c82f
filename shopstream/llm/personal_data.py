"""Personal data in text, found by expanding outwards from anchor characters.

One Aho-Corasick pass over a text stops at at-signs, plus signs, digits, web
schemes and cue words such as ``iban`` or ``password``. A small parser for each
kind expands the stop to the left and right, and checks what it finds:

- ``email``, ``ip`` (parts up to 255), ``card`` (12 to 19 digits with a valid check
  digit), ``phone`` (a plus sign and 9 to 15 digits);
- ``address``: a web address that holds a user name, as in ``ftp://name:word@host``;
- ``account``: the value given after a cue word, which may stand in quotes, and ``:``, ``=``
  or ``#`` (at least six characters with a digit), or after ``iban`` a number whose check digits hold.

Spans are in code points, the end exclusive. Kinds may overlap each other; spans
of one kind never do. Null texts hold nothing. There is no shuffle, and the time
is linear in the text, also for very long runs of digits or letters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.llm.storage import read

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")
CUES = ("account", "password", "passwd", "passport", "secret", "token", "ssn", "api_key", "apikey", "apiKey")

SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


class Finder:
    """Finds personal data; build one per task, since the automaton isn't shipped."""

    def __init__(self) -> None:
        import ahocorasick

        self.anchors = ahocorasick.Automaton()
        for word in [*"@+0123456789", "://"]:
            self.anchors.add_word(word, (word if word in "@+://" else "0", len(word)))
        for cue in (*CUES, "iban"):
            for word in {cue, cue.title(), cue.upper(), cue[0].upper() + cue[1:]}:
                self.anchors.add_word(word, ("iban" if cue == "iban" else "cue", len(word)))
        self.anchors.make_automaton()
        self.local = re.compile(r"[A-Za-z0-9._%+-]")
        self.domain = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
        self.digits = re.compile(r"[0-9]++")
        self.ip = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
        self.card = re.compile(r"[0-9](?:[ -]?[0-9])++")
        self.phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
        self.scheme = re.compile(r"[A-Za-z0-9+.-]")
        self.web = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@[^\s/?#@\"'<>]+")
        self.value = re.compile(r"""["']?(?: ?(?:number|no\.?|id))? ?[:=#] ?["']?([A-Za-z0-9_+/.-]{5,}[A-Za-z0-9_+/=])""", re.I)
        self.iban = re.compile(r"""["']?[ :=#]{1,3}["']?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])""")

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind) of all finds, by start and then kind as in ``KINDS``."""
        found = []
        email_end = ip_end = card_end = phone_end = account_end = 0
        for last, (anchor, length) in self.anchors.iter(text):
            at = last + 1 - length
            if anchor == "0":
                if at >= card_end and (m := self.card.match(text, at)):
                    card_end = m.end()
                    if valid_card(m.group()):
                        found.append((at, card_end, "card"))
                if at >= ip_end:
                    if m := self.ip.match(text, at):
                        ip_end = m.end()
                        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m.group().split(".")):
                            found.append((at, ip_end, "ip"))
                    else:
                        ip_end = self.digits.match(text, at).end()
            elif anchor == "@":
                start = at
                while start > email_end and self.local.match(text, start - 1):
                    start -= 1
                if start < at and (m := self.domain.match(text, at + 1)):
                    email_end = m.end()
                    found.append((start, email_end, "email"))
            elif anchor == "+":
                if at >= phone_end and (m := self.phone.match(text, at)):
                    phone_end = m.end()
                    if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
                        found.append((at, phone_end, "phone"))
            elif anchor == "://":
                start = at
                while start and self.scheme.match(text, start - 1):
                    start -= 1
                while start < at and not text[start].isalpha():
                    start += 1
                if start < at and (m := self.web.match(text, last + 1)):
                    found.append((start, m.end(), "address"))
            elif m := (self.iban if anchor == "iban" else self.value).match(text, last + 1):
                start, value = m.start(1), m.group(1)
                if anchor == "iban":
                    while value and not valid_iban(value):  # words in capitals may follow the number
                        value = value.rpartition(" ")[0]
                if start >= account_end and any("0" <= c <= "9" for c in value):
                    account_end = start + len(value)
                    found.append((start, account_end, "account"))
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def valid_card(text: str) -> bool:
    """12 to 19 digits whose last one checks the others (Luhn)."""
    digits = [ord(c) - 48 for c in text if c not in " -"]
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def valid_iban(text: str) -> bool:
    """At least 15 characters that, the first four moved to the end and letters read as 10 to 35, give 1 modulo 97."""
    plain = text.replace(" ", "")
    return len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def listed(spans: Iterable[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find(docs: DataFrame) -> DataFrame:
    """Counts and spans of every row of ``docs`` (doc_id, text), see ``SCHEMA``.

    ``base_sha256`` is the digest of the list of email, ip, card and phone spans.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = finder.spans(text.as_py() or "")
                base = [s for s in spans if s[2] in BASE_KINDS]
                counts = [sum(s[2] == kind for s in base) for kind in BASE_KINDS]
                rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            *counts, digests, lists = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"],
            )

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(run, SCHEMA)


def masked(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """``text`` with each find replaced by its kind in angle brackets; of finds that overlap, the first names them."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked, and ``n_chars``, if there, counted anew."""
    schema = docs.schema
    counted = "n_chars" in schema.names and isinstance(schema["n_chars"].dataType, T.IntegralType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        for batch in batches:
            texts = [None if (t := x.as_py()) is None else masked(t, finder.spans(t)) for x in batch.column("text")]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            if counted:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, schema)


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find(read(spark, folder, "documents"))
