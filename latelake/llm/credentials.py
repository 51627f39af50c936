"""Secrets in texts, with the weak parts of a credential linked to each other.

Some wording shows a secret by itself: an assignment to a name like password,
an access key, a long hexadecimal number. Other parts mean little alone: an
e-mail address, a random-looking word, a server's address. Such a weak part is
reported only if the parts that complete it stand in its scope. A scope is the
text within ``REACH`` characters of the part, up to the next blank line. Parts
and scopes are intervals, which are joined by binary search in sorted order, so
the work does not grow with the number of pairs.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelake.llm.texts import measured, strings

#: Characters before and after a part in which its complements are looked for.
REACH = 300

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(rf"(?:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BLANK_LINE = re.compile(r"\n[\t\r\x20]*\n")

_IDENTIFIER = re.compile(rf"\b(?:user(?:_?name)?|login|account|client_?id){_VALUE}[\w.@+-]{{3,}}|\b[\w.+-]{{1,64}}@[\w-]{{1,63}}(?:\.[\w-]{{1,63}})+",
                         re.IGNORECASE | re.ASCII)
_WEAK_SECRET = re.compile(rf"\b(?:pwd|pass|passphrase|credentials?|private_?key){_VALUE}[^\s\"',;]{{6,}}", re.IGNORECASE | re.ASCII)
_RANDOM = re.compile(r"(?<![\w/+=-])(?=[\w/+=-]{0,99}[0-9])(?=[\w/+=-]{0,99}[a-z])(?=[\w/+=-]{0,99}[A-Z])[\w/+=-]{20,100}(?![\w/+=-])", re.ASCII)
_ENDPOINT = re.compile(rf"\b[a-z][a-z0-9+-]{{1,20}}://[^\s\"'<>]+|\b(?:host(?:name)?|server|endpoint){_VALUE}[\w.:/-]{{3,}}", re.IGNORECASE | re.ASCII)

#: Kinds that are reported wherever they stand, in the order in which equal starts are listed.
STRONG = ("assign", "access", "hex")
#: Weak kinds with the roles that must stand in their scope.
WEAK = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
#: Roles that strong kinds have for the weak ones. A bare hexadecimal number is as often a checksum and has none.
ROLES = {"assign": "secret", "access": "identifier"}


class Span(NamedTuple):
    """A part's kind and its place in the text, in characters, the end excluded."""

    kind: str
    start: int
    end: int


def strong_spans(text: str) -> Iterator[Span]:
    """Secrets that need no other part."""
    for found in _ASSIGN.finditer(text):
        if found.end(1) - found.start(1) >= 6:
            yield Span("assign", *found.span())
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for found in pattern.finditer(text):
            yield Span(kind, *found.span())


class Intervals:
    """Intervals in order of their starts, to be asked whether any meets a given one."""

    def __init__(self, spans: Iterable[Span]):
        ordered = sorted((s.start, s.end) for s in spans)
        self.starts = [start for start, _ in ordered]
        self.furthest = list(accumulate((end for _, end in ordered), max))

    def meet(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts whose complements stand in their scope."""
    weak = [Span("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
    if not weak and not any(s.kind == "access" for s in strong):
        return []  # Every link needs an identifier.
    weak += [Span("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    taken = Intervals([*strong, *weak])
    weak += [Span("secret", *m.span()) for p in (_WEAK_SECRET, _RANDOM) for m in p.finditer(text) if not taken.meet(*m.span())]
    parts = {role: Intervals(s for s in (*strong, *weak) if ROLES.get(s.kind, s.kind) == role) for role in ("identifier", "secret")}
    blanks = [m.start() for m in _BLANK_LINE.finditer(text)]
    found = []
    for part in weak:
        section = bisect_right(blanks, part.start)
        low = max(part.start - REACH, blanks[section - 1] if section else 0)
        high = min(part.end + REACH, blanks[section] if section < len(blanks) else len(text))
        if all(parts[role].meet(low, high) for role in WEAK[part.kind]):
            found.append(part)
    return found


def secret_spans(text: str) -> list[Span]:
    """All secrets and linked parts of a text, by start and kind, each once."""
    strong = list(strong_spans(text))
    order = {kind: n for n, kind in enumerate((*STRONG, *WEAK))}
    return sorted({*strong, *linked_spans(text, strong)}, key=lambda s: (s.start, order[s.kind], s.end))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in every whole text: the key and ``spans``, an array of (kind, start, end).

    Places count characters (code points) from 0, ends excluded. Kinds are
    assign, access and hex, and the linked parts identifier, secret and
    endpoint. Null and empty texts have no spans. Each row gives one row,
    repeated rows and null keys included.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def measure(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[s._asdict() for s in secret_spans(t)] for t in strings(texts)], kind)]

    return measured(docs, key, text, measure, "spans array<struct<kind: string, start: long, end: long>>")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How many secrets each text holds and where.

    Returns the key; n_assign, n_access and n_hex; base_sha256, the digest of
    the places of these three kinds, written kind:start:end and joined by
    commas; and ``spans``, the places of all kinds, written likewise.
    """
    found = find_secrets(docs, key, text)
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in STRONG]
    base = F.sha2(_listed(_of_kinds(*STRONG)).cast("binary"), 256)
    return found.select(key, *counts, base.alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
