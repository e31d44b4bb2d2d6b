"""Secrets in text, found by pattern and by the names they are assigned to.

Three patterns find what looks like a secret anywhere.  Beyond them, source code and
configuration are read as assignments of literals to names.  Constants are carried along,
so that in ``a = "..."; db_password = a`` the first literal counts as a password.  A literal
is a secret if its names sound sensitive enough for how random it looks.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table


class Span(NamedTuple):
    """Code points of a text, without the one at ``end``."""

    start: int
    rank: int
    end: int


#: Kinds of spans in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: How sure the name of a variable makes us that its value is a secret.
NAME_SCORES = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "credential": 3,
               "credentials": 3, "apikey": 3, "privatekey": 3, "accesskey": 3, "auth": 1, "key": 1, "pass": 2, "salt": 1}
#: Values that only stand for a secret.
PLACEHOLDERS = re.compile(r"(?i)^(x+|\*+|\.+|none|null|true|false|changeme|your[-_ ].*|example.*|test|<.*>|\$\{.*\}|%.*%)$")
SECRET_SCORE = 4

TERM = r"""(?:"[^"\n]*"|'[^'\n]*'|[A-Za-z0-9_$][^\s"',;(){}\[\]+]*)"""
#: A name is taken whole or not at all, so that a long run of letters is read once and not from each letter on.
PAIR = re.compile(r"""(?<![A-Za-z0-9_.-])[0-9.-]*+([A-Za-z_][A-Za-z0-9_.-]*+)["']?[ \t]*(?::=|=>|[:=])[ \t]*(""" + TERM + r"""(?:[ \t]*\+[ \t]*""" + TERM + ")*)")
TERMS = re.compile(TERM)
NAME_PARTS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")


def name_score(name: str) -> int:
    """The highest score of the words in a name, or of two neighbours: ``dbApiKey`` holds ``apikey``."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    return max((NAME_SCORES.get(p, 0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0)


def value_score(value: str) -> int:
    """How random a literal looks: by length and by the kinds of characters in it."""
    if len(value) < 6 or " " in value or PLACEHOLDERS.match(value):
        return 0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (len(value) >= 8) + (len(value) >= 16) + (kinds >= 2) + (len(set(value)) >= 6)


def assigned_literals(text: str) -> Iterator[tuple[int, int, int]]:
    """(score, start, end) for each assigned literal, with the best score of all names it reaches, also through others.

    Assignments only refer to earlier ones, so one pass backwards carries every score to its literals."""
    latest: dict[str, int] = {}
    scores: list[int] = []
    literals: list[list[tuple[int, int]]] = []
    sources: list[list[int]] = []
    for pair in PAIR.finditer(text):
        own, used = [], []
        for term in TERMS.finditer(text, pair.start(2), pair.end(2)):
            if term[0][0] in "\"'":
                own.append((term.start() + 1, term.end() - 1))
            elif term[0] in latest:
                used.append(latest[term[0]])
            elif term.span() == pair.span(2):  # an unquoted value, as in configuration files
                own.append(term.span())
        latest[pair[1]] = len(scores)
        scores.append(name_score(pair[1]))
        literals.append(own)
        sources.append(used)
    for k in range(len(scores) - 1, -1, -1):
        for source in sources[k]:
            scores[source] = max(scores[source], scores[k])
        yield from ((scores[k], a, b) for a, b in literals[k])


def outside(found: list[Span], known: list[Span]) -> list[Span]:
    """Those of ``found`` that lie in none of ``known``."""
    known = sorted(known)
    starts, ends = [s.start for s in known], list(accumulate((s.end for s in known), max))
    before = [bisect_right(starts, s.start) for s in found]
    return [s for s, k in zip(found, before) if not k or ends[k - 1] < s.end]


def secret_spans(text: str) -> list[Span]:
    """All spans in order of start and kind."""
    spans = [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.encode(errors="replace").lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "=" in text or ":" in text:
        found = [Span(a, 3, b) for score, a, b in assigned_literals(text) if score and score + value_score(text[a:b]) > SECRET_SCORE]
        spans += outside(found, spans)
    return sorted(spans)


def secrets(text: Column) -> Column:
    """An array of (kind, start, end) for a text column, in order; a NULL text has none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.array([[{"kind": KINDS[s.rank], "start": s.start, "end": s.end} for s in secret_spans(t or "")]
                            for t in batch.to_pylist()], kind)

    return spans(text.cast("string"))


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """The text with each run of overlapping secrets replaced by ``mark``; NULL stays NULL."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for t in batch.to_pylist():
                parts, done = [], 0
                for s in secret_spans(t) if t else ():
                    if s.start >= done:
                        parts += [t[done:s.start], mark]
                    done = max(done, s.end)
                out.append("".join(parts) + t[done:] if parts else t)
            yield pa.array(out, pa.string())

    return clean(text.cast("string"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets: counts by pattern, a digest of those found by pattern, and all spans."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", secrets(F.col("text")).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                       F.sha2(listed(F.filter("s", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
                       listed(F.col("s")).alias("spans"))
