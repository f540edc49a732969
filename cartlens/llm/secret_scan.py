"""Find passwords, keys and tokens that texts should not carry.

Three kinds follow fixed forms: a value assigned to a telling name, access key ids, and long runs of
hexadecimal digits.  Others are found by how random they look.  A window slides over every long enough string,
one kind of characters at a time, and keeps count of the characters in it; where their Shannon
entropy is near that of random characters, the window is part of a secret.  Strings of well-known harmless forms
are passed over.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind: string, start: int, end: int>>"
_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE = 8

WINDOW = 20
_LONG_STRING = re.compile(rf"[^\x20\x09-\x0D]{{{WINDOW},}}")


class CharacterClass(NamedTuple):
    """Strings of ``run`` are searched; windows count that reach ``bits`` of entropy and hold a character of each of ``needs``."""

    run: re.Pattern
    needs: tuple[frozenset[str], ...]
    bits: float


_DIGITS, _LOWER = frozenset("0123456789"), frozenset("abcdefghijklmnopqrstuvwxyz")
_UPPER = frozenset(c.upper() for c in _LOWER)
# Of windows of random characters, about 99 in 100 reach these values.
CLASSES = (
    CharacterClass(re.compile(rf"[0-9a-f]{{{WINDOW},}}|[0-9A-F]{{{WINDOW},}}"), (_DIGITS, _LOWER | _UPPER), 2.8),
    CharacterClass(re.compile(rf"[0-9A-Z]{{{WINDOW},}}|[0-9a-z]{{{WINDOW},}}"), (_DIGITS, _LOWER | _UPPER), 3.4),
    CharacterClass(re.compile(rf"[0-9A-Za-z+/=_-]{{{WINDOW},}}"), (_DIGITS, _LOWER, _UPPER), 3.7),
)
# Searched in the whole string between blanks: addresses of web pages and mail boxes, embedded files,
# checksums of packages, and universally unique ids.
ALLOWED = (r"[a-z]+://", r"@[A-Za-z0-9-]+\.", r"data:[a-z]+/", r"sha(1|256|384|512)[-:]",
           r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")


def random_windows(text: str, kind: CharacterClass, width: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows that look random, as start and end."""
    weight = [n * math.log2(n) if n else 0.0 for n in range(width + 2)]
    limit = width * (math.log2(width) - kind.bits) + 1e-9  # entropy is log2(width) less the mean weight
    held: dict[str, int] = {}
    needed = [0] * len(kind.needs)
    total, start, end = 0.0, -1, -1
    for i, new in enumerate(text):
        for c, step in ((new, 1), (text[i - width], -1)) if i >= width else ((new, 1),):
            n = held.get(c, 0)
            held[c] = n + step
            total += weight[n + step] - weight[n]
            for k, members in enumerate(kind.needs):
                needed[k] += step * (c in members)
        if i >= width - 1 and total <= limit and all(needed):
            if i - width + 1 > end:
                if end > 0:
                    yield start, end
                start = i - width + 1
            end = i + 1
    if end > 0:
        yield start, end


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret, by start and then by kind; ends are exclusive.

    Random-looking strings are reported where no fixed form covers part of them.  Null is an empty text.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    found += [("access", *m.span()) for m in _ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in found)
    for string in _LONG_STRING.finditer(text):
        if allowed.search(string[0]):
            continue
        spans = sorted((string.start() + run.start() + start, string.start() + run.start() + end)
                       for kind in CLASSES for run in kind.run.finditer(string[0])
                       for start, end in random_windows(run[0], kind))
        merged: list[list[int]] = []
        for start, end in spans:
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        found += [("entropy", start, end) for start, end in merged if not any(s < end and start < e for s, e in taken)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """``kind, start, end`` of the secrets in a text column, in code points; see ``find_secrets``."""
    pattern = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)")

    @F.pandas_udf(SPANS)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, pattern)] for t in batch],
                            dtype=object)
    return find.asNondeterministic()(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets stand in every document, with the number of each fixed form."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *map(number, KINDS[:3]),
        F.sha2(joined(fixed).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
