"""Secrets in texts: credentials at known cues, and strings too random to be words.

Three plain patterns find assignments to credential names, cloud access keys and long hex
strings. Beside them a window slides over every long unbroken string. The counts of its
characters and of their classes change by one character going out and one coming in, and so does
its Shannon entropy. A window is as random as its smallest alphabet allows only if no one wrote
it: runs of such windows are reported as `random`, unless the string is on the allow-list.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.session import table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_VALUE = 8

WINDOW = 24
# Strings long enough for a window. Looking back keeps the search from starting inside a word.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes that a window may combine, and the bits per character above which it counts as
# random. Letters of one case or digits alone never do: those are words and plain numbers.
LIMITS = {
    frozenset({"digit", "hex"}): 3.0,
    frozenset({"digit", "HEX"}): 3.0,
    frozenset({"lower", "upper"}): 4.1,
    frozenset({"digit", "lower"}): 3.8,
    frozenset({"digit", "upper"}): 3.8,
    frozenset({"digit", "lower", "upper"}): 3.5,
}
# Strings that look random and are no secret: placeholders, UUIDs, and words, names or numbers
# joined by punctuation, as in paths, slugs and time stamps.
ALLOWED = (
    r"(?i).*(?:example|placeholder|changeme|dummy|x{6}|0{8}|123456789|abcdefgh).*",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"{word}(?:[+/_=-]{word})*".format(word=r"[A-Z]*[a-z]*(?:[A-Z][a-z]+)*[0-9]*"),
)

# What one character adds to the sum of n * log2(n) when its count rises from n to n + 1.
_STEP = [(n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0) for n in range(WINDOW)]


def _class_of(char: str) -> str:
    if char.isdigit():
        return "digit"
    if char in "abcdef":
        return "hex"
    if char in "ABCDEF":
        return "HEX"
    return "lower" if char.islower() else "upper" if char.isupper() else "sign"


_CLASS = {chr(c): _class_of(chr(c)) for c in range(128)}


def _limit(classes: dict[str, int]) -> float:
    """The bits a window must exceed, from the smallest alphabet that holds its characters."""
    held = {c for c, n in classes.items() if n and c != "sign"}
    if "lower" in held or {"hex", "HEX"} <= held:
        held = {"lower" if c == "hex" else c for c in held}
    if "upper" in held or "lower" in held:
        held = {"upper" if c == "HEX" else c for c in held}
    return LIMITS.get(frozenset(held), math.inf)


def random_stretches(string: str) -> list[tuple[int, int]]:
    """Stretches of an ASCII `string` covered by windows more random than their alphabet's limit."""
    counts, classes = dict.fromkeys(string, 0), dict.fromkeys(("digit", "hex", "HEX", "lower", "upper", "sign"), 0)
    found, total = [], 0.0
    for i, char in enumerate(string):
        if i >= WINDOW:
            gone = string[i - WINDOW]
            counts[gone] -= 1
            classes[_CLASS[gone]] -= 1
            total -= _STEP[counts[gone]]
        total += _STEP[counts[char]]
        counts[char] += 1
        classes[_CLASS[char]] += 1
        # Entropy of the window: log2(width) - sum(n * log2(n)) / width.
        if i >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW > _limit(classes):
            start = i + 1 - WINDOW
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def find_secrets(text: str | None, allowed=ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in `text`, by start, then by kind as in `KINDS`.

    Positions count code points, the end is exclusive. Matches of one kind never overlap;
    `random` stretches that touch a match of another kind are left to it. `allowed` lists patterns
    of whole strings that are never `random`. A null or empty text has no secrets.
    """
    if not text:
        return []
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = bytearray(len(text))
    for _, start, end in spans:
        known[start:end] = b"\1" * (end - start)
    for candidate in CANDIDATE.finditer(text):
        start, end = candidate.span()
        if known.find(0, start, end) < 0 or any(re.fullmatch(p, candidate[0]) for p in allowed):
            continue
        stretches = [(start + a, start + b) for a, b in random_stretches(candidate[0])]
        spans += [("random", a, b) for a, b in stretches if known.find(1, a, b) < 0]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS)
def secrets_of(text: pa.Array) -> pa.Array:
    """The secrets of each text as (kind, start, end) structs."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in text], kind)


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark, tables_dir: str) -> DataFrame:
    """Secrets in every text of `documents`: counts of the three plain kinds and all spans.

    `base_sha256` is a digest of the assign, access and hex spans alone.
    """
    found = table(spark, tables_dir, "documents").select("doc_id", secrets_of("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"))
