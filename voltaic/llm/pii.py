"""Personal data in texts by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, URL schemes and the cues
that announce an identifier. From each anchor a local parser expands to the characters its
kind may hold, then finds and validates the exact boundaries inside that stretch. Text without
anchors costs nothing more than the pass.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.session import table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

# Words and prefixes after or at which an identifier or credential stands.
CUES = ("password", "passwd", "token", "api_key", "apikey", "secret", "iban", "account", "passport", "AKIA")
SCHEMES = ("http://", "https://", "ftp://")

MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may stand between a cue and its value, up to where a long value or a spaced IBAN starts.
LEAD = re.compile(r"""(?:[ ]?(?:no|number|id|key)\b\.?)?[ ]{0,2}[:=]?[ ]{0,2}["']?(?=[A-Za-z0-9_-]{8}|[A-Z]{2}[0-9]{2}[ ])""", re.I)
ACCOUNT = re.compile(r"[A-Za-z0-9_-]{8,}", re.I)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
AWS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
LOGIN = re.compile(r"[a-z]+://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_ip(m: re.Match) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())


def _is_card(m: re.Match) -> bool:
    digits = re.sub("[ -]", "", m[0])
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(m: re.Match) -> bool:
    return 9 <= sum(c.isdigit() for c in m[0]) <= 15


def _iban_end(text: str, start: int) -> int | None:
    """Where the longest IBAN with right check digits ends that starts at `start`, spaces allowed."""
    longest = IBAN.match(text, start)
    for end in range(longest.end(), start + 14, -1) if longest else ():
        if text[end - 1] != " " and not text[end:end + 1].isalnum():
            code = text[start:end].replace(" ", "")
            if len(code) >= 15 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return end
    return None


# What a digit may belong to: kind, the characters the kind may hold, its pattern, its check.
NUMBERS = (
    ("ip", frozenset("0123456789."), IP, _is_ip),
    ("card", frozenset("0123456789 -"), CARD, _is_card),
    ("phone", frozenset("+0123456789 ().-"), PHONE, _is_phone),
)


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    found.add_word("@", ("at", 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, ("cue", len(form)))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in `text`, by kind as in `KINDS`, then by start.

    Positions count code points, the end is exclusive. Matches of one kind never overlap;
    different kinds may. A null or empty text has none.
    """
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    seen = dict.fromkeys(KINDS, 0)
    plain = range(0)  # the last value without digits: cues inside it are not followed to its end again
    for last, (what, length) in _anchors().iter(text):
        at = last + 1 - length
        if what == "at":
            start = at
            while start > seen["email"] and text[start - 1] in MAILBOX:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, last + 1)):
                spans["email"].append((start, domain.end()))
                seen["email"] = domain.end()
        elif what == "digit":
            for kind, alphabet, pattern, valid in NUMBERS:
                if at < seen[kind]:
                    continue
                start, end = at, last + 1
                while start > seen[kind] and text[start - 1] in alphabet:
                    start -= 1
                while end < len(text) and text[end] in alphabet:
                    end += 1
                seen[kind] = end
                spans[kind] += [m.span() for m in pattern.finditer(text, start, end) if valid(m)]
        elif what == "cue" and at >= seen["account"]:
            if key := AWS_KEY.match(text, at):
                start, end = key.span()
            elif (lead := LEAD.match(text, last + 1)) and lead.end() not in plain:
                start = lead.end()
                end = _iban_end(text, start) or ((value := ACCOUNT.match(text, start)) and value.end())
            else:
                continue
            if end and any(c.isdigit() for c in text[start:end]):
                spans["account"].append((start, end))
                seen["account"] = end
            elif end:
                plain = range(start, end)
        elif what == "scheme" and at >= seen["login"] and (login := LOGIN.match(text, at)):
            spans["login"].append(login.span())
            seen["login"] = login.end()
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def redact_text(text: str | None) -> str | None:
    """`text` with each stretch of personal data replaced by its kind, as in `<EMAIL>`."""
    done, parts = 0, []
    for start, end, kind in sorted((s, -e, k) for k, s, e in find_spans(text)):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, -end)
    return "".join([*parts, text[done:]]) if parts else text


@F.arrow_udf(SPANS)
def spans_of(text: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in text], kind)


@F.arrow_udf(T.StringType())
def redacted(text: pa.Array) -> pa.Array:
    return pa.array([redact_text(t.as_py()) for t in text], pa.string())


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in every text of `documents`: counts by kind and all spans.

    `base_sha256` is a digest of the email, ip, card and phone spans alone.
    """
    found = table(spark, tables_dir, "documents").select("doc_id", spans_of("text").alias("found"))
    kind_is = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[kind_is(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"))
