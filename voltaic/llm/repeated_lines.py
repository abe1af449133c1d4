"""Removing lines and sentences that repeat across a corpus.

Every sentence of a line is normalised (lower case, single spaces) and hashed, and so is a line
that holds sentences too short to count alone. The earliest document that holds one keeps it; all
later occurrences are cut out, also from lines that are otherwise new, and their places in the
original text are kept beside the shortened one.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.llm.tables import stored
from voltaic.session import table

SPAN = [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
SPANS = T.ArrayType(T.StructType(SPAN))
LINES = T.ArrayType(T.StructType([T.StructField("digest", T.BinaryType()), *SPAN]))

# Spelled by characters that normalising leaves alone, so that equal lines have equal sentences.
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+""")


def find_lines(text: str | None, min_words: int) -> list[dict]:
    """Digest, start and end of each sentence of at least `min_words` words, without line breaks.

    A line that long with a shorter sentence in it is there as a whole too; the sentences of any
    other line cover it.
    """
    import xxhash

    found, start = [], 0
    for line in (text or "").split("\n"):
        ends = [*(m.end() for m in SENTENCE_END.finditer(line)), len(line)]
        parts = [(a, b, line[a:b].lower().split()) for a, b in zip([0, *ends], ends) if a < b]
        if len(parts) > 1 and any(len(words) < min_words for _, _, words in parts):
            parts.append((0, len(line), line.lower().split()))
        for a, b, words in parts:
            if len(words) >= min_words:
                found.append({"digest": xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass")), "start": start + a, "end": start + b})
        start += len(line) + 1
    return found


def join_spans(text: str | None, spans: list[dict] | None) -> list[dict]:
    """Spans in order, with those that touch made one; one that fills its line takes the line break."""
    joined: list[dict] = []
    for span in spans or []:
        if joined and span["start"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append(dict(span))
    for span in joined:
        if text[span["end"]:span["end"] + 1] == "\n" and (span["start"] == 0 or text[span["start"] - 1] == "\n"):
            span["end"] += 1
    return joined


def cut(text: str | None, spans: list[dict] | None) -> str | None:
    """`text` without the given spans, which are in order."""
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        parts.append(text[done:span["start"]])
        done = span["end"]
    return "".join([*parts, text[done:]])


@F.arrow_udf(T.StringType())
def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(cut, text.to_pylist(), spans.to_pylist()), pa.string())


@F.arrow_udf(SPANS)
def _joined(text: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(join_spans, text.to_pylist(), spans.to_pylist()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def drop_repeated_lines(docs: DataFrame, rank: str = "doc_id", min_words: int = 5) -> DataFrame:
    """`docs` with repeated lines and sentences cut from `text`, and `removed`, their spans in the original text.

    The first occurrence by `rank` (nulls last), then by row and place in the text, stays. Sentences
    under `min_words` words only go with their whole line, and lines under it are never touched.
    Repeats inside one text count too, and so do repeated rows. A null text stays null; a text of
    nothing but repeats becomes empty. A column named `removed` is replaced.
    """

    @F.arrow_udf(LINES)
    def lines_of(text: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("digest", pa.binary()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([find_lines(t, min_words) for t in text.to_pylist()], kind)

    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    # Hashed twice rather than stored: most lines occur once and are needed for nothing but the count.
    lines = numbered.select(F.col(f"doc.{rank}").alias("rank"), "row", F.explode(lines_of("doc.text")).alias("line")).select("rank", "row", "line.*")
    twice = lines.groupBy("digest").count().where("count > 1").select("digest")
    repeated = stored(lines.join(twice, "digest", "left_semi"), "repeated-lines")
    place = F.struct(F.col("rank").isNull().alias("late"), "rank", "row", "start")
    first = repeated.groupBy("digest").agg(F.min(place).alias("first"))
    spans = repeated.join(first, "digest").where(place != F.col("first")).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    kept = [F.col(f"doc.{c}").alias(c) for c in docs.columns if c not in ("text", "removed")]
    found = numbered.join(spans, "row", "left").select("doc", _joined("doc.text", "spans").alias("removed"))
    return found.select(*kept, _without("doc.text", "removed").alias("text"), "removed")


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Every document of `documents` without the lines and sentences that an earlier document already holds."""
    return drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
