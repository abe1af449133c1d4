"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every rule bounds one measure of a document (length, symbols, stop words, lines). The measures
are plain column expressions, so a whole corpus is judged in one pass over its texts, without
user functions and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.tables import words
from voltaic.session import table

# Frequent words of running text in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for on as at by this from "
    "der die das und ist ein eine zu den mit von sich nicht auf im "
    "le la les de des et un une du est en que qui dans pour "
    "el los las y que en una del se por con no"
).split()
SYMBOLS = r"[#*$%&|<>]"


class Rule(NamedTuple):
    """Keep a document while `low <= measure <= high`, the measure taken per `per` if that is given."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("words", "n_words", low=50),
    Rule("word_length", "word_chars", per="n_words", low=2, high=15),
    Rule("symbols", "n_symbols", per="n_words", high=0.3),
    Rule("stop_words", "n_stop_words", low=2),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("repeated_words", "n_repeat_words", per="n_words", high=0.5),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
)


def _count_matching_lines(pattern: str) -> Column:
    return F.size(F.filter("_lines", lambda line: line.rlike(pattern))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures the rules speak of; a null text counts as empty.

    `n_repeat_words` counts words lying in a window of three words that occurs at least twice
    in the text. Windows are compared by 64-bit hashes; only texts with a repeated hash sort
    their windows by hash and position.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    hashed = split.withColumn("_hashes", F.when(
        F.size("_words") >= 3,
        F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(
            F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))),
    ))
    ordered = hashed.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    same = lambda x, j: x["h"] == F.get("_sorted", j)["h"]
    starts = F.sort_array(F.transform(
        F.filter("_sorted", lambda x, j: F.coalesce(same(x, j - 1), F.lit(False)) | F.coalesce(same(x, j + 1), F.lit(False))),
        lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")))
    return ordered.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_stop_words": F.size(F.array_intersect("_words", F.array(*map(F.lit, dict.fromkeys(STOP_WORDS))))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_ellipsis_lines": _count_matching_lines(r"(\.\.\.|…)\s*$"),
        "n_bullet_lines": _count_matching_lines(r"^\s*[-*•]\s"),
        "n_repeat_words": F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(covered["n"]).cast("long"),
    }).drop("_words", "_lines", "_hashes", "_sorted")


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules a measured document breaks; a measure without a value breaks none."""
    tests = []
    for rule in rules:
        value = F.col(rule.measure) / F.nullif(F.col(rule.per), F.lit(0)) if rule.per else F.col(rule.measure)
        low = F.lit(False) if rule.low is None else value < rule.low
        high = F.lit(False) if rule.high is None else value > rule.high
        tests.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*tests))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures and `failed`, the rules each document breaks; keep those where it is empty."""
    return measure(docs, text).withColumn("failed", failed_rules(rules))


def quality_rules(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document of `documents`.

    `base_failed` marks texts under 50 words or with over half their words in repeated
    three-word windows; `kept` also asks that no rule of the table is broken. Null and empty
    texts have no words and fail.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("failed") == 0)).alias("kept"), "failed")
