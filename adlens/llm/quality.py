"""Quality rules for documents: a table of thresholds compiled into Spark column expressions.

Every measure is built from Spark SQL functions, so filtering a corpus is one scan without a shuffle
and without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent short words of English, French, German and Spanish; running text holds several of them.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "on", "with", "as", "at", "by", "this", "be", "are", "from",
    "la", "le", "les", "des", "et", "un", "une", "est", "que", "qui", "du", "dans", "pour", "de",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "auf", "ein", "eine",
    "el", "los", "las", "y", "en", "por", "para", "con", "del", "se", "su", "no",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; the measure is SQL over the columns of ``measured``."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: The default table.  Ratios are taken per word or per line.
RULES = (
    Rule("words", "n_words", low=50),
    Rule("word_length", "try_divide(word_chars, n_words)", low=2, high=20),
    Rule("symbols", "try_divide(n_symbols, n_words)", high=0.25),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", high=0.5),
    Rule("stop_words", "n_stop_words", low=2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", high=0.5),
)


def _removed(text: str, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with the struct ``measures``: counts of words, symbols, lines and repeats of each text.

    ``n_repeat_words`` counts the words covered by three-word windows that occur twice or more in the
    text.  Windows are compared by a 64-bit hash; only texts that repeat one are sorted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim("_text", F.lit(SPACES))
    third = "transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))"
    columns = [
        ("_text", text),
        ("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))),
        ("_lines", F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")),
        ("_windows", F.expr(f"slice({third}, 1, greatest(size(_words) - 2, 0))")),
        ("_sorted", F.expr("IF(size(array_distinct(_windows)) < size(_windows), "
                           "sort_array(transform(_windows, (h, i) -> struct(h, i))), NULL)")),
        ("_places", F.expr("sort_array(transform(filter(_sorted, (x, k) -> coalesce(x.h = get(_sorted, k - 1).h, false) "
                           "OR coalesce(x.h = get(_sorted, k + 1).h, false)), x -> x.i))")),
        # Exploding one struct keeps Spark from copying all of the above into every later filter on a measure.
        ("measures", F.explode(F.array(F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
            _removed("_text", SYMBOLS).alias("n_symbols"),
            _removed("_text", "!").alias("n_exclamations"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.array_intersect("_words", F.array(*map(F.lit, STOP_WORDS)))).cast("long").alias("n_stop_words"),
            F.expr("coalesce(aggregate(transform(_places, (p, k) -> least(3, coalesce(get(_places, k + 1) - p, 3))), "
                   "0L, (n, x) -> n + x), 0L)").alias("n_repeat_words"))))),
    ]
    kept = documents.columns
    out = reduce(lambda df, c: df.withColumn(*c), columns, documents.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), "text"))
    return out.select("_row", "measures")


def quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every document: the struct ``_row`` (its columns), ``measures``, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts under 50 words or with over half of their words in repeated
    three-word windows.  ``kept`` also asks for every rule.  A null or empty text has no words and
    fails.  Each row is judged by itself, so ties and repeated rows all get the same verdict.
    """
    def bound(x: float) -> str:
        return f"double('{x}')".replace("inf", "Infinity")

    passes = [f"coalesce({r.measure}, 0) BETWEEN {bound(r.low)} AND {bound(r.high)}" for r in rules]
    return (measured(documents).select("_row", "measures", "measures.*")
            .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
            .select("_row", "measures", "base_failed", F.expr(" AND ".join(["NOT base_failed", *passes])).alias("kept")))
