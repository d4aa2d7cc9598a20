"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure and every verdict is a native expression over the whole text, so
the operator is a single scan without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.text import SPACES, let, read_table, words_of

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are "
    "der die und das den von zu mit ist sich des auf für nicht ein "
    "le la les et des du que en un une est pour dans qui "
    "el los de y se las por con una para no"
).split()
COVERED = ("en", "de", "fr", "es")
# As they stand in running text: lower case or capitalized, bare or next to a punctuation mark.
AROUND = [("", end) for end in ["", *".,;:!?)\"”»…"]] + [(start, "") for start in "(\"“„«¿¡"]
STOP_FORMS = sorted({a + form + b for w in STOP_WORDS for form in (w, w.capitalize()) for a, b in AROUND})


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``measure`` lies within ``low`` and ``high`` (either may be open).

    A rule of ``language`` judges only texts in a language that the stop words cover.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    language: bool = False


# Ratios are per word, per character or per line with a word; see ``ratios``.
RULES = (
    Rule("mean_word_length", 3.0, 10.0, language=True),
    Rule("symbol_ratio", None, 0.05),
    Rule("stop_word_ratio", 0.08, None, language=True),
    Rule("duplicate_line_ratio", None, 0.5),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that the text holds at least twice.

    Windows are compared by 64-bit hash.  They are sorted with their positions,
    so equal ones are neighbours; the union of their spans is then added up.
    """

    def windows(hashes: Column) -> Column:
        joined = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, size)]))
        return F.slice(joined, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))

    def spans(window: Column) -> Column:
        return F.sort_array(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        same = lambda w, j: F.coalesce(F.get(ordered, j)["h"] == w["h"], F.lit(False))
        starts = F.transform(ordered, lambda w, j: F.when(same(w, j - 1) | same(w, j + 1), w["i"]))
        return F.sort_array(F.array_compact(starts))

    def covered(starts: Column) -> Column:
        new = lambda s, i: F.when(i == 0, size).otherwise(F.least(F.lit(size), s - F.get(starts, i - 1)))
        return F.aggregate(F.transform(starts, new), F.lit(0), lambda total, n: total + n)

    def counted(window: Column) -> Column:
        some = F.size(F.array_distinct(window)) < F.size(window)
        return F.when(some, let(spans(window), lambda ordered: let(repeated(ordered), covered))).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), counted))


def measures(text: Column) -> dict[str, Column]:
    """Whole-text counts; null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    by_word = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(STOP_FORMS))).cast("long").alias("n_stop_words"),
        ),
    )
    by_line = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return {
        "by_word": by_word,
        "by_line": by_line,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }


def ratios() -> dict[str, Column]:
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "mean_word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "stop_word_ratio": F.col("n_stop_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / lines,
    }


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One boolean expression that holds while every rule is met."""
    known, verdict = ratios(), F.lit(True)
    for r in rules:
        free = ~F.col("covered") if r.language else F.lit(False)
        if r.low is not None:
            verdict = verdict & (free | (known[r.measure] >= r.low))
        if r.high is not None:
            verdict = verdict & (free | (known[r.measure] <= r.high))
    return verdict


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, lang: str = "lang") -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, ``base_failed`` and ``kept``.

    A document fails the base rule with under 50 words, or if more than half of
    its words lie in three-word windows that it repeats.  Null and empty texts
    have no words and fail.  ``lang`` names a column of language codes; where it is
    missing, null or none of ``COVERED``, stop words and word lengths are not
    judged.  Rows are judged one by one: repeated rows get equal
    verdicts, and other columns pass through, whatever their names (an existing
    ``quality`` column is replaced).
    """
    counted = F.struct(*[c.alias(k) for k, c in measures(F.col(text)).items()])

    def verdict(m: Column) -> Column:
        parts = {
            "n_words": m["by_word"]["n_words"],
            "word_chars": m["word_chars"],
            "n_symbols": m["n_symbols"],
            "n_dup_lines": m["by_line"]["n_dup_lines"],
            "n_repeat_words": m["by_word"]["n_repeat_words"],
            "n_lines": m["by_line"]["n_lines"],
            "n_stop_words": m["by_word"]["n_stop_words"],
        }
        return F.struct(*[c.alias(k) for k, c in parts.items()])

    covered = F.coalesce(F.col(lang).isin(*COVERED), F.lit(False)) if lang in docs.columns else F.lit(False)
    held = docs.select(F.struct("*").alias("row"), covered.alias("covered"), let(counted, verdict).alias("m"))
    flat = held.select("row", "covered", *[F.col(f"m.{c}").alias(c) for c in COUNTS])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    quality = F.struct(
        *COUNTS, failed.alias("base_failed"), (~failed & compile_rules(rules)).alias("kept")
    )
    judged = flat.select("row", quality.alias("quality"))
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "quality"], "quality")


def drop_low_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, lang: str = "lang") -> DataFrame:
    """The ``docs`` that keep to the base rule and to every threshold."""
    language = (F.col(lang) if lang in docs.columns else F.lit(None).cast("string")).alias("lang")
    judged = judge(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"), language), "text", rules)
    return judged.where("quality.kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col(f"quality.{c}").alias(c) for c in names])
