"""Quality rules: a table of thresholds over simple measures of a text, compiled into Spark expressions.

Measures are counts of words, lines and symbols. A rule bounds the ratio of two measures. All rules together are one
boolean column, evaluated inside Spark's own code, so the table can change without touching the job.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")
WINDOW = 8  # words that make a repeated passage
# Frequent function words in English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that it for on with as was by be this are from or at an have not but they you which we "
    "der die das und in zu den von mit ist des im für auf dem nicht ein eine als auch es sich "
    "le la les de et un une que qui dans en pour pas sur au par est du il "
    "el los las y se del una con no su al lo como más para").split()


@dataclass(frozen=True)
class Rule:
    """``low <= measure / per <= high``; a bound that is None doesn't apply."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def holds(self, measures: Column) -> Column:
        value = measures[self.measure]
        value = value / F.greatest(measures[self.per], F.lit(1)) if self.per else value
        return ((value >= self.low if self.low is not None else F.lit(True))
                & (value <= self.high if self.high is not None else F.lit(True)))


# Texts that fail one of these are too short, or repeat themselves.
BASE = (Rule("n_words", low=20), Rule("n_repeat_words", "n_words", high=0.3))
# Words of running text are neither very short nor very long, and some are function words; few symbols and
# repeated lines are among them.
RUNNING_TEXT = (
    Rule("word_chars", "n_words", low=2.5, high=12),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.04),
    Rule("n_dup_lines", "n_lines", high=0.5),
)


def all_hold(rules: tuple[Rule, ...], measures: Column) -> Column:
    """One boolean expression for a whole table of rules."""
    return functools.reduce(operator.and_, (rule.holds(measures) for rule in rules), F.lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    A column of its own would not do: when a filter moves below a projection, each use is computed anew.
    """
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words are inside passages of ``WINDOW`` words that occur twice or more."""
    passages = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(1))),
                           lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def starts(ordered: Column) -> Column:
        same = F.filter(ordered, lambda s, k: F.coalesce(s["p"] == F.get(ordered, k - 1)["p"], F.lit(False))
                        | F.coalesce(s["p"] == F.get(ordered, k + 1)["p"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda s: s["i"]))

    # Few texts repeat a passage. Only these sort their passages to find where the equal ones are.
    return let(passages, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
        let(let(F.sort_array(F.transform(found, lambda p, i: F.struct(p.alias("p"), i.alias("i")))), starts), covered)))


def measures(text: Column) -> Column:
    """The measures of a whole text as one struct; null counts as empty.

    * ``n_words``, ``word_chars``: words between ASCII white space, and the characters in them;
    * ``n_stop_words``; ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier line;
    * ``n_repeat_words``: words inside passages of eight words that occur twice or more.
    """
    def of_parts(whole: Column, words: Column, lines: Column) -> Column:
        return F.struct(*(value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.char_length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_lines": F.size(lines)}.items()))

    return let(F.coalesce(text, F.lit("")), lambda whole: let(
        F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""), lambda words: let(
            F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            lambda lines: of_parts(whole, words, lines))))


def judge(df: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE, rules: tuple[Rule, ...] = RUNNING_TEXT,
          output: str = "quality") -> DataFrame:
    """Add a struct with the measures of each text, ``base_failed``, and ``kept``: whether it passes the base and all other rules.

    Null, empty and blank texts fail the base rules. A column already named ``output`` is replaced; all others are kept.
    """
    return df.withColumn(output, let(measures(F.col(f"`{text}`")), lambda m: F.struct(
        *(m[name].alias(name) for name in MEASURES), (~all_hold(base, m)).alias("base_failed"),
        all_hold(base + rules, m).alias("kept"))))
