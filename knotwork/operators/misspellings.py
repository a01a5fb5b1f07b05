"""Names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions import normalize_name
from knotwork.operators.joins import write_measured

# A hash of the whole name (i = 0) and of the name without its i-th character.
SHORTENED = "array_distinct(transform(sequence(0, char_length(name)), i -> xxhash64(concat(left(name, i - 1), substring(name, i + 1)))))"
SWAPPED = """exists(sequence(1, char_length(name_a) - 1), i -> name_b = concat(
    left(name_a, i - 1), substring(name_a, i + 1, 1), substring(name_a, i, 1), substring(name_a, i + 2)))"""


def misspelled_names(nodes: DataFrame) -> DataFrame:
    """``name_a, name_b, nodes_a, nodes_b``: pairs of normalized names that a single typing error turns into each other.

    An error is a character added, left out or replaced, or two neighbouring characters swapped. Names aren't compared with all others:
    two names with one error between them become equal when at most one character is removed from each. So names meet on hashes of
    their shortened forms. Few names share such a form, however many share a beginning. Each meeting is then checked exactly.
    """
    spellings = nodes.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("nodes"))
    names, _ = write_measured(
        spellings.select(normalize_name("name").alias("name"), "nodes").where("name IS NOT NULL")
        .groupBy("name").agg(F.sum("nodes").alias("nodes")).withColumn("id", F.xxhash64("name")), "names")
    forms = names.select("id", F.explode(F.expr(SHORTENED)).alias("form"))
    met = (forms.withColumnRenamed("id", "one").join(forms.withColumnRenamed("id", "other"), "form")
           .where("one < other").select("one", "other").distinct())
    pairs = (met.join(names.select(F.col("id").alias("one"), F.struct("name", "nodes").alias("a")), "one")
             .join(names.select(F.col("id").alias("other"), F.struct("name", "nodes").alias("b")), "other")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    named = pairs.select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                         F.col("a.nodes").alias("nodes_a"), F.col("b.nodes").alias("nodes_b"))
    errors = F.levenshtein("name_a", "name_b", 2)
    return named.where((errors == 1) | (errors == 2) & (F.char_length("name_a") == F.char_length("name_b")) & F.expr(SWAPPED))
