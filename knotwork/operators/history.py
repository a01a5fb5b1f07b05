"""Who served a company on any given day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions import parse_registry_date
from knotwork.graph import Graph

# The day after the last one that counts, for appointments without an end. Registry dates end in 2020.
NEVER = datetime.date(9999, 12, 31)


def appointments(g: Graph) -> DataFrame:
    """``entity_id, officer_id, first, until`` for each dated ``officer_of`` relationship, in either direction.

    ``until`` is the day after the last one, or ``NEVER``. Relationships without a valid start, or that end before it, are left out.
    """
    start, end = parse_registry_date("start_date"), parse_registry_date("end_date")
    dated = (g.incidence(start.alias("first"), end.alias("last"), rel_types=["officer_of"])
             .where("first IS NOT NULL AND (last IS NULL OR last >= first)"))
    officers, entities = (g.nodes_with_label(label).select(F.col("node_id").alias(column))
                          for label, column in (("Officer", "node_id"), ("Entity", "other_id")))
    return (dated.join(officers, "node_id", "left_semi").join(entities, "other_id", "left_semi")
            .select(F.col("other_id").alias("entity_id"), F.col("node_id").alias("officer_id"), "first",
                    F.coalesce(F.date_add("last", 1), F.lit(NEVER)).alias("until")))


def officers_over_time(g: Graph) -> DataFrame:
    """``entity_id, from_date, to_date, officers``: the longest periods in which a company's officers stayed the same.

    ``to_date`` is null for a period that never ends. Days without an officer are in no period. An officer's overlapping and adjoining
    appointments are merged first, so each day on which a period begins or ends is a day on which someone came or left. The periods
    between such days are then matched with the officers who serve in them.
    """
    by_officer = Window.partitionBy("entity_id", "officer_id").orderBy("first", "until")
    before = F.max("until").over(by_officer.rowsBetween(Window.unboundedPreceding, -1))
    spell = F.sum(F.when(F.col("first") <= F.col("before"), 0).otherwise(1)).over(by_officer.rowsBetween(Window.unboundedPreceding, 0))
    spells = (appointments(g).distinct().withColumn("before", before).withColumn("spell", spell)
              .groupBy("entity_id", "officer_id", "spell").agg(F.min("first").alias("first"), F.max("until").alias("until")))
    days = spells.select("entity_id", F.explode(F.array("first", "until")).alias("from_date")).distinct()
    periods = days.withColumn("next", F.lead("from_date").over(Window.partitionBy("entity_id").orderBy("from_date"))).where("next IS NOT NULL")
    serving = (periods.join(spells, "entity_id").where("first <= from_date AND until >= next")
               .groupBy("entity_id", "from_date", "next").agg(F.array_sort(F.collect_list("officer_id")).alias("officers")))
    return serving.select("entity_id", "from_date", F.when(F.col("next") < F.lit(NEVER), F.date_sub("next", 1)).alias("to_date"), "officers")
