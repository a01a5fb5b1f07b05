"""Who is behind companies: one profile for each company, and officers who sit together on several of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions import days_between, parse_registry_date
from knotwork.graph import Graph
from knotwork.operators.joins import write_measured

# The relationship that joins each kind of party to a company.
PARTY_TYPES = {"Officer": "officer_of", "Intermediary": "intermediary_of", "Address": "registered_address"}


def entity_profiles(g: Graph) -> DataFrame:
    """Every company with its number of officers, intermediaries and addresses, its officers' countries and its days active.

    Companies without any of these have zeros and an empty list. One pass over the edges: repeated relationships are dropped first, so
    that all counts are plain sums, which Spark adds up before it shuffles them.
    """
    entities = g.nodes_with_label("Entity").select(
        "node_id", "name", "jurisdiction",
        days_between(parse_registry_date("inactivation_date"), parse_registry_date("incorporation_date")).alias("active_days"))
    kind = F.create_map(*[F.lit(x) for pair in PARTY_TYPES.items() for x in pair])
    parties = (g.nodes.where(F.col("label").isin(*PARTY_TYPES))
               .select(F.col("node_id").alias("other_id"), kind[F.col("label")].alias("rel_type"), "countries"))
    behind = (g.incidence("rel_type", rel_types=[*PARTY_TYPES.values()]).distinct().join(parties, ["other_id", "rel_type"]))
    counts = behind.groupBy("node_id").agg(
        *[F.count_if(F.col("rel_type") == rel_type).alias(name)
          for name, rel_type in zip(("officers", "intermediaries", "addresses"), PARTY_TYPES.values())],
        F.collect_set(F.when(F.col("rel_type") == "officer_of", F.col("countries"))).alias("raw"))
    pieces = F.flatten(F.transform(F.coalesce("raw", F.array().cast("array<string>")), lambda c: F.split(c, ";")))
    return entities.join(counts, "node_id", "left").select(
        "node_id", "name", "jurisdiction",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("officers", "intermediaries", "addresses")],
        F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != ""))).alias("officer_countries"), "active_days")


def shared_entities(g: Graph) -> DataFrame:
    """Pairs of officers who sit together on at least three companies: ``officer_a, officer_b, shared_entities``.

    Officers aren't paired within every company, which would square the size of the largest ones. Companies are ordered by their number
    of officers. Two officers who share three companies also share one that is not among the two largest of either. So only the other
    companies suggest pairs. These are then counted exactly, through the companies of the officer who has fewer.
    """
    label = g.nodes.where(F.col("label").isin("Officer", "Entity")).select("node_id", "label")
    seats, _ = write_measured(
        g.incidence(rel_types=["officer_of"]).distinct()
        .join(label.where("label = 'Officer'").select("node_id"), "node_id")
        .join(label.where("label = 'Entity'").select(F.col("node_id").alias("other_id")), "other_id")
        .select(F.col("node_id").alias("officer"), F.col("other_id").alias("entity")), "seats")
    sizes = seats.groupBy("entity").agg(F.count(F.lit(1)).alias("size"))
    held, _ = write_measured(seats.join(sizes, "entity").select("officer", "entity", F.struct("size", "entity").alias("rank")), "ranked-seats")
    largest = held.groupBy("officer").agg(F.max("rank").alias("largest"), F.count(F.lit(1)).alias("held")).where("held >= 3")
    below = held.join(largest, "officer").where("rank < largest")
    second = below.groupBy("officer", "held").agg(F.max("rank").alias("second"))
    rare, _ = write_measured(held.join(second, "officer").where("rank < second").select("officer", "held", "entity"), "rare-seats")
    one, other = (rare.select("entity", F.struct("held", "officer").alias(x)) for x in ("fewer", "more"))
    pairs = (one.join(other, "entity").where("fewer < more")
             .select(F.col("fewer.officer").alias("fewer"), F.col("more.officer").alias("more")).distinct())
    counted = (pairs.join(seats.withColumnRenamed("officer", "fewer"), "fewer")
               .join(seats.withColumnRenamed("officer", "more"), ["more", "entity"])
               .groupBy("fewer", "more").agg(F.count(F.lit(1)).alias("shared_entities")))
    return counted.where("shared_entities >= 3").select(
        F.least("fewer", "more").alias("officer_a"), F.greatest("fewer", "more").alias("officer_b"), "shared_entities")
