"""Node-level reports: foreign country counts, activity periods, dates and name quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions import (
    HOME_COUNTRY,
    days_between,
    is_malformed_date,
    normalize_name,
    parse_registry_date,
    short_name,
    split_countries,
    strip_home_country,
)

DATE_COLUMNS = ["incorporation_date", "inactivation_date", "struck_off_date"]


def _foreign(nodes: DataFrame, home: str) -> DataFrame:
    c = F.col("countries")
    return nodes.where(c.isNotNull() & (c != F.lit(home)))


# -- countries ----------------------------------------------------------------------------


def country_counts(nodes: DataFrame, label: str, home: str = HOME_COUNTRY,
                   strip_home: bool = False) -> DataFrame:
    """Nodes of ``label`` per raw ``countries`` value other than exactly ``home``, largest first.

    ``countries`` is an opaque key: ``A;B`` and ``B;A`` are separate groups. With
    ``strip_home`` every ``'<home>;'`` is removed from the displayed value after grouping and
    sorting, without regrouping, so one country can appear on two rows.
    """
    counted = (_foreign(nodes.where(F.col("label") == F.lit(label)), home)
               .groupBy(F.col("countries").alias("country"))
               .agg(F.count(F.lit(1)).alias("count"))
               .orderBy(F.desc("count"), F.asc("country")))
    if strip_home:
        counted = counted.select(strip_home_country("country", home).alias("country"), "count")
    return counted


def country_counts_all_labels(nodes: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Nodes per ``(label, countries)`` for every label in one aggregation."""
    return (_foreign(nodes, home)
            .groupBy("label", F.col("countries").alias("country"))
            .agg(F.count(F.lit(1)).alias("count")))


def country_counts_single(nodes: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Nodes per ``(label, single country)`` after splitting and trimming the lists.

    Node ids are unique and a node's list holds each country once, so rows are nodes.
    """
    pieces = (nodes.where(F.col("countries").isNotNull())
              .select("label", F.explode(F.array_distinct(split_countries("countries"))).alias("country"))
              .where(F.col("country") != F.lit(home)))
    return pieces.groupBy("label", "country").agg(F.count(F.lit(1)).alias("count"))


# -- dates and activity -------------------------------------------------------------------


def entity_dates(nodes: DataFrame) -> DataFrame:
    """Every entity's three dates parsed, with days active (inactivation minus incorporation)."""
    ents = nodes.where(F.col("label") == "Entity")
    parsed = ents.select("node_id", *[parse_registry_date(c).alias(c) for c in DATE_COLUMNS])
    return parsed.withColumn("active_days", days_between("inactivation_date", "incorporation_date"))


def _active(nodes: DataFrame, *extra: str) -> DataFrame:
    ents = nodes.where(F.col("label") == "Entity")
    inc = parse_registry_date("incorporation_date")
    ina = parse_registry_date("inactivation_date")
    return ents.select("node_id", *extra, inc.alias("incorporation_date"), ina.alias("inactivation_date"),
                       days_between(ina, inc).alias("active_days"))


def time_active(nodes: DataFrame, ascending: bool = False, drop_nulls: bool = True) -> DataFrame:
    """Every entity with parsed dates and days active, in duration order, ties by node_id.

    Descending puts unknown durations last; ascending puts them first. With ``drop_nulls``
    a row with a null in any output column (name and country included) is left out.
    """
    rows = _active(nodes, "name", F.col("countries").alias("country"))
    cols = ["node_id", "name", "country", "incorporation_date", "inactivation_date", "active_days"]
    rows = rows.select(*cols)
    if drop_nulls:
        rows = rows.dropna(how="any", subset=cols)
    key = F.asc_nulls_first("active_days") if ascending else F.desc_nulls_last("active_days")
    return rows.orderBy(key, F.asc("node_id"))


def time_active_top(nodes: DataFrame, k: int = 20, ascending: bool = False,
                    drop_nulls: bool = True) -> DataFrame:
    """The first ``k`` rows of :func:`time_active` with names cut to five characters.

    A top-k (``TakeOrderedAndProject``), so no global sort of all entities.
    """
    return (time_active(nodes, ascending, drop_nulls).limit(k)
            .select("node_id", short_name("name").alias("short_name"), "active_days"))


def time_active_by_country(nodes: DataFrame) -> DataFrame:
    """Mean, shortest and longest days active per raw countries value (null is a group)."""
    return (_active(nodes, "countries").where(F.col("active_days").isNotNull())
            .groupBy(F.col("countries").alias("country"))
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.avg("active_days").alias("avg_active_days"),
                 F.min("active_days").alias("min_active_days"),
                 F.max("active_days").alias("max_active_days")))


def active_days_by_jurisdiction(nodes: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Per raw jurisdiction: entities, those with a duration, and mean/min/max days active.

    The lookup has a fixed, tiny number of codes and is broadcast.
    """
    per = (_active(nodes, "jurisdiction")
           .groupBy("jurisdiction")
           .agg(F.count(F.lit(1)).alias("entities"),
                F.count("active_days").alias("with_duration"),
                F.avg("active_days").alias("avg_active_days"),
                F.min("active_days").alias("min_active_days"),
                F.max("active_days").alias("max_active_days")))
    lookup = jurisdictions.select(F.col("code").alias("jurisdiction"), "description")
    return (per.join(F.broadcast(lookup), "jurisdiction", "left")
            .select("jurisdiction", "description", "entities", "with_duration",
                    "avg_active_days", "min_active_days", "max_active_days"))


def active_days_quantiles(nodes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days active per raw jurisdiction."""
    return (_active(nodes, "jurisdiction").where(F.col("active_days").isNotNull())
            .groupBy("jurisdiction")
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.percentile_approx("active_days", [0.5, 0.9], accuracy).alias("q"))
            .select("jurisdiction", "entities", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def incorporations_by_year(nodes: DataFrame) -> DataFrame:
    """Entities incorporated and inactivated per calendar year (0 when none)."""
    d = _active(nodes)
    both = d.select(F.inline(F.array(
        F.struct(F.year("incorporation_date").alias("year"), F.lit(1).alias("inc"), F.lit(0).alias("ina")),
        F.struct(F.year("inactivation_date").alias("year"), F.lit(0).alias("inc"), F.lit(1).alias("ina")),
    )))
    return (both.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.sum("inc").cast("bigint").alias("incorporated"),
                 F.sum("ina").cast("bigint").alias("inactivated")))


def malformed_dates(nodes: DataFrame) -> DataFrame:
    """Every present but unreadable raw date: ``node_id, column_name, raw_value``."""
    cells = nodes.select("node_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in DATE_COLUMNS
    ])))
    return cells.where(is_malformed_date("raw_value"))


# -- names --------------------------------------------------------------------------------


def namesakes(nodes: DataFrame) -> DataFrame:
    """Names (exact) held by at least two nodes, with how many nodes and distinct labels."""
    return (nodes.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("nodes"), F.countDistinct("label").alias("labels"))
            .where(F.col("nodes") >= 2))


def namesakes_normalized(nodes: DataFrame) -> DataFrame:
    """Normalized names reached by at least two raw spellings: ``normalized_name, nodes, spellings``.

    Nodes are first counted per raw name, so the Python normalization runs once per
    distinct spelling rather than once per node.
    """
    spellings = (nodes.where(F.col("name").isNotNull())
                 .groupBy("name").agg(F.count(F.lit(1)).alias("nodes")))
    normed = spellings.select(normalize_name("name").alias("normalized_name"), "nodes")
    return (normed.where(F.col("normalized_name").isNotNull())
            .groupBy("normalized_name")
            .agg(F.sum("nodes").alias("nodes"), F.count(F.lit(1)).alias("spellings"))
            .where(F.col("spellings") >= 2))


def approx_distinct_names(nodes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null names per label (within ``rsd``)."""
    return (nodes.groupBy("label")
            .agg(F.approx_count_distinct("name", rsd).cast("double").alias("distinct_names")))
