"""Shortest paths by travel time or by number of links, in networks of long chains.

Chains of stations are contracted first, as in :mod:`knotwork.operators.chains`, so that the search goes from junction to junction.
It settles junctions in bands of travel time (delta-stepping, Meyer and Sanders, 2003): only junctions below the band's upper
edge pass their time on, and when none of them improves any more, the band is final and stored. Later rounds write open junctions alone.

Until the end, a route is held as the turns that it takes: a junction and the first station after it. They name the chains
it follows, and order routes as their lists of stations do, since two routes part at a junction. Stations inside a chain
are reached from one of its two ends.

Between many starts and ends, most routes pass one of a few busy junctions, the landmarks. These are searched from once. The search from
a start then stops at landmarks, and wherever a way past one is shorter (as in pruned landmark labelling, Akiba et al., 2013), so it stays
near its start. What it holds grows with the starts, not with starts times junctions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.chains import timed_chains, without_dead_ends
from knotwork.operators.joins import Bounded, write_measured
from knotwork.session import run_dir

ROUTE = ["start_id", "node_id", "minutes", "hops", "turns"]
TURN = "array(struct(from_id, first_id))"
LANDMARKS = 16
LANDMARK_ROUTES = 200_000  # routes of some turns each that may be broadcast: tens of MB
# Both lists are in the order of the landmarks and name the same ones, since a start and what it reaches are connected.
PAST_LANDMARK = "array_min(zip_with(away, to_away, (a, b) -> a.minutes + b.minutes))"


def settle_in_bands(chains: DataFrame, starts: DataFrame, band: int | None = None, ends: Bounded | None = None,
                    away: DataFrame | None = None) -> DataFrame:
    """The best route from each start to each junction, as ``start_id, node_id, minutes, hops, turns``.

    ``band`` is the width of a band in minutes; by default, that of the longest link, which needs few rounds. With ``ends``,
    distinct ``(node_id)`` rows, the search stops when every start has its routes to all of them; other junctions may be missing then.
    With ``away`` (``node_id``, and a list ``away`` of its ``minutes`` from each landmark), junctions that are nearer by way of a landmark are left out.
    """
    wanted = starts.count() * ends.rows - starts.join(ends.for_join(), "node_id", "left_semi").count() if ends else None
    spark, root, keys = chains.sparkSession, run_dir(chains.sparkSession, "routes"), ["start_id", "node_id"]
    links = (chains.where("from_id != to_id").groupBy("from_id", "to_id")
             .agg(F.min(F.struct("minutes", "steps", "first_id")).alias("link")))
    links = links.select("from_id", "to_id", "link.first_id", "link.steps", F.col("link.minutes").alias("time"))
    if away is not None:
        links = links.join(away.select(F.col("node_id").alias("to_id"), F.col("away").alias("to_away")), "to_id", "left")
        from_start, _ = write_measured(starts.join(away, "node_id").select(F.col("node_id").alias("start_id"), "away"), "away")
    links, _ = write_measured(links, "links")
    width = max(1, band or links.agg(F.max("time")).first()[0] or 1)
    reached = starts.select(F.col("node_id").alias("start_id"), "node_id", F.lit(0).cast("long").alias("minutes"),
                            F.lit(0).cast("long").alias("hops"),
                            F.array().cast("array<struct<from_id: bigint, first_id: bigint>>").alias("turns"), F.lit(True).alias("fresh"))
    edge, settled = width, None
    while True:
        below = F.col("minutes") < edge
        longer = reached.where(F.col("fresh") & below).join(links, F.col("node_id") == F.col("from_id"))
        if away is not None:
            longer = longer.join(from_start, "start_id", "left").where(f"coalesce(minutes + time <= {PAST_LANDMARK}, true)")
        longer = (longer
                  .select("start_id", F.col("to_id").alias("node_id"), (F.col("minutes") + F.col("time")).alias("minutes"),
                          (F.col("hops") + F.col("steps")).alias("hops"), F.concat("turns", F.expr(TURN)).alias("turns"), F.lit(True).alias("fresh")))
        if settled is not None:
            longer = longer.join(settled.select(*keys), keys, "left_anti")
        best = (reached.withColumn("fresh", F.col("fresh") & ~below).unionByName(longer).groupBy(*keys)
                .agg(F.min(F.struct("minutes", "hops", "turns", "fresh")).alias("best")))
        reached, improved = write_measured(best.select(*keys, "best.*"), "reached", f"fresh AND minutes < {edge}")
        if improved:
            continue
        reached.where(below).select(*ROUTE).write.parquet(f"{root}/below={edge}")
        settled = spark.read.parquet(root).select(*ROUTE)
        if ends and settled.where("start_id != node_id").join(ends.for_join(), "node_id", "left_semi").count() == wanted:
            return settled
        reached = reached.where(~below)
        nearest = reached.agg(F.min("minutes")).first()[0]
        if nearest is None:
            return settled
        edge = (nearest // width + 1) * width


def settle_past_landmarks(chains: DataFrame, starts: DataFrame, ends: Bounded) -> DataFrame:
    """The best route from each start to each end that it reaches, as :func:`settle_in_bands` gives them.

    A best route either passes no landmark, or is the best one to its first landmark and the best one from there.
    """
    busiest, _ = write_measured(chains.groupBy(F.col("from_id").alias("node_id")).agg(F.count(F.lit(1)).alias("n"))
                                .orderBy(F.desc("n"), "node_id").limit(LANDMARKS).select("node_id"), "landmarks")
    far = settle_in_bands(chains, busiest)
    away, _ = write_measured(far.groupBy("node_id").agg(F.sort_array(F.collect_list(F.struct("start_id", "minutes"))).alias("away")), "away")
    near = settle_in_bands(chains.join(F.broadcast(busiest), F.col("from_id") == F.col("node_id"), "left_anti"), starts, away=away)
    onward = Bounded(far.join(ends.for_join(), "node_id", "left_semi").select(
        F.col("start_id").alias("landmark"), F.col("node_id").alias("end_id"), F.col("minutes").alias("more"),
        F.col("hops").alias("more_hops"), F.col("turns").alias("more_turns")), LANDMARK_ROUTES)
    # A start has few rows here, but a route to each end below: without their own partitions, one task might build all of them.
    spread = near.repartition(int(near.sparkSession.conf.get("spark.sql.shuffle.partitions")), "start_id")
    past = (spread.join(onward.for_join(), F.col("node_id") == F.col("landmark"))
            .select("start_id", F.col("end_id").alias("node_id"), (F.col("minutes") + F.col("more")).alias("minutes"),
                    (F.col("hops") + F.col("more_hops")).alias("hops"), F.concat("turns", "more_turns").alias("turns")))
    best = (past.unionByName(near.join(ends.for_join(), "node_id", "left_semi").select(*ROUTE)).groupBy("start_id", "node_id")
            .agg(F.min(F.struct("minutes", "hops", "turns")).alias("best")))
    return best.select("start_id", "node_id", "best.*")


def _followed(chains: DataFrame) -> DataFrame:
    """The stations of each chain after its first, by the turn that leads into it."""
    return chains.select("from_id", "first_id", F.concat("inner.node_id", F.array("to_id")).alias("nodes"))


def station_lists(junctions: DataFrame, chains: DataFrame) -> DataFrame:
    """Routes to junctions with all their stations: ``start_id, node_id, minutes, node_ids``."""
    keys = ["start_id", "node_id"]
    ways = (junctions.select(*keys, F.posexplode("turns").alias("pos", "turn")).select(*keys, "pos", "turn.*")
            .join(_followed(chains), ["from_id", "first_id"])
            .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", "nodes"))).alias("parts")))
    return (junctions.select(*keys, "minutes").join(ways, keys, "left")
            .select(*keys, "minutes", F.concat(F.array("start_id"), F.expr("coalesce(flatten(parts.nodes), array())")).alias("node_ids")))


def fewest_links(pairs: DataFrame, starts: DataFrame, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shortest routes between different ``starts`` and ``ends``, ``(node_id)`` rows each, and the chains that they follow.

    ``pairs``: distinct ``(src, dst)`` in both directions without loops. Each link counts as a minute.
    """
    starts, ends = (Bounded(df.select("node_id").distinct()) for df in (starts, ends))
    kept = starts.df.unionByName(ends.df).distinct()
    chains = timed_chains(without_dead_ends(pairs, kept).withColumn("minutes", F.lit(1).cast("long")), kept)
    if starts.rows > LANDMARKS:
        return settle_past_landmarks(chains, starts.df, ends).where("start_id != node_id"), chains
    found = settle_in_bands(chains, starts.df, ends=ends)
    return found.where("start_id != node_id").join(ends.for_join(), "node_id", "left_semi"), chains


def chain_paths(pairs: DataFrame, nodes: DataFrame, start_name: str, end_name: str) -> DataFrame:
    """The paths of :func:`traversal.shortest_paths`, for networks of long chains.

    Names are looked up once for each chain, not for each path along it.
    """
    found, chains = fewest_links(pairs, *(nodes.where(F.col("name") == F.lit(name)) for name in (start_name, end_name)))
    found, _ = write_measured(found, "found")
    stops = (_followed(chains).select("from_id", "first_id", F.posexplode("nodes").alias("pos", "node_id"))
             .join(nodes.select("node_id", "name"), "node_id")
             .groupBy("from_id", "first_id").agg(F.sort_array(F.collect_list(F.struct("pos", "node_id", "name"))).alias("stops"))
             .select("from_id", "first_id", F.col("stops.node_id").alias("ids"), F.col("stops.name").alias("names")))
    return (found.select("start_id", "node_id", "minutes", F.posexplode("turns").alias("pos", "turn")).select("*", "turn.*")
            .join(stops, ["from_id", "first_id"]).groupBy("start_id", F.col("node_id").alias("end_id"), F.col("minutes").cast("int").alias("hops"))
            .agg(F.sort_array(F.collect_list(F.struct("pos", "ids", "names"))).alias("parts"))
            .select("start_id", "end_id", "hops", F.concat(F.array("start_id"), F.flatten("parts.ids")).alias("node_ids"),
                    F.concat(F.array(F.lit(start_name)), F.flatten("parts.names")).alias("node_names")))


def fastest_routes(links: DataFrame, starts: DataFrame, band: int | None = None) -> DataFrame:
    """The fastest route from each start to every other station that it reaches: ``start_id, station_id, minutes, node_ids``.

    ``links``: ``(src, dst, minutes)`` rows, in any direction. Rows without a time, or with a negative one, don't count. Of equally fast routes
    the one with the fewest links is taken, then the one with the smallest list of stations. ``starts``: ``(node_id)`` rows.
    """
    timed = links.where("src != dst AND minutes >= 0").select("src", "dst", F.col("minutes").cast("long").alias("minutes"))
    pairs = (timed.unionByName(timed.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "minutes"))
             .groupBy("src", "dst").agg(F.min("minutes").alias("minutes")))
    starts, _ = write_measured(starts.select("node_id").distinct(), "starts")
    chains = timed_chains(pairs, starts)
    junctions = settle_in_bands(chains, starts, band)

    lists, _ = write_measured(station_lists(junctions, chains), "routes")
    followed = _followed(chains)
    stops = chains.select("from_id", "first_id", F.posexplode("inner").alias("pos", "stop"))
    along = F.col("pos") + 1
    inside = (junctions.join(stops, F.col("node_id") == F.col("from_id"))
              .select("start_id", F.col("stop.node_id").alias("station_id"),
                      F.struct((F.col("minutes") + F.col("stop.minutes")).alias("minutes"), (F.col("hops") + along).alias("hops"),
                               F.concat("turns", F.expr(TURN)).alias("turns"), along.alias("along")).alias("way"))
              .groupBy("start_id", "station_id").agg(F.min("way").alias("way"))
              .select("start_id", "station_id", "way.minutes", "way.along", F.expr("element_at(way.turns, -1)").alias("turn"))
              .select("start_id", "station_id", "minutes", "along", "turn.*"))
    before = lists.select("start_id", F.col("node_id").alias("from_id"), "node_ids")
    inside = (inside.join(followed, ["from_id", "first_id"]).join(before, ["start_id", "from_id"])
              .select("start_id", "station_id", "minutes", F.concat("node_ids", F.expr("slice(nodes, 1, along)")).alias("node_ids")))
    return (lists.where("start_id != node_id").select("start_id", F.col("node_id").alias("station_id"), "minutes", "node_ids")
            .unionByName(inside))
