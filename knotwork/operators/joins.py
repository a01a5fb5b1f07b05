"""Size-checked joins and materialization.

A side is broadcast only after its row count has been measured and found under a bound;
beyond the bound the join stays a shuffle join (adaptive execution then splits skewed
partitions). A measured side is written once to the shared folder and counted during that
write, so measuring it costs one job and using it afterwards does not recompute it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Rows of a narrow key table (a few longs) that may be broadcast: ~2M rows is tens of MB.
BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executor that computed it, unlike a
    local checkpoint, and keeps the output partitioning for later joins.
    """
    from knotwork.session import shared_dir

    shared_dir(df.sparkSession)
    # Persist first: an eager reliable checkpoint otherwise computes the plan twice, once
    # for the count and once more to write the files.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def write_measured(df: DataFrame, job: str = "table", counted: str = "true") -> tuple[DataFrame, int]:
    """Write ``df`` to a fresh table in the shared folder, counting its rows (or those ``counted``) on the way.

    One job: the count is observed while the rows are written, and the table read back has
    no lineage. Use :func:`materialize` instead where the output partitioning must be kept.
    """
    from knotwork.session import run_dir

    spark = df.sparkSession
    path = run_dir(spark, job)
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(obs, F.count_if(F.expr(counted)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(obs.get["rows"])


class Bounded:
    """A DataFrame written to the shared folder, with its measured row count."""

    def __init__(self, df: DataFrame, max_rows: int = BROADCAST_ROWS):
        self.df, self.rows = write_measured(df, "bounded")
        self.small = self.rows <= max_rows

    def for_join(self) -> DataFrame:
        """The DataFrame, hinted for broadcast when its measured size allows it."""
        return F.broadcast(self.df) if self.small else self.df
