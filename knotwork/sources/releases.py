"""Complete releases of a table, applied one after another, with all earlier versions of its rows kept."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def next_versions(current: DataFrame, rows: DataFrame, day: datetime.date, key: str) -> DataFrame:
    """The versions in ``current`` after a release of ``day``: those still valid, those that it ends, and those that it brings.

    A row brings a version if its key is new or any column differs; nulls equal nulls. Keys are unique and not null.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    both = (current.select(F.col(f"`{key}`").alias("key"), whole.alias("old"), F.col("valid_from").alias("since"))
            .join(rows.select(F.col(f"`{key}`").alias("key"), whole.alias("new")), "key", "full_outer"))
    same, never = F.col("old").eqNullSafe(F.col("new")), F.lit(None).cast("date")
    old = F.struct(F.col("old").alias("row"), F.col("since").alias("valid_from"), F.when(~same, F.lit(day)).alias("valid_to"))
    new = F.struct(F.col("new").alias("row"), F.lit(day).alias("valid_from"), never.alias("valid_to"))
    versions = F.array(F.when(F.col("old").isNotNull(), old), F.when(F.col("new").isNotNull() & ~same, new))
    return (both.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("version"))
            .select("version.row.*", "version.valid_from", "version.valid_to"))


class ReleaseHistory:
    """A table's history under ``path``.

    Each release stores the versions that are valid after it and those that it ended. So the next one reads only valid versions, and
    ended ones are never written again. A release counts once its folder is complete; what a failed run left behind is not read.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "node_id"):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def releases(self) -> dict[datetime.date, str]:
        """The folder of each complete release, by day."""
        context = self.spark.sparkContext
        pattern = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/release=*/run=*/_SUCCESS")
        found = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = sorted(entry.getPath().getParent().toString() for entry in found)
        return {datetime.date.fromisoformat(f.split("/release=")[-1][:10]): f for f in folders}

    def apply(self, rows: DataFrame, day: datetime.date) -> None:
        """Apply a complete release; rows that it lacks have been withdrawn. One that is stored already changes nothing."""
        known = self.releases()
        if day in known:
            return
        if known and day < max(known):
            raise ValueError(f"the release of {day} is older than the stored one of {max(known)}")
        if known:
            after = next_versions(self._stored(known[max(known)]).where("ended = 0"), rows, day, self.key)
        else:
            after = rows.withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")})
        (after.withColumn("ended", F.col("valid_to").isNotNull().cast("int"))
         .write.partitionBy("ended").parquet(f"{self.path}/release={day}/run={uuid.uuid4().hex}"))

    def _stored(self, *folders: str) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(*folders)

    def read(self) -> DataFrame:
        """All versions, with the days from and to which they are valid; ``valid_to`` is null for the current ones."""
        known = self.releases()
        if not known:
            raise ValueError(f"no release is stored in {self.path}")
        versions = self._stored(*known.values()).where((F.col("ended") == 1) | (F.col("release") == F.lit(max(known))))
        return versions.drop("release", "run", "ended")
