"""A keyed table kept current by micro-batches, safe to replay.

Each micro-batch writes only the rows it changed, under its own ``batch_id=<n>`` folder, and
overwrites that folder if the batch is replayed after a failure; the streaming checkpoint
replays a batch with exactly the same input, so a replay rewrites the same rows. Readers merge the
rows of a key: of running totals they keep that of the latest batch, increments they add up.

Every :data:`FOLD_EVERY` batches, the merged table is stored whole beside the batches. A reader starts from the latest whole
table and merges only later batches into it, so reading doesn't slow down while a stream runs for months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLD_EVERY = 50


class KeyedBatchTable:
    """Rows keyed by ``keys``, updated batch by batch under ``path``.

    Batches hold running totals, or increments if ``summed``.
    """

    def __init__(self, path: str, keys: list[str], summed: bool = False, fold_every: int = FOLD_EVERY):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.summed = summed
        self.fold_every = fold_every

    def _folder(self, spark: SparkSession, path: str):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, spark: SparkSession) -> bool:
        folder, files = self._folder(spark, self.path)
        return files.exists(folder)

    def folded(self, spark: SparkSession) -> list[int]:
        """The batches up to which whole tables are stored, ascending. Unfinished ones don't count."""
        folder, files = self._folder(spark, f"{self.path}_whole")
        if not files.exists(folder):
            return []
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        return sorted(int(name.split("=")[1]) for name in names if name.startswith("upto=")
                      and files.exists(self._folder(spark, f"{self.path}_whole/{name}/_SUCCESS")[0]))

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Write an empty initial batch, once, so the table can be read before data arrives.

        A restarted job finds the table in place and leaves it as it is.
        """
        if not self.exists(spark):
            spark.createDataFrame([], schema).write.parquet(f"{self.path}/batch_id=-1")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: store the changed rows of micro-batch ``batch_id``."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if (batch_id + 1) % self.fold_every == 0:
            self._merged(batch.sparkSession, batch_id).write.mode("overwrite").parquet(f"{self.path}_whole/upto={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table, one row for each key."""
        return self._merged(spark)

    def _merged(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table after batch ``upto``, from the latest whole table before it."""
        raw = spark.read.parquet(self.path)
        whole = [n for n in self.folded(spark) if upto is None or n < upto]
        if upto is not None:
            raw = raw.where(F.col("batch_id") <= upto)
        if whole:
            start = spark.read.parquet(f"{self.path}_whole/upto={whole[-1]}").withColumn("batch_id", F.lit(whole[-1]))
            raw = raw.where(F.col("batch_id") > whole[-1]).unionByName(start)
        values = [c for c in raw.columns if c not in self.keys and c != "batch_id"]
        if self.summed:
            return raw.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in values])
        latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
        return raw.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col("_row")[v].alias(v) for v in values])
