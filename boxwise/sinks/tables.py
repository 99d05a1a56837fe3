"""Keyed tables kept as Parquet versions in a shared folder, with idempotent upserts.

A table lives under one root folder. Rows are spread over a fixed number of
buckets by a hash of the key; every upsert rewrites only the buckets its batch
touches, each as a new version folder ``bucket=<b>/v=<n>``, and then appends
the (bucket, version) pairs to the table's commit log ``_commits``. Readers
take the highest committed version of every bucket, so a write that stops
half way is never seen, and repeating an upsert (a retried task, a restarted
stream) produces the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())])


class VersionedTable:
    """A keyed Parquet table with bucket-level versions and a commit log.

    ``reduce`` turns the union of a bucket's current rows and the new rows
    into the final rows of that bucket, by a group-by on the columns that it is
    given: the bucket and the key. It must be idempotent (reducing a reduced
    table again changes nothing).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: list[str],
        schema: T.StructType,
        reduce: Callable[[DataFrame, list[str]], DataFrame],
        buckets: int = 64,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.reduce = reduce
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def commits(self) -> DataFrame:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/{COMMITS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # else there is no commit yet
                raise
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return log.groupBy("bucket").agg(F.max("version").alias("version"))

    def _current(self) -> list[tuple[int, int]]:
        # The commit log holds at most one row per bucket after grouping.
        return [(r["bucket"], r["version"]) for r in self.commits().collect()]

    def read(self) -> DataFrame:
        """The committed rows of every bucket."""
        paths = [f"{self.root}/v={v}/bucket={b}" for b, v in self._current()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def next_version(self) -> int:
        """The number that the next upsert commits."""
        return 1 + max((version for _, version in self._current()), default=0)

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` into the table.

        Only buckets that the batch touches are rewritten, into one new
        version folder partitioned by bucket. An upsert that stopped before its
        commit is overwritten by the next one; repeating a committed one merges
        the same rows again.
        """
        current, version = dict(self._current()), self.next_version()
        batch = batch.select(*[f.name for f in self.schema.fields]).withColumn("bucket", self._bucket())
        # The distinct bucket ids are at most ``buckets`` small integers.
        touched = sorted(r["bucket"] for r in batch.select("bucket").distinct().collect())
        if not touched:
            return
        old_paths = [f"{self.root}/v={current[b]}/bucket={b}" for b in touched if b in current]
        merged = batch.drop("bucket")
        if old_paths:
            merged = self.spark.read.schema(self.schema).parquet(*old_paths).unionByName(merged)
        # Rows move once: the group-by and the writer both find them dealt by bucket, and sorted by it.
        dealt = merged.withColumn("bucket", self._bucket()).repartition(self.buckets, "bucket")
        out = self.reduce(dealt, ["bucket", *self.key]).select(*[f.name for f in self.schema.fields], "bucket")
        out.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={version}")
        commits = self.spark.createDataFrame([(b, version) for b in touched], _COMMIT_SCHEMA)
        commits.coalesce(1).write.mode("append").json(f"{self.root}/{COMMITS}")
