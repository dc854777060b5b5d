"""Incremental store maintenance: appending delivered files, merging the user index,
and quarantining lines that cannot become reviews.

Appends never rewrite existing files. Each run writes its rows into a new
``batch=<id>`` folder and then records what it loaded in a ledger table;
the ledger write is the commit point. Readers take only batches named in
the ledger, so a run that stops before its ledger write leaves nothing
visible, and a rerun loads the same files again under a new batch. Files
already in the ledger are never loaded twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope import schema as S
from revscope.operators.joins import bounded_broadcast
from revscope.plans.store import user_index_pairs
from revscope.session import prepare, written_once
from revscope.sources.lines import accepted_reviews, classify_lines, ingest_lines, rejection_reason

INITIAL_BATCH = "initial"
#: Pairs that a file of the user index holds at most, on average.
PAIRS_PER_FILE = 5_000_000

BATCHED_REVIEWS = T.StructType(S.REVIEWS.fields + [T.StructField("batch", T.StringType())])
LEDGER = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("batch", T.StringType())])
VERSIONED_INDEX = T.StructType(S.USER_INDEX.fields + [T.StructField("version", T.StringType())])


def _batch_id() -> str:
    return uuid.uuid4().hex[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class ReviewLedgerStore:
    """A typed review table that grows by appended batches, with a loaded-file ledger.

    Layout under ``root``: ``reviews/batch=<id>/`` data files,
    ``ledger/batch=<id>/`` the source files each committed batch loaded, and
    ``user_index/`` the versioned user index kept beside it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reviews_path = f"{self.root}/reviews"
        self.ledger_path = f"{self.root}/ledger"
        self.index = VersionedIndex(spark, f"{self.root}/user_index", published=self.committed_batches)

    # -- reading
    def committed_batches(self) -> DataFrame:
        """The batches that readers see, of reviews and of the user index alike."""
        if not _exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], "batch string")
        return self.spark.read.schema(LEDGER).parquet(self.ledger_path).select("batch").distinct()

    def loaded_files(self) -> DataFrame:
        if not _exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], "source_file string")
        ledger = self.spark.read.schema(LEDGER).parquet(self.ledger_path)
        return ledger.where(F.col("source_file").isNotNull()).select("source_file")

    def reviews(self) -> DataFrame:
        """Reviews of committed batches; partition pruning skips the others.

        The ledger has a row per file but few batches, so these go to every task: a join that
        shuffles by batch would hand a whole batch to one task.
        """
        data = self.spark.read.schema(BATCHED_REVIEWS).parquet(self.reviews_path)
        return data.join(bounded_broadcast(self.committed_batches()), "batch", "left_semi").select(*S.REVIEW_COLUMNS)

    # -- writing
    def _commit(self, batch: str, files: DataFrame) -> None:
        files.select("source_file").write.mode("overwrite").parquet(f"{self.ledger_path}/batch={batch}")

    def create(self, reviews: DataFrame) -> "ReviewLedgerStore":
        """Start the store from an existing typed review table."""
        prepare(self.spark)
        reviews.select(*S.REVIEW_COLUMNS).write.mode("overwrite").parquet(
            f"{self.reviews_path}/batch={INITIAL_BATCH}"
        )
        self.index.stage(user_index_pairs(reviews), INITIAL_BATCH)
        self._commit(INITIAL_BATCH, self.spark.createDataFrame([(None,)], "source_file string"))
        return self

    def append_files(self, lines: DataFrame) -> DataFrame:
        """Load the accepted lines of every source file not loaded before.

        Returns the store's reviews after the append. The new pairs of the user
        index are written under the same batch before the ledger names it, so
        reviews and index appear together or not at all.
        """
        prepare(self.spark)
        files = lines.select("source_file").distinct().join(self.loaded_files().distinct(), "source_file", "left_anti")
        files = written_once(files, "new-files")
        wanted = bounded_broadcast(files.select(F.col("source_file").alias("new_file")))
        new_lines = lines.join(wanted, F.col("source_file").eqNullSafe(F.col("new_file")), "left_semi")
        batch = _batch_id()
        accepted = accepted_reviews(new_lines)
        accepted.write.mode("overwrite").parquet(f"{self.reviews_path}/batch={batch}")
        written = self.spark.read.parquet(f"{self.reviews_path}/batch={batch}")
        self.index.stage(user_index_pairs(written), batch)
        self._commit(batch, files)
        return self.reviews()


class VersionedIndex:
    """A user-to-product index that grows by committed delta versions.

    Each merge writes only the pairs not yet present into ``version=<id>``,
    then appends the version to a log; the log append publishes it. Readers
    see exactly the logged versions, or those that ``published`` lists (one
    column) where another ledger decides.
    """

    def __init__(self, spark: SparkSession, root: str, published: Callable[[], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.log_path = f"{self.root}/log"
        self.published = published or self._logged

    def _logged(self) -> DataFrame:
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], "version string")
        return self.spark.read.parquet(self.log_path).select("version")

    def read(self) -> DataFrame:
        if not _exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], S.USER_INDEX)
        data = self.spark.read.schema(VERSIONED_INDEX).parquet(self.data_path)
        published = bounded_broadcast(self.published().toDF("version"))
        return data.join(published, "version", "left_semi").select("user_name", "product_id")

    def stage(self, pairs: DataFrame, version: str) -> None:
        """Write the distinct pairs not yet present as a version that isn't published."""
        keys = ["user_name", "product_id"]
        new = written_once(pairs.select(*keys).distinct(), "new-pairs")
        files = 1 + new.count() // PAIRS_PER_FILE
        delta = new.join(self.read(), keys, "left_anti").repartitionByRange(files, *keys)
        delta.sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{self.data_path}/version={version}")

    def merge(self, pairs: DataFrame) -> DataFrame:
        """Upsert distinct (user, product) pairs; pairs already indexed add nothing."""
        prepare(self.spark)
        version = _batch_id()
        self.stage(pairs, version)
        self.spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(self.log_path)
        return self.read()


def quarantine_bad_lines(lines: DataFrame, quarantine_path: str, reviews_path: str) -> DataFrame:
    """Write rejected lines (with the reason) and accepted reviews to their own tables.

    Returns the quarantine table read back.
    """
    spark = lines.sparkSession
    prepare(spark)
    classified = classify_lines(lines)
    classified.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    ingest_lines(lines.where(rejection_reason().isNull())).write.mode("errorifexists").parquet(reviews_path)
    return spark.read.parquet(quarantine_path)
