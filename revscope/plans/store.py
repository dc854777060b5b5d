"""Review stores: the same reviews in several layouts, as Spark tables.

A store is a folder holding up to three copies of the reviews and two small tables:

- ``by_product``: bucketed by product and sorted by product, user and time, for product,
  pair and product-list lookups.
- ``by_user``: the same rows bucketed by user and sorted by user first.
- ``by_time`` (optional): the same rows sorted by time, for searches by a time range alone.
- ``user_index``: distinct (user, product) pairs of non-blank users.
- ``deliveries``: the names of the deliveries that were taken in.

Each is an external table with one partition per batch. Spark finds the buckets, files and
row groups of a key from the plain filter on it. Rows are dealt out by ranges of bucket,
key columns and a per-row tiebreak, so a product or user with a large share of all
rows is spread over many files.

A state file names the batches that readers see. It is written last, hence
copies and index of a batch appear together, and what a stopped job wrote is never read.
One job changes a store at a time. Jobs remove only files that the same run wrote;
``ReviewStore.replaced`` lists the others that are no longer read, for the store's owner to remove.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope import schema as S
from revscope.functions.text import is_blank_value, is_nonblank
from revscope.operators.joins import bounded_broadcast
from revscope.session import prepare, written_once
from revscope.sources.lines import accepted_reviews

PRODUCT_FIRST = ["product_id", "user_name", "comment_time"]
USER_FIRST = ["user_name", "product_id", "comment_time"]
TIME_FIRST = ["comment_time", "product_id", "user_name"]
PAIR = ["product_id", "user_name"]
DELIVERIES = T.StructType([T.StructField("name", T.StringType())])
#: Columns, sort order and whether the first of them is the bucket key.
TABLES = {
    "by_product": (S.REVIEWS, PRODUCT_FIRST, True),
    "by_user": (S.REVIEWS, USER_FIRST, True),
    "by_time": (S.REVIEWS, TIME_FIRST, False),
    "user_index": (S.USER_INDEX, ["user_name", "product_id"], True),
    "deliveries": (DELIVERIES, ["name"], False),
}
STATES = "_states"
#: Part of the name of every batch that this process writes.
RUN = uuid.uuid4().hex[:12]
ROWS_PER_BUCKET = 50_000_000
# Target rows per written file of a published store (a few hundred MB of reviews),
# and the fewest rows worth a file of its own when spreading a write over cores.
ROWS_PER_FILE = 4_000_000
MIN_ROWS_PER_FILE = 250_000
# Parquet row-group size of store copies: small groups let a point lookup
# read a few MB around its key instead of a 128 MB default group.
ROW_GROUP_BYTES = 16 * 1024 * 1024
# Keys that a join on a store names one by one, so that buckets and row groups can be skipped.
LISTED_KEYS = 10_000
TIE = "_tie"


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a copy of ``rows`` rows: a power of two, 1 for small copies."""
    buckets = 1
    while buckets * rows_per_bucket < rows:
        buckets *= 2
    return buckets


def file_count(rows: int, parallelism: int) -> int:
    """Files per copy: about ``ROWS_PER_FILE`` rows each, but spread over the
    cluster's cores while files keep at least ``MIN_ROWS_PER_FILE`` rows."""
    by_size = -(-rows // ROWS_PER_FILE)
    spread = min(parallelism, -(-rows // MIN_ROWS_PER_FILE))
    return max(1, by_size, spread)


def _clustered(df: DataFrame, keys: list, partitions: int) -> DataFrame:
    """Range-partition by ``keys`` plus a per-row tiebreak, then sort within partitions.

    The tiebreak lets the range partitioner cut even a run of identical keys
    (repeated rows of one hot pair) into several partitions.
    """
    ordered = [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]
    tied = df.withColumn(TIE, F.monotonically_increasing_id())
    return tied.repartitionByRange(partitions, *ordered, F.col(TIE)).sortWithinPartitions(*ordered).drop(TIE)


def write_clustered(df: DataFrame, path: str, keys: list[str], partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` range-partitioned and sorted by ``keys`` as Parquet.

    The number of files follows the number of rows unless ``partitions`` states it;
    hand in written tables, which are cheap to count.
    """
    prepare(df.sparkSession)
    partitions = partitions or file_count(df.count(), df.sparkSession.sparkContext.defaultParallelism)
    _clustered(df, keys, partitions).write.mode(mode).option("parquet.block.size", str(ROW_GROUP_BYTES)).parquet(path)


def _cluster(reviews: DataFrame, path: str, keys: list[str], partitions: int | None) -> DataFrame:
    write_clustered(reviews.select(*S.REVIEW_COLUMNS), path, keys, partitions)
    return reviews.sparkSession.read.schema(S.REVIEWS).parquet(path)


def cluster_by_product(reviews: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write reviews clustered by product, user, time; return the written table."""
    return _cluster(reviews, path, PRODUCT_FIRST, partitions)


def cluster_by_user(reviews: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write reviews clustered by user, product, time; return the written table."""
    return _cluster(reviews, path, USER_FIRST, partitions)


def cluster_by_time(reviews: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write reviews clustered by time, product, user; return the written copy.

    Each file and row group then covers a narrow span of review times, so a
    period scan skips the rest through Parquet statistics. Range cuts carry
    the per-row tiebreak, so a burst of reviews with one time still splits.
    Null times sort first and sit in the leading files, where no time bound
    matches them.
    """
    return _cluster(reviews, path, TIME_FIRST, partitions)


def user_index_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs of reviews whose user is not blank."""
    return (
        reviews.where(is_nonblank(F.col("user_name")))
        .select("user_name", "product_id")
        .distinct()
    )


def write_user_index(pairs: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write (user, product) pairs clustered by user."""
    write_clustered(pairs.select("user_name", "product_id"), path, ["user_name", "product_id"], partitions)


@dataclass(frozen=True)
class ReviewStore:
    """A store as it stood when it was opened; lookups choose the copy that fits their keys."""

    spark: SparkSession
    root: str
    name: str
    tables: tuple[str, ...]
    buckets: int
    batches: tuple[str, ...] = ()
    #: Files that are no longer read, left by earlier runs.
    replaced: tuple[str, ...] = ()
    step: int = 0

    def table(self, copy: str) -> str:
        """Name of a copy in Spark's catalog."""
        return f"review_store_{self.name}_{copy}"

    def path(self, copy: str) -> str:
        return f"{self.root}/{copy}"

    def _live(self, df: DataFrame, copy: str) -> DataFrame:
        """The rows of published batches; Spark prunes the partitions, and files by their names."""
        folders = {f"{copy}/batch={batch}" for batch in self.batches}
        gone = [path.rsplit("/", 1)[1] for path in self.replaced if "/".join(path.split("/")[-3:-1]) in folders]
        rows = df.where(F.col("batch").isin(list(self.batches)))
        return rows.where(~F.col("_metadata.file_name").isin(gone)) if gone else rows

    def read(self, copy: str) -> DataFrame:
        """One copy, for filters on its key: Spark opens only the buckets that can hold it."""
        if copy not in self.tables:
            raise ValueError(f"this store has no copy {copy}")
        return self._live(self.spark.table(self.table(copy)), copy).select(*TABLES[copy][0].names)

    def scan(self, copy: str) -> DataFrame:
        """One copy and the file of each row, for joins and groupings of many keys.

        Buckets play no part here, so that a bucket with a very frequent key doesn't become one task.
        """
        schema = T.StructType([*TABLES[copy][0].fields, T.StructField("batch", T.StringType())])
        rows = self._live(self.spark.read.schema(schema).parquet(self.path(copy)), copy)
        return rows.select(*TABLES[copy][0].names, F.col("_metadata.file_path").alias("file"))

    def product_first(self) -> DataFrame:
        return self.read("by_product")

    def user_first(self) -> DataFrame:
        return self.read("by_user")

    def index(self) -> DataFrame:
        return self.read("user_index")

    def keyed_copy(self, key: str, wanted: DataFrame | None = None) -> DataFrame:
        """The copy led by ``key`` if there is one, for joins on it.

        With few different ``wanted`` keys (a column of that name), Spark opens only their buckets and row groups.
        """
        copy = "by_user" if key == "user_name" and "by_user" in self.tables else "by_product"
        if wanted is not None:
            keys = [row[0] for row in wanted.select(key).distinct().limit(LISTED_KEYS + 1).collect()]
            if len(keys) <= LISTED_KEYS:
                return self.read(copy).where(F.col(key).isin(keys) if keys else F.lit(False))
        return self.scan(copy).select(*S.REVIEW_COLUMNS)

    def reviews_for(self, products: list | None = None, users: list | None = None, timed: bool = False) -> DataFrame:
        """The copy to filter: product-first when products are given, else user-first.

        A search by time alone (``timed`` without keys) reads the time-first
        copy when the store has one.

        Without a user-first copy, user lookups fetch their pairs from the
        product-first copy through the user index; blank names, which the
        index leaves out, are read from the copy directly.
        """
        if products is not None or users is None:
            return self.read("by_time") if products is None and timed and "by_time" in self.tables else self.product_first()
        if "by_user" in self.tables:
            return self.user_first()
        blank = [u for u in users if is_blank_value(u)]
        keyed = [u for u in users if not is_blank_value(u)]
        postings = self.index().where(F.col("user_name").isin(keyed) if keyed else F.lit(False))
        found = self.keyed_copy("product_id").join(bounded_broadcast(postings.distinct()), PAIR, "left_semi")
        return found.unionByName(self.product_first().where(F.col("user_name").isin(blank))) if blank else found

    def _register(self) -> ReviewStore:
        """Make the tables known to this session's catalog, with the partitions they have now."""
        for copy in self.tables:
            schema, keys, bucketed = TABLES[copy]
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
            order = ", ".join(keys)
            buckets = f"CLUSTERED BY ({keys[0]}) SORTED BY ({order}) INTO {self.buckets} BUCKETS" if bucketed else ""
            place = self.path(copy).replace("'", r"\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(copy)} ({columns}, batch string) USING parquet "
                f"OPTIONS ('parquet.block.size' = '{ROW_GROUP_BYTES}') PARTITIONED BY (batch) {buckets} LOCATION '{place}'"
            )
            self.spark.sql(f"ALTER TABLE {self.table(copy)} RECOVER PARTITIONS")
        return self

    def _insert(self, copy: str, rows: DataFrame, batch: str, files: int) -> None:
        """Add a batch of rows to one copy."""
        schema, keys, bucketed = TABLES[copy]
        lead = [F.pmod(F.hash(keys[0]), F.lit(self.buckets))] if bucketed else []
        laid = _clustered(rows.select(*schema.names, F.lit(batch).alias("batch")), ["batch", *lead, *keys], files)
        laid.write.insertInto(self.table(copy))

    def _published(self, **changes) -> ReviewStore:
        """Let readers see a new state; what came before stays as it was."""
        store = replace(self, step=self.step + 1, **changes)
        state = {k: getattr(store, k) for k in ("step", "name", "tables", "buckets", "batches", "replaced")}
        line = self.spark.createDataFrame([(json.dumps(state),)], "state string")
        line.coalesce(1).write.mode("append").text(f"{self.root}/{STATES}")
        for copy in self.tables:  # files may be gone
            self.spark.catalog.refreshTable(self.table(copy))
        return store

    def _without(self, files: list[str]) -> ReviewStore:
        """Stop reading files of which nothing is needed any more, and remove those that this run wrote."""
        own = [path for path in files if f"/batch={RUN}-" in path]
        hidden = self._published(replaced=(*self.replaced, *files)) if files else self
        for name in own:
            path, files_of = _path(self.spark, name)
            files_of.delete(path, False)
        return hidden._published(replaced=tuple(f for f in hidden.replaced if f not in set(own))) if own else hidden


def _path(spark: SparkSession, name: str):
    """A path and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(name))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _new_batch() -> str:
    return f"{RUN}-{uuid.uuid4().hex[:12]}"


def _files(rows: DataFrame) -> list[str]:
    """The files that hold the rows of a table."""
    return [r[0] for r in rows.select("file").distinct().collect()]


def _take_in(store: ReviewStore, reviews: DataFrame, deliveries: DataFrame, files: int | None = None) -> ReviewStore:
    """Write reviews as a new batch of every table and publish it."""
    batch = _new_batch()
    files = files or file_count(reviews.count(), store.spark.sparkContext.defaultParallelism)
    store._insert("by_product", reviews, batch, files)
    new = replace(store, batches=(batch,))
    for copy in ("by_user", "by_time"):
        if copy in store.tables:
            store._insert(copy, new.scan("by_product"), batch, files)
    pairs = user_index_pairs(new.scan("by_product"))
    if store.batches:
        pairs = pairs.join(store.scan("user_index"), ["user_name", "product_id"], "left_anti")
    store._insert("user_index", pairs, batch, files)
    store._insert("deliveries", deliveries, batch, 1)
    return store._published(batches=(*store.batches, batch))


def build_review_store(reviews: DataFrame, root: str, with_user_copy: bool = True, partitions: int | None = None,
                       buckets: int | None = None, with_time_copy: bool = False) -> ReviewStore:
    """Publish reviews as a new store in the folder ``root``.

    ``with_time_copy`` adds a copy sorted by time for searches by time alone; it costs one
    more range-partitioned write. ``buckets`` and ``partitions`` (files per copy)
    default to counts chosen from the number of rows.
    """
    spark = prepare(reviews.sparkSession)
    if _states(spark, root):
        raise FileExistsError(f"{root} holds a store already")
    rows = None if buckets and partitions else reviews.count()
    wanted = {"by_user": with_user_copy, "by_time": with_time_copy}
    store = ReviewStore(spark, root, uuid.uuid4().hex[:12], tuple(c for c in TABLES if wanted.get(c, True)), buckets or bucket_count(rows))
    for copy in store.tables:
        folder, files = _path(spark, store.path(copy))
        files.mkdirs(folder)
    files = partitions or max(store.buckets, file_count(rows, spark.sparkContext.defaultParallelism))
    return _take_in(store._register(), reviews, spark.createDataFrame([], DELIVERIES), files)


def append_reviews(store: ReviewStore, reviews: DataFrame, batch: str) -> ReviewStore:
    """Add the reviews of a delivery named ``batch``; return the store with them.

    A name that was taken in before adds nothing, so a job that stopped can run again.
    Nothing written before changes.
    """
    store = open_store(prepare(store.spark), store.root)
    if not store.read("deliveries").where(F.col("name") == batch).isEmpty():
        return store
    return _take_in(store, reviews, store.spark.createDataFrame([(batch,)], DELIVERIES))


def append_lines(store: ReviewStore, lines: DataFrame) -> ReviewStore:
    """Add the accepted lines of all source files that weren't taken in before.

    ``lines`` holds whole files. Files count as taken in once their reviews can be found, so after a
    stop the same call loads what is missing, and nothing twice.
    """
    store = open_store(prepare(store.spark), store.root)
    known = store.read("deliveries").select(F.col("name").alias("source_file"))
    names = written_once(lines.select("source_file").distinct().join(known, "source_file", "left_anti"), "new-files")
    if names.isEmpty():
        return store
    new = lines.join(bounded_broadcast(names), "source_file", "left_semi")
    return _take_in(store, accepted_reviews(new), names.toDF("name"))


def merge_batches(store: ReviewStore, keep: int = 1) -> ReviewStore:
    """Write all batches but the first ``keep`` as a single one, so lookups open fewer files.

    Use the store that this returns: one opened before no longer has all its files.
    """
    store = open_store(prepare(store.spark), store.root)
    added = replace(store, batches=store.batches[keep:])
    if len(added.batches) < 2:
        return store
    batch = _new_batch()
    files = file_count(added.scan("by_product").count(), store.spark.sparkContext.defaultParallelism)
    old = []
    for copy in store.tables:
        store._insert(copy, added.scan(copy), batch, files if copy != "deliveries" else 1)
        old += _files(added.scan(copy))
    return store._published(batches=(*store.batches[:keep], batch))._without(old)


def erase_pairs(store: ReviewStore, pairs: DataFrame) -> ReviewStore:
    """Erase all reviews and index entries of the given (product_id, user_name) pairs.

    Only files that hold a listed pair are written anew, without it. Pairs with a
    null match nothing, and erasing a pair again changes nothing. Use the store that this
    returns: one opened before no longer has all its files. If earlier runs wrote some of
    the replaced files, they are no longer read but still there: remove those in ``replaced``.
    """
    store = open_store(prepare(store.spark), store.root)
    listed = bounded_broadcast(written_once(pairs.select(*PAIR).distinct(), "erased-pairs"))
    batch, old = _new_batch(), []
    for copy in store.tables:
        if copy == "deliveries":
            continue
        rows = store.scan(copy)
        hit = _files(rows.join(listed, PAIR, "left_semi"))
        if hit:
            left = rows.where(F.col("file").isin(hit)).join(listed, PAIR, "left_anti")
            store._insert(copy, left, batch, len(hit))
            old += hit
    return replace(store, batches=(*store.batches, batch))._without(old) if old else store


class StoreNotPublished(LookupError):
    """The folder holds no published state: the build did not finish."""


def _states(spark: SparkSession, root: str) -> list[dict]:
    try:
        return [json.loads(row[0]) for row in spark.read.text(f"{root}/{STATES}").collect()]
    except AnalysisException:
        return []


def open_store(spark: SparkSession, root: str) -> ReviewStore:
    """Open a published store in its newest state."""
    states = _states(spark, root)
    if not states:
        raise StoreNotPublished(f"no published store at {root}")
    state = max(states, key=lambda s: s["step"])
    return ReviewStore(spark, root, **{k: tuple(v) if isinstance(v, list) else v for k, v in state.items()})._register()


def index_wide_rows(wide_reviews: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write wide-table reviews clustered by row key; return the written layout."""
    rows = written_once(wide_reviews.select("row_key", "user_name", "version", "comment_text"), "wide-reviews")
    write_clustered(rows, path, ["row_key", "version"], partitions)
    return wide_reviews.sparkSession.read.parquet(path)
