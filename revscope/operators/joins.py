"""Key joins: probe lists, user-index postings, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.session import written_once

# Largest key table shipped whole to every task. Beyond it, joins shuffle
# both sides and adaptive execution splits skewed partitions.
MAX_BROADCAST_ROWS = 250_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    It is read twice, to count and to join: hand in a written table if it is costly to compute.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def list_items(col):
    """Items of a comma-separated list: split on ',', trim ASCII spaces, drop empties.

    Null lists stay null; the items form a set.
    """
    items = F.transform(F.split(col, ",", -1), lambda x: F.trim(x))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def probe_keys(requests: DataFrame, col: str = "products", key: str = "key") -> DataFrame:
    """Distinct probe keys named by the lists in a table of requests."""
    return (
        requests.select(F.explode(list_items(F.col(col))).alias(key))
        .distinct()
    )


def join_probe_keys(reviews: DataFrame, requests: DataFrame, on: str = "product_id",
                    col: str = "products") -> DataFrame:
    """Reviews whose ``on`` value is named by any request list, each row once."""
    keys = bounded_broadcast(written_once(probe_keys(requests, col, key=on), "probe-keys"))
    return reviews.join(keys, on, "left_semi")


def join_user_index(reviews: DataFrame, postings: DataFrame) -> DataFrame:
    """Reviews of every (product, user) key in the postings; a key is fetched once."""
    keys = bounded_broadcast(written_once(postings.select("product_id", "user_name").distinct(), "index-keys"))
    return reviews.join(keys, ["product_id", "user_name"], "left_semi")
