"""Review lookups by product, by user, by pair and by lists, within a time range.

Every lookup is one filter: the given constraints combine with AND, an
omitted one constrains nothing, and a list is a set. Matching is exact and
binary on whole values; ``*`` in a masked name is a literal character. An
empty list matches nothing, and the single-key lookups treat a blank key
(null or only whitespace) as a miss. On a store the filter runs against
the layout clustered by the leading key, so Parquet statistics skip the
files and row groups of other keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import is_blank_value
from revscope.operators.filters import time_range_condition
from revscope.operators.groups import group_by_pair


def probe_set(values) -> list[str] | None:
    """Normalise a probe argument: None stays None; a string is a one-item list.

    Repeats and null items are removed; other values are kept exactly.
    """
    if values is None:
        return None
    if isinstance(values, str):
        values = [values]
    seen: dict[str, None] = {}
    for v in values:
        if v is not None:
            seen.setdefault(v, None)
    return list(seen)


def _key(value: str | None) -> list[str]:
    """A single lookup key as a probe list; a blank key probes nothing."""
    return [] if is_blank_value(value) else [value]


def review_condition(products: Iterable[str] | None = None, users: Iterable[str] | None = None,
                     start=None, end=None):
    """The single predicate of a search."""
    cond = time_range_condition(start, end)
    for col, values in (("product_id", probe_set(products)), ("user_name", probe_set(users))):
        if values is None:
            continue
        if not values:
            return F.lit(False)
        cond = cond & (F.col(col) == F.lit(values[0]) if len(values) == 1 else F.col(col).isin(values))
    return cond


def _source(source, products, users, timed: bool = False) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return source.reviews_for(products=probe_set(products), users=probe_set(users), timed=timed)


def search(source, products=None, users=None, start=None, end=None) -> DataFrame:
    """Reviews matching every given constraint.

    ``source`` is a reviews DataFrame or a review store; a store picks the
    product-first layout when products are given and the user-first layout
    (or the user index) when only users are, and the time-first layout, when
    the store has one, for a time range alone.
    """
    products, users = probe_set(products), probe_set(users)
    df = _source(source, products, users, timed=start is not None or end is not None)
    return df.where(review_condition(products, users, start, end))


def lookup_pair(source, product: str, user: str) -> DataFrame:
    """All reviews of one product by one user."""
    return search(source, products=_key(product), users=_key(user))


def lookup_pair_in_range(source, product: str, user: str, start, end) -> DataFrame:
    """One pair's reviews within an inclusive time range; a blank user name is matched as it is."""
    return search(source, products=_key(product), users=[user], start=start, end=end)


def lookup_user_first_in_range(source, user: str, product: str, start, end) -> DataFrame:
    """The pair-in-range lookup answered from the user-first layout."""
    df = source if isinstance(source, DataFrame) else source.user_first()
    return df.where(review_condition(_key(product), [user], start, end))


def lookup_product(source, product: str) -> DataFrame:
    """All reviews of one product, by every user."""
    return search(source, products=_key(product))


def lookup_products(source, products: Iterable[str]) -> DataFrame:
    """All reviews of a set of products."""
    return search(source, products=list(products))


def lookup_products_in_range(source, products: Iterable[str], start, end) -> DataFrame:
    """Reviews of a set of products within an inclusive time range."""
    return search(source, products=list(products), start=start, end=end)


def lookup_user_in_range(source, user: str, start, end) -> DataFrame:
    """One user's reviews of every product within an inclusive time range; a blank name is matched as it is."""
    return search(source, users=[user], start=start, end=end)


def lookup_users(source, users: Iterable[str]) -> DataFrame:
    """All reviews by a set of users."""
    return search(source, users=list(users))


def lookup_users_in_range(source, users: Iterable[str], start, end) -> DataFrame:
    """Reviews by a set of users within an inclusive time range."""
    return search(source, users=list(users), start=start, end=end)


def products_of_user(index, user: str) -> DataFrame:
    """The (user, product) entries of one user in a user index; no review is read.

    ``index`` is a user-index DataFrame or a review store.
    """
    users = _key(user)
    if not isinstance(index, DataFrame):
        index = index.index()
    if not users:
        return index.where(F.lit(False)).select("user_name", "product_id")
    return index.where(F.col("user_name") == F.lit(users[0])).select("user_name", "product_id")


def lookup_unindexed(reviews: DataFrame, product: str, user: str) -> DataFrame:
    """One pair's review group found by grouping the plain table.

    The filter is written after the grouping; Spark pushes it below the
    aggregate, so only the pair's rows are grouped.
    """
    groups = group_by_pair(reviews)
    return groups.where((F.col("product_id") == F.lit(product)) & (F.col("user_name") == F.lit(user)))
