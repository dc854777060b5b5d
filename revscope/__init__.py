"""revscope: product-review search on Spark.

Reviews arrive as tab-separated text lines or as wide-column cell exports.
revscope turns them into typed DataFrames, lays them out as key-clustered
Parquet with a user-to-product index, and answers lookups by product, by
user, by both or by lists of either, optionally within a time range.
Everything is expressed with the DataFrame API so that Spark plans, prunes
and parallelises the work.

The most used entry points are importable from the package itself::

    from revscope import build_session, read_review_files, accepted_reviews
    from revscope import build_review_store, open_store, search, batch_search
"""
from revscope.operators.lookup import search
from revscope.plans.store import append_reviews, build_review_store, open_store
from revscope.session import build_session
from revscope.sources.lines import accepted_reviews, ingest_lines
from revscope.sources.text import read_review_files

__version__ = "0.1.0"

__all__ = [
    "accepted_reviews",
    "append_reviews",
    "build_review_store",
    "build_session",
    "ingest_lines",
    "open_store",
    "read_review_files",
    "search",
]
