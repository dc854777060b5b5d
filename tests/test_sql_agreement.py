"""Every report that SQL can state, checked against that SQL over the same tables."""

from __future__ import annotations

import pytest

from revscope.plans import jobs, line_queries, review_queries, store_queries, wide_queries
from tests.helpers import assert_same_bag, duck

CASES = [
    (review_queries.union_distinct_keys, review_queries.UNION_DISTINCT_KEYS_SQL),
    (review_queries.compose_key, review_queries.COMPOSE_KEY_SQL),
    (review_queries.swap_key, review_queries.SWAP_KEY_SQL),
    (review_queries.pack_payload, review_queries.PACK_PAYLOAD_SQL),
    (review_queries.unpack_payload, review_queries.UNPACK_PAYLOAD_SQL),
    (review_queries.explode_packed, review_queries.EXPLODE_PACKED_SQL),
    (review_queries.concat_by_pair, review_queries.CONCAT_BY_PAIR_SQL),
    (review_queries.user_postings, review_queries.USER_POSTINGS_SQL),
    (review_queries.group_by_product, review_queries.GROUP_BY_PRODUCT_SQL),
    (review_queries.group_by_pair, review_queries.GROUP_BY_PAIR_SQL),
    (review_queries.key_directory, review_queries.KEY_DIRECTORY_SQL),
    (review_queries.first_group, review_queries.FIRST_GROUP_SQL),
    (review_queries.ordered_scan, review_queries.ORDERED_SCAN_SQL),
    (review_queries.hot_keys_report, review_queries.HOT_KEYS_REPORT_SQL),
    (review_queries.cluster_by_product, review_queries.CLUSTER_BY_PRODUCT_SQL),
    (review_queries.cluster_by_user, review_queries.CLUSTER_BY_USER_SQL),
    (review_queries.build_review_store, review_queries.BUILD_REVIEW_STORE_SQL),
    (review_queries.filter_product_width, review_queries.FILTER_PRODUCT_WIDTH_SQL),
    (review_queries.filter_nonblank_key, review_queries.FILTER_NONBLANK_KEY_SQL),
    (review_queries.filter_time_range, review_queries.FILTER_TIME_RANGE_SQL),
    (review_queries.reviews_in_period, review_queries.REVIEWS_IN_PERIOD_SQL),
    (review_queries.filter_text_contains, review_queries.FILTER_TEXT_CONTAINS_SQL),
    (review_queries.emit_results, review_queries.EMIT_RESULTS_SQL),
    (review_queries.lookup_pair, review_queries.LOOKUP_PAIR_SQL),
    (review_queries.lookup_pair_in_range, review_queries.LOOKUP_PAIR_IN_RANGE_SQL),
    (review_queries.lookup_user_first_in_range, review_queries.LOOKUP_USER_FIRST_IN_RANGE_SQL),
    (review_queries.lookup_product, review_queries.LOOKUP_PRODUCT_SQL),
    (review_queries.lookup_products, review_queries.LOOKUP_PRODUCTS_SQL),
    (review_queries.lookup_products_in_range, review_queries.LOOKUP_PRODUCTS_IN_RANGE_SQL),
    (review_queries.lookup_user_in_range, review_queries.LOOKUP_USER_IN_RANGE_SQL),
    (review_queries.lookup_users, review_queries.LOOKUP_USERS_SQL),
    (review_queries.lookup_users_in_range, review_queries.LOOKUP_USERS_IN_RANGE_SQL),
    (review_queries.products_of_user, review_queries.PRODUCTS_OF_USER_SQL),
    (review_queries.lookup_unindexed, review_queries.LOOKUP_UNINDEXED_SQL),
    (review_queries.search, review_queries.SEARCH_SQL),
    (review_queries.union_hits, review_queries.UNION_HITS_SQL),
    (review_queries.join_user_index, review_queries.JOIN_USER_INDEX_SQL),
    (review_queries.join_probe_keys, review_queries.JOIN_PROBE_KEYS_SQL),
    (review_queries.batch_search_requests, review_queries.BATCH_SEARCH_REQUESTS_SQL),
    (review_queries.request_hit_counts, review_queries.REQUEST_HIT_COUNTS_SQL),
    (review_queries.duplicate_reviews_report, review_queries.DUPLICATE_REVIEWS_REPORT_SQL),
    (review_queries.copied_texts_report, review_queries.COPIED_TEXTS_REPORT_SQL),
    (review_queries.page_product_reviews, review_queries.PAGE_PRODUCT_REVIEWS_SQL),
    (review_queries.packed_reviews_in_range, review_queries.PACKED_REVIEWS_IN_RANGE_SQL),
    (line_queries.filter_well_formed, line_queries.FILTER_WELL_FORMED_SQL),
    (line_queries.split_review_lines, line_queries.SPLIT_REVIEW_LINES_SQL),
    (line_queries.parse_time, line_queries.PARSE_TIME_SQL),
    (line_queries.filter_time_shape, line_queries.FILTER_TIME_SHAPE_SQL),
    (line_queries.scan_text_glob, line_queries.SCAN_TEXT_GLOB_SQL),
    (line_queries.ingest_review_files, line_queries.INGEST_REVIEW_FILES_SQL),
    (line_queries.quarantine_bad_lines, line_queries.QUARANTINE_BAD_LINES_SQL),
    (line_queries.append_review_files, line_queries.APPEND_REVIEW_FILES_SQL),
    (line_queries.merge_user_index, line_queries.MERGE_USER_INDEX_SQL),
    (line_queries.late_lines_report, line_queries.LATE_LINES_REPORT_SQL),
    (line_queries.resent_overlap_report, line_queries.RESENT_OVERLAP_REPORT_SQL),
    (line_queries.replace_resent_files, line_queries.REPLACE_RESENT_FILES_SQL),
    (store_queries.grow_search_store, store_queries.GROW_SEARCH_STORE_SQL),
    (store_queries.erase_reviews_job, store_queries.ERASE_REVIEWS_JOB_SQL),
    (store_queries.also_reviewed_products, store_queries.ALSO_REVIEWED_PRODUCTS_SQL),
    (wide_queries.scan_wide_table, wide_queries.SCAN_WIDE_TABLE_SQL),
    (wide_queries.ensure_table, wide_queries.ENSURE_TABLE_SQL),
    (jobs.pair_range_search_job, jobs.PAIR_RANGE_SEARCH_JOB_SQL),
    (jobs.user_first_pair_range_job, jobs.USER_FIRST_PAIR_RANGE_JOB_SQL),
    (jobs.dual_index_search_job, jobs.DUAL_INDEX_SEARCH_JOB_SQL),
    (jobs.user_range_search_job, jobs.USER_RANGE_SEARCH_JOB_SQL),
    (jobs.unindexed_pair_job, jobs.UNINDEXED_PAIR_JOB_SQL),
    (jobs.packed_store_lookup_job, jobs.PACKED_STORE_LOOKUP_JOB_SQL),
    (jobs.user_products_job, jobs.USER_PRODUCTS_JOB_SQL),
    (jobs.dual_packed_search_job, jobs.DUAL_PACKED_SEARCH_JOB_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return str(path)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    expected = duck(folder).execute(sql).fetchall()
    assert_same_bag(report(spark, folder).collect(), expected)
