"""The command line lists and runs reports."""

from __future__ import annotations

from revscope.__main__ import find_report, main, report_names
from revscope.plans import review_queries


def test_lists_every_report(capsys):
    names = report_names()
    assert {"lookup_pair", "build_review_store", "pair_range_search_job", "wide_to_comments"} <= set(names)
    assert main(["list"]) == 0
    assert "lookup_products_in_range" in capsys.readouterr().out.split()


def test_finds_reports_by_name():
    assert find_report("lookup_pair") is review_queries.lookup_pair


def test_runs_a_report(spark, small_dir, capsys):
    assert main(["run", "lookup_product", small_dir, "--show", "2"]) == 0
    assert "product_id" in capsys.readouterr().out


def test_package_exposes_the_main_entry_points():
    import revscope

    for name in revscope.__all__:
        assert callable(getattr(revscope, name))
