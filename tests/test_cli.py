"""The command line: list, query and refresh."""

from __future__ import annotations

from ordermart.__main__ import main, query_functions
from tests.conftest import data_dir, query_names


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(query_names()) == set(query_functions())


def test_query_and_refresh_print_results(spark, capsys):
    assert main(["query", "v_order_funnel", "--source", data_dir("sf0.001")]) == 0
    assert "delivered" in capsys.readouterr().out
    assert main(["query", "no_such_query", "--source", data_dir("sf0.001")]) == 2
    assert main(["refresh", "--source", data_dir("sf0.001"), "--database", "cli_test"]) == 0
    out = capsys.readouterr().out
    assert "fact_orders" in out and "total" in out


def test_view_over_stored_warehouse_matches_sliced_query(spark, capsys):
    from ordermart.plans import jobs, queries
    from tests.rows import norm_rows

    source = data_dir("sf0.01")
    assert main(["refresh", "--source", source, "--database", "cli_view"]) == 0
    capsys.readouterr()
    sliced = jobs.stored_view(spark, "cli_view", "v_monthly_revenue", ["SA"], 2020, 2)
    assert norm_rows(sliced.collect()) == norm_rows(queries.sliced_monthly_revenue(spark, source).collect())
    assert main(["view", "v_order_funnel", "--database", "cli_view"]) == 0
    assert "delivered" in capsys.readouterr().out
