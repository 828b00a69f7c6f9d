"""The dashboard cube repeats sales for its subtotals only where nothing is left to shuffle but totals."""

from orderlens.plans.operations import build_dashboard_cube
from orderlens.sources import Tables


def test_sales_are_not_repeated_before_a_shuffle_by_buyer(spark, sf0001, capsys):
    build_dashboard_cube(Tables(spark, sf0001)).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and "Generate explode" in plan
    between = plan[:plan.index("Generate explode")]
    assert between.count("Exchange") == 1
