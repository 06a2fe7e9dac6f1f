"""Plan shape: the panel stays JVM-side and its scans do not grow with the number of weeks."""

from basketweave.plans.panel import build_basic_panel, build_enriched_panel
from tests.fixtures import make_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> int:
    return plan_text(df).count("Scan ")


def lines_over(spark, days):
    # Made-up lines: one target purchase per household every third day.
    rows = [(i + 1, i % 5, 100 + i % 5, d, "EGGS" if d % 3 == 0 else "BREAD", 1.0, 0.0, None)
            for i, d in enumerate(days)]
    return make_lines(spark, rows)


def test_panel_plan_has_no_python_udfs_and_fixed_scans(spark):
    short = lines_over(spark, range(1, 60))
    long = lines_over(spark, range(1, 600))
    for build in (build_basic_panel, build_enriched_panel):
        a, b = build(short), build(long)
        for df in (a, b):
            text = plan_text(df)
            assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert scans(a) == scans(b)


def test_panel_aggregates_are_hash_based(spark):
    lines = lines_over(spark, range(1, 120))
    for build in (build_basic_panel, build_enriched_panel):
        assert "SortAggregate" not in plan_text(build(lines))
