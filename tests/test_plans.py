"""Physical plans: shuffles, pushdown, pruning and no Python on the data path."""

import contextlib
import io
import re

from dailybars.jobs import bars, objects


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_daily_report_two_shuffles_no_python(spark, sf001):
    plan = plan_text(bars.daily_report(spark, sf001), "simple")
    exchanges = re.findall(r"Exchange (hashpartitioning\([^)]*\))", plan)
    assert len(exchanges) == 2, exchanges
    assert "Python" not in plan and "ArrowEval" not in plan
    plan = plan_text(bars.daily_report(spark, sf001))
    scan = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    for unused in ("SecurityDesc", "source_key", "ingested_at", "NumberOfTrades"):
        assert unused not in scan


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = plan_text(bars.daily_rollup(spark, sf001))
    assert "partial_min" in plan and "partial_sum" in plan
    simple = plan_text(bars.daily_report(spark, sf001), "simple")
    first_exchange = simple.rindex("Exchange hashpartitioning(ISIN")
    assert simple.index("partial_min(struct", first_exchange) > first_exchange


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(bars.date_cutoff(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(Date,2025-03-03\)", plan)
    plan = plan_text(bars.dated_scan(spark, sf001))
    assert "GreaterThanOrEqual(source_key,2025-03-08)" in plan and "LessThan(source_key," in plan
    plan = plan_text(objects.list_by_prefix(spark, sf001))
    assert "StringStartsWith(key,2025-03-10)" in plan


def test_top_movers_limit_per_day_before_shuffle(spark, sf001):
    plan = plan_text(bars.top_movers_by_day(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_landing_lines_are_not_shuffled_for_headers(spark, sf001):
    from dailybars.jobs import landing
    plan = plan_text(landing.csv_scan(spark, sf001), "simple")
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(source_key" not in plan


def test_orphan_objects_reads_only_bar_keys(spark, sf001):
    plan = plan_text(objects.orphan_objects(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    bar_scan = [s for s in schemas if "source_key" in s]
    assert bar_scan == ["struct<source_key:string>"]
