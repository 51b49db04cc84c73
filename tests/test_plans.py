"""Physical plans keep the shapes that matter at scale."""

from __future__ import annotations

from clickflow.operators import cleaning, metrics, quality, reports
from clickflow.plans import warehouse
from tests.conftest import data_dir


def explain(df) -> str:
    import io
    from contextlib import redirect_stdout

    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_required_keys_reach_the_scan(spark):
    plan = explain(cleaning.clean_events(warehouse.table(spark, data_dir("sf0.01"), "bronze_events")))
    scan = plan.split("(1) Scan parquet")[1].split("\n\n")[0]
    for key in ("event_id", "user_id", "session_id", "event_type"):
        assert f"IsNotNull({key})" in scan


def test_daily_kpis_reads_only_needed_columns(spark):
    plan = explain(metrics.daily_kpis(warehouse.table(spark, data_dir("sf0.01"), "silver_events")))
    assert "ReadSchema: struct<user_id:string,session_id:string,revenue:double,event_date:date>" in plan


def test_top_products_is_a_distributed_top_k(spark):
    plan = explain(reports.top_products(warehouse.table(spark, data_dir("sf0.01"), "silver_events")))
    assert "TakeOrderedAndProject" in plan


def test_deduplication_limits_before_the_shuffle(spark):
    plan = explain(cleaning.deduplicate_events(warehouse.table(spark, data_dir("sf0.01"), "bronze_events")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_per_category_top_k_limits_before_the_shuffle(spark):
    plan = explain(reports.top_products_per_category(warehouse.table(spark, data_dir("sf0.01"), "silver_events")))
    assert "WindowGroupLimit" in plan


def test_aggregations_combine_before_the_shuffle(spark):
    plan = explain(quality.bronze_reconciliation(
        warehouse.table(spark, data_dir("sf0.01"), "bronze_events"),
        warehouse.table(spark, data_dir("sf0.01"), "stream_bronze_events"),
    ))
    assert plan.count("HashAggregate") >= 4


def test_batch_reports_run_without_python(spark):
    root = data_dir("sf0.01")
    for report in (warehouse.clean_events, warehouse.daily_kpis, warehouse.session_funnel,
                   warehouse.category_session_funnel, warehouse.duplicate_event_report,
                   warehouse.product_category_conflicts, warehouse.daily_kpis_approx):
        plan = explain(report(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, report.__name__


def test_partition_filter_prunes_silver_days(spark, scratch):
    from pyspark.sql import functions as F

    from clickflow.sources import tables

    tables.write_partitioned(warehouse.table(spark, data_dir("sf0.001"), "silver_events"), scratch)
    df = tables.read_partitioned(spark, scratch).filter(F.col("event_date") == "2025-12-01")
    assert "PartitionFilters: [isnotnull(event_date" in explain(df)


def test_repeat_purchases_limit_each_buyer_before_the_shuffle(spark):
    plan = explain(reports.repeat_purchase_rate(warehouse.table(spark, data_dir("sf0.01"), "silver_events")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_rows_of_repeated_ids_are_compared(spark):
    plan = explain(warehouse.duplicate_event_report(spark, data_dir("sf0.01")))
    tree = plan.split("\n\n")[0]
    # The rows are expanded for the distinct counts only after the join that drops single ids.
    assert tree.index("Expand") < tree.index("LeftSemi")
