"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from oracle import data_dir
from examforge.operators import joins
from examforge.plans import reports, star, warehouse
from examforge.plans.microdata import clean_microdata
from examforge.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_scan_without_exchange(spark):
    raw = read_table(spark, data_dir("sf0.001"), "exam_rows")
    plan = _plan(clean_microdata(raw))
    assert "Exchange" not in plan
    assert "FileScan parquet" in plan


def test_reports_prune_columns_and_aggregate_partially(spark):
    fact = warehouse.Warehouse(spark, data_dir("sf0.001")).fact()
    plan = _plan(reports.mean_by_sex(fact))
    assert "ReadSchema: struct<Sexo:string,Nota_Media:double>" in plan
    assert plan.count("HashAggregate") >= 2 or "partial" in plan.lower()


def test_dimension_lookups_are_broadcast(spark):
    w = warehouse.Warehouse(spark, data_dir("sf0.001"))
    plan = _plan(reports.mean_by_ethnicity(w.fact(), w.dim_ethnicity()))
    assert "BroadcastHashJoin" in plan
    fact_plan = _plan(star.fact_exam(w.registrations(), w.school_key_map()))
    assert "BroadcastHashJoin" in fact_plan and "SortMergeJoin" not in fact_plan


def test_registrations_shuffle_once_by_key(spark):
    raw = read_table(spark, data_dir("sf0.001"), "exam_rows")
    deliveries = read_table(spark, data_dir("sf0.001"), "exam_deliveries")
    plan = _plan(star.current_registrations(raw, deliveries))
    assert plan.count("Exchange hashpartitioning") == 1


def test_year_partitioned_write_has_no_exchange(spark):
    fact = warehouse.Warehouse(spark, data_dir("sf0.001")).fact()
    plan = _plan(fact.sortWithinPartitions("Ano"))
    assert "Exchange" not in plan


def test_size_check_counts_rows_and_bytes(spark):
    df = spark.range(0, 1000, 1, 4)
    assert joins.is_small(df, 1000) and not joins.is_small(df, 999)
    assert joins.is_small(df, 1000, 8000) and not joins.is_small(df, 1000, 7999)
