"""Tests for physical plan properties that affect performance on large tables."""

import re
import subprocess
import sys
from datetime import date, timedelta

import pytest
from pyspark import cloudpickle

from tallyhouse.academic import queries as academic
from tallyhouse.operators import components
from tallyhouse.operators.joins import near_keys
from tallyhouse.plans import portions, sizes, skew
from tallyhouse.presets import (
    june_demand_forecast,
    midyear_reorder_list,
    midyear_stock_ageing,
)
from tallyhouse.retail import queries as retail
from tallyhouse.retail import replay, sql
from tallyhouse.retail.jobs import checkout_replay, daily_product_revenue
from tallyhouse.retail.sales import dated_receipts, sales_between
from tallyhouse.retail.tables import RECEIPTS, SALE_ITEMS
from tallyhouse.sources import workbooks
from tallyhouse.sources.store import read_tables
from tallyhouse.survey import queries as survey
from tests import rough
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import write_tables

DAY = date(2025, 3, 7)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, rough_dir, as_if_large, monkeypatch):
    """Capture the plan of each DataFrame a command checkpoints, writes or returns, treating its tables as large."""
    plans = []

    def record_plan(df) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    write = dataframe_cls.write
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: record_plan(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: record_plan(df) or write.fget(df))
    )

    def capture_plans(command, data_dir: str = rough_dir) -> list[str]:
        record_plan(command(spark, data_dir))
        return plans

    return capture_plans


@pytest.mark.parametrize(
    "report",
    [
        academic.scholarship_shortlist,
        academic.scholarship_ranking,
        retail.product_abc_classes,
        retail.stockout_spells,
        retail.stock_ageing,
        retail.daily_total_revenue,
        retail.receipt_pages,
        retail.receipt_register,
        retail.basket_pairs,
        survey.advice_lookup,
        survey.score_histogram,
    ],
)
def test_no_cross_join_global_window_or_python_udf(all_plans_of, report):
    for plan in all_plans_of(report):
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        )


@pytest.mark.parametrize(
    ("report", "exchanges"),
    [
        # Shuffle sale items and products on the product key, then sale items and receipts on the receipt key.
        (retail.receipt_text, [4]),
        # Per plan: item counts; sale items, frequent items and baskets; supports; pairs and two joins to the supports.
        (retail.basket_pairs, [1, 3, 1, 5]),
    ],
)
def test_shuffle_count_without_hot_keys(
    all_plans_of, tmp_path, monkeypatch, report, exchanges
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10**9)
    sale_items = [(key, key // 2, key % 2, 1) for key in range(10)]
    data_dir = write_tables(
        tmp_path,
        sale_items=sale_items,
        receipts=[(1, "", 1)],
        products=[(1, "tea", 1, 1, 1)],
    )
    assert [
        plan.count("Exchange hashpartitioning")
        for plan in all_plans_of(report, data_dir)
    ] == exchanges


def test_survey_results_scans_attempts_once(all_plans_of):
    (plan,) = all_plans_of(survey.survey_results)
    assert len(re.findall(r"FileScan parquet \[id_log", plan)) == 1


def test_replay_skips_map_in_arrow_when_stock_is_sufficient(all_plans_of, tmp_path):
    events = [
        (key, key // 2, ("add", "checkout")[key % 2], 1, 1, "1", rough.START_TIME)
        for key in range(20)
    ]
    data_dir = write_tables(
        tmp_path, cart_events=events, products=[(1, "tea", 1, 1, 10)]
    )
    assert not any(
        "MapInArrow" in plan for plan in all_plans_of(checkout_replay, data_dir)
    )


def test_count_prunes_columns_and_aggregates_before_join(spark, tiny_dir, plan_of):
    plan = plan_of(academic.count_by_form(spark, tiny_dir))
    assert "ReadSchema: struct<id_type:bigint>" in plan
    assert plan.index("Join") < plan.index("partial_count")


def test_date_filter_is_pushed_down_to_receipts_scan(spark, tiny_dir, plan_of):
    plan = plan_of(dated_receipts(*read_tables(spark, tiny_dir, RECEIPTS), DAY, DAY))
    assert (
        "GreaterThanOrEqual(created_at,2025-03-07), LessThanOrEqual(created_at,2025-03-07T23:59:59)"
        in plan
    )


def test_single_day_prunes_sale_items_by_key_range(
    spark, tiny_dir, plan_of, as_if_large
):
    sale_items, receipts = read_tables(spark, tiny_dir, SALE_ITEMS, RECEIPTS)
    pruned_items, _ = sales_between(sale_items, receipts, DAY, DAY)
    assert "GreaterThanOrEqual(id_check," in plan_of(pruned_items)
    assert 0 < pruned_items.count() < sale_items.count() / 5


def test_outlier_keys_do_not_widen_key_range(spark, as_if_large):
    history = spark.range(1000).selectExpr("shiftleft(id, 20) AS key")
    lookup_keys = history.filter(
        "shiftright(key, 20) IN (3, 500) OR shiftright(key, 20) >= 950"
    )
    assert near_keys(history, lookup_keys, "key").count() == 52


def test_row_numbering_splits_groups_only_for_skewed_carts(
    spark, sample_dir, rough_dir, plan_of, as_if_large
):
    assert "_slice" not in plan_of(retail.cart_contents(spark, sample_dir))
    assert "_slice" in plan_of(retail.cart_contents(spark, rough_dir))


def test_executor_functions_unpickle_without_package_installed():
    pickled_functions = cloudpickle.dumps(
        [workbooks.decode_files, replay._scan_partition, components._label_partition]
    )
    load_script = "import pickle, sys; sys.modules['tallyhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled_functions, check=True
    )


@pytest.fixture
def long_history(spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Write sales skewed by product and receipt; return the path and the above-default partition count they need."""
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 50)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    row_count = num_partitions * portions.ROWS_PER_TASK
    data_dir = write_tables(
        tmp_path,
        sale_items=[
            (key, key // 2 if key % 4 else 0, key % 90 if key % 3 else 1, key % 5 - 1)
            for key in range(row_count)
        ],
        receipts=[
            (key, f"2025-{5 + key % 2:02}-{1 + key % 29:02}", 1)
            for key in range(row_count // 2 - 5)
        ],
        products=[
            (key, f"tea {key % 70}", key % 7, key % 3, key % 6) for key in range(85)
        ],
        form_entries=[
            (key, rough.START_TIME, "delivery", str(key % 9), "2.5")
            for key in range(30)
        ],
        lookups=[("categories", 1, "drinks")],
    )
    return data_dir, num_partitions


@pytest.fixture
def few_receipts(spark, long_history, as_if_large, monkeypatch) -> tuple[str, int]:
    """Return ``long_history`` with a broadcast threshold that just fits the receipts but not the sale items."""
    data_dir, _ = long_history
    monkeypatch.setattr(
        sizes, "TINY_BYTES", sizes.input_bytes(*read_tables(spark, data_dir, RECEIPTS))
    )
    return long_history


def get_fixed_shuffle_keys(plans: list[str], num_partitions: int) -> list[str]:
    """Return the first key of each shuffle into exactly ``num_partitions`` partitions, which AQE will not coalesce."""
    assert not any(
        re.search(r"Exchange \w+\(.*(id_check|task)#.*ENSURE_REQUIREMENTS", plan)
        for plan in plans
    )
    return sorted(
        re.findall(
            rf"Exchange [\w(]+\((\w+)#.*, {num_partitions}\), REPARTITION_BY_NUM",
            "\n".join(plans),
        )
    )


def test_ledger_partitions_scale_with_sale_items(spark, all_plans_of, long_history):
    data_dir, num_partitions = long_history
    assert get_fixed_shuffle_keys(
        all_plans_of(retail.stock_ledger, data_dir), num_partitions
    ) == ["id_product", "task", "task"]
    assert_matches_sql(retail.stock_ledger(spark, data_dir), sql.STOCK_LEDGER, data_dir)


def test_stockout_partitions_scale_with_sale_items(spark, all_plans_of, long_history):
    data_dir, num_partitions = long_history
    checkpoint_plan, _ = all_plans_of(retail.stockout_spells, data_dir)
    assert get_fixed_shuffle_keys([checkpoint_plan], num_partitions) == [
        "id_product",
        "task",
        "task",
    ]
    assert checkpoint_plan.rindex("Window") < checkpoint_plan.index("Exchange")
    assert_matches_sql(
        retail.stockout_spells(spark, data_dir), sql.STOCKOUT_SPELLS, data_dir
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (retail.stockout_spells, sql.STOCKOUT_SPELLS),
        (retail.stock_ledger, sql.STOCK_LEDGER),
        (retail.category_revenue_rollup, sql.CATEGORY_REVENUE_ROLLUP),
        (daily_product_revenue, sql.DAILY_PRODUCT_REVENUE),
    ],
    ids=["stockouts", "ledger", "rollup", "daily_revenue"],
)
def test_partitions_scale_when_receipts_are_broadcastable(
    spark, all_plans_of, few_receipts, report, statement
):
    data_dir, num_partitions = few_receipts
    assert {"id_product", "task"} <= set(
        get_fixed_shuffle_keys(all_plans_of(report, data_dir), num_partitions)
    )
    assert_matches_sql(report(spark, data_dir), statement, data_dir)


def test_recent_sales_use_broadcast_join_regardless_of_history_size(
    all_plans_of, few_receipts
):
    data_dir, num_partitions = few_receipts
    assert (
        get_fixed_shuffle_keys(
            all_plans_of(midyear_reorder_list, data_dir), num_partitions
        )
        == []
    )


@pytest.mark.parametrize(
    ("report", "statement", "shuffles"),
    [
        # Shuffle the ledger by product, plus its form entries and both sides of the sale items/receipts join.
        (
            retail.stockout_spells,
            sql.STOCKOUT_SPELLS,
            ["id_product", "task", "task", "task"],
        ),
        (retail.stock_ledger, sql.STOCK_LEDGER, ["id_product", "task", "task", "task"]),
        (midyear_reorder_list, sql.MIDYEAR_REORDER_LIST, ["task"]),
        (midyear_stock_ageing, sql.MIDYEAR_STOCK_AGEING, ["task"]),
    ],
    ids=["stockouts", "ledger", "reorder_list", "ageing"],
)
def test_partitions_scale_with_deliveries(
    spark, all_plans_of, tmp_path, monkeypatch, report, statement, shuffles
):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 50)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    deliveries = [
        (
            key,
            rough.START_TIME + timedelta(key % 11),
            "delivery",
            str(key % 9),
            str(key % 7 - 3),
        )
        for key in range(num_partitions * portions.ROWS_PER_TASK // 2)
    ]
    data_dir = write_tables(
        tmp_path,
        form_entries=deliveries * 2,
        sale_items=[(1, 1, 1, 500)],
        receipts=[(1, "2025-06-20", 1)],
        products=[(key, "tea", 1, 1, key) for key in range(8)],
    )
    plans = all_plans_of(report, data_dir)
    assert get_fixed_shuffle_keys(plans, num_partitions) == shuffles
    assert not re.search(
        r"Exchange \w+\(.*(typed_product|ledger_day)#", "\n".join(plans)
    )
    assert_matches_sql(report(spark, data_dir), statement, data_dir)


def test_interval_pairing_partitions_scale_with_stockouts(
    spark, all_plans_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 20)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    days = range(1, 21)
    # Each product has one unit in stock, sold on odd days and returned on even days.
    data_dir = write_tables(
        tmp_path,
        sale_items=[
            (key * 100 + day, day, key, 1 if day % 2 else -1)
            for key in range(num_partitions)
            for day in days
        ],
        receipts=[(day, f"2025-05-{day:02}", 1) for day in days],
        products=[(key, "tea", 1, 1, 1) for key in range(num_partitions)],
        form_entries=[],
    )
    _, intervals_plan = all_plans_of(retail.stockout_spells, data_dir)
    assert get_fixed_shuffle_keys([intervals_plan], num_partitions) == ["id_product"]
    assert sorted(retail.stockout_spells(spark, data_dir).collect()) == [
        (key, date(2025, 5, day), date(2025, 5, day), 1)
        for key in range(num_partitions)
        for day in days[::2]
    ]


def test_forecast_partitions_scale_with_sale_items(
    spark, all_plans_of, long_history, monkeypatch
):
    data_dir, num_partitions = long_history
    assert get_fixed_shuffle_keys(
        all_plans_of(june_demand_forecast, data_dir), num_partitions
    ) == ["id_product", "task", "task"]
    repartitioned_rows = june_demand_forecast(spark, data_dir).collect()
    monkeypatch.setattr(sizes, "TINY_BYTES", 1 << 30)
    assert_same_rows(repartitioned_rows, june_demand_forecast(spark, data_dir))


def test_rollup_partitions_scale_with_sale_items(spark, all_plans_of, long_history):
    data_dir, num_partitions = long_history
    plans = all_plans_of(retail.category_revenue_rollup, data_dir)
    assert get_fixed_shuffle_keys(plans, num_partitions) == [
        "id_product",
        "task",
        "task",
    ]
    assert_matches_sql(
        retail.category_revenue_rollup(spark, data_dir),
        sql.CATEGORY_REVENUE_ROLLUP,
        data_dir,
    )


def test_daily_revenue_aggregation_and_ranking_partitions_scale_with_sale_items(
    spark, all_plans_of, long_history
):
    data_dir, num_partitions = long_history
    plans = all_plans_of(daily_product_revenue, data_dir)
    assert get_fixed_shuffle_keys(plans, num_partitions) == [
        "_slice",
        "id_product",
        "sale_day",
        "sale_day",
        "task",
        "task",
    ]
    assert_matches_sql(
        daily_product_revenue(spark, data_dir), sql.DAILY_PRODUCT_REVENUE, data_dir
    )


def test_reach_sketch_partitions_scale_with_sale_items(
    spark, all_plans_of, long_history, monkeypatch
):
    data_dir, num_partitions = long_history
    assert (
        get_fixed_shuffle_keys(
            all_plans_of(retail.category_reach_approx, data_dir), num_partitions
        )
        == ["task"] * 4
    )
    repartitioned_rows = retail.category_reach_approx(spark, data_dir).collect()
    monkeypatch.setattr(sizes, "TINY_BYTES", 1 << 30)
    assert_same_rows(repartitioned_rows, retail.category_reach_approx(spark, data_dir))
