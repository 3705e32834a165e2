"""Tests that streaming output matches batch output regardless of arrival order, micro-batching and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.joins import KEY_BLOCK_BITS
from tallyhouse.retail import sql as retail_sql
from tallyhouse.retail.jobs import stock_refill
from tallyhouse.retail.tables import SALE_ITEMS
from tallyhouse.sources.store import Store
from tallyhouse.streaming import runner
from tallyhouse.streaming.retail import (
    checkout_stream,
    daily_revenue_stream,
    stock_balance_stream,
    workbook_ingest_stream,
)
from tallyhouse.streaming.survey import attempt_scores_stream, department_stress_stream
from tallyhouse.survey import sql as survey_sql
from tests import plain, rough
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.stops import stop_after_commit, stop_before_commit
from tests.tables import create_dataframe, write_tables

NOW = rough.START_TIME


def run_stream_with_restarts(
    spark,
    stream,
    source_tables: list[str],
    data_dir: Path,
    out_dir: str,
    stop_at: int = 1,
):
    """Stream ``source_tables`` in three randomly ordered chunks, failing once before and once after a batch commit."""
    tables = rough.tables(seed=3)
    shuffled_tables = {
        name: random.Random(name).sample(tables[name], len(tables[name]))
        for name in source_tables
    }
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in source_tables},
    )
    for chunk_index, inject_failure in enumerate(
        [None, stop_before_commit, stop_after_commit]
    ):
        write_tables(
            data_dir,
            **{name: rows[chunk_index::3] for name, rows in shuffled_tables.items()},
        )
        if inject_failure is None:
            stream(spark, str(data_dir), out_dir)
        else:
            with inject_failure(stop_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                stream(spark, str(data_dir), out_dir)
    return stream(spark, str(data_dir), out_dir, files_per_batch=1)


@pytest.mark.parametrize(
    ("stream", "streamed", "statement"),
    [
        pytest.param(
            checkout_stream, ["cart_events"], retail_sql.SOLD_CARTS, id="checkout"
        ),
        pytest.param(
            daily_revenue_stream,
            ["receipts", "sale_items"],
            retail_sql.LIVE_DAILY_REVENUE,
            id="revenue",
        ),
        pytest.param(
            attempt_scores_stream, ["answers"], survey_sql.LIVE_SCORES, id="scores"
        ),
        pytest.param(
            department_stress_stream, ["answers"], survey_sql.WEEKLY_STRESS, id="stress"
        ),
    ],
)
def test_stream_matches_batch(spark, stream, streamed, statement, tmp_path, out_dir):
    assert_matches_sql(
        run_stream_with_restarts(spark, stream, streamed, tmp_path / "in", out_dir),
        statement,
        tmp_path / "in",
    )


def test_stock_stream_matches_batch(spark, tmp_path, out_dir):
    data_dir = tmp_path / "in"
    batch_dir = str(tmp_path / "batch")
    # The first commit of a run inserts new products; the micro-batch commits follow it.
    balances = run_stream_with_restarts(
        spark,
        stock_balance_stream,
        ["sale_items", "form_entries"],
        data_dir,
        out_dir,
        stop_at=2,
    )
    assert_matches_sql(balances, retail_sql.STOCK_BALANCES, data_dir)
    stock_refill(spark, str(data_dir), batch_dir)
    rejected_deliveries = Store(spark, out_dir).read("refused_stream_deliveries")
    assert_same_rows(
        rejected_deliveries, Store(spark, batch_dir).read("refused_deliveries")
    )
    assert {row.reason for row in rejected_deliveries.collect()} == {
        "not_a_number",
        "unknown_product",
    }


def test_workbook_stream_matches_batch(spark, tmp_path, out_dir):
    ingested = run_stream_with_restarts(
        spark, workbook_ingest_stream, ["workbooks"], tmp_path / "in", out_dir
    )
    expected = plain.load(tmp_path / "in", "retail")["sale_items"]
    assert_same_rows(
        ingested,
        [
            (*expected.rows[key], file_id)
            for key, (file_id, _) in expected.origins.items()
        ],
    )
    assert Store(spark, out_dir).read("quarantined_workbooks").count() == 4


def test_late_events_update_retract_and_restore_cart(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in", products=[(1, "tea", "10", 1, "5")])

    def process_events(*events) -> list[tuple]:
        write_tables(
            data_dir,
            cart_events=[
                (event_id, 1, kind, line, 1, "2", NOW)
                for event_id, kind, line in events
            ],
        )
        return to_tuples(checkout_stream(spark, data_dir, out_dir))

    assert process_events((1, "add", 1), (9, "checkout", None)) == [(1, NOW, 1, 20)]
    assert process_events((2, "remove", 1)) == []
    assert process_events((3, "add", 1), (4, "add", 2), (10, "add", 3)) == [
        (1, NOW, 2, 40)
    ]


def test_score_is_emitted_on_completion_and_updated_by_answer_with_earlier_event_time(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "in", questions=[(1, 1), (2, 1)], test_logs=[(7, 1, 1, NOW)]
    )

    def process_answer(seq: int, value: int, minutes: int) -> list[tuple]:
        write_tables(
            data_dir, answers=[(7, seq, value, NOW + timedelta(minutes=minutes))]
        )
        return to_tuples(attempt_scores_stream(spark, data_dir, out_dir))

    assert process_answer(2, 4, minutes=5) == []
    assert process_answer(1, 5, minutes=4) == [(7, 9, "Done")]
    assert process_answer(2, 1, minutes=-99_999) == [(7, 6, "Done")]


def test_rescoring_retracts_follow_up_flag_set_under_previous_threshold(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "in",
        lookups=[("departments", 1, "sales")],
        survey_employees=[(1, "someone", None, 1)],
        questions=[(1, 1)],
        test_logs=[(7, 1, 1, NOW)],
    )

    def process_answer(
        value: int, minutes: int, follow_up_threshold: int
    ) -> list[tuple]:
        write_tables(
            data_dir, answers=[(7, 1, value, NOW + timedelta(minutes=minutes))]
        )
        weekly_stress = department_stress_stream(
            spark, data_dir, out_dir, talk_points=follow_up_threshold
        )
        return to_tuples(weekly_stress.select("attempts", "needing_talk"))

    assert process_answer(4, minutes=5, follow_up_threshold=3) == [(1, 1)]
    assert process_answer(3, minutes=4, follow_up_threshold=5) == [(1, 0)]


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path, out_dir):
    invalid_entry = {
        "entry_id": 1,
        "entered_at": NOW,
        "kind": "delivery",
        "typed_product": "2",
        "typed_quantity": "1,5",
    }
    products = [(1, "tea", 10, 1, 5), (2, "milk", 4, 1, 3)]
    data_dir = write_tables(
        tmp_path / "in",
        products=products,
        form_entries=[invalid_entry],
        sale_items=[(1, 1, 1, 1)],
    )

    def wait_for_balances(batch_id: int):
        deadline = time.monotonic() + 120
        while (store := Store(spark, data_dir, out_dir)).progress.get(
            "stock_balances"
        ) != batch_id:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)
        return store.read("stock_balances")

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stock_balance_stream, spark, data_dir, out_dir, every="1 second"
        )
        try:
            assert_same_rows(wait_for_balances(0), [(1, 1, 4), (2, 0, 3)])
            staging_dir = write_tables(tmp_path / "staged", sale_items=[(2, 1, 2, 7)])
            shutil.move(
                next(Path(staging_dir).glob("*/*.parquet")),
                Path(data_dir, "sale_items.parquet"),
            )
            assert_same_rows(wait_for_balances(1), [(1, 1, 4), (2, 1, -4)])
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().count() == 2


def test_existing_output_without_checkpoint_raises_instead_of_double_counting(
    spark, rough_dir, tmp_path, out_dir
):
    daily_revenue_stream(spark, rough_dir, out_dir)
    tables_only_dir = shutil.copytree(
        out_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        daily_revenue_stream(spark, rough_dir, str(tables_only_dir))


@pytest.mark.parametrize("stride", [1, 1 << KEY_BLOCK_BITS])
def test_reads_existing_rows_for_dense_and_sparse_keys(
    spark, tmp_path, stride, as_if_large
):
    rows = [(key * stride, 1, 1, 1) for key in range(-50, 50)]
    store = Store(spark, write_tables(tmp_path, sale_items=rows))
    assert_same_rows(
        runner.read_existing_rows(
            store,
            SALE_ITEMS,
            create_dataframe(spark, "id_sale bigint", rows[::2]),
            "id_sale",
        ),
        rows[::2],
    )
