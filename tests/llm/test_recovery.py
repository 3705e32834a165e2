"""Test that results are unchanged when shuffle output is lost mid-stage, as happens on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tallyhouse.llm import queries
from tests.llm.corpus import bag


@contextmanager
def losing_shuffle_output(spark):
    """Drop all shuffle output once per job, as soon as tasks have read from it. Yield the affected stage IDs."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    affected_stages = set()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            # Only target a job running alone, so it loses its input just once and never exhausts its retries.
            if len(job_ids := tracker.getActiveJobsIds()) == 1:
                *parent_stages, final_stage = sorted(
                    tracker.getJobInfo(job_ids[0]).stageIds
                )
                stage_info = tracker.getStageInfo(final_stage)
                if (
                    parent_stages
                    and final_stage not in affected_stages
                    and stage_info
                    and stage_info.numActiveTasks + stage_info.numCompletedTasks
                ):
                    affected_stages.add(final_stage)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_stages
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.lines_without_boilerplate,
        queries.packed_pieces,
        queries.token_file_round_trip,
        queries.warc_round_trip,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.jaccard_groups,
        queries.language_collocations,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, tiny_dir, as_if_large, configure, query
):
    expected = bag(query(spark, tiny_dir))
    # With more tasks than cores, some read the original shuffle output and the rest read the recomputed output.
    configure(
        {"spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism)}
    )
    with losing_shuffle_output(spark) as affected_stages:
        assert bag(query(spark, tiny_dir)) == expected
    if not any(
        spark.sparkContext.statusTracker().getStageInfo(stage).currentAttemptId
        for stage in affected_stages
    ):
        pytest.skip("Every stage ended before its input was lost.")
