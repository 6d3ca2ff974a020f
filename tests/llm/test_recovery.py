"""Tests that results are unchanged by repeated shuffle data loss, as caused by executor failures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import corpus_pipeline
from crosswake.llm.tables import read_table
from crosswake.sources.scratch import materialize_as_parquet
from tests.llm.corpus import collect_sorted_tuples

SHUFFLING_STAGES = (
    corpus_pipeline.remove_copies,
    corpus_pipeline.remove_near_copies,
    corpus_pipeline.pack,
)


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once during each Spark stage. Yield the set of affected stage IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    affected_stage_ids, stop_event = set(), Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.005):
            if (
                new_stage_ids := set(status_tracker.getActiveStageIds())
                - affected_stage_ids
            ):
                affected_stage_ids.update(new_stage_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield affected_stage_ids
        finally:
            stop_event.set()
            future.result()


def test_deduplication_and_packing_recover_from_shuffle_loss(spark, corpus_dir):
    def collect_batches():
        docs = read_table(spark, corpus_dir, "documents").repartition(7)
        for stage in SHUFFLING_STAGES:
            docs = materialize_as_parquet(stage(spark, docs, corpus_dir), "stage")
        return collect_sorted_tuples(docs, "*")

    expected = collect_batches()
    with losing_shuffles(spark) as affected_stage_ids:
        assert collect_batches() == expected
    assert len(affected_stage_ids) > 10
