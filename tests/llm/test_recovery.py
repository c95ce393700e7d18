"""Verify that recomputing shuffle output after executor loss does not change results."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from tests.llm.support import SMALL_BATCH_CONF
from tests.support import settings, collect_tuples
from tickerloom.llm import queries


@contextmanager
def losing_shuffle_output(spark, pause):
    """Repeatedly unregister all shuffle output, at most once per job. Fail if no stage was retried."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    retried_stages = []
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            if job_ids := set(status_tracker.getActiveJobsIds()):
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )
                while job_ids & set(
                    status_tracker.getActiveJobsIds()
                ) and not stop_event.wait(0.005):
                    pass
                stages = (
                    status_tracker.getStageInfo(stage_id)
                    for job_id in job_ids
                    for stage_id in status_tracker.getJobInfo(job_id).stageIds
                )
                retried_stages.extend(
                    stage for stage in stages if stage and stage.currentAttemptId
                )
                stop_event.wait(pause if retried_stages else 0)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert retried_stages


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.embedding_classes, queries.document_shards]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    expected = collect_tuples(job(spark, small_dir))
    with settings(spark, SMALL_BATCH_CONF), losing_shuffle_output(spark, pause=0.5):
        assert collect_tuples(job(spark, small_dir)) == expected
