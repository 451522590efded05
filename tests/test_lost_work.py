"""Test that results are unchanged when Spark recomputes lost partitions."""

import threading
from contextlib import contextmanager
from functools import partial

import pytest

from nextclick.models.settings import BoostingSettings
from nextclick.plans import evaluation, modelling, training_sets, users
from tests.compare import assert_same_rows

SMALL_MODEL_SETTINGS = BoostingSettings(trees=3, max_depth=5)


@contextmanager
def losing_work(spark, seconds_apart):
    """Simulate executor loss by periodically dropping shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    max_attempts = int(spark.conf.get("spark.stage.maxConsecutiveAttempts"))
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(max_attempts - 1):
            if stop_event.wait(seconds_apart):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in sorted(spark._jsc.getPersistentRDDs().keySet().toArray())[
                ::2
            ]:
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [training_sets.shuffle_pairs, users.product_sequences, evaluation.binary_auc]
)
def test_range_partitioned_jobs_are_deterministic_under_executor_loss(
    spark, sample_dir, job
):
    expected = job(spark, sample_dir).collect()
    with losing_work(spark, seconds_apart=0.25):
        assert_same_rows(job(spark, sample_dir).collect(), expected)


def test_training_is_deterministic_under_executor_loss(spark, sample_dir):
    job = partial(
        modelling.out_of_fold_scores, spark, sample_dir, learner=SMALL_MODEL_SETTINGS
    )
    expected = job().collect()
    with losing_work(spark, seconds_apart=1):
        assert_same_rows(job().collect(), expected)
