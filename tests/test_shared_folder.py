"""Test that a scratch space deletes its own staged tables on exit and nothing else."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from stayspark.concurrency import run_concurrently
from stayspark.shared_folder import scratch_space, get_checkpoint_dir, stage
from stayspark.streaming.jobs import stream_validated_ingest
from tests.comparison import sample_data_dir


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the tables staged during the test that still exist."""
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("staged-*"))
    return lambda: len(set(checkpoint_dir.glob("staged-*")) - existing_paths)


def test_scratch_space_cleans_up_only_its_own_tables(spark, new_tables):
    preexisting_df = stage(spark.range(1))
    with scratch_space(spark):
        outer_df = stage(spark.range(2))
        with scratch_space(spark):
            retained_df = stage(stage(spark.range(3)), keep=True)
        assert (outer_df.count(), new_tables()) == (2, 3)
    assert (preexisting_df.count(), retained_df.count(), new_tables()) == (1, 3, 2)


def test_scratch_space_tracks_concurrent_actions_but_not_unrelated_threads(
    spark, new_tables
):
    with scratch_space(spark), ThreadPoolExecutor() as pool:
        run_concurrently(spark, [partial(stage, spark.range(1))] * 2)
        other_thread_df = pool.submit(stage, spark.range(4)).result()
        assert new_tables() == 3
    assert (other_thread_df.count(), new_tables()) == (4, 1)


def test_scratch_space_cleans_up_on_exception(spark, new_tables):
    with pytest.raises(InterruptedError), scratch_space(spark):
        stage(spark.range(1))
        raise InterruptedError
    assert new_tables() == 0


def test_stream_cleans_up_staged_tables(spark, root, new_tables):
    assert stream_validated_ingest(spark, sample_data_dir("sf0.001"), root).count() > 0
    assert new_tables() == 0
