"""Check that intermediate results are stored in the shared directory and survive executor loss."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.workspace import CHECKPOINT_DIR_CONFIG_KEY, Scratch, shared_folder


def make_session_without_shared_dir(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        shared_folder(make_session_without_shared_dir(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(shared_folder(make_session_without_shared_dir("local[8]"))).parent
        == tmp_path
    )


def test_scratch_cleans_up_only_its_own_tables_on_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("yardbook.workspace.shared_folder", lambda spark: str(tmp_path))
    (tmp_path / "not ours").mkdir()
    with pytest.raises(InterruptedError), Scratch(spark) as scratch:
        for _ in range(3):
            scratch.store("state", spark.range(3))
        assert len(list(tmp_path.glob("*/state-*"))) == 2
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_ranks_survive_task_failures_and_shuffle_output_loss(spark, as_if_huge):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    scores_df = spark.range(200, numPartitions=4).withColumn("score", col("id") % 50)
    flaky_df = scores_df.mapInArrow(fail_at_end_of_first_attempt, scores_df.schema)
    ranked_df = with_ranks(
        flaky_df, [Ranking("place", "score", highest_first=False)]
    ).drop("score")
    expected = [(row_id, 1 + 4 * (row_id % 50)) for row_id in range(200)]
    assert collect_sorted_rows(ranked_df) == expected

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark._jsc.getPersistentRDDs()
    assert collect_sorted_rows(ranked_df) == expected
