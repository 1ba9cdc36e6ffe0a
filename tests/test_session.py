from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from marketspark.session import run_in_parallel, get_shared_dir


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir_on_cluster():
    session = make_fake_session("yarn", "hdfs:///shared")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_dir():
    assert get_shared_dir(make_fake_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", None))


def test_parallel_actions_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_in_parallel(
            spark, [lambda: context.getLocalProperty("spark.jobGroup.id")] * 2
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly", "nightly"]
