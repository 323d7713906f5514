from types import SimpleNamespace

import pytest

from ordermart import session


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a stub SparkSession, since a test process can have only one active SparkContext."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_work_dir_uses_configured_checkpoint_dir():
    assert session.new_work_dir(
        make_stub_session("yarn", "hdfs:///shared"), "x"
    ).startswith("hdfs:///shared/x-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session(master, None))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
