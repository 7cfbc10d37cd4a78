"""Scratch folders come from the session's checkpoint folder."""

from salesfloor.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert configured is not None and root == configured.rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert spark.sparkContext.getCheckpointDir() is not None
