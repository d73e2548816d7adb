from post_analytics.session import checkpoint_root, scratch_path


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
