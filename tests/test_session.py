"""The work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tabml.session import new_output_dir, path_exists, work_dir


def test_work_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_output_folders_are_fresh(spark):
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(work_dir(spark))
    assert not path_exists(spark, a)
    spark.range(3).write.parquet(a)
    assert path_exists(spark, a)
