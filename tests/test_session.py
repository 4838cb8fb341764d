"""The shared checkpoint folder comes from the session's setting."""

from __future__ import annotations

from encore.session import checkpoint_root, scratch_path


def test_checkpoint_folder_follows_the_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    # Spark adds a fresh sub-folder under the configured one.
    assert configured.rstrip("/") in root
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))
