"""The shared working folder comes from the session."""

from stratus.session import new_run_folder, shared_root


def test_shared_root_is_the_sessions_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a.startswith(root + "/stratus-runs/job-") and a != b


def test_command_line_lists_every_job():
    from stratus.__main__ import jobs
    found = jobs()
    assert "dashboard_overview" in found and "silver_merge" in found and "table_stream" not in found
    assert len(found) >= 70
