"""Tests that scratch data is written to the shared folder and user settings are preserved."""

import os
import subprocess
import sys
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from meterlake.session import (
    default_settings,
    materialize,
    create_scratch_folder,
    scratch_tables,
    shared_folder,
    stored,
)
from meterlake.sources import files


def test_scratch_folders_are_created_under_shared_folder(spark):
    folders = {create_scratch_folder(spark), create_scratch_folder(spark)}
    assert len(folders) == 2
    assert {folder.rpartition("/")[0] for folder in folders} == {shared_folder(spark)}


def test_materialize_checkpoints_to_shared_folder(spark):
    shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(5))
    assert set(checkpoint_dir.iterdir()) - paths_before and df.count() == 5


def test_local_session_reuses_shared_folder_and_deletes_it_on_exit(tmp_path):
    script = (
        "from meterlake.session import build_session, shared_folder\n"
        "spark = build_session('brief', 'local[1]')\n"
        "print(shared_folder(spark), shared_folder(spark))"
    )
    # Ignore the host's Spark defaults, which may configure a checkpoint directory.
    env = {**os.environ, "TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)}
    repo_root = Path(__file__).parent.parent
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], env=env, cwd=repo_root
    )
    first_path, second_path = stdout.decode().split()[-2:]
    assert first_path == second_path and str(tmp_path) in first_path
    # Poll because the JVM cleans up shortly after its Python process exits.
    deadline = time.monotonic() + 30
    while any(tmp_path.glob("meterlake*")) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not any(tmp_path.glob("meterlake*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_defaults_do_not_override_user_settings(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    with default_settings(spark, {configured_key: "1", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_context_exit_deletes_scratch_tables_but_keeps_stored_tables(spark):
    with scratch_tables(spark) as store:
        scratch_df = store(spark.range(3))
        stored_df = stored(scratch_df.filter("id > 0"))
    assert not any(files.exists(spark, path) for path in scratch_df.inputFiles())
    assert sorted(stored_df.collect()) == [(1,), (2,)]
