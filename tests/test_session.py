"""Working folders: under the session's checkpoint folder, unique, and removable only if made by the run."""

import os

import pytest

from aquaflux.session import checkpoint_root, has_data_files, path_exists, remove_own_folder, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root + "/aquaflux/")


def test_only_own_folders_are_removed(spark, tmp_path):
    mine = work_dir(spark, "stage")
    spark.range(3).write.parquet(mine)
    assert has_data_files(spark, mine)
    remove_own_folder(spark, mine)
    assert not path_exists(spark, mine)
    foreign = tmp_path / "keep"
    foreign.mkdir()
    with pytest.raises(ValueError):
        remove_own_folder(spark, str(foreign))
    assert os.path.isdir(foreign)


def test_data_file_detection(spark, tmp_path):
    empty = tmp_path / "empty"
    (empty / "estado=SP").mkdir(parents=True)
    (empty / "_SUCCESS").write_text("")
    assert not has_data_files(spark, str(empty))
    assert not has_data_files(spark, str(tmp_path / "missing"))
    # a made-up file: only its presence matters here
    (empty / "estado=SP" / "part-0.parquet").write_text("x")
    assert has_data_files(spark, str(empty))
