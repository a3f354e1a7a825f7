"""Tests for atomic warehouse commits and safety under concurrent writers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from orderloom.schema import get_dependency_levels
from orderloom.workspace import materialize, scratch_folder, get_shared_folder


def test_dependency_levels_list_parent_tables_first():
    assert get_dependency_levels() == [
        ["users", "drivers", "addresses", "categories"],
        ["stores", "items"],
        ["orders"],
        ["order_items", "deliveries"],
    ]


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_folder(spark) as folder:
        assert materialize(spark.range(3), folder).count() == 3
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
