"""Tests for settings validation and the session's configured shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from turfcast.session import (
    SHARED_FOLDER_SETTING,
    checkpointed,
    new_work_folder,
    rolling_checkpoint,
    get_shared_folder,
    staged,
)
from turfcast.settings import FeatureSettings, FoldSettings, ModelSettings, Settings


@pytest.mark.parametrize(
    ("kind", "name", "value"),
    [
        (FoldSettings, "fold_months", 0),
        (FoldSettings, "train_months", -1),
        (FoldSettings, "gap_days", -1),
        (FeatureSettings, "recent_starts", 0),
        (ModelSettings, "learning_rate", 1.5),
        (ModelSettings, "leaves", 1),
        (ModelSettings, "inputs", ("age", "win")),
    ],
)
def test_invalid_value_raises_with_setting_name(kind, name, value):
    with pytest.raises(ValueError, match=name):
        kind(**{name: value})


def test_from_dict_overrides_only_given_keys_and_rejects_unknown_keys():
    settings = Settings.from_dict(
        {"folds": {"gap_days": 0}, "model": {"inputs": ["age"]}}
    )
    assert settings == Settings(
        folds=FoldSettings(gap_days=0), model=ModelSettings(inputs=("age",))
    )
    with pytest.raises(ValueError, match=r"unknown settings: folds\.gap"):
        Settings.from_dict({"folds": {"gap": 0}})


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert checkpointed(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()
    assert all(shared_folder in path for path in staged(spark.range(3)).inputFiles())
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")


def test_rolling_checkpoint_retains_only_latest_checkpoint(spark):
    def list_checkpoints():
        return set(Path(spark.conf.get(SHARED_FOLDER_SETTING)).glob("*/rdd-*"))

    df, existing_checkpoints = spark.range(3), list_checkpoints()
    with rolling_checkpoint(spark) as checkpoint:
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
        assert sorted(row.id for row in df.collect()) == [3, 4, 5]
        assert len(list_checkpoints() - existing_checkpoints) == 1
    assert not list_checkpoints() - existing_checkpoints


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
