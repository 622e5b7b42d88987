"""Tests for scratch directory resolution and scoped cleanup of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from stallbook.operators.components import connected_components
from stallbook.operators.joins import lookup
from stallbook.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_folder,
    temporary_workspace,
)
from stallbook.session import FILE_SPLITS, FORCE_SKEW_SPLITS, prepare_session


def test_temporary_workspace_deletes_only_its_own_files(spark):
    external_df = materialize(spark.range(3), "kept")
    with pytest.raises(OSError, match="made-up"), temporary_workspace(
        spark
    ) as workspace:
        workspace_dir = Path(urlparse(workspace.folder).path)
        assert (
            workspace.store(spark.range(5), "numbers").count() == 5
            and workspace_dir.exists()
        )
        raise OSError("made-up outage")

    assert not workspace_dir.exists() and external_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(cluster_session, "rows")

    cluster_session.conf[CHECKPOINT_DIR] = "hdfs:///shared/"
    assert scratch_folder(cluster_session, "rows").startswith(
        "hdfs:///shared/stallbook/rows-"
    )

    cluster_session.conf[CHECKPOINT_DIR] = "file:///mnt/scratch"
    with pytest.warns(UserWarning, match="unless all machines share"):
        scratch_folder(cluster_session, "rows")


def test_connected_components_cleans_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stallbook.scratch._scratch_root", lambda _: str(tmp_path))
    components = connected_components(
        spark.range(20).selectExpr("id", "id + 1 AS next")
    )

    assert components.filter("component = 0").count() == 21
    assert [path.name.partition("-")[0] for path in tmp_path.iterdir()] == [
        "components"
    ]


def test_session_config_changes_only_in_prepare_session(spark):
    session = spark.newSession()
    lookup(session.range(3), session.range(2), "id").collect()
    assert session.conf.get(FORCE_SKEW_SPLITS, None) is None

    session.conf.set(FILE_SPLITS, "3")
    prepare_session(session)
    assert (session.conf.get(FORCE_SKEW_SPLITS), session.conf.get(FILE_SPLITS)) == (
        "true",
        "3",
    )
