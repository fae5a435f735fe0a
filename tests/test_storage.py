"""Test checkpoint directory resolution for intermediate results."""

from unittest.mock import Mock

import pytest

from crestline.storage import CHECKPOINT_SETTING, fresh_folder, get_checkpoint_dir


def create_mock_session(master: str, settings: dict[str, str]) -> Mock:
    session = Mock()
    session.conf = settings
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_directory():
    session = create_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert fresh_folder(session).startswith("hdfs:///shared/crestline-")
    assert fresh_folder(session) != fresh_folder(session)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_never_falls_back_to_local_directory(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(create_mock_session(master, {}))


def test_local_session_falls_back_to_temp_directory():
    session = create_mock_session("local[8]", {})
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
