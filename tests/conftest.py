import pytest

from folders import data_folder
from topicstate.session import build_session, ensure_local_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="topicstate-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_local_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    return data_folder("sf0.01")
