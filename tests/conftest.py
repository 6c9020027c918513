import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from civiclake.session import WORKSPACE_KEY, build_session

    scratch = tempfile.mkdtemp(prefix="civiclake-tests-")
    session = build_session(
        "local[4]",
        app="civiclake-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            WORKSPACE_KEY: os.path.join(scratch, "workspace"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="civiclake-case-")
