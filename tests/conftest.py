from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from coordscope.session import get_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = get_session(
        "local[4]",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.coordscope.work.dir": os.path.join(work, "tables"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
