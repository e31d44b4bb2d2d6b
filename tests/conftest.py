import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from starhouse.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(sf: str) -> str:
    return f"{data_root()}/{sf}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=4, **{"spark.sql.session.timeZone": "America/Los_Angeles"})
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
