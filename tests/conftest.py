import os
from pathlib import Path

import pytest

from tests.support import odd_tables
from tests.support.frames import local_session
from tests.support.model import ReferenceModel
from tests.support.site import FakeSite


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def model(request, data_root, tmp_path_factory) -> ReferenceModel:
    """Return a reference model with the expected job outputs for a folder of input tables."""
    return ReferenceModel(odd_tables.folder(request.param, data_root, tmp_path_factory))


@pytest.fixture
def site(tmp_path) -> FakeSite:
    return FakeSite(tmp_path / "requests")
