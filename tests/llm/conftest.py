from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def largest_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))
