import pytest


@pytest.fixture(scope="session")
def sample_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")
