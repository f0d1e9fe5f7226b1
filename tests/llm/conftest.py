import pytest


@pytest.fixture(scope="session")
def corpus_data(data_root) -> str:
    """Return the path to 1,000 synthetic documents in four languages, with duplicates and shared passages."""
    return str(data_root / "sf0.01")
