import pytest


@pytest.fixture(scope="session")
def small(samples) -> str:
    """Return the sample data directory for the smallest scale factor."""
    return f"{samples}/sf0.001"
