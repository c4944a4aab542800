import os

import pytest
from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks to avoid flaky failures under load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def corpus(data_root: str) -> str:
    """Path to a corpus of 1,000 documents."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(data_root: str) -> str:
    """Path to a corpus with enough labels to evaluate a classifier."""
    return os.path.join(data_root, "sf0.1")
