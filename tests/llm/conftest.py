"""Small corpus fixtures for the corpus operator tests. All texts are synthetic."""

from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.made_up import make_edge_case_tables, write_corpus

# Disable timing checks: Hypothesis shares the machine with a JVM, so timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory with nulls, duplicate rows, and empty and very long texts."""
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
