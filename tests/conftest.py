"""Shared fixtures for the Spark session and input tables."""

import os
from itertools import count

import pytest

from cardsieve.operators import skew
from cardsieve.session import build_session
from cardsieve.sources.files import Journal
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_rows()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-input code paths and use a time zone with a half-hour UTC offset."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 2)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "awkward", "awkward as if huge", "empty"])
def data_dir(request):
    """Parametrize a test over the input datasets."""
    if request.param.endswith("huge"):
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


@pytest.fixture
def fail_commit(monkeypatch):
    """Return a function that makes the n-th subsequent commit fail after its data is written."""
    original_add = Journal.add

    def inject_failure(commit_number: int) -> None:
        commit_counter = count(1)

        def add_or_fail(journal, entry):
            if next(commit_counter) == commit_number:
                raise OSError("stopped before the commit")
            original_add(journal, entry)

        monkeypatch.setattr(Journal, "add", add_or_fail)

    return inject_failure
