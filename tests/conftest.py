import pytest

from tests import odd_fleet
from wattspan.session import build_session
from wattspan.sources import scratch
from wattspan.sources.outputs import Outputs
from wattspan.sources.versioned import CommitLog


@pytest.fixture(scope="session")
def spark():
    """Use a time zone with a DST transition in the test data to expose time zone conversions."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Lisbon",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def scratch_dir(tmp_path_factory, monkeypatch):
    """Provide a scratch directory isolated from other tests and applications."""
    directory = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(directory))
    return directory


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_fleet.write_tables(odd_fleet.TABLES, tmp_path_factory.mktemp("odd"))


class SimulatedAppFailure(Exception):
    """Raised to simulate a crash of the entire application."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a single failure on a table's nth write, after writing files but before the commit."""

    def inject_failure(table: str, nth: int = 1) -> type[Exception]:
        original_commit, attempts = CommitLog.commit, []

        def commit_or_fail(commit_log: CommitLog, content: dict) -> None:
            if commit_log.path.endswith(f"/{table}"):
                attempts.append(content)
                if len(attempts) == nth:
                    raise SimulatedAppFailure(table)
            original_commit(commit_log, content)

        monkeypatch.setattr(CommitLog, "commit", commit_or_fail)
        return SimulatedAppFailure

    return inject_failure
