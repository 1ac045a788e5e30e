from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import SparkSession

from plumecast.session import build_session
from plumecast.sources.files import HadoopDirectory
from plumecast.sources.swap import StagedCommit
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory: about twenty cities with three and a half years of data each."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write schema-valid edge-case data for a few cities, and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles use all their partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a single failure just before a store's n-th commit, after its data has been staged."""

    def inject_failure(store_name: str, fail_on_call: int = 1) -> None:
        original_commit = StagedCommit.commit
        call_counter = itertools.count(1)

        def commit_or_fail(staged_commit: StagedCommit, names: Iterable[str]) -> None:
            names = list(names)
            if (
                any(name.partition("/")[0] == store_name for name in names)
                and next(call_counter) == fail_on_call
            ):
                raise InterruptedError("stopped for the test")
            original_commit(staged_commit, names)

        monkeypatch.setattr(StagedCommit, "commit", commit_or_fail)

    return inject_failure


@pytest.fixture
def stop_at_rename(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Inject a single failure just before the n-th subsequent rename."""

    def inject_failure(fail_on_call: int) -> None:
        original_move = HadoopDirectory.move
        call_counter = itertools.count(1)

        def move_or_fail(directory: HadoopDirectory, name: str, new_name: str) -> None:
            if next(call_counter) == fail_on_call:
                raise InterruptedError("stopped for the test")
            original_move(directory, name, new_name)

        monkeypatch.setattr(HadoopDirectory, "move", move_or_fail)

    return inject_failure
