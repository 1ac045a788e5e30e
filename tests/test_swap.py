"""Tests for a staged commit that races with a reader performing the same renames in another process."""

import itertools

import pytest

from plumecast.sources.files import HadoopDirectory
from plumecast.sources.swap import StagedCommit, complete_pending_commit

TABLES = ("forecasts", "panel")


@pytest.fixture
def home(spark, tmp_path):
    return HadoopDirectory(spark, str(tmp_path))


@pytest.fixture
def swap(spark, home):
    staged_commit = StagedCommit(home)
    for name in TABLES:
        HadoopDirectory(spark, f"{home.path}/{name}").publish("old", b"")
        HadoopDirectory(spark, staged_commit.staging(name)).publish("new", b"")
    return staged_commit


@pytest.mark.parametrize("number", range(1, 2 * len(TABLES) + 2))
def test_concurrent_reader_can_complete_commit_at_any_rename(
    home, swap, monkeypatch, number
):
    original_move = HadoopDirectory.move
    call_counter = itertools.count(1)

    def move_with_concurrent_reader(directory, name, new_name):
        if next(call_counter) == number:
            complete_pending_commit(home)
        original_move(directory, name, new_name)

    monkeypatch.setattr(HadoopDirectory, "move", move_with_concurrent_reader)
    swap.commit(TABLES)
    assert [home.names(name) for name in TABLES] == [["new"], ["new"]] and not home.has(
        "_pending.json"
    )
    assert [
        home.names(f"_superseded/{name}") for name in home.names("_superseded")
    ] == [["old"], ["old"]]


def test_failed_rename_raises_and_leaves_commit_pending(home, swap, stop_at_rename):
    stop_at_rename(2)
    with pytest.raises(InterruptedError):
        swap.commit(TABLES)
    assert home.has("_pending.json")
