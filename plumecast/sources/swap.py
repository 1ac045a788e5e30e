"""All-or-nothing replacement of tables or partitions using staged commits.

Spark's ``overwrite`` deletes before it writes, so an interrupted job leaves a partial table. Instead, new data is
first written to the hidden ``_staged`` directory, and a marker file then records the renames that publish it. Writing
the marker is the commit point: if the job fails between renames, the next process to open a table in the directory
completes them. Replaced data moves to ``_superseded``; nothing is deleted. A directory supports one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError

from plumecast.sources.files import HadoopDirectory

_COMMIT_MARKER_FILE = "_pending.json"
# A job may write several tables in a directory concurrently, but they all share one commit marker.
_rename_lock = threading.RLock()


class StagedCommit:
    """A single commit that replaces entries under ``base_dir``."""

    def __init__(self, base_dir: HadoopDirectory) -> None:
        self._home = base_dir
        self._mark = uuid.uuid4().hex[:12]

    def staging(self, name: str) -> str:
        """Return the staging path for the entry ``name``."""
        return f"{self._home.path}/_staged/{self._mark}-{name}"

    def commit(self, names: Iterable[str]) -> None:
        """Replace the entries ``names``, e.g. ``days/part_day=2026-01-01``. Any without staged data are just archived."""
        base_dir, renames = self._home, []
        with _rename_lock:
            complete_pending_commit(base_dir)
            for name in sorted(names):
                if base_dir.has(name):
                    renames.append((name, f"_superseded/{self._mark}-{name}"))
                if base_dir.has(staged_path := f"_staged/{self._mark}-{name}"):
                    renames.append((staged_path, name))
            if len(renames) == 1:
                base_dir.move(*renames[0])
            elif renames:
                base_dir.publish(
                    _COMMIT_MARKER_FILE,
                    json.dumps({"mark": self._mark, "renames": renames}).encode(),
                )
                complete_pending_commit(base_dir)


def complete_pending_commit(base_dir: HadoopDirectory) -> None:
    """Apply the remaining renames of the pending commit, if there is one."""
    with _rename_lock:
        if not base_dir.has(_COMMIT_MARKER_FILE):
            return
        manifest = json.loads(base_dir.read(_COMMIT_MARKER_FILE))
        for source, target in [
            *manifest["renames"],
            (_COMMIT_MARKER_FILE, f"_staged/{manifest['mark']}.json"),
        ]:
            try:
                if _is_rename_pending(base_dir, source, target):
                    base_dir.move(source, target)
            except (OSError, Py4JJavaError):
                # Another process opening a table in this directory may have completed the rename first.
                if _is_rename_pending(base_dir, source, target):
                    raise


def _is_rename_pending(base_dir: HadoopDirectory, source: str, target: str) -> bool:
    """Check the path that contains the commit ID, since the published path exists both before and after a commit."""
    return (
        base_dir.has(source)
        if source.startswith("_staged/")
        else not base_dir.has(target)
    )
