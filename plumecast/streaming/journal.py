"""Merge-on-read storage for streamed rows, with a write cost proportional to the incoming data."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from plumecast.session import cached
from plumecast.sources.store import PartitionValues, Store

# Every Nth batch compacts the partitions it affects, which limits the number of small files.
COMPACT_EVERY = 64


class MergeOnReadStore:
    """A store that appends batches and resolves row versions and duplicates on read using ``deduplicate``.

    All versions of a row must be in the same partition. Replaying a batch after a restart does not change the result.
    """

    def __init__(
        self, store: Store, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._store = store
        self._settle = deduplicate
        self._is_settled = not store.exists

    def add(self, batch_df: DataFrame, batch_id: int) -> list[PartitionValues]:
        """Write a batch and return the affected partitions."""
        store = self._store
        if not store.exists:
            return store.replace_parts(self._settle(batch_df))
        with cached(self._settle(batch_df)) as updates_df:
            if (partitions := store.parts_of(updates_df)) and batch_id % COMPACT_EVERY:
                self._is_settled = False
                store.append(updates_df)
            elif partitions:
                store.replace_parts(
                    self._settle(
                        updates_df.unionByName(store.read(store.within(partitions)))
                    )
                )
        return partitions

    def current(
        self,
        partitions: Iterable[PartitionValues],
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the deduplicated rows of the given partitions.

        ``keep`` filters rows before deduplication, so it must keep or drop all versions of a row together.
        """
        df = keep(self._store.read(self._store.within(partitions)))
        return df if self._is_settled else self._settle(df)
