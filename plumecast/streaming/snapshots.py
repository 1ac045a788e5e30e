"""A single stateful pass over validated live responses that emits newer observations and rejected responses.

The state holds the publication sort key of each location's latest observation. Rejected responses pass through
without creating state. To reduce skew, tasks first keep only the latest response per location in each Arrow batch,
so a heavily polled location sends few rows to the stateful operator.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, pmod, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plumecast.functions.dates import to_epoch_micros, from_epoch_micros
from plumecast.operators.live import PUBLICATION_ORDER
from plumecast.session import get_key_partition_count
from plumecast.sources.responses import observation_columns
from plumecast.sources.verdicts import OK

# Pass timestamps as epoch microseconds, since pandas timestamps span only a few centuries. Nulls sort first.
_TIMES = ("pub_time", "fetched_at")
_UNDATED = -(2**63)
# The salt (``lane`` column) for accepted responses. Rejected responses are hashed across salts starting at 0.
_OBSERVATION_LANE = -1
_PUBLICATION_SORT_COLUMNS = list(PUBLICATION_ORDER)


def select_snapshot_updates(validated_df: DataFrame) -> DataFrame:
    """Return a stream of the rejected responses and the observations that supersede their location's latest one."""
    is_accepted = col("verdict") == OK
    salt = when(is_accepted, _OBSERVATION_LANE).otherwise(
        pmod(F.hash("response_id"), get_key_partition_count(validated_df.sparkSession))
    )
    decoded_df = validated_df.select(
        *validated_df.drop("payload").columns, *observation_columns()
    )
    epoch_df = decoded_df.withColumns(
        {name: nvl(to_epoch_micros(name), lit(_UNDATED)) for name in _TIMES}
    )
    keyed_df = epoch_df.withColumns(
        {"subject": when(is_accepted, col("location_id")).otherwise(""), "lane": salt}
    )
    grouped = keyed_df.mapInPandas(_deduplicate_observations, keyed_df.schema).groupBy(
        "subject", "lane"
    )
    state_schema = ", ".join(f"{name} bigint" for name in _PUBLICATION_SORT_COLUMNS)
    updates_df = grouped.applyInPandasWithState(
        _update_snapshot_state,
        keyed_df.schema,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    timestamped_df = updates_df.withColumns(
        {name: from_epoch_micros(f"nullif({name}, {_UNDATED})") for name in _TIMES}
    )
    return timestamped_df.select(decoded_df.columns)


def _deduplicate_observations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        is_observation = pdf["lane"] == _OBSERVATION_LANE
        latest_pdf = (
            pdf[is_observation]
            .sort_values(_PUBLICATION_SORT_COLUMNS)
            .drop_duplicates("subject", keep="last")
        )
        yield pdf.loc[
            latest_pdf.index.union(
                pdf[~is_observation].drop_duplicates("response_id").index
            )
        ]


def _update_snapshot_state(
    key: tuple[str, int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if key[1] != _OBSERVATION_LANE:
        yield from frames
        return
    latest_pdf = None
    for pdf in frames:
        *sort_key, row_index = max(
            zip(
                *(pdf[name].tolist() for name in _PUBLICATION_SORT_COLUMNS),
                range(len(pdf)),
                strict=True,
            )
        )
        if not state.exists or tuple(sort_key) > state.get:
            state.update(tuple(sort_key))
            latest_pdf = pdf.iloc[[row_index]]
    if latest_pdf is not None:
        yield latest_pdf
