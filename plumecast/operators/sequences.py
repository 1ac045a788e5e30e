"""Training sequences, chronological train/validation splits and walk-forward folds.

A sequence is a window of consecutive rows for one city, and its target is the next row. Most jobs never materialize
the windows: they store each sequence's metadata on its last row, which avoids duplicating the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from plumecast.columns import TRAIN_FRACTION, WINDOW_ROWS
from plumecast.operators.features import assemble_features
from plumecast.operators.series import cumulative_window, full_series_window

# Maps each target column to its source column in the next row.
_TARGET_SOURCE_COLUMNS = {
    "target_date": "obs_date",
    "y": "aqi",
    "actual": "observed_aqi",
}


def index_sequences(df: DataFrame, window_size: int = WINDOW_ROWS) -> DataFrame:
    """Annotate each row with the index and target of the ``window_size``-row window that ends on it.

    ``seq_idx`` numbers a city's windows from 0 and is negative for incomplete windows. ``sequences`` counts the
    windows that have a target, so the window with ``seq_idx = sequences`` is the forecast input.
    """
    city_window = cumulative_window()
    input_columns = df.columns
    return df.withColumns(
        {
            "seq_idx": row_number().over(city_window) - window_size,
            "sequences": count("*").over(full_series_window()).cast("int")
            - window_size,
            **{
                name: lead(source).over(city_window)
                for name, source in _TARGET_SOURCE_COLUMNS.items()
                if source in input_columns
            },
        }
    )


def validation_start_index(train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return the ``seq_idx`` of a city's first validation sequence."""
    return expr(f"floor({train_fraction!r}D * sequences)")


def sequence_split(train_fraction: float = TRAIN_FRACTION) -> Column:
    """Label the oldest ``train_fraction`` of a city's sequences ``train`` and the rest ``val``. Other rows get null."""
    split_label = when(
        col("seq_idx") < validation_start_index(train_fraction), "train"
    ).otherwise("val")
    return when(expr("seq_idx >= 0 AND seq_idx < sequences"), split_label)


def split_sequences(
    indexed: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add a ``split`` column that assigns each sequence to training or validation."""
    return indexed.withColumn("split", sequence_split(train_fraction))


def sliding_sequences(features: DataFrame, window_size: int = WINDOW_ROWS) -> DataFrame:
    """Materialize every sequence for external tools, with its feature vectors ``x`` (oldest first) and target ``y``."""
    city_window = cumulative_window()
    vector = col("vector")
    lagged_vectors = [
        lag(vector, offset).over(city_window)
        for offset in range(window_size - 1, -1, -1)
    ]
    indexed = index_sequences(
        features.withColumn("vector", assemble_features()), window_size
    )
    windows = indexed.withColumns(
        {
            "first_date": lag("obs_date", window_size - 1).over(city_window),
            "x": array(*lagged_vectors),
        }
    )
    sequences = split_sequences(windows).filter("split IS NOT NULL")
    return sequences.select(
        "city", "seq_idx", "first_date", "target_date", "split", "x", "y"
    )


def latest_window(features: DataFrame, window_size: int = WINDOW_ROWS) -> DataFrame:
    """Materialize the input for each city's next forecast: its last ``window_size`` rows, including the latest."""
    sorted_rows = sort_array(
        collect_list(struct("obs_date", assemble_features().alias("vector")))
    )
    latest = (
        features.groupBy("city")
        .agg(F.slice(sorted_rows, -window_size, window_size).alias("rows"))
        .filter(size("rows") == window_size)
    )
    date_columns = [
        "rows[0].obs_date AS first_date",
        f"rows[{window_size - 1}].obs_date AS last_date",
    ]
    return latest.selectExpr("city", *date_columns, "rows.vector AS x")


@dataclass(frozen=True)
class FoldPlan:
    """Expanding-window folds, sized as fractions of each city's sequence count.

    The first fold trains on the ``initial`` fraction and each subsequent fold adds ``step``. Every fold validates on
    the next ``validation`` fraction. A fold exists only if its training set is non-empty and its validation range fits.
    """

    initial: float = 0.5
    step: float = 0.1
    validation: float = 0.1

    def __post_init__(self) -> None:
        if not all(
            0 < fraction < 1 for fraction in (self.initial, self.step, self.validation)
        ):
            raise ValueError("the shares of a fold plan must lie between 0 and 1")

    def _length(self, fraction: float) -> str:
        return f"greatest(1, floor({fraction!r}D * sequences))"

    def _train_end(self, fold: int | str) -> str:
        return f"int(floor({self.initial!r}D * sequences) + ({fold} - 1) * {self._length(self.step)})"

    def _val_end(self, fold: int | str) -> str:
        return f"int({self._train_end(fold)} + {self._length(self.validation)})"

    def _covers(self, fold: int, start: int | str, stop: str) -> Column:
        fold_exists = (
            f"{self._train_end(fold)} > 0 AND {self._val_end(fold)} <= sequences"
        )
        return expr(f"{fold_exists} AND seq_idx >= {start} AND seq_idx < {stop}")

    def trains_on(self, fold: int) -> Column:
        """Return whether the row's sequence is in the fold's training set."""
        return self._covers(fold, 0, self._train_end(fold))

    def validates_on(self, fold: int) -> Column:
        """Return whether the row's sequence is in the fold's validation set."""
        return self._covers(fold, self._train_end(fold), self._val_end(fold))

    def last_fold(self) -> Column:
        """Return the last fold number for the row's city, or null if it has no folds."""
        last_fold_sql = (
            f"int((sequences - {self._val_end(1)}) DIV {self._length(self.step)} + 1)"
        )
        return expr(
            f"if({self._val_end(1)} <= sequences AND {self._train_end(last_fold_sql)} > 0, {last_fold_sql}, NULL)"
        )

    def assign(self, indexed: DataFrame) -> DataFrame:
        """Explode each row into one row per ``fold`` of its city, with that fold's ``train_end`` and ``val_end``."""
        folds = indexed.withColumn("fold", explode(sequence(lit(1), self.last_fold())))
        bounds = {
            "train_end": expr(self._train_end("fold")),
            "val_end": expr(self._val_end("fold")),
        }
        return folds.withColumns(bounds).filter("train_end > 0")


def build_walk_forward_folds(
    indexed: DataFrame, plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Return each city's folds, with the dates of their first and last validation targets."""
    validation_rows = plan.assign(indexed).filter(
        "seq_idx >= train_end AND seq_idx < val_end"
    )
    return validation_rows.groupBy("city", "fold", "train_end", "val_end").agg(
        expr("min(target_date) AS val_first_date"),
        expr("max(target_date) AS val_last_date"),
    )


def get_fold_training_rows(
    indexed: DataFrame, plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Return the rows used as inputs or targets by each fold's training sequences."""
    return plan.assign(indexed).filter("seq_idx <= train_end")
