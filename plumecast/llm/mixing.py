"""Sample a corpus to match several target marginal distributions at once, without Python on the executors.

Documents are aggregated into *cells*, one per combination of margin values. Iterative proportional fitting (raking;
Deming and Stephan, 1940) rescales the cells' token weights one margin at a time until all margins meet their targets.
Each document is then sampled with its cell's probability. Only cells are shuffled, so a hot source causes no skew.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    element_at,
    exp,
    inline,
    least,
    lit,
    ln,
    nvl,
    regexp_count,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plumecast.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    stored,
    uniform,
    get_unique_column_name,
)
from plumecast.llm.topics import TopicModel

# A fully sampled cell's weight keeps growing while its margin is below target; this cap keeps it finite.
_MAX_WEIGHT = 1e9
_CELLS_PER_TASK = 100_000
# Thresholds on the ratio of successive errors: above the first, convergence is slow; above the second, it has stalled.
_SLOW, _STUCK = 0.75, 0.995


def word_count(text: Column) -> Column:
    """Count whitespace-separated words as a proxy for tokens. Null counts as zero."""
    return regexp_count(nvl(text, lit("")), lit(r"\S+")).cast("bigint")


@dataclass(frozen=True)
class MarginalTarget:
    """A document attribute and the target distribution of tokens over its values.

    ``shares`` maps each value (a string or ``None``) to a weight on any scale; unlisted values are not sampled.
    Without it, values up to the typical size keep their proportions, and larger ones scale with their token count
    raised to ``exponent``. The typical size is the token-weighted geometric mean, which is robust to rare values.
    Shares are relative to the whole mix, or to each value of the earlier margin named by ``within``.
    """

    value: Column
    shares: Mapping[str | None, float] | None = None
    exponent: float = 0.7
    within: str | None = None

    def claim(self, value: Column, tokens: Column, typical_size: Column) -> Column:
        """Return the unnormalised target share of a value."""
        raw_share = when(tokens == 0, 0.0)
        if self.shares is None:
            return raw_share.otherwise(
                least(
                    tokens, typical_size * F.pow(tokens / typical_size, self.exponent)
                )
            )
        for category, share in self.shares.items():
            if share < 0:
                raise ValueError(f"the share of {category} is negative")
            raw_share = raw_share.when(value.eqNullSafe(category), float(share))
        return raw_share.otherwise(0.0)


def get_default_marginals() -> dict[str, MarginalTarget]:
    """Return margins that downweight large sources, large languages and the large topics within each language."""
    return {
        "source": MarginalTarget(col("source")),
        "lang": MarginalTarget(col("lang")),
        "topic": MarginalTarget(col("topic"), within="lang"),
    }


@dataclass(frozen=True)
class SamplingPlan:
    """Calibrated sampling probabilities for a set of documents.

    ``cells`` lists each ``cell`` with its ``tokens`` and sampling ``probability``. ``shares`` lists each ``margin``
    and ``value`` with its ``target`` and ``achieved`` token shares. Sampling is deterministic given the seed,
    ``doc_id`` and ``text``, so duplicate rows are kept or dropped together.
    """

    cells: DataFrame
    shares: DataFrame
    _documents: DataFrame
    _cell: Column
    _topics: TopicModel | None

    def decisions(self, seed: int = 0) -> DataFrame:
        """Return each row's ``doc_id``, margin values, ``n_tokens``, ``probability`` and ``kept`` flag."""
        is_kept = (uniform(lit(seed), "identity") < col("probability")).alias("kept")
        joined = self._documents.join(broadcast_if_small(self.cells), "cell")
        return joined.select("doc_id", "cell.*", "n_tokens", "probability", is_kept)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows of ``docs`` with all their columns."""
        cell_col = get_unique_column_name(docs, "cell")
        prob_col = get_unique_column_name(docs, "probability")
        cells = broadcast_if_small(
            self.cells.select("cell", "probability").toDF(cell_col, prob_col)
        )
        labelled, temp_cols = (
            (self._topics.label(docs), ["topic"]) if self._topics else (docs, [])
        )
        joined = labelled.withColumn(cell_col, self._cell).join(cells, cell_col)
        return joined.filter(uniform(lit(seed), _document_hash()) < col(prob_col)).drop(
            cell_col, prob_col, *temp_cols
        )


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def rake(
    docs: DataFrame,
    margins: Mapping[str, MarginalTarget] | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
    max_reduction: float = 0.5,
) -> SamplingPlan:
    """Fit sampling probabilities that meet ``margins`` while keeping as many ``tokens`` (default: words) as possible.

    Sampling is without replacement, so the scarcest value bounds the total. If the margins are jointly infeasible at
    that total, it is reduced until they are feasible, by at most the fraction ``max_reduction``; if that is not enough,
    the original total is used. Setting ``budget`` instead fixes the total as a fraction of all tokens. A cell with too
    few tokens is fully sampled and the other cells compensate. A warning is issued if a target's relative error still
    exceeds ``tolerance``. The default margins use the ``topic`` column; if it is missing, topics are derived by
    clustering the texts.

    Null is treated as a regular margin value. Null and empty texts have zero weight and are sampled like the rest of
    their cell; a value with no tokens is kept in full. Texts are never truncated, either when counted or when sampled.
    Duplicate rows each contribute their tokens. Empty input produces no cells. Other columns are ignored.
    """
    if budget is not None and not 0 < budget <= 1:
        raise ValueError("expected 0 < budget <= 1")
    tokens = word_count(col("text")) if tokens is None else nvl(tokens, lit(0))
    doc_cols = ["doc_id", _document_hash().alias("identity"), tokens.alias("n_tokens")]
    topic_model = None
    if not margins and get_unique_column_name(docs, "topic") == "topic":
        topic_model, docs = TopicModel.fit(
            docs.select(*doc_cols, "source", "lang", "text")
        )
        doc_cols = ["doc_id", "identity", "n_tokens"]
    margins = margins or get_default_marginals()
    cell = struct(
        *[margin.value.cast("string").alias(name) for name, margin in margins.items()]
    )
    documents = stored(docs.select(*doc_cols, cell.alias("cell")))
    cell_tokens = stored(
        documents.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
    )
    n_cells, corpus_tokens = cell_tokens.agg(
        count("*"), nvl(F.sum("tokens"), lit(0))
    ).first()

    solver = _RakingSolver(margins, n_cells)
    cells = solver.with_targets(cell_tokens)
    (max_total,) = (
        solver.totals(cells)
        .agg(nvl(F.min(try_divide("expected", "target")), lit(0)))
        .first()
    )
    total = max_total if budget is None else budget * corpus_tokens
    cells = solver.fit(
        cells,
        total,
        total * (1 - max_reduction) if budget is None else total,
        tolerance,
        max_sweeps,
    )

    (sampled_tokens,) = cells.agg(
        F.sum(col("tokens") * _sampling_probability())
    ).first()
    shares = (
        solver.totals(cells)
        .withColumn("achieved", col("expected") / (sampled_tokens or 1))
        .drop("expected", "is_short")
    )
    relative_error = F.abs(try_divide("achieved", "target") - 1)
    if (
        worst := shares.filter(relative_error > 2 * tolerance)
        .orderBy(relative_error.desc())
        .first()
    ):
        detail = f"{worst.margin} {worst.value} gets {worst.achieved:.2%} of the mix instead of {worst.target:.2%}"
        warnings.warn(f"the targets cannot all be met: {detail}", stacklevel=2)
    return SamplingPlan(
        cells.select("cell", "tokens", _sampling_probability().alias("probability")),
        shares,
        documents,
        cell,
        topic_model,
    )


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


@dataclass(frozen=True)
class _RakingSolver:
    """Iterative proportional fitting to ``margins``, with partitioning and joins sized for ``n_cells`` rows."""

    margins: Mapping[str, MarginalTarget]
    n_cells: int

    def with_targets(self, cell_tokens: DataFrame) -> DataFrame:
        """Initialise each cell's ``weight`` to 1 and add a target share column for each margin."""
        cells = self._gathered(cell_tokens).withColumn("weight", lit(1.0))
        tokens = col("tokens")
        for name, margin in self.margins.items():
            parent_share = F.max(
                f"target_{margin.within}" if margin.within else lit(1.0)
            ).alias("whole")
            value_totals = cells.groupBy(self._value(name).alias("value")).agg(
                F.sum(tokens).alias("tokens"), parent_share
            )
            parent_key = F.slice("value", 1, size("value") - 1)
            typical_size = exp(
                try_divide(F.sum(tokens * ln(tokens)), F.sum(tokens))
            ).alias("typical")
            raw_share = margin.claim(element_at("value", -1), tokens, col("typical"))
            raw_shares = self._with_sum(
                value_totals, parent_key, typical_size
            ).withColumn("claim", raw_share)
            target = nvl(
                try_divide(col("whole") * col("claim"), "claims"), lit(0.0)
            ).alias(f"target_{name}")
            targets = self._with_sum(
                raw_shares, parent_key, F.sum("claim").alias("claims")
            ).select("value", target)
            cells = self._cut(
                self._attach(
                    cells, self._value(name), targets.withColumnRenamed("value", "key")
                )
            )
        return cells

    def totals(self, cells: DataFrame) -> DataFrame:
        """Aggregate by ``margin``, ``value`` and ``target``: ``expected`` tokens and ``is_short`` (any weight > 1)."""

        def margin_struct(name: str) -> Column:
            target = col(f"target_{name}").alias("target")
            return struct(
                lit(name).alias("margin"), self._value(name).alias("value"), target
            )

        exploded = cells.select(
            "tokens", "weight", inline(array(*map(margin_struct, self.margins)))
        )
        by_value = exploded.groupBy("margin", "value", "target")
        return by_value.agg(self._expected(), (F.max("weight") > 1).alias("is_short"))

    def fit(
        self,
        cells: DataFrame,
        total: float,
        min_total: float,
        tolerance: float,
        max_sweeps: int,
    ) -> DataFrame:
        """Iterate until all margins converge at ``total`` tokens, backing off to ``min_total`` if cells saturate."""
        max_error, fallback_cells = math.inf, None
        for _ in range(max_sweeps):
            for name in self.margins:
                cells = self._rescale(cells, name, total)
            cells, prev_error = self._cut(cells), max_error
            relative_error = F.abs(try_divide("expected", col("target") * total) - 1)
            max_error, is_saturated = (
                self.totals(cells)
                .agg(nvl(F.max(relative_error), lit(0)), F.max("is_short"))
                .first()
            )
            if max_error <= tolerance:
                return cells
            if is_saturated and max_error > _SLOW * prev_error and total > min_total:
                fallback_cells = cells if fallback_cells is None else fallback_cells
                total = max(min_total, total * (1 - max(max_error, 5 * tolerance)))
                max_error = math.inf
                cells = cells.withColumn("weight", _sampling_probability())
            elif max_error > _STUCK * prev_error:
                break
        return cells if fallback_cells is None else fallback_cells

    def _value(self, name: str) -> Column:
        """Return a cell's value for a margin as an array, prefixed with the values of its parent margins."""
        leaf_value = array(col("cell")[name])
        parent = self.margins[name].within
        return concat(self._value(parent), leaf_value) if parent else leaf_value

    def _expected(self) -> Column:
        return F.sum(col("tokens") * _sampling_probability()).alias("expected")

    def _rescale(self, cells: DataFrame, name: str, total: float) -> DataFrame:
        """Scale the weights so that one margin meets its targets."""
        factor = nvl(try_divide(col(f"target_{name}") * total, "expected"), lit(1.0))
        weight = least(col("weight") * factor, lit(_MAX_WEIGHT))
        return (
            self._with_sum(cells, self._value(name), self._expected())
            .withColumn("weight", weight)
            .drop("expected")
        )

    def _with_sum(self, df: DataFrame, key: Column, agg_expr: Column) -> DataFrame:
        return self._attach(df, key, df.groupBy(key.alias("key")).agg(agg_expr))

    def _attach(self, df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
        right_df = (
            broadcast(lookup_df) if self.n_cells <= MAX_BROADCAST_ROWS else lookup_df
        )
        return df.withColumn("key", key).join(right_df, "key").drop("key")

    def _gathered(self, cells: DataFrame) -> DataFrame:
        """Coalesce to as few partitions as the cells need. With a single partition, a sweep needs no shuffle."""
        return cells.coalesce(1 + self.n_cells // _CELLS_PER_TASK)

    def _cut(self, cells: DataFrame) -> DataFrame:
        """Truncate lineage by writing a table; a checkpoint keeps the size estimate, which every self-join squares."""
        return self._gathered(stored(self._gathered(cells)))
