"""Vector operations on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    exp,
    lit,
    size,
    struct,
    transform,
    zip_with,
)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def softmax(scores: Column) -> Column:
    """Compute the softmax of an array. The maximum score is subtracted first to avoid overflow."""
    length = size(scores)
    exps = zip_with(
        scores,
        array_repeat(array_max(scores), length),
        lambda x, max_score: exp(x - max_score),
    )
    return zip_with(
        exps, array_repeat(_array_sum(exps), length), lambda x, total: x / total
    )


def attention_pool(states: Column, query: Column) -> Column:
    """Apply attention pooling to a vector sequence, returning a struct of per-step ``weights`` and the ``context``."""
    weights = softmax(transform(states, lambda state: dot(state, query)))
    weighted_states = zip_with(
        states, weights, lambda state, weight: transform(state, lambda x: x * weight)
    )
    zeros = array_repeat(lit(0.0), size(query))
    context = aggregate(
        weighted_states,
        zeros,
        lambda acc, state: zip_with(acc, state, lambda a, b: a + b),
    )
    return struct(weights.alias("weights"), context.alias("context"))
