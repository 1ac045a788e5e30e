"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumecast.session import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "a b best block bucket cell component component_id count document draw found grade hash host id judged keep key "
    "keys n n_shingles n_tokens n_words path probability row rule score shard shingle start template tie tokens topic "
    "value vector verdict weight window words"
).split()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def extract_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def words(
    count: int, seed: int, syllables: str = "ba ke di mo lu ran tes vil gor nup"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(count: int, seed: int, **word_options: str) -> str:
    return " ".join(words(count, seed, **word_options))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of document IDs and texts, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
