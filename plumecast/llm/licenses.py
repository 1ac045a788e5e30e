"""Find licence statements by diagonal voting, with built-in functions only.

Every word k-gram of a document that also stands in a template votes for a *diagonal*: its place in the document less
its place in the template. A verbatim copy puts all votes on one diagonal; each added or dropped word moves the rest to
a neighbouring one. The texts are read once, and only votes and word counts leave that scan.

Words are runs of letters, digits and characters beyond ASCII, compared without case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expr,
    flatten,
    lag,
    least,
    lit,
    lower,
    nvl,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from plumecast.llm.frames import document_key, create_literal_df, stored
from plumecast.llm.license_templates import TEMPLATES, LicenseTemplate

# Java tests characters that are listed one by one with a table, and ranges with a chain of calls that is far slower.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words`` and its ``matches`` in text order.

    A match has ``first_word`` and ``last_word`` (from 0), the template's ``name`` and ``label``, and as ``score`` the
    share of the template's words that it holds. Diagonals up to ``max_shift`` words apart make one match, but every
    verbatim copy is a match of its own, also where copies overlap. Where several templates match the very same span,
    it goes to the one with the highest score, and then to the longest.

    Null and empty texts have no words and no matches. Every row is judged by its own whole text, also if its id is
    null or repeated. An empty table gives an empty result. Other columns are ignored.
    """
    listed = create_literal_df(
        docs.sparkSession,
        templates,
        "name string, label string, text string, min_score double",
    )
    wordings = listed.withColumn("words", _tokenize_text()).selectExpr(
        "struct(name, label, min_score, size(words) AS length) AS template", "words"
    )
    shortest = wordings.agg(F.min("template.length")).first()[0]
    if not shortest or gram < 1:
        raise ValueError(
            "expected templates that all have words, and grams of at least one word"
        )
    texts = docs.select(
        document_key().alias("document"), _tokenize_text().alias("words")
    )
    scanned = stored(_find_ngram_hits(texts, wordings, gram, min(gram, shortest)))
    bands = _merge_diagonals(scanned.filter("word >= 0"), gram, max_shift)
    matches = (
        _verify_bands(bands, gram)
        .groupBy("document")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    counted = scanned.filter("word < 0").select("document", "n_words")
    return counted.join(matches, "document", "left").selectExpr(
        "document.doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(nvl("text", lit(""))), lit(_WORD_PATTERN), 0)


def _explode_ngrams(rows: DataFrame, owner: str, width: int, hashed: int) -> DataFrame:
    """The ``width`` words from every ``place`` on, null beyond the end, with a hash of the first ``hashed`` of them.

    Every row also has one gram of nulls at the place -1, which matches nothing.
    """
    shifted = [
        F.slice("words", step + 1, size("words")).alias(f"w{step}")
        for step in range(width)
    ]
    numbered = posexplode(array_prepend(arrays_zip(*shifted), None)).alias(
        "number", "gram"
    )
    grams = rows.withColumn("n_words", size("words").cast("bigint")).select(
        owner, "n_words", numbered
    )
    key = xxhash64(*[f"gram.w{step}" for step in range(hashed)])
    return grams.withColumns({"place": col("number") - 1, "hash": key})


def _find_ngram_hits(
    texts: DataFrame, wordings: DataFrame, width: int, hashed: int
) -> DataFrame:
    """Each ``word`` of a document at which the gram at a template's ``place`` stands, and every document's word -1.

    The hash covers no more words than the shortest template has, so one join serves templates of all lengths.
    """
    expected = _explode_ngrams(wordings, "template", width, hashed).filter(
        f"place BETWEEN 0 AND greatest(n_words - {width}, 0)"
    )
    same = [
        f"(t.gram.w{step} IS NULL OR t.gram.w{step} = d.gram.w{step})"
        for step in range(width)
    ]
    condition = expr(" AND ".join(["d.hash = t.hash", *same]))
    found = _explode_ngrams(texts, "document", width, hashed).alias("d")
    # The templates are a list in the caller's code; they do not grow with the corpus.
    voting = found.join(broadcast(expected.alias("t")), condition, "left").filter(
        "t.place IS NOT NULL OR d.place < 0"
    )
    return voting.selectExpr(
        "document", "d.n_words", "template", "d.place AS word", "t.place"
    )


def _merge_diagonals(votes: DataFrame, width: int, max_shift: int) -> DataFrame:
    """The votes of each band of neighbouring diagonals, in text order."""
    diagonals = votes.groupBy(
        "document", "template", expr("word - place AS diagonal")
    ).agg(collect_set(struct("word", "place")).alias("votes"))
    marked = diagonals.withColumn(
        "verbatim", size("votes") > col("template.length") - width
    )
    along = Window.partitionBy("document", "template", "verbatim").orderBy("diagonal")
    continues = ~col("verbatim") & (
        col("diagonal") - lag("diagonal").over(along) <= max_shift
    )
    banded = (
        marked.repartition("document")
        .withColumn("opens", ~nvl(continues, lit(False)))
        .withColumn("band", count_if("opens").over(along))
    )
    return banded.groupBy("document", "template", "verbatim", "band").agg(
        sort_array(flatten(collect_list("votes"))).alias("votes")
    )


def _verify_bands(bands: DataFrame, width: int) -> DataFrame:
    """Walk along each band and count the words that advance in both the document and the template."""
    step = least(lit(width), col("template.length"))

    def advance(seen: Column, vote: Column) -> Column:
        word = vote["word"] + step
        place = vote["place"] + step
        gain = least(step, word - seen["word"], place - seen["place"])
        moved = struct(
            word.alias("word"),
            place.alias("place"),
            (seen["matched"] + gain).alias("matched"),
        )
        return when(gain > 0, moved).otherwise(seen)

    start = expr("named_struct('word', 0, 'place', 0, 'matched', 0)")
    walked = bands.withColumn("walk", aggregate("votes", start, advance))
    scored = walked.withColumn("score", expr("walk.matched / template.length"))
    rivals = Window.partitionBy("document", expr("votes[0].word"), "walk.word")
    rank = F.rank().over(rivals.orderBy(desc("score"), desc("template.length")))
    ranked = scored.filter("score >= template.min_score").withColumn("rank", rank)
    return ranked.filter("rank = 1").selectExpr(
        "document",
        "struct(bigint(votes[0].word) AS first_word, walk.word - 1L AS last_word, template.name, template.label, score)"
        " AS match",
    )
