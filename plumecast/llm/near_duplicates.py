"""Near-duplicate detection using an exact Jaccard self-join over word shingles.

Texts whose parity sketches match on a block share a *bucket*. Candidate pairs within a bucket are filtered by size and
Hamming distance, then verified against their shingle sets; a verified pair is a *link*. No step introduces false
negatives; shingles are compared as 64-bit hashes. Highly similar texts, such as form letters, share many buckets, which
form a *family*. If a family's buckets would generate more pairs than comparing all its members directly, they are
merged into one bucket so that no pair is compared twice.

Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width is a single shingle,
and long texts are never truncated. Null and blank texts have an empty shingle set and match nothing; rows with a null
``doc_id`` also match nothing. Rows that share a ``doc_id`` are treated as one document with the links of all its
texts. Empty input produces empty results. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    nvl,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from plumecast.llm.frames import broadcast_if_small, stored, uniform
from plumecast.llm.parity import (
    SKETCH_WORDS,
    compute_bit_sketches,
    compute_fingerprints,
    generate_join_keys,
    build_shingle_sets,
)
from plumecast.llm.ragged import RaggedArray
from plumecast.llm.sieve import HashPrefilter
from plumecast.llm.words import text_slices
from plumecast.operators.components import connected_components

# A shingle is common if it occurs in this many texts within a slice of this many bytes. Only affects join key choice.
COMMON_TEXTS, COMMON_WITHIN_BYTES = 3, 4 << 20
KEYS_PER_PARTITION = 500_000
# Large buckets are salted into chunks of about this many members for the join.
PIECE_MEMBERS = 256
# Approximate number of probes (members compared with the rest of their bucket) in the first pass, and growth per pass.
FIRST_PROBES, PROBE_GROWTH = 4, 64


def find_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each pass compares a few probes from every bucket with the other members and merges the linked components. Members
    of the same component are never compared again, so the number of comparisons for a large group of near duplicates
    is roughly linear in its size. Passes repeat until no bucket contains more than one component.
    """
    sketch_join = _SketchJoin.prepare(docs, width, threshold)
    exact_duplicates = connected_components(
        sketch_join.membership.selectExpr("doc_id AS a", "representative AS b")
    )
    groups = exact_duplicates.toDF("doc_id", "component")
    members = sketch_join.members
    n_probes = FIRST_PROBES
    while not (
        unresolved := stored(
            _filter_unresolved_buckets(_add_component(members, groups))
        )
    ).isEmpty():
        grouped_members = _assign_comparison_groups(unresolved)
        candidates = stored(_select_probes(grouped_members, n_probes))
        groups = _merge_components(groups, sketch_join.links(candidates))
        completed_probes = candidates.filter("probes").selectExpr(
            "bucket AS group", "doc_id"
        )
        members = grouped_members.join(
            completed_probes, ["group", "doc_id"], "left_anti"
        ).select(sketch_join.members.columns)
        n_probes *= PROBE_GROWTH
    labelled = _add_component(
        sketch_join.profiles.select("doc_id", "n_shingles"), groups
    )
    return labelled.withColumnRenamed("component", "component_id")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets (``a`` < ``b``, ``jaccard``) and each ``doc_id``'s ``representative``.

    Documents with identical shingle sets are represented in the links by their smallest id.
    """
    sketch_join = _SketchJoin.prepare(docs, width, threshold)
    members = _groups_to_buckets(
        _assign_comparison_groups(
            sketch_join.members.withColumn("component", col("doc_id"))
        )
    )
    bucket_sizes = stored(members.groupBy("bucket").agg(count("*").alias("size")))
    return (
        sketch_join.links(
            members.join(bucket_sizes, "bucket").withColumn("probes", lit(True))
        ),
        sketch_join.membership,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate group, breaking ties by text. All columns are preserved."""
    grouped = (
        find_duplicate_groups(docs, width, threshold)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
    )
    duplicates = stored(grouped.count().filter("doc_id != component_id OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    repeated_id_rows = filter_by_ids(
        duplicates.filter("doc_id = component_id").select("doc_id"), "left_semi"
    )
    row = struct("*")
    first_rows = repeated_id_rows.groupBy("doc_id").agg(
        min_by(row, struct("text", to_json(row))).alias("row")
    )
    return filter_by_ids(duplicates.select("doc_id"), "left_anti").union(
        first_rows.select("row.*")
    )


@dataclass(frozen=True)
class _SketchJoin:
    """Materialised tables for the similarity join. ``members`` holds only one representative per distinct set."""

    width: int
    threshold: Fraction
    profiles: DataFrame
    membership: DataFrame
    members: DataFrame
    sketches: DataFrame
    texts: DataFrame

    @classmethod
    def prepare(cls, docs: DataFrame, width: int, min_similarity: float) -> _SketchJoin:
        if width < 1 or not 0 < min_similarity <= 1:
            raise ValueError("expected width >= 1 and 0 < threshold <= 1")
        threshold = Fraction(min_similarity).limit_denominator(1_000_000)
        docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        signatures = stored(_build_signatures(docs, width))
        valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        membership = stored(_group_exact_duplicates(valid_signatures))
        representatives = membership.filter("doc_id = representative").select("doc_id")

        n_keys = (
            valid_signatures.agg(
                F.sum(col("n_shingles") * float(1 / threshold - 1) + 1)
            ).first()[0]
            or 0
        )
        n_partitions = max(
            int(n_keys // KEYS_PER_PARTITION) + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        common_shingles = HashPrefilter.of(
            signatures.select(explode("common").alias("shingle")), "shingle"
        )
        shared_keys = _find_shared_keys(
            docs.filter("doc_id IS NOT NULL"),
            width,
            threshold,
            common_shingles,
            n_partitions,
        )
        buckets = stored(
            _deduplicate_buckets(
                stored(
                    shared_keys.join(representatives, "doc_id", "left_semi").distinct()
                )
            )
        )

        candidate_ids = broadcast_if_small(buckets.select("doc_id").distinct())
        sketches = (
            valid_signatures.join(candidate_ids, "doc_id", "left_semi")
            .select("doc_id", "n_shingles", "sketch")
            .distinct()
        )
        texts = stored(docs.join(candidate_ids, "doc_id", "left_semi").distinct())
        return cls(
            width,
            threshold,
            signatures,
            membership,
            stored(_add_bucket_families(buckets)),
            stored(sketches),
            texts,
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Compare probes with their bucket's members and return linked components ``a`` and ``b`` with ``jaccard``."""
        width, threshold = self.width, self.threshold

        @arrow_udf("shared bigint, total bigint")
        def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            intersection_sizes, union_sizes = [], []
            for rows in text_slices(left_texts):
                left = build_shingle_sets(left_texts[rows], width)
                right = build_shingle_sets(right_texts[rows], width)
                for left_set, right_set in zip(
                    left.lists(), right.lists(), strict=True
                ):
                    intersection_sizes.append(
                        len(np.intersect1d(left_set, right_set, assume_unique=True))
                    )
                    union_sizes.append(
                        len(left_set) + len(right_set) - intersection_sizes[-1]
                    )
            return pa.StructArray.from_arrays(
                list(np.array([intersection_sizes, union_sizes], np.int64)),
                ["shared", "total"],
            )

        pairs = _screened_pairs(members.join(self.sketches, "doc_id"), threshold)
        for side in ("low", "high"):
            pairs = pairs.join(
                self.texts.toDF(f"{side}_id", f"{side}_text"), f"{side}_id"
            )
        overlaps = stored(
            pairs.select(
                "a", "b", compute_overlap("low_text", "high_text").alias("n")
            ).select("a", "b", "n.*")
        )
        matches = overlaps.filter(
            f"shared > 0 AND {threshold.denominator} * shared >= {threshold.numerator} * total"
        )
        return matches.selectExpr("a", "b", "shared / total AS jaccard")


def _build_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Compute each set's size, fingerprint and sketch. A slice's last row also holds its ``common`` shingles."""

    def compute_slice_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, width)
        unique_shingles, counts = np.unique(shingle_sets.values, return_counts=True)
        common = unique_shingles[counts >= COMMON_TEXTS]
        list_columns = [
            compute_fingerprints(shingle_sets),
            compute_bit_sketches(shingle_sets),
            RaggedArray(np.append(np.zeros(len(texts)), len(common)), common),
        ]
        columns = [shingle_sets.sizes, *(column.to_arrow() for column in list_columns)]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "sketch", "common"]
        )

    @arrow_udf(
        "n_shingles bigint, fingerprint array<bigint>, sketch array<bigint>, common array<bigint>"
    )
    def compute_signatures(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, COMMON_WITHIN_BYTES, row_bytes=64 * SKETCH_WORDS)
        return pa.concat_arrays(
            [compute_slice_signatures(texts[rows]) for rows in slices]
        )

    return docs.select("doc_id", compute_signatures("text").alias("profile")).select(
        "doc_id", "profile.*"
    )


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``representative``, the smallest id with the same shingle set."""
    id_ranges = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined = signatures.join(
        stored(id_ranges.filter("first < last")), "fingerprint", "left"
    )
    return joined.select(
        "doc_id", nvl("first", "doc_id").alias("representative")
    ).distinct()


def _find_shared_keys(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    common_shingles: HashPrefilter,
    n_partitions: int,
) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` for join keys shared by multiple rows. Most keys are unique and are dropped.

    Keys are hash-partitioned by ``slot`` and shuffled as arrays. A key that repeats within a batch is sent to its own
    partition only once; its rows are salted per batch, so no partition receives all rows of a hot key. The arrays are
    materialised before the shuffle because a retried task might produce different batch boundaries.
    """

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_id_chunks = []
            for rows in text_slices(batch["text"]):
                row_idx, keys = generate_join_keys(
                    build_shingle_sets(batch["text"][rows], width),
                    threshold,
                    common_shingles,
                )
                key_id_chunks.append(
                    np.stack([keys, batch["doc_id"][rows].to_numpy()[row_idx]])
                )
            keys, ids = np.concatenate(key_id_chunks, axis=1)
            first_idx, duplicate_idx = _find_first_and_duplicate_indices(keys)
            partition_ids = (
                np.concatenate(
                    [keys[first_idx], keys[duplicate_idx] + keys.sum() + ids.sum()]
                )
                % n_partitions
            )
            order = np.argsort(partition_ids, kind="stable")
            sorted_idx = np.concatenate([first_idx, duplicate_idx])[order]
            unique_partition_ids, starts = np.unique(
                partition_ids[order], return_index=True
            )
            list_columns = [
                RaggedArray(
                    np.append(starts, len(sorted_idx)), values[sorted_idx]
                ).to_arrow()
                for values in (keys, ids)
            ]
            yield pa.record_batch(
                [unique_partition_ids, *list_columns], ["slot", "keys", "ids"]
            )

    def filter_shared_keys(partition: pa.Table) -> pa.Table:
        keys = RaggedArray.from_arrow(partition["keys"]).values
        ids = RaggedArray.from_arrow(partition["ids"]).values
        _, duplicate_idx = _find_first_and_duplicate_indices(keys)
        return pa.table({"bucket": keys[duplicate_idx], "doc_id": ids[duplicate_idx]})

    partitioned = stored(
        docs.mapInArrow(
            partition_keys, "slot bigint, keys array<bigint>, ids array<bigint>"
        )
    )
    return partitioned.groupBy("slot").applyInArrow(
        filter_shared_keys, "bucket bigint, doc_id bigint"
    )


def _find_first_and_duplicate_indices(
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of every key, and all indices of keys that occur more than once."""
    _, first_idx, inverse, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    return np.sort(first_idx), np.flatnonzero(counts[inverse] > 1)


def _deduplicate_buckets(bucket_members: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members. Long near duplicates can share thousands of buckets."""
    bucket_signatures = bucket_members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("first"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    unique_buckets = (
        bucket_signatures.filter("size > 1")
        .groupBy("size", "first", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return bucket_members.join(unique_buckets, "bucket", "left_semi")


def _add_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "doc_id", "left").withColumn(
        "component", nvl("component", "doc_id")
    )


def _add_bucket_families(bucket_members: DataFrame) -> DataFrame:
    """Add each bucket's ``family``, the smallest id that shares any bucket with one of its members."""

    def propagate_min_label(df: DataFrame, key_col: str) -> DataFrame:
        return bucket_members.join(
            stored(df.groupBy(key_col).agg(F.min("family").alias("family"))), key_col
        )

    return reduce(
        propagate_min_label,
        ["bucket", "doc_id", "bucket"],
        bucket_members.withColumn("family", col("doc_id")),
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component."""
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(component) < max(component) AS is_mixed"))
        .filter("is_mixed")
    )
    return members.join(stored(unresolved_buckets), "bucket", "left_semi")


def _assign_comparison_groups(members: DataFrame) -> DataFrame:
    """Add each member's comparison ``group``: its family if that generates fewer pairs, otherwise its bucket."""

    def count_pairs(df: DataFrame) -> DataFrame:
        component_sizes = (
            df.groupBy("family", "bucket", "component")
            .count()
            .groupBy("family", "bucket")
        )
        return component_sizes.agg(
            expr("pow(sum(count), 2) - sum(pow(count, 2)) AS pairs")
        )

    family_pairs = count_pairs(
        members.selectExpr(
            "family", "family AS bucket", "component", "doc_id"
        ).distinct()
    )
    pair_savings = (
        count_pairs(members)
        .union(family_pairs.withColumn("pairs", -col("pairs")))
        .groupBy("family")
        .sum("pairs")
    )
    merged_families = stored(
        pair_savings.filter("`sum(pairs)` > 0").selectExpr(
            "family", "xxhash64(family) AS group"
        )
    )
    return members.join(
        broadcast_if_small(merged_families), "family", "left"
    ).withColumn("group", nvl("group", "bucket"))


def _groups_to_buckets(grouped_members: DataFrame) -> DataFrame:
    return grouped_members.selectExpr(
        "group AS bucket", "doc_id", "component"
    ).distinct()


def _select_probes(grouped_members: DataFrame, n_probes: int) -> DataFrame:
    """Convert groups to buckets and flag about ``n_probes`` members outside each largest component as ``probes``."""
    members = stored(_groups_to_buckets(grouped_members))
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = F.max(struct("count", "component")).alias("main")
    joined = members.join(
        stored(
            component_sizes.groupBy("bucket").agg(
                F.sum("count").alias("size"), largest_component
            )
        ),
        "bucket",
    )
    is_sampled = uniform("doc_id") * expr("size - main.count") < n_probes
    return joined.withColumn(
        "probes", expr("component != main.component") & is_sampled
    ).drop("main")


def _meetings(members: DataFrame) -> DataFrame:
    """Join each probe ``p`` to every member ``m`` of another component in its bucket. Probe pairs appear only once."""
    n_salts = ceil(col("size") / PIECE_MEMBERS)
    probes = members.filter("probes").withColumn(
        "piece", explode(sequence(lit(0), n_salts - 1))
    )
    salted_members = members.withColumn("piece", pmod(xxhash64("doc_id"), n_salts))
    condition = expr("""
        p.bucket = m.bucket AND p.piece = m.piece AND p.component != m.component
        AND (NOT m.probes OR p.doc_id < m.doc_id)
    """)
    return probes.alias("p").join(salted_members.alias("m"), condition)


def _screened_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that pass the size and Hamming distance filters, which Spark pushes into the join."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    hamming = " + ".join(
        f"bit_count(p.sketch[{word}] ^ m.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    pairs = _meetings(members).filter(f"""
        {denominator} * least(p.n_shingles, m.n_shingles) >= {numerator} * greatest(p.n_shingles, m.n_shingles)
        AND {denominator + numerator}L * ({hamming}) <= {denominator - numerator} * (p.n_shingles + m.n_shingles)
    """)
    return pairs.selectExpr(
        "least(p.doc_id, m.doc_id) AS low_id",
        "greatest(p.doc_id, m.doc_id) AS high_id",
        "least(p.component, m.component) AS a",
        "greatest(p.component, m.component) AS b",
    ).distinct()


def _merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components in ``groups`` that ``links`` connect. A component's smallest id needs no row of its own."""
    merged = connected_components(links)
    with_roots = groups.join(merged.toDF("component", "root"), "component", "left")
    return stored(
        with_roots.selectExpr("doc_id", "coalesce(root, component) AS component").union(
            merged
        )
    )
