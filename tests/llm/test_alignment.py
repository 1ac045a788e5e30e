import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plumecast.llm import alignment, tokenizer_pair
from plumecast.llm.alignment import Alignment
from plumecast.llm.queries import (
    ALIGNED_TOKENIZERS,
    token_alignments,
    resolve_tokenizer_path,
)
from plumecast.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpus import documents, prose

WHITESPACE = " \n\t\r\x1c\x85\xa0᠎  　"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE,
    *"\0.'1aé我я😀▁�",
    "  ",
    "'s",
    " the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


def get_tokenizer_files():
    return [resolve_tokenizer_path(name) for name in ALIGNED_TOKENIZERS]


@cache
def tokenizers():
    a = Tokenizer.from_file(get_tokenizer_files()[0])
    b = SentencePieceProcessor(model_file=get_tokenizer_files()[1])
    a.encode_special_tokens = True
    return (
        a,
        b,
        TokenizerPair(
            Path(get_tokenizer_files()[0]).read_text("utf-8"),
            Path(get_tokenizer_files()[1]).read_bytes(),
        ),
    )


def reference_encode(text):
    """Return the token IDs and byte lengths from both tokenizers. Byte-level tokens have one character per byte."""
    a, b, _ = tokenizers()
    a_encoding = a.encode(f" {text or ''}", add_special_tokens=False)
    b_ids = b.encode(text or "")
    pieces = [(b.is_byte(token_id), b.id_to_piece(token_id)) for token_id in b_ids]
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], [], []
    return (
        a_encoding.ids,
        b_ids,
        list(map(len, a_encoding.tokens)),
        list(map(len, piece_bytes)),
    )


def align_by_hand(text):
    """Build a reference alignment: split groups at shared token boundaries and link tokens that share a byte."""
    a_ids, b_ids, *lengths = reference_encode(text)
    a_ends, b_ends = (
        {end: index for index, end in enumerate(accumulate(side, initial=0))}
        for side in lengths
    )
    boundaries = [
        (a_ends[end], b_ends[end]) for end in sorted(a_ends.keys() & b_ends.keys())
    ]
    byte_to_token = [
        [index for index, length in enumerate(side) for _ in range(length)]
        for side in lengths
    ]
    return a_ids, b_ids, boundaries, sorted(set(zip(*byte_to_token, strict=True)))


def reference_agreement(rows):
    alignments = [align_by_hand(text) for _, text in rows]
    pairs_by_doc = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for a_ids, b_ids, _, links in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a_ids, b_ids, boundaries, _), pairs in zip(
        rows, alignments, pairs_by_doc, strict=True
    ):
        groups = [
            (a_ids[a:next_a], b_ids[b:next_b])
            for (a, b), (next_a, next_b) in pairwise(boundaries)
        ]
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        count_sum = sum(map(counts.get, pairs))
        yield doc_id, len(a_ids), len(b_ids), len(groups), len(
            pairs
        ), n_best, count_sum, serialized_groups


def test_sample_matches_reference_alignment(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    expected = [
        (*rest, text and hashlib.sha256(text.encode()).hexdigest())
        for *rest, text in reference_agreement(rows)
    ]
    actual = token_alignments(spark, sample_dir)
    assert actual.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    pair = tokenizers()[2]
    assert pair.by_word
    ((a, b),) = pair.encode(pa.array(texts, pa.string()))
    actual = zip(a.to_arrow().to_pylist(), b.to_arrow().to_pylist(), strict=True)
    assert list(actual) == [reference_encode(text)[:2] for text in texts]


def test_slicing_a_batch_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "CUT_BYTES", 2000)
    texts = [f"{prose(i * 9, i)} ça" if i % 5 else "" for i in range(30)]
    actual = [
        ids
        for a, _ in tokenizers()[2].encode(pa.array(texts))
        for ids in a.to_arrow().to_pylist()
    ]
    assert actual == [reference_encode(text)[0] for text in texts]


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    lowercase_config = (
        Path(get_tokenizer_files()[0])
        .read_text("utf-8")
        .replace('"normalizer":null', '"normalizer":{"type":"Lowercase"}')
    )
    lowercase_config = lowercase_config.replace(
        '"normalizer": null', '"normalizer": {"type": "Lowercase"}'
    )
    pair = TokenizerPair(lowercase_config, Path(get_tokenizer_files()[1]).read_bytes())
    ((a, _),) = pair.encode(pa.array(["as it was", "Not as it was"]))
    assert not pair.by_word and a.to_arrow().to_pylist() == [
        reference_encode("as it was")[0],
        [],
    ]


def test_document_groups_and_links_match_reference(spark):
    texts = ["Unbelievably tokenized 我们 😀 text.", None, prose(300, 1), "a"]
    actual = (
        Alignment.of(documents(spark, enumerate(texts)), *get_tokenizer_files())
        .documents()
        .orderBy("doc_id")
        .collect()
    )
    for row, (a_ids, b_ids, boundaries, links) in zip(
        actual, map(align_by_hand, texts), strict=True
    ):
        assert (row.a_ids, row.b_ids, row.groups, row.links) == (
            a_ids,
            b_ids,
            boundaries[:-1],
            links,
        )


@pytest.mark.parametrize("most_to_broadcast", [10**6, 20, 0])
def test_handles_edge_case_rows(spark, monkeypatch, most_to_broadcast):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", most_to_broadcast)
    texts = [
        None,
        "",
        " ",
        "end ",
        "lost ▁ piece",
        "".join(EDGE_CASE_FRAGMENTS).replace("▁", ""),
        "x" * 3000,
        prose(150_000, 0),
    ]
    rows = [
        *enumerate(texts),
        (None, prose(40, 1)),
        (20, prose(40, 2)),
        (20, prose(40, 2)),
        (20, prose(40, 3)),
    ]
    actual = Alignment.of(documents(spark, rows), *get_tokenizer_files()).agreement()
    assert Counter(map(tuple, actual.collect())) == Counter(reference_agreement(rows))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    aligned = Alignment.of(documents(spark, rows), *get_tokenizer_files())
    assert aligned.pairs.isEmpty()
    assert list(map(tuple, aligned.agreement().collect())) == list(
        reference_agreement(rows)
    )
