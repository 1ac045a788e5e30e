"""Encode the same bytes with two tokenizers: A, a byte-level BPE, and B, a SentencePiece model.

B adds a prefix space automatically, so one is prepended for A and both decode to a space followed by the text. If
neither tokenizer can merge a word with the following space, texts are split at those spaces and each distinct word in a
slice is encoded only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plumecast.llm.ragged import RaggedArray, sizes_to_offsets
from plumecast.llm.words import SPACE, text_slices

# Bytes of text to split at once. Larger slices deduplicate more words, but splitting uses 10x this much memory.
CUT_BYTES = 10 << 20

_WORDS_PER_RUN = 64
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# True for bytes that never end a UTF-8 whitespace character. A space after one of these always starts a new word.
_IS_WORD_END_BYTE = ~np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


class TokenizerPair:
    """Tokenizers A and B, loaded from their file contents. ``a_bytes`` and ``b_bytes`` map token ids to bytes."""

    def __init__(self, byte_level_json: str, sentencepiece_model: bytes) -> None:
        self._a = Tokenizer.from_str(byte_level_json)
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        alphabet = _byte_level_alphabet()
        tokenizer_b = self._b
        a_tokens = [
            self._a.id_to_token(token_id) or ""
            for token_id in range(max(self._a.get_vocab().values()) + 1)
        ]
        a_bytes = [
            (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= {*token}
                else token.encode()
            )
            for token in a_tokens
        ]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if tokenizer_b.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(
                map(tokenizer_b.id_to_piece, range(tokenizer_b.get_piece_size()))
            )
        ]
        self.a_bytes = pa.array(a_bytes, pa.binary())
        self.b_bytes = pa.array(b_bytes, pa.binary())
        spans_words = any(re.search(b"[^ ] ", piece) for piece in b_bytes)
        self.by_word = (
            _is_plain_byte_level(json.loads(byte_level_json)) and not spans_words
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[RaggedArray, RaggedArray]]:
        """Yield the A and B token ids of ``texts`` in input order, one slice at a time.

        A text that is null or empty, or does not round-trip through both tokenizers, gets no ids on either side.
        """
        for chunk in text_slices(texts, CUT_BYTES):
            word_indices, unique_words = self._cut(texts[chunk])
            a_ids, b_ids = self._a_ids(unique_words), _encode_texts(
                unique_words, self._b_lists
            )
            is_lossless = _check_round_trip(
                a_ids, self.a_bytes, unique_words
            ) & _check_round_trip(b_ids, self.b_bytes, unique_words)
            for rows in text_slices(texts[chunk]):
                row_words = word_indices.take(np.arange(rows.start, rows.stop))
                is_valid = (
                    np.diff(
                        sizes_to_offsets(~is_lossless[row_words.values])[
                            row_words.offsets
                        ]
                    )
                    == 0
                )
                valid_words, row_offsets = row_words.values[
                    np.repeat(is_valid, row_words.sizes)
                ], sizes_to_offsets(row_words.sizes * is_valid)
                yield tuple(
                    RaggedArray(ids.offsets[row_offsets], ids.values)
                    for ids in (a_ids.take(valid_words), b_ids.take(valid_words))
                )

    def _cut(self, texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
        """Split texts into words and dictionary-encode them, returning per-text indices and the distinct words.

        Every word consists of its leading space and at least one more byte.
        """
        prefixes = pc.binary_repeat(" ", pc.sign(pc.binary_length(texts)))
        prefixed = pc.binary_join_element_wise(prefixes, texts, "").fill_null("")
        offsets = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1])
        is_word_start = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_word_start[1:-1] = (data[1:] == SPACE) & _IS_WORD_END_BYTE[data[:-1]]
            is_word_start[offsets - 1] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        encoded = _to_string_array(
            word_offsets, prefixed.buffers()[2]
        ).dictionary_encode()
        return (
            RaggedArray(
                np.searchsorted(word_offsets, offsets), encoded.indices.to_numpy()
            ),
            encoded.dictionary,
        )

    def _a_ids(self, words: pa.Array) -> RaggedArray:
        """Encode words with A, concatenating them to amortize call overhead and splitting the ids by byte offset."""
        if not self.by_word:
            return _encode_texts(words, self._a_lists)
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        data = words.buffers()[2]
        is_run_boundary = np.append(
            True, ~_IS_WORD_END_BYTE[np.frombuffer(data, np.uint8)[offsets[1:] - 1]]
        )
        is_run_boundary[::_WORDS_PER_RUN] = is_run_boundary[-1] = True
        ids = _encode_texts(
            _to_string_array(offsets[is_run_boundary], data), self._a_lists
        ).values
        return RaggedArray(
            np.searchsorted(
                sizes_to_offsets(pc.binary_length(self.a_bytes).to_numpy()[ids]),
                offsets,
            ),
            ids,
        )

    def _a_lists(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _b_lists(self, texts: list[str]) -> list[list[int]]:
        return self._b.encode([text[1:] for text in texts], num_threads=1)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether a tokenizer's only preprocessing is splitting on the standard byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_standard
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _to_string_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), data
    )


def _encode_texts(
    texts: pa.Array, encode: Callable[[list[str]], Sequence[Sequence[int]]]
) -> RaggedArray:
    sizes, ids = [], [np.empty(0, np.int32)]
    for rows in text_slices(texts) if len(texts) else ():
        id_lists = encode(texts[rows].to_pylist())
        sizes.extend(map(len, id_lists))
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
    return RaggedArray(sizes_to_offsets(sizes), np.concatenate(ids))


def _check_round_trip(
    ids: RaggedArray, token_bytes: pa.Array, texts: pa.Array
) -> np.ndarray:
    """Return a mask of the id lists that decode to exactly the bytes of their text."""
    tokens = pa.ListArray.from_arrays(
        ids.offsets.astype(np.int32), token_bytes.take(ids.values)
    )
    return pc.equal(pc.binary_join(tokens, b""), texts.cast(pa.binary())).to_numpy(
        zero_copy_only=False
    )
