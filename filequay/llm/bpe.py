"""Byte-pair encoding and decoding, with merges vectorized in numpy.

The distinct words in a batch of texts are stored in one flat symbol array. Ranks of adjacent pairs
are looked up by binary search over the sorted pair keys, and each round merges the lowest-ranked
pair of every word at once. Finished words are removed from the array, and only pairs next to a
merge are looked up again. Words are first split between bytes that no merge joins, so even a very
long word needs few rounds. The ids match the ``tokenizers`` library without added special tokens.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce

from filequay.llm.texts import (
    to_list_array,
    column,
    offsets_of,
    concat_ranges,
    text_of,
    with_computed_columns,
)
from filequay.llm.tokenizer_file import (
    BYTE_TO_UNICODE,
    PreTokenizer,
    read_tokenizer,
    spelled_bytes,
)

NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of BPE merge rules, given as ``(left, right, merged)`` ids in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys = np.concatenate([[-1], keys[order]])
        self._ranks = np.concatenate([[NO_RANK], order]).astype(np.int32)
        self._merged = merged.astype(np.int32)

        # A merge whose output feeds an earlier-ranked merge must be applied one pair at a time.
        first_use_rank = np.full(np.max(merges, initial=0).astype(int) + 1, NO_RANK)
        for side in (left, right):
            np.minimum.at(first_use_rank, side, np.arange(len(side)))
        self._one_at_a_time = first_use_rank[merged] < np.arange(len(merged))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys, "right") - 1
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_RANK)

    def merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to concatenated non-empty words and return the new symbols and sizes."""
        input_offsets = offsets_of(sizes)
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        while len(sizes):
            offsets = offsets_of(sizes)
            ranks[offsets[1:] - 1] = NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            active = target_ranks != NO_RANK
            result[positions[~active]] = symbols[~active]

            merge_idx = self._leftmost(
                np.flatnonzero(active & (ranks == target_ranks)), ranks, offsets
            )
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx], active[merge_idx + 1] = True, False
            symbols = symbols.copy()
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            sizes = np.add.reduceat(active, offsets[:-1], dtype=np.int64)[
                min_ranks != NO_RANK
            ]
            active_idx = np.flatnonzero(active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            is_new = is_new[active_idx]

            changed = np.flatnonzero(is_new[:-1] | is_new[1:])
            ranks[changed] = self._rank_of(symbols[changed], symbols[changed + 1])
        return result[result >= 0], np.diff(offsets_of(result >= 0)[input_offsets])

    def _leftmost(
        self, pairs: np.ndarray, ranks: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Select non-overlapping pairs from left to right, e.g. every other pair in ``aaaaa``."""
        run_starts = np.maximum.accumulate(
            np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
        )
        pairs = pairs[(pairs - run_starts) % 2 == 0]
        deferred = self._one_at_a_time[ranks[pairs]]
        if deferred.any():
            deferred &= (
                np.diff(np.searchsorted(offsets, pairs, "right"), prepend=0) == 0
            )
        return pairs[~deferred]


class BytePairCodec:
    """Batch encoder and decoder built from a parsed tokenizer file."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        added_tokens = tokenizer["added_tokens"]
        decoder = (tokenizer["decoder"] or {}).get("type")
        unsupported = [
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [
            token["normalized"] and tokenizer["normalizer"] for token in added_tokens
        ]
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(unsupported)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        alphabet = [chr(byte).translate(BYTE_TO_UNICODE) for byte in range(256)]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        self._split = PreTokenizer(tokenizer)
        self._merges = MergeTable(merges)
        self._joinable = np.zeros((256, 256), bool)
        for boundary_pair in {a[-1] + b[0] for a, b in pairs}:
            self._joinable[tuple(spelled_bytes(boundary_pair))] = True
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        self._specials = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, tokens decode to their raw vocabulary strings, separated by spaces.
        to_bytes = spelled_bytes if decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, splitting on special tokens, which each map to a single id."""
        split_texts = [self._special.split(text) for text in texts.to_pylist()]
        ids, sizes = self._encode_plain(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        special_ids = [
            self._specials[token] for parts in split_texts for token in parts[1::2]
        ]
        text_offsets = offsets_of(
            np.array([len(parts) // 2 + 1 for parts in split_texts])
        )
        before_special = np.ones(len(sizes), bool)
        before_special[text_offsets[1:] - 1] = False
        ids = np.insert(ids, np.cumsum(sizes)[before_special], special_ids)
        return to_list_array(
            ids, np.add.reduceat(sizes + before_special, text_offsets[:-1])
        )

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words_by_text = [pa.array(self._split(text), pa.string()) for text in texts]
        words = pa.concat_arrays(words_by_text).dictionary_encode()
        sizes = pc.binary_length(words.dictionary).to_numpy()
        joined = pc.binary_join(
            to_list_array(words.dictionary, np.array([len(sizes)])), ""
        )
        merged, sizes = self._encode_words(
            np.frombuffer(joined[0].as_buffer(), np.uint8), sizes
        )
        word_idx = words.indices.to_numpy()
        ids = merged[concat_ranges(offsets_of(sizes)[word_idx], sizes[word_idx])]
        return ids, np.diff(
            offsets_of(sizes[word_idx])[offsets_of(list(map(len, words_by_text)))]
        )

    def _encode_words(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated word bytes and return flat token ids and per-word token counts."""
        word_offsets = offsets_of(sizes)
        symbols = self._inner_ids[data]
        last_byte_idx = word_offsets[1:] - 1
        symbols[last_byte_idx] = self._last_ids[data[last_byte_idx]]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        merged, lengths = self._merges.merge(symbols, np.diff(boundaries))
        return merged, np.diff(
            offsets_of(lengths)[np.searchsorted(boundaries, word_offsets)]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode ids, skipping out-of-vocabulary ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        offsets = offsets_of(pc.list_value_length(ids).to_numpy())
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=out_of_range))
        sizes = np.diff(
            offsets_of(tokens.is_valid().to_numpy(zero_copy_only=False))[offsets]
        )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), sizes), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def load_codec(spark: SparkSession, path: str) -> BytePairCodec:
    """Load a codec from a tokenizer file, raising an error if it uses unsupported features."""
    return BytePairCodec(read_tokenizer(spark, path))


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, without truncation. Null and empty texts get an empty array.

    When pairs of equal rank overlap, the leftmost is merged. All rows are preserved, including
    duplicates, and empty input gives empty output. An existing ``token_ids`` column is overwritten.
    """
    schema = "token_ids array<int>"
    return with_computed_columns(
        docs, text_of(text), schema, lambda texts: [codec.encode(texts)]
    )


def decode_ids(
    df: DataFrame, codec: BytePairCodec, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, skipping null and unknown ids. A null array decodes to an empty string."""
    non_null_ids = array_compact(column(ids).cast("array<bigint>"))
    id_arrays = coalesce(non_null_ids, array().cast("array<bigint>"))
    return with_computed_columns(
        df, id_arrays, "decoded string", lambda batch: [codec.decode(batch)]
    )


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in a single JVM-to-Python round trip."""

    def round_trip(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_computed_columns(
        docs, text_of(text), "token_ids array<int>, decoded string", round_trip
    )
