"""Represent a corpus as numbered token blocks for n-gram counting and scoring.

A text's tokens are its words with A-Z lowercased, followed by an end token. Words are identified by
their 64-bit hash (Spark's ``xxhash64``) until they are encoded as vocabulary ranks. Lookup tables
are never broadcast: each block requests only its distinct keys, which also keeps frequent words
from becoming hot keys.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from filequay.llm.packets import PACKET_SCHEMA, Exchange, distinct, pack, unpack
from filequay.llm.texts import (
    to_list_array,
    block_slices,
    column,
    offsets_of,
    split_words,
    text_of,
)
from filequay.operators.numbering import with_row_number
from filequay.session import materialize

HASH_SEED = 42

# Words never contain spaces, so a space serves as both the end token and start-of-text padding.
END_HASH = int.from_bytes(xxhash.xxh64_digest(b" ", HASH_SEED), signed=True)


@dataclass(frozen=True)
class TokenBlock:
    """A block of concatenated whole texts. ``tokens`` are indices into its distinct ``words``."""

    number: int
    learn: bool
    ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def all_in(cls, rows: pa.Table | pa.RecordBatch) -> Iterator["TokenBlock"]:
        for number, learn, ids, lengths, *packed in zip(*rows.columns):
            arrays = (unpack(data.as_py())[0] for data in packed)
            yield cls(
                number.as_py(),
                learn.as_py(),
                ids.values,
                lengths.values.to_numpy(),
                *arrays,
            )

    def as_row(self) -> pa.RecordBatch:
        n_texts = np.array([len(self.ids)])
        return pa.record_batch(
            {
                "block": [self.number],
                "learn": [self.learn],
                "ids": to_list_array(self.ids, n_texts),
                "lengths": to_list_array(self.lengths, n_texts),
                "words": [pack(self.words[None])],
                "tokens": [pack(self.tokens[None])],
            }
        )

    def ngrams(self, order: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Extract the first ``width`` words of the n-gram ending at each token.

        N-grams never cross text boundaries. Returns the distinct prefixes, one per column, and
        each token's index into them.
        """
        shifted = [self.tokens]
        end_token = self.tokens[-1]
        while len(shifted) < order:
            shifted.insert(0, np.roll(shifted[0], 1))
            shifted[0][offsets_of(self.lengths)[:-1]] = end_token
        keys, inverse = self.words[None], shifted[0]
        for next_tokens in shifted[1:width]:
            codes = inverse * len(self.words) + next_tokens
            positions, inverse = distinct(codes[None])
            prefix_indices, word_indices = np.divmod(
                codes.take(positions), len(self.words)
            )
            keys = np.vstack(
                [keys.take(prefix_indices, axis=1), self.words.take(word_indices)]
            )
        return keys, inverse


@dataclass(frozen=True)
class Lookup:
    """A lookup table of ``values`` doubles keyed by an ``order``-gram's first ``width`` words."""

    table: DataFrame
    order: int
    width: int
    values: int = 1


def map_blocks(
    blocks: DataFrame,
    exchange: Exchange,
    lookups: Mapping[str, Lookup],
    transform: Callable[[TokenBlock, Callable[[str], np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``transform`` with each block and a function returning a lookup's per-token values."""
    key_specs = {name: (lookup.order, lookup.width) for name, lookup in lookups.items()}

    def map_each_block(
        func: Callable[[TokenBlock], pa.RecordBatch], out_schema: str
    ) -> DataFrame:
        return blocks.mapInArrow(
            lambda batches: (
                func(block) for rows in batches for block in TokenBlock.all_in(rows)
            ),
            out_schema,
        )

    def run_lookup(name: str) -> DataFrame:
        def build_requests(block: TokenBlock) -> pa.RecordBatch:
            return exchange.ask(block.number, block.ngrams(*key_specs[name])[0])

        lookup = lookups[name]
        requests = map_each_block(build_requests, PACKET_SCHEMA)
        responses = exchange.answer(requests, lookup.table, lookup.width, lookup.values)
        return responses.withColumn("lookup", lit(name))

    def transform_with_lookups(row: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = TokenBlock.all_in(row)

        def get_values(name: str) -> np.ndarray:
            lookup_responses = responses.filter(pc.equal(responses["lookup"], name))
            keys, inverse = block.ngrams(*key_specs[name])
            return exchange.read_answers(keys, lookup_responses).take(inverse, axis=1)

        return pa.table(transform(block, get_values))

    if not lookups:
        return map_each_block(lambda block: transform(block, {}.__getitem__), schema)
    responses = reduce(DataFrame.union, map(run_lookup, lookups))
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("address"))
    return cogrouped.applyInArrow(transform_with_lookups, schema)


def build_hashed_blocks(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    is_train: Column,
    block_bytes: int,
) -> DataFrame:
    """Materialize texts as blocks of hashed words. A block's texts share one ``is_train`` value."""
    rows = docs.select(
        column(id_column).alias("id"),
        text_of(text_column).alias("text"),
        coalesce(is_train, lit(False)).alias("learn"),
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for train_flag in (True, False):
                subset = batch.filter(pc.equal(batch["learn"], train_flag))
                for block_slice in block_slices(subset["text"], block_bytes):
                    yield _build_hashed_block(subset[block_slice], train_flag).as_row()

    schema = (
        f"block bigint, learn boolean, ids array<{rows.dtypes[0][1]}>, lengths array<bigint>, "
        "words binary, tokens binary"
    )
    numbered = with_row_number(
        materialize(rows.mapInArrow(to_blocks, schema), "blocks")
    )
    return numbered.withColumn("block", col("rn") - 1).drop("rn")


def _build_hashed_block(rows: pa.RecordBatch, is_train: bool) -> TokenBlock:
    words, n_words = split_words(pc.ascii_lower(rows["text"]))
    encoded = words.cast(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, unique_words, repeat(HASH_SEED)), np.uint64
    )
    block_vocabulary = np.insert(hashes.view(np.int64), 0, END_HASH)
    tokens = np.insert(
        encoded.indices.to_numpy().astype(np.int64) + 1, np.cumsum(n_words), 0
    )
    return TokenBlock(0, is_train, rows["id"], n_words + 1, block_vocabulary, tokens)


def count_words(blocks: DataFrame, exchange: Exchange) -> DataFrame:
    """Return each ``word_hash`` in the training blocks with its ``count`` and 1-based ``rank``."""

    def send_counts(block: TokenBlock, _get_values: Callable) -> pa.RecordBatch:
        return exchange.send(
            block.words[None], np.bincount(block.tokens).astype(float)[None]
        )

    packets = map_blocks(
        blocks.filter("learn"), exchange, {}, send_counts, PACKET_SCHEMA
    )
    sums = exchange.sums(packets, ["word_hash"], ["count"])
    counts = sums.withColumn("count", col("count").cast("bigint"))
    return with_row_number(counts, [desc("count"), "word_hash"], "rank")


def encode_blocks_as_ranks(
    blocks: DataFrame, exchange: Exchange, vocabulary: DataFrame
) -> DataFrame:
    """Replace each block's word hashes with vocabulary ranks, using 0 for unknown words."""

    def apply_ranks(block: TokenBlock, get_values: Callable) -> pa.RecordBatch:
        word_ranks = np.empty_like(block.words)
        word_ranks[block.tokens] = get_values("ranks")[0]
        ranks, inverse = np.unique(word_ranks, return_inverse=True)
        return replace(block, words=ranks, tokens=inverse[block.tokens]).as_row()

    lookups = {
        "ranks": Lookup(vocabulary.selectExpr("word_hash", "double(rank)"), 1, 1)
    }
    return map_blocks(
        blocks, exchange, lookups, apply_ranks, blocks.schema.toNullable().toDDL()
    )
