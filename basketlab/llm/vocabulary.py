"""Compute exact corpus word counts and encode texts as symbols for a recurrent model.

The vocabulary is a table of any size. The most frequent words each get a dedicated symbol. Every
other word maps to the symbol of its *shape*, a hash of its prefix, and its count determines its
probability given that symbol. Each shape reserves one extra count for out-of-vocabulary words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.gru import END_SYMBOL
from basketlab.llm.support.blocks import map_blocks, join_block_results
from basketlab.llm.support.tasks import (
    as_binary,
    as_lists,
    hash_strings,
    list_lengths,
    map_groups,
    lengths_to_offsets,
    runs,
    split_words,
)
from basketlab.llm.support.workspace import Table, Workspace

BLOCKS_PER_BUCKET = 4
SHAPE_BYTES = 3

COUNT_REQUEST_SCHEMA = "bucket long, block long, words binary, counts array<int>"
COUNT_RESPONSE_SCHEMA = "bucket long, block long, counts array<long>, words array<binary>, shapes array<long>"
ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
    "spelling_score double, symbols binary"
)


@dataclass(frozen=True)
class SymbolTable:
    """Model symbols, in order: end-of-text, the `common` words, then the `shapes`.

    `masses` holds each symbol's count, with add-one smoothing per word. `tokens` and `types` are the
    total and distinct training token counts, and `texts` is the number of training texts.
    """

    common: pa.Array
    shapes: int
    masses: np.ndarray
    tokens: int
    types: int
    texts: int


def encode_corpus(
    workspace: Workspace, blocks: Table, num_texts: int, num_symbols: int
) -> tuple[SymbolTable, Table]:
    """Count the training words in blocks of `doc_id, held_out, text`, and encode every document.

    `num_texts` is the number of training documents and `num_symbols` the symbol table size. Each
    document gets its `symbols`, its `base_score` under a unigram model with add-one smoothing, and
    its `spelling_score`: the log10 probability of its words given their symbols.
    """
    buckets = blocks.rows // BLOCKS_PER_BUCKET + 1
    shapes = num_symbols // 2
    requests = map_blocks(
        blocks.frame, partial(_build_count_requests, buckets), COUNT_REQUEST_SCHEMA
    )
    responses = workspace.store(
        map_groups(
            requests,
            "bucket",
            partial(_aggregate_word_counts, shapes),
            COUNT_RESPONSE_SCHEMA,
        )
    )
    vocabulary_arrays = responses.frame.where(F.isnull("block"))
    vocabulary = vocabulary_arrays.select(
        F.inline(F.arrays_zip("words", "shapes", "counts"))
    )
    symbols = _choose_symbols(
        vocabulary.toDF("word", "shape", "count"), num_texts, num_symbols, shapes
    )

    ordered_counts = F.sort_array(F.collect_list(F.struct("bucket", "counts")))[
        "counts"
    ]
    by_block = responses.frame.where(F.isnotnull("block")).groupBy("block")
    blocks_with_totals = join_block_results(
        blocks.frame, by_block.agg(F.flatten(ordered_counts).alias("totals"))
    )
    encoded = map_blocks(
        blocks_with_totals, partial(_encode_block, buckets, symbols), ENCODED_SCHEMA
    )
    return symbols, workspace.store(encoded)


class BlockWords:
    """The dictionary-encoded words of a block.

    `distinct` holds the unique words sorted by bucket, `places` each token's index into them, and
    `lengths` the word count per text.
    """

    def __init__(self, docs: pa.RecordBatch, buckets: int):
        distinct_words, word_indices, self.lengths = split_words(
            pc.ascii_lower(docs["text"])
        )
        bucket_ids = (hash_strings(distinct_words) % buckets).astype(np.int64)
        order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) % 2**32
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        self.distinct = distinct_words.cast(pa.binary()).take(order)
        self.buckets = bucket_ids[order]
        self.places = ranks[word_indices]


def _hash_word_shapes(words: pa.Array, shapes: int) -> np.ndarray:
    return (hash_strings(pc.binary_slice(words, 0, SHAPE_BYTES)) % shapes).astype(
        np.int64
    )


def _build_count_requests(
    buckets: int, block: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the block's distinct words and their training counts, one row per bucket."""
    words = BlockWords(docs, buckets)
    is_training = np.repeat(
        ~docs["held_out"].to_numpy(zero_copy_only=False), words.lengths
    )
    counts = np.bincount(words.places[is_training], minlength=len(words.distinct))
    starts, sizes = runs(words.buckets)
    return pa.record_batch(
        {
            "bucket": words.buckets[starts],
            "block": np.full(len(starts), block),
            "words": pc.binary_join(as_lists(words.distinct, sizes), b" "),
            "counts": as_lists(counts.astype(np.int32), sizes),
        }
    )


def _aggregate_word_counts(shapes: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return corpus counts for each row's words, plus a final row of the words seen in training."""
    encoded = pc.split_pattern(rows["words"], b" ").flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    totals = np.bincount(word_indices, rows["counts"].flatten().to_numpy()).astype(
        np.int64
    )
    known_words = encoded.dictionary.filter(totals > 0)
    vocabulary_sizes = np.append(np.zeros(len(rows), np.int64), len(known_words))
    sizes = np.append(list_lengths(rows["counts"]), len(known_words))
    return pa.record_batch(
        {
            "bucket": pa.concat_arrays([rows["bucket"], pa.nulls(1, pa.int64())]),
            "block": pa.concat_arrays([rows["block"], pa.nulls(1, pa.int64())]),
            "counts": as_lists(
                np.concatenate([totals[word_indices], totals[totals > 0]]), sizes
            ),
            "words": as_lists(known_words, vocabulary_sizes),
            "shapes": as_lists(
                _hash_word_shapes(known_words, shapes), vocabulary_sizes
            ),
        }
    )


def _choose_symbols(
    vocabulary: DataFrame, num_texts: int, num_symbols: int, shapes: int
) -> SymbolTable:
    """Build the symbol table, collecting fewer than `num_symbols` rows to the driver."""
    top_words = (
        vocabulary.orderBy(F.desc("count"), "word")
        .limit(num_symbols - shapes - 1)
        .toArrow()
    )
    shape_stats = (
        vocabulary.groupBy("shape").agg(F.sum("count"), F.count("*")).toArrow()
    )
    shape_ids, token_counts, type_counts = (
        column.to_numpy() for column in shape_stats.columns
    )
    word_masses = top_words["count"].to_numpy() + 1
    masses = np.ones(num_symbols)
    masses[END_SYMBOL] = num_texts + 1
    masses[1 : 1 + len(word_masses)] = word_masses
    masses[-shapes:] += np.bincount(shape_ids, token_counts + type_counts, shapes)
    masses[-shapes:] -= np.bincount(top_words["shape"].to_numpy(), word_masses, shapes)
    words = top_words["word"].combine_chunks()
    return SymbolTable(
        words,
        shapes,
        masses,
        int(token_counts.sum()) + num_texts,
        int(type_counts.sum()) + (num_texts > 0),
        num_texts,
    )


def _encode_block(
    buckets: int,
    symbols: SymbolTable,
    block: int,
    docs: pa.RecordBatch,
    totals: np.ndarray,
) -> pa.RecordBatch:
    words = BlockWords(docs, buckets)
    word_symbols = (
        pc.index_in(words.distinct, symbols.common).fill_null(-1).to_numpy() + 1
    )
    shape_symbols = (
        len(symbols.masses)
        - symbols.shapes
        + _hash_word_shapes(words.distinct, symbols.shapes)
    )
    # Append end-of-text as the last entry in the block's dictionary.
    symbol_ids = np.append(
        np.where(word_symbols > 0, word_symbols, shape_symbols), END_SYMBOL
    ).astype(np.uint16)
    counts = np.append(totals, symbols.texts)
    tokens = np.insert(words.places, np.cumsum(words.lengths), len(words.distinct))
    lengths = words.lengths + 1

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[tokens], lengths_to_offsets(lengths)[:-1])

    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": lengths,
            "n_known": sum_per_doc(np.minimum(counts, 1)),
            "base_score": sum_per_doc(
                np.log10((counts + 1) / (symbols.tokens + symbols.types + 1))
            ),
            "spelling_score": sum_per_doc(
                np.log10((counts + 1) / symbols.masses[symbol_ids])
            ),
            "symbols": as_binary(symbol_ids[tokens], 2 * lengths),
        }
    )
