"""Language identification with one bit-sliced Bloom filter over the n-grams of all languages.

Each filter cell is a bitmask with one bit per language. ANDing the cells that an n-gram hashes to
gives every language whose profile contains it, so a single lookup covers all languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.support.columns import text_or_empty
from basketlab.llm.support.tasks import (
    map_text_batches,
    raw_bytes,
    rebatch,
    runs,
    mix64,
)
from basketlab.llm.support.workspace import Workspace
from basketlab.scaling.batches import SparseVector, sum_sparse_vectors
from basketlab.scaling.limits import collect_rows_or_raise

UNDETERMINED = "und"
BATCH_BYTES = 2**20
# These two limits cap the filter size at 64 MB.
MAX_LANGUAGES = 512
MAX_CELL_BITS = 20
NUM_HASHES = 2
NGRAM_SIZES = (3, 4)
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageBloomFilter:
    """A Bloom filter for `languages`, ordered most frequent first.

    `planes` holds one row of cells for every eight languages.
    """

    languages: list[str]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each language's false positive rate from the fraction of its bits set."""
        byte_counts = np.array(
            [np.bincount(plane, minlength=256) for plane in self.planes]
        )
        fill_ratios = (byte_counts @ _build_bit_table()).ravel() / self.planes.shape[1]
        return fill_ratios[: len(self.languages)] ** NUM_HASHES


def train_language_filter(
    docs: DataFrame,
    min_share: float = 1e-5,
    contrast: float = 4.0,
    cell_bits: int = MAX_CELL_BITS,
) -> LanguageBloomFilter:
    """Train a filter of 2**`cell_bits` cells on the full `text` of every row with a `lang`.

    Counts byte 3-grams and 4-grams of the lowercased words. A language's profile contains the
    n-grams with a relative frequency of at least `min_share` that no other language uses more than
    `contrast` times as often. This caps a profile at 1 / `min_share` entries for any corpus size
    and keeps out occasional foreign passages. Rows with a null text or language are ignored.
    """
    if not 1 <= cell_bits <= MAX_CELL_BITS:
        raise ValueError(
            f"cell_bits must be from 1 to {MAX_CELL_BITS}, got {cell_bits}"
        )
    workspace = Workspace(docs.sparkSession, "language-id")
    labelled = (
        docs.select("lang", "text")
        .dropna()
        .withColumn("text", F.make_valid_utf8("text"))
    )
    doc_counts = collect_rows_or_raise(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    languages = [
        language
        for language, _ in sorted(doc_counts, key=lambda row: (-row[1], row[0]))
    ]

    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, languages), "language long, gram long, count long"
    )
    count_sum = F.sum("count").alias("count")
    counts = workspace.store(
        partial_counts.groupBy("language", "gram").agg(count_sum)
    ).frame
    totals = workspace.store(
        counts.groupBy("language").agg(F.sum("count").alias("total"))
    )
    frequency = F.col("count") / F.col("total")
    frequent = totals.join_to(counts, ["language"]).where(frequency >= min_share)
    with_max_freq = frequent.withColumn(
        "top", F.max(frequency).over(Window.partitionBy("gram"))
    )
    profiles = with_max_freq.where(frequency * contrast >= F.col("top")).select(
        "language", "gram"
    )

    bits = profiles.mapInArrow(
        partial(_compute_filter_bits, cell_bits), "word long, bit long"
    )
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    workspace.keep_only()
    num_planes = max(-(-len(languages) // 8), 1)
    packed = np.zeros(-(-num_planes * 2**cell_bits // 8), "<i8")
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    cells = packed.view(np.uint8)[: num_planes * 2**cell_bits]
    return LanguageBloomFilter(languages, cells.reshape(num_planes, -1))


def identify_languages(docs: DataFrame, model: LanguageBloomFilter) -> DataFrame:
    """Predict each row's language from its full `text` alone, as `doc_id, lang_pred, score`.

    Each language's hit count is corrected for its false positive rate. The language with the most
    hits is predicted, with ties going to the more frequent language, and `score` is its fraction
    of all corrected hits. A text that is null or has no letters gets `und` with score 0, as does
    every text if the model has no languages.

    There is no shuffle, so null ids, duplicate rows and empty tables pass through. Other columns
    are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        text_or_empty().rlike(r"\p{L}").alias("lettered"),
    )
    predict = partial(_predict, model, model.false_positive_rates())
    return map_text_batches(
        texts, predict, "doc_id long, lang_pred string, score double", BATCH_BYTES
    )


def _build_bit_table() -> np.ndarray:
    """Build a lookup table where row b holds the bits of byte b, least significant first."""
    return (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the integer-encoded n-grams and their source row indices for each n-gram size.

    ASCII characters other than letters count as spaces, and every text is padded with spaces.
    N-grams that contain only spaces are dropped.
    """
    data, offsets = raw_bytes(pc.utf8_lower(texts))
    padding = max(NGRAM_SIZES) - 1
    letters = np.where(
        (data > 127) | ((data >= ord("a")) & (data <= ord("z"))), data, SPACE
    )
    padded = np.insert(letters, np.repeat(offsets, 2 * padding), SPACE)[padding:]
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 2 * padding
    )
    four_grams = np.ndarray(len(row_ids), "<u4", padded, strides=(1,)).copy()
    for size in NGRAM_SIZES:
        ngrams = four_grams & np.uint32(256**size - 1)
        non_blank = ngrams != int.from_bytes(b" " * size)
        yield ngrams[non_blank], row_ids[non_blank]


def _hash_to_cells(ngrams: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    """Yield the cell indices of the n-grams for each multiply-shift hash function."""
    for multiplier in mix64(np.arange(NUM_HASHES)) | 1:
        yield (ngrams * multiplier >> 64 - cell_bits).view(np.int64)


def _count_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[SparseVector]:
        for batch in rebatch(batches, "text", BATCH_BYTES):
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for ngrams, row_ids in _extract_ngrams(batch["text"]):
                keys = np.sort((lang_ids << 32)[row_ids] | ngrams)
                starts, counts = runs(keys)
                yield keys[starts], counts

    keys, counts = sum_sparse_vectors(iter_partial_counts())
    columns = {
        "language": keys >> 32,
        "gram": keys % 2**32,
        "count": counts.astype(np.int64),
    }
    yield pa.record_batch(columns)


def _compute_filter_bits(
    cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the 64-bit word index and bitmask of each filter bit set by a profile entry."""
    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        ngrams = batch["gram"].to_numpy()
        for cells in _hash_to_cells(ngrams.astype(np.uint32), cell_bits):
            bit_offsets = (lang_ids // 8 * 2**cell_bits + cells) * 8 + lang_ids % 8
            yield pa.record_batch(
                {"word": bit_offsets // 64, "bit": 1 << bit_offsets % 64}
            )


def _predict(
    model: LanguageBloomFilter, noise: np.ndarray, batch: pa.RecordBatch
) -> pa.RecordBatch:
    num_rows = len(batch)
    cell_bits = model.planes.shape[1].bit_length() - 1
    hits = np.zeros((num_rows, len(model.planes), 8))
    num_lookups = np.zeros((num_rows, 1))
    for ngrams, row_ids in _extract_ngrams(batch["text"]):
        cells, offsets = list(_hash_to_cells(ngrams, cell_bits)), row_ids * np.int64(
            256
        )
        num_lookups[:, 0] += np.bincount(row_ids, minlength=num_rows)
        for plane_index, plane in enumerate(model.planes):
            masks = np.bitwise_and.reduce([plane.take(cell) for cell in cells])
            counts = np.bincount(offsets + masks, minlength=num_rows * 256).reshape(
                num_rows, 256
            )
            hits[:, plane_index] += counts @ _build_bit_table()

    hits = hits.reshape(num_rows, -1)[:, : len(noise)]
    true_hits = np.maximum(hits - num_lookups * noise, 0) / np.maximum(1 - noise, 1e-9)
    # The last column represents UNDETERMINED. argmax selects it only if there are no languages.
    true_hits = np.column_stack([true_hits, np.zeros(num_rows)])
    has_letters = batch["lettered"].to_numpy(zero_copy_only=False)
    predicted_ids = np.where(has_letters, true_hits.argmax(axis=1), len(noise))
    scores = (
        has_letters * true_hits.max(axis=1) / np.maximum(true_hits.sum(axis=1), 1e-9)
    )
    labels = pa.array([*model.languages, UNDETERMINED]).take(predicted_ids)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
    )
