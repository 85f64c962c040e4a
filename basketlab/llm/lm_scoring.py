"""Score documents with a GRU language model trained on the corpus itself."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.gru import Gru, train
from basketlab.llm.support.blocks import BLOCK_BYTES, store_blocks
from basketlab.llm.support.columns import text_or_empty
from basketlab.llm.support.tasks import raw_bytes, rebatch
from basketlab.llm.support.workspace import Workspace
from basketlab.llm.vocabulary import encode_corpus

STREAM_BYTES = 8 * 2**20
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Training:
    """Model size and training hyperparameters.

    The model has `classes` * `class_size` symbols and `hidden` units. Training runs for one epoch,
    split into `turns` rounds. In each round, every task trains on its own partition with a batch
    of `lanes` sequences, truncating backpropagation after `window` steps. Spark then averages the
    tasks' parameters, weighted by the number of tokens each processed.
    """

    classes: int = 32
    class_size: int = 32
    hidden: int = 16
    turns: int = 4
    window: int = 16
    lanes: int = 512
    rate: float = 0.02
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    config: Training = Training(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows that are not `held_out`, then compute every full text's log-likelihood.

    Text is split on ASCII whitespace, with A to Z lowercased and an end token appended. A token's
    probability is the product of those of its class, its symbol within the class, and its word
    within the symbol. The network predicts the first two from all preceding tokens. The last comes
    from exact counts of all training words, so no word is dropped however large the vocabulary.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training),
    `train_tokens`, and two log10 probabilities: `base_score` from a unigram model with add-one
    smoothing, and `score`.

    A null text is treated as empty and has one token. Null ids pass through, duplicate rows each
    count, and a null `held_out` is false. Without training rows, all symbols are equally likely.
    Other columns are ignored, and empty input gives empty output. Unlike the other columns, `score`
    varies slightly with partitioning, which determines what each task trains on.
    """
    num_symbols = config.classes * config.class_size
    if not 4 <= num_symbols <= 2**16:
        raise ValueError(f"the network needs 4 to 65,536 symbols, got {num_symbols}")
    workspace = Workspace(docs.sparkSession, "lm-scoring")
    held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    blocks = store_blocks(workspace, texts, block_bytes)
    symbols, encoded = encode_corpus(
        workspace, blocks, texts.where(~F.col("held_out")).count(), num_symbols
    )
    workspace.keep_only(encoded)

    unigram_probs = (symbols.masses / symbols.masses.sum()).reshape(config.classes, -1)
    model = Gru.from_unigrams(unigram_probs, config.hidden, config.seed)
    round_id = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(config.turns))
    for i in range(config.turns):
        train_df = encoded.frame.where(~F.col("held_out") & (round_id == i)).select(
            "symbols"
        )
        model = _train_round(
            model, train_df, config, config.rate * (1 - i / config.turns)
        )

    scored = encoded.frame.mapInArrow(partial(_score_batches, model), SCORES_SCHEMA)
    train_tokens = F.lit(symbols.tokens).cast("long").alias("train_tokens")
    return scored.select(*scored.columns[:4], train_tokens, "base_score", "score")


def _extract_symbols(batch: pa.RecordBatch) -> np.ndarray:
    data, _ = raw_bytes(batch["symbols"])
    return data.view(np.uint16)


def _train_round(model: Gru, train_df: DataFrame, config: Training, lr: float) -> Gru:
    """Train a replica of `model` in each task and average them, collecting one row per weight."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Gru(*model.shape, model.flat.copy())
        streams = map(_extract_symbols, rebatch(batches, "symbols", STREAM_BYTES))
        if num_tokens := train(replica, streams, config.window, config.lanes, lr):
            indices = np.arange(len(replica.flat), dtype=np.int32)
            counts = np.full(len(indices), num_tokens)
            yield pa.record_batch(
                {"place": indices, "weight": replica.flat, "tokens": counts}
            )

    replica_weights = train_df.mapInArrow(
        train_replica, "place int, weight float, tokens long"
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        replica_weights.groupBy("place").agg(weighted_mean.alias("weight")).toArrow()
    )
    weights = model.flat.copy()
    weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return Gru(*model.shape, weights)


def _score_batches(
    model: Gru, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "symbols", STREAM_BYTES):
        log_probs = model.log_likelihoods(
            _extract_symbols(batch), batch["n_tokens"].to_numpy()
        )
        score = log_probs / np.log(10) + batch["spelling_score"].to_numpy()
        doc_stats = batch.drop_columns(["spelling_score", "symbols"])
        yield doc_stats.append_column("score", pa.array(score))
