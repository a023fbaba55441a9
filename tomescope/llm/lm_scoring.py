"""Train a hashed maximum-entropy language model on a corpus and score documents with it.

Exact word counts grow with the corpus, so they are kept in a distributed table. Only arrays whose size is fixed by the
settings are broadcast: the weights, and a hash table with one frequent word per slot. Words are identified by a 64-bit
hash.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    max_by,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tomescope.llm.arrays import (
    to_list_array,
    run_start_mask,
    slice_batches,
    segment_offsets,
)
from tomescope.llm.columns import with_row_id, text_or_empty
from tomescope.llm.maxent import (
    HeadVocabulary,
    ModelSettings,
    accumulate_gradients,
    log10_likelihood_ratios,
    tokenize,
)
from tomescope.operators.relational import join_salted
from tomescope.sources import filesystem
from tomescope.sources.scratch import materialize, materialized, get_shared_folder

_SLICES_PER_COUNT = 20
_WEIGHTS_PER_BLOCK = 2048
_BLOCKS_PER_BATCH = 64
_FETCHES_PER_STEP = 8
_MAX_STEP, _MAX_WEIGHT = 1.0, 5.0
_BLOCKS_SCHEMA = "block int, sums binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, lift double, rare array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has the `count` of each `word` in `n_tokens` training tokens (`n_words` distinct)."""

    settings: ModelSettings
    counts: DataFrame
    n_tokens: int
    n_words: int
    head: HeadVocabulary
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on all tokens of every row: its ASCII-lowercased words followed by an end token.

    Rows are hash-partitioned into one mini-batch per step. In each step, tasks sum their gradients locally, Spark
    aggregates the partial sums by weight block, and the total is applied as one update. Up to floating-point error, the
    model is independent of partitioning and core count.

    A null or empty text yields only an end token, and duplicate rows are counted each time they occur. If the input is
    empty, the model assigns probability 1 to every text.
    """
    texts_df = docs.select(
        xxhash64("doc_id", text_or_empty()).alias("seed"), text_or_empty().alias("text")
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_batches, "word long, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_words = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    head = _build_head_vocabulary(counts_df, n_tokens + n_words + 1, settings)
    weights = (
        _fit_weights(texts_df, n_tokens, head, settings)
        if n_tokens
        else np.zeros(settings.shape, np.float32)
    )
    return LanguageModel(settings, counts_df, n_tokens, n_words, head, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each input row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` counts the tokens seen in training. `score` is the model's log10 probability of the full, untruncated
    text, and `base_score` is the same under a unigram model with add-one smoothing. Both treat all out-of-vocabulary
    words as a single word.

    A null or empty text yields only an end token. Null ids and duplicate rows are scored normally, and other columns
    are ignored. Empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    head = sc.broadcast(vars(model.head))
    weights = sc.broadcast(model.weights)
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    scored_df = with_row_id(
        texts_df.mapInArrow(
            partial(_score_batches, head, weights, model.settings), _SCORES_SCHEMA
        )
    )
    head.destroy()
    weights.destroy()

    # Head words were already resolved map-side. Words rare in training may still be hot keys here, so salt the join.
    rare_df = join_salted(
        scored_df.select("row", explode("rare").alias("word")),
        model.counts,
        ["word"],
        spread_by="row",
    )
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    base_score = log_counts - col("n_tokens") * math.log10(
        model.n_tokens + model.n_words + 1
    )
    return scored_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("lift")).alias("score"),
    )


def save_language_model(model: LanguageModel, folder: str) -> None:
    """Save the model to a new `folder` so that other Spark applications can load it for scoring.

    The metadata file is written last, so a partially written model cannot be loaded.
    """
    spark = model.counts.sparkSession
    model.counts.write.parquet(f"{folder}/counts")
    flat_weights = model.weights.ravel()
    offsets = range(0, len(flat_weights), _WEIGHTS_PER_BLOCK)
    blocks = {
        "first": list(offsets),
        "weights": [flat_weights[i : i + _WEIGHTS_PER_BLOCK] for i in offsets],
    }
    spark.createDataFrame(pa.table(blocks)).write.parquet(f"{folder}/weights")
    metadata = {
        "settings": asdict(model.settings),
        "n_tokens": model.n_tokens,
        "n_words": model.n_words,
    }
    filesystem.create_text(spark, f"{folder}/model.json", json.dumps(metadata))


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by `save_language_model`. Its word counts remain a DataFrame backed by `folder`."""
    metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
    raw_settings = metadata["settings"]
    n_tokens = metadata["n_tokens"]
    n_words = metadata["n_words"]
    settings = ModelSettings(
        **raw_settings | {"templates": tuple(map(tuple, raw_settings["templates"]))}
    )
    counts_df = spark.read.parquet(f"{folder}/counts")
    blocks = spark.read.parquet(f"{folder}/weights").toArrow().sort_by("first")
    weights = np.concatenate(blocks["weights"].to_numpy()).reshape(settings.shape)
    return LanguageModel(
        settings,
        counts_df,
        n_tokens,
        n_words,
        _build_head_vocabulary(counts_df, n_tokens + n_words + 1, settings),
        weights,
    )


def _build_head_vocabulary(
    counts_df: DataFrame, total_mass: int, settings: ModelSettings
) -> HeadVocabulary:
    slot = col("word").bitwiseAND((1 << settings.head_bits) - 1)
    count_with_tiebreak = col("count") + shiftrightunsigned("word", 32) / 2**33
    top_words_df = counts_df.groupBy(slot).agg(
        max_by("word", count_with_tiebreak).alias("word"), F.max("count").alias("count")
    )
    table = top_words_df.select("word", "count").toArrow()
    return HeadVocabulary.build(
        table["word"].to_numpy().view(np.uint64),
        table["count"].to_numpy(),
        total_mass,
        settings,
    )


def _fit_weights(
    texts_df: DataFrame, n_tokens: int, head: HeadVocabulary, settings: ModelSettings
) -> np.ndarray:
    """Fit the weights using online Newton steps with a diagonal curvature approximation.

    The current step's curvature is scaled by the number of templates, because all of them are updated at once.
    """
    spark = texts_df.sparkSession
    weights = np.zeros(settings.shape, np.float32)
    precision = np.full(settings.shape, settings.l2, np.float32)
    n_tasks = math.ceil(n_tokens / settings.steps / settings.tokens_per_task)
    shared_head = spark.sparkContext.broadcast(vars(head))
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        partitioned_df = texts_df.withColumn("step", pmod("seed", lit(settings.steps)))
        partitioned_df.write.partitionBy("step").parquet(f"{folder}/texts")
        partitioned_df = spark.read.schema(partitioned_df.schema).parquet(
            f"{folder}/texts"
        )
        for step in range(settings.steps):
            shared_weights = spark.sparkContext.broadcast(weights)
            batch_df = partitioned_df.filter(col("step") == step).coalesce(n_tasks)
            sums_df = batch_df.mapInArrow(
                partial(_gradient_batches, shared_head, shared_weights, settings),
                _BLOCKS_SCHEMA,
            )
            with materialized(
                sums_df.repartition("block").mapInArrow(_sum_blocks, _BLOCKS_SCHEMA)
            ) as totals_df:
                shared_weights.destroy()
                _update_weights(
                    weights.reshape(-1),
                    precision.reshape(-1),
                    totals_df,
                    len(settings.templates),
                )
    shared_head.destroy()
    return weights


def _update_weights(
    weights: np.ndarray, precision: np.ndarray, totals_df: DataFrame, n_templates: int
) -> None:
    """Apply one Newton step in place.

    The materialized `totals_df` is twice the size of the weights, so it is fetched one partition at a time.
    """
    for offset, payload in totals_df.coalesce(_FETCHES_PER_STEP).toLocalIterator():
        gradient, curvature = np.frombuffer(payload, np.float32).reshape(2, -1)
        block = slice(offset, offset + _WEIGHTS_PER_BLOCK)
        update = gradient / (precision[block] + n_templates * curvature)
        weights[block] = np.clip(
            weights[block] + np.clip(update, -_MAX_STEP, _MAX_STEP),
            -_MAX_WEIGHT,
            _MAX_WEIGHT,
        )
        precision[block] += curvature


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialize blocks in small record batches so that a task never holds a second copy of all its sums."""
    offset_iter = iter(blocks)
    while offsets := list(islice(offset_iter, _BLOCKS_PER_BATCH)):
        payloads = [blocks[offset].astype(np.float32).tobytes() for offset in offsets]
        yield pa.record_batch(
            {
                "block": pa.array(offsets, pa.int32()),
                "sums": pa.array(payloads, pa.binary()),
            }
        )


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for offset, payload in zip(batch["block"].to_pylist(), batch["sums"]):
        yield offset, np.frombuffer(payload.as_buffer(), np.float32).reshape(2, -1)


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for offset, values in _deserialize_blocks(batch):
            totals[offset] = np.add(totals.get(offset, 0), values, dtype=np.float64)
    yield from _serialize_blocks(totals)


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenized_slices = (tokenize(batch["text"])[0] for batch in slice_batches(batches))
    while token_arrays := list(islice(tokenized_slices, _SLICES_PER_COUNT)):
        tokens = np.concatenate(token_arrays).view(np.int64)
        tokens.sort()
        run_starts = np.flatnonzero(run_start_mask(tokens))
        yield pa.record_batch(
            {
                "word": tokens[run_starts],
                "count": np.diff(run_starts, append=len(tokens)),
            }
        )


def _gradient_batches(
    head: Broadcast,
    weights: Broadcast,
    settings: ModelSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, *settings.shape))
    for batch in slice_batches(batches):
        accumulate_gradients(
            sums,
            batch["text"],
            batch["seed"].to_numpy(),
            HeadVocabulary(**head.value),
            weights.value,
            settings,
        )
    flat_sums = sums.reshape(2, -1)
    blocks = {
        i: flat_sums[:, i : i + _WEIGHTS_PER_BLOCK]
        for i in range(0, flat_sums.shape[1], _WEIGHTS_PER_BLOCK)
    }
    yield from _serialize_blocks(
        {i: values for i, values in blocks.items() if values.any()}
    )


def _score_batches(
    shared_head: Broadcast,
    weights: Broadcast,
    settings: ModelSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        head = HeadVocabulary(**shared_head.value)
        tokens, lengths = tokenize(batch["text"])
        slots, found = head.look_up(tokens)
        counts = head.counts[slots] * found
        offsets = segment_offsets(lengths)
        n_known = np.add.reduceat(counts > 0, offsets, dtype=np.int64)
        scores = {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "n_known": n_known,
            "log_counts": np.add.reduceat(np.log10(counts + 1), offsets),
            "lift": log10_likelihood_ratios(
                tokens, lengths, head, weights.value, settings
            ),
            "rare": to_list_array(
                tokens[counts == 0].view(np.int64), lengths - n_known
            ),
        }
        yield pa.record_batch(scores)
