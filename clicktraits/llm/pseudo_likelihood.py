"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a network trained on the corpus.

Each token is hashed to a bucket. A token's probability is the network's probability for its bucket, multiplied by the
token's exact relative frequency within that bucket. The network size is therefore independent of the corpus, while
the token counts, which grow with the corpus, stay in a table.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from clicktraits.llm.batches import (
    fast_to_pylist,
    from_byte_buffer,
    to_byte_buffer,
    slice_batches,
    split_words,
)
from clicktraits.llm.broadcasts import broadcast
from clicktraits.llm.documents import select_id_and_text
from clicktraits.llm.vector_sums import BLOCK_SCHEMA, split_into_blocks, sum_blocks
from clicktraits.llm.window_network import WindowNetwork
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.skew import HotKeys
from clicktraits.sources.scratch import materialize

# Pseudocount for out-of-vocabulary tokens, lower than the count of any observed token.
UNSEEN_COUNT = 0.5

_COUNTING_BATCH_BYTES = 32 << 20
_SCORING_BATCH_TOKENS = 32_000
_MAX_LEADER_LENGTH = 64

# Log counts are summed in fixed point because integer addition is order-independent.
_FIXED_POINT_SCALE = 1 << 27


@dataclass(frozen=True)
class LanguageModelSettings:
    """Hyperparameters for a network with ``buckets`` ids and a context of ``radius`` tokens on each side.

    Training runs for one epoch, masking and predicting each token in turn. The epoch is split into ``rounds``
    rounds. In each, shards of about ``shard_tokens`` tokens train in parallel and their updates are averaged.
    """

    buckets: int = 65_521
    slots_per_bucket: int = 8
    classes: int = 48
    radius: int = 2
    width: int = 12
    hidden: int = 15
    rounds: int = 4
    shard_tokens: int = 3_000_000
    batch_size: int = 8192
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network with its bucket ``ids``, bucket ``sizes`` in tokens, and a scratch table of all token ``counts``.

    The hash also divides each bucket into a few slots. ``leaders`` holds the most frequent short token in each slot.
    Their counts are cached here so that most positions skip the join to the table. Caching does not affect scores.
    """

    ids: np.ndarray
    sizes: np.ndarray
    leaders: pa.Array
    leader_counts: np.ndarray
    counts: DataFrame | None
    network: WindowNetwork
    parameters: np.ndarray

    def totals(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return ``n_tokens``, the partial log-likelihood (``known``) and uncached tokens (``others``) per text.

        The partial log-likelihood omits the log counts of the uncached tokens.
        """
        vocab, token_ids, text_offsets = _tokenize(texts)
        slots = _hash_to_buckets(vocab, len(self.leaders))
        buckets = slots % len(self.ids)
        is_cached = (
            pc.equal(vocab, self.leaders.take(slots))
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        stream, offsets = _pad_sequences(
            self.ids[buckets].take(token_ids),
            text_offsets,
            self.network.radius,
            self.network.edge,
        )
        positions = np.flatnonzero(stream != self.network.edge)
        scores = np.zeros(len(stream))
        scores[positions] = np.log(
            np.where(is_cached, self.leader_counts[slots], 1) / self.sizes[buckets]
        ).take(token_ids)
        for start in range(0, len(positions), _SCORING_BATCH_TOKENS):
            batch_positions = positions[start : start + _SCORING_BATCH_TOKENS]
            scores[batch_positions] += self.network.log_probabilities(
                self.parameters, stream, batch_positions
            )
        uncached = np.flatnonzero(~is_cached.take(token_ids))
        return {
            "n_tokens": np.diff(text_offsets),
            "known": np.add.reduceat(scores, offsets[:-1]),
            "others": _count_tokens(
                vocab, token_ids[uncached], np.searchsorted(uncached, text_offsets)
            ),
        }


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts``, the vocabulary index of every token, and each text's token offset."""
    words, offsets = split_words(texts, punctuation=True)
    words = words.dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), offsets


def _hash_to_buckets(tokens: pa.Array, num_buckets: int) -> np.ndarray:
    return (
        np.fromiter(map(zlib.crc32, fast_to_pylist(tokens)), np.int64) % num_buckets
    ).astype(np.min_scalar_type(num_buckets))


def _pad_sequences(
    values: np.ndarray, offsets: np.ndarray, radius: int, pad_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad both ends of each sequence with ``radius`` copies of ``pad_id``. Return the padded values and offsets."""
    pad_positions = np.repeat(np.concatenate([offsets[:-1], offsets[1:]]), radius)
    return np.insert(values, pad_positions, pad_id), offsets + 2 * radius * np.arange(
        len(offsets)
    )


def _count_tokens(
    vocab: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return every distinct ``token`` and its count (``times``) for each sequence in ``token_ids``."""
    sequence_keys = np.arange(len(offsets)) << 32
    pairs, counts = np.unique(
        np.repeat(sequence_keys[:-1], np.diff(offsets)) | token_ids, return_counts=True
    )
    token_counts = pa.StructArray.from_arrays(
        [vocab.take(pairs.astype(np.int32)), counts], ["token", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs, sequence_keys).astype(np.int32), token_counts
    )


def _read_corpus(
    docs: DataFrame, settings: LanguageModelSettings
) -> tuple[DataFrame, DataFrame]:
    """Build two tables in one pass: each text's ``buckets`` by training round (``part``), and the token counts."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make_batch(
            is_text: bool, numbers: pa.Array, values: pa.Array
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "is_text": pa.repeat(is_text, len(values)),
                    "number": numbers,
                    "value": values,
                }
            )

        for batch in slice_batches(batches, "text", _COUNTING_BATCH_BYTES):
            counts = []
            for chunk in slice_batches([batch], "text"):
                vocab, token_ids, offsets = _tokenize(chunk["text"])
                counts.append(
                    pa.table({"token": vocab, "count": np.bincount(token_ids)})
                )
                buckets = _hash_to_buckets(vocab, settings.buckets).take(token_ids)
                stream = _pad_sequences(
                    buckets, offsets, settings.radius, settings.buckets
                )
                yield make_batch(True, chunk["hash"], from_byte_buffer(*stream))
            totals = (
                pa.concat_tables(counts)
                .group_by("token", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield make_batch(
                False,
                totals["count_sum"].combine_chunks(),
                totals["token"].combine_chunks(),
            )

    texts = select_id_and_text(docs).selectExpr(
        "xxhash64(doc_id, text) AS hash", "text"
    )
    texts_and_counts = texts.mapInArrow(
        encode_partition, "is_text BOOLEAN, number BIGINT, value BINARY"
    )
    partition_expr = (
        f"IF(is_text, pmod(shiftright(number, 32), {settings.rounds}), -1) AS part"
    )
    staged = materialize(
        texts_and_counts.selectExpr("number", "value", partition_expr), ["part"]
    )
    counts = (
        staged.where("part < 0")
        .groupBy(expr("value AS token"))
        .agg(expr("sum(number) AS count"))
    )
    return staged.where("part >= 0").selectExpr(
        "part", "number AS hash", "value AS buckets"
    ), materialize(counts)


def _init_model(
    token_counts: DataFrame, settings: LanguageModelSettings
) -> tuple[LanguageModel, int]:
    """Return a model initialized to exact unigram frequencies, and the total token count. Break ties by bucket."""
    leader_expr = f"max(IF(length(token) <= {_MAX_LEADER_LENGTH}, struct(count, token), NULL)) AS leader"
    num_slots = settings.buckets * settings.slots_per_bucket
    by_slot = token_counts.groupBy(expr(f"crc32(token) % {num_slots} AS slot"))
    occupied_slots = (
        by_slot.agg(expr("sum(count) AS size"), expr(leader_expr))
        .select("slot", "size", "leader.*")
        .toArrow()
    )
    slots = occupied_slots.take(
        pc.index_in(np.arange(num_slots), occupied_slots["slot"])
    )
    sizes, leader_counts = (
        slots[name].fill_null(0).to_numpy() for name in ("size", "count")
    )
    total_tokens = int(sizes.sum())
    sizes = sizes.reshape(-1, settings.buckets).sum(axis=0) + UNSEEN_COUNT

    order = np.argsort(-sizes, kind="stable")
    ids = np.argsort(order).astype(np.min_scalar_type(settings.buckets))
    leaders = slots["token"].combine_chunks()
    network = WindowNetwork.for_counts(
        sizes[order], settings.classes, settings.radius, settings.width, settings.hidden
    )
    parameters = network.initial_parameters(sizes[order], settings.seed)
    return (
        LanguageModel(
            ids,
            sizes,
            leaders.cast(pa.binary()),
            leader_counts,
            token_counts,
            network,
            parameters,
        ),
        total_tokens,
    )


def _train_round(
    shards: DataFrame,
    num_shards: int,
    model: LanguageModel,
    settings: LanguageModelSettings,
) -> LanguageModel:
    """Train on each shard and average the parameter updates, weighted by example count."""
    network = model.network
    broadcast_params = shards.sparkSession.sparkContext.broadcast(model.parameters)
    ids = np.insert(model.ids, network.edge, network.edge)

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        deduplicated = shard.group_by(["hash", "buckets"], use_threads=False).aggregate(
            []
        )
        stream = ids.take(
            to_byte_buffer(deduplicated["buckets"].combine_chunks().sort())[0].view(
                ids.dtype
            )
        )
        rng = np.random.default_rng([settings.seed, key[0].as_py()])
        positions = rng.permutation(np.flatnonzero(stream != network.edge))
        batches = [
            positions[start : start + settings.batch_size]
            for start in range(0, len(positions), settings.batch_size)
        ]
        delta = (
            network.descend(
                broadcast_params.value, stream, batches, settings.learning_rate
            )
            - broadcast_params.value
        )
        return split_into_blocks(
            np.append(delta, np.float32(1)) * len(positions), key[0].as_py()
        )

    sums = sum_blocks(
        shards.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, BLOCK_SCHEMA),
        num_shards,
    )
    broadcast_params.destroy()
    return (
        replace(model, parameters=model.parameters + sums[:-1] / sums[-1])
        if sums.any()
        else model
    )


def train_language_model(
    docs: DataFrame, settings: LanguageModelSettings | None = None
) -> LanguageModel:
    """Count tokens and train a model on all of ``docs``. Tokens are lowercase words and runs of punctuation.

    Duplicate rows are all counted but are deduplicated for training. With no tokens, all buckets are equally likely.
    """
    settings = settings or LanguageModelSettings()
    encoded_docs, token_counts = _read_corpus(docs, settings)
    model, total_tokens = _init_model(token_counts, settings)
    num_shards = max(
        1, math.ceil(total_tokens / settings.rounds / settings.shard_tokens)
    )
    for round_idx in range(settings.rounds):
        shards = encoded_docs.where(f"part = {round_idx}").selectExpr(
            f"int(pmod(hash, {num_shards})) AS shard", "hash", "buckets"
        )
        model = _train_round(shards, num_shards, model, settings)
    return model


def score_pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each row.

    Each token is masked in turn, and the natural log probabilities are summed. Perplexity is per token, so lower
    means more similar to the corpus. A text with no tokens has a log-likelihood of 0 and a null perplexity. Only the
    rarer, uncached tokens are shuffled.
    """
    broadcast_model = broadcast(docs.sparkSession, replace(model, counts=None))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **broadcast_model.value.totals(batch["text"]),
                }
            )

    schema = "doc_id BIGINT, n_tokens BIGINT, known DOUBLE, others ARRAY<STRUCT<token: BINARY, times: BIGINT>>"
    partial_scores = materialize(
        select_id_and_text(docs)
        .mapInArrow(score_partition, schema)
        .withColumn("row", monotonically_increasing_id())
    )
    uncached = partial_scores.selectExpr("row", "inline(others)")
    with_counts = lookup_join(
        uncached, model.counts, ["token"], ["row"], HotKeys(uncached, ["token"])
    )
    log_counts_expr = f"sum(times * bigint(rint({_FIXED_POINT_SCALE} * ln(coalesce(count, {UNSEEN_COUNT}D))))) AS log_counts"
    totals = partial_scores.join(
        with_counts.groupBy("row").agg(expr(log_counts_expr)), "row", "left"
    ).selectExpr(
        "doc_id",
        "n_tokens",
        f"known + coalesce(log_counts, 0) / {_FIXED_POINT_SCALE} AS log_likelihood",
    )
    return totals.selectExpr(
        "*", "exp(try_divide(-log_likelihood, n_tokens)) AS perplexity"
    )
