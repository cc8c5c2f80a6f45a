"""Text scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. The
root is a unigram model over *all* training tokens. Every n-gram with at least ``min_count``
occurrences is a candidate context, regardless of corpus size. N-grams are keyed by 64-bit hashes
and counted in one pass per length. They stay in DataFrames, where each context is joined to its
parent.

A token's probability is its root probability times one factor per retained context preceding it,
so a text's log probability is the sum of its n-gram weights. Weights of the most frequent n-grams
are broadcast to keep hot keys out of the shuffle, and the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import (
    Batches,
    RaggedArray,
    mix64,
    run_bounds,
    iter_text_blocks,
    iter_group_aligned_batches,
)
from quoteloom.llm.bloom import build_bloom_filter, probe_bloom_filter
from quoteloom.llm.relational import (
    BROADCAST_ROWS,
    repartition_and_sort,
    store,
    materialize_result,
)
from quoteloom.llm.tables import select_keyed_texts
from quoteloom.llm.words import word_hashes
from quoteloom.runtime import task_count

# These settings affect only the query plan, never the scores. Weights are broadcast for n-grams
# with at least this relative frequency, so at most 1 / HEAD_SHARE n-grams of each length.
HEAD_SHARE = 1e-6
# Skew threshold: an n-gram this frequent may have too many extensions for a single join task.
CROWDED_SHARE = 2e-5
# Caps the Bloom filter of joined n-grams at 16 MB. Overfilling it only adds false positives.
MAX_FILTER_CELLS = 1 << 21

# End-of-text token, which also serves as the context for a text's first word.
_BOUNDARY = 0
_TOKENS_PER_COUNT_BATCH = 1_000_000
_TOKENS_PER_SHARD = 250_000
_SHARDS_PER_TASK = 8
# Rare n-grams are joined one bucket at a time, so only one bucket's shuffle data is on disk.
_RARE_PARTS = 4


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the suffix tree.

    A context has up to ``max_depth`` tokens. It stores the tokens that follow it at least
    ``min_count`` times, with ``discount`` subtracted from each count. A context is retained if its
    divergence from its parent, times its count, exceeds ``penalty`` nats per stored token. Ties are
    pruned.
    """

    max_depth: int = 3
    min_count: int = 3
    discount: float = 0.75
    penalty: float = 3.0

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 <= self.min_count:
            raise ValueError(f"No smoothed tree can be grown with {self}.")


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Return each text's token hashes. The boundary token before the first text is in no row."""
    words = word_hashes(texts)
    tokens = np.insert(words.values.view(np.int64), words.bounds, _BOUNDARY)
    return RaggedArray(tokens, words.bounds + np.arange(1, len(words.bounds) + 1))


def _hash_ngram(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash each n-gram by combining the hashes of its first and last n - 1 tokens."""
    return mix64(
        mix64(prefix.view(np.uint64) + np.uint64(1)) + suffix.view(np.uint64)
    ).view(np.int64)


def _ngram_prefixes_and_suffixes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return prefix and suffix hashes of the n-grams (n >= 2) that do not cross a text boundary."""
    keys = tokens
    within_text = np.ones(len(tokens) - 1, bool)
    for offset in range(1, length - 1):
        keys = _hash_ngram(keys[:-1], keys[1:])
        within_text = within_text[:-1] & (tokens[offset:-1] != _BOUNDARY)
    return np.stack([keys[:-1][within_text], keys[1:][within_text]])


def _iter_ngrams(batches: Batches, length: int) -> Iterator[np.ndarray]:
    """Yield n-gram batches: one row of tokens for unigrams, otherwise prefix and suffix rows."""
    pending = []
    for block in iter_text_blocks(batches):
        tokens = _tokenize(block["text"]).values
        pending.append(
            tokens[None, 1:]
            if length == 1
            else _ngram_prefixes_and_suffixes(tokens, length)
        )
        if sum(chunk.shape[1] for chunk in pending) >= _TOKENS_PER_COUNT_BATCH:
            ngrams, pending = np.hstack(pending), []
            yield ngrams
    if pending:
        yield np.hstack(pending)


def _count_tokens(batches: Batches) -> Batches:
    for (tokens,) in _iter_ngrams(batches, 1):
        keys, counts = np.unique(tokens, return_counts=True)
        yield pa.record_batch({"key": keys, "count": counts})


def _sum_counts_by_key(
    prefix: np.ndarray, suffix: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the total count of each distinct n-gram, sorted by key."""
    keys = _hash_ngram(prefix, suffix)
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    first_idx = order[bounds[:-1]]
    totals = np.add.reduceat(counts[order], bounds[:-1])
    return {
        "key": keys[first_idx],
        "prefix": prefix[first_idx],
        "suffix": suffix[first_idx],
        "count": totals,
    }


def _compute_partial_counts(batches: Batches, length: int, shards: int) -> Batches:
    """Yield partial counts as one row per key range, since a row per n-gram is slow to shuffle."""
    for prefix, suffix in _iter_ngrams(batches, length):
        totals = _sum_counts_by_key(prefix, suffix, np.ones_like(prefix))
        shard_ids = (totals.pop("key") >> 32) * shards >> 32
        bounds = run_bounds(shard_ids)
        list_columns = {
            name: RaggedArray(values, bounds).to_arrow()
            for name, values in totals.items()
        }
        yield pa.record_batch({"shard": shard_ids[bounds[:-1]], **list_columns})


def _merge_partial_counts(batches: Batches, min_count: int) -> Batches:
    for batch, _ in iter_group_aligned_batches(batches, "shard"):
        totals = _sum_counts_by_key(
            *(column.flatten().to_numpy() for column in batch.columns[1:])
        )
        yield pa.record_batch(totals).filter(totals["count"] >= min_count)


def _count_ngrams(texts: DataFrame, tokens: int, settings: TreeSettings) -> DataFrame:
    """Count the n-grams (context plus next token) that occur at least ``min_count`` times."""
    spark = texts.sparkSession
    schema = "key long, prefix long, suffix long, count long"
    num_shards = max(_SHARDS_PER_TASK * task_count(spark), tokens // _TOKENS_PER_SHARD)
    ngrams = spark.createDataFrame([], f"{schema}, length int").limit(0)
    # Count the longest n-grams first, so the largest shuffle runs before other counts are stored.
    for length in range(settings.max_depth + 1, 1, -1):
        partial_counts = texts.mapInArrow(
            partial(_compute_partial_counts, length=length, shards=num_shards),
            "shard long, prefix array<long>, suffix array<long>, count array<long>",
        )
        merge_counts = partial(_merge_partial_counts, min_count=settings.min_count)
        counts = store(
            repartition_and_sort(partial_counts, "shard").mapInArrow(
                merge_counts, schema
            ),
            "strings",
        )
        ngrams = ngrams.union(counts.withColumn("length", F.lit(length)))
    return ngrams


def _skew_join_ngrams(
    rows: DataFrame, ngrams: DataFrame, key: str, tokens: int
) -> DataFrame:
    """Join ``rows`` to ``ngrams``, broadcasting hot keys (high ``seen`` count) to avoid skew."""
    is_hot = F.col("seen") >= CROWDED_SHARE * tokens
    hot_ngrams = F.broadcast(ngrams.where(is_hot))
    cold_joined = rows.join(hot_ngrams, key, "left_anti").join(
        ngrams.where(~is_hot), key
    )
    return rows.join(hot_ngrams, key).unionByName(cold_joined)


def _compute_probabilities(
    words: DataFrame, ngrams: DataFrame, tokens: int, settings: TreeSettings
) -> DataFrame:
    """Compute the conditional ``probability`` of each n-gram's last token given its prefix.

    ``inherited`` is the probability given the ``parent`` context, which drops the oldest token.
    """

    def get_lower_order_ngrams(df: DataFrame) -> DataFrame:
        extendable = df.where(F.col("length") <= settings.max_depth)
        return words.unionByName(extendable, allowMissingColumns=True)

    contexts = get_lower_order_ngrams(ngrams).selectExpr(
        "key AS prefix", "count AS seen", "suffix AS parent"
    )
    probability = (F.col("count") - settings.discount) / F.col("seen")
    ngram_probs = _skew_join_ngrams(ngrams, contexts, "prefix", tokens).withColumn(
        "probability", probability
    )
    ngram_probs = store(
        ngram_probs.withColumnRenamed("seen", "prefix_count"), "probabilities"
    )
    parents = get_lower_order_ngrams(ngram_probs).selectExpr(
        "key AS suffix", "count AS seen", "probability AS inherited"
    )
    return store(
        _skew_join_ngrams(ngram_probs, parents, "suffix", tokens).drop(
            "suffix", "seen"
        ),
        "predictions",
    )


def _prune_contexts(predictions: DataFrame, settings: TreeSettings) -> DataFrame:
    """Keep the contexts that diverge enough from their parent, along with all their ancestors.

    For tokens that a context does not store, the parent's probabilities are scaled by ``backoff``.
    """
    contexts = predictions.groupBy(
        "prefix", "parent", F.col("prefix_count").alias("seen")
    ).agg(
        F.expr("(1 - sum(probability)) / (1 - sum(inherited)) AS backoff"),
        F.expr("sum(count * ln(probability / inherited)) AS gain"),
        F.expr("sum(count) AS followed"),
        F.expr("count(*) AS listed"),
    )
    diverges = F.expr(
        "gain + (seen - followed) * ln(backoff)"
    ) > settings.penalty * F.col("listed")
    contexts = contexts.select(
        "prefix", "parent", "seen", "backoff", diverges.alias("diverges")
    )
    contexts = store(contexts, "contexts")
    retained = divergent = contexts.where("diverges")
    for _ in range(settings.max_depth - 1):
        parents = retained.selectExpr("parent AS prefix").distinct()
        retained = divergent.unionByName(
            contexts.where("NOT diverges").join(parents, "prefix")
        )
    return store(retained.select("prefix", "seen", "backoff"), "retained")


def _compute_weights(
    texts: DataFrame,
    vocabulary: DataFrame,
    tokens: int,
    root_total: int,
    settings: TreeSettings,
) -> DataFrame:
    """Compute log10 weights. Retained contexts add their backoff; their stored tokens cancel it."""
    words = vocabulary.where(F.col("count") >= settings.min_count)
    words = words.withColumn("probability", (F.col("count") + 1) / root_total)
    predictions = _compute_probabilities(
        words, _count_ngrams(texts, tokens, settings), tokens, settings
    )
    retained = _prune_contexts(predictions, settings)
    components = (
        vocabulary.selectExpr("key", "count", "log10(count + 1) AS base"),
        retained.selectExpr(
            "prefix AS key",
            "seen AS count",
            "log10(backoff) AS weight",
            "true AS retained",
        ),
        _skew_join_ngrams(predictions, retained, "prefix", tokens).selectExpr(
            "key", "count", "log10(probability / inherited / backoff) AS weight"
        ),
        # Keep frequent n-grams with no weight, or Bloom filter false positives could skew the join.
        predictions.where(F.col("count") >= HEAD_SHARE * tokens).select("key", "count"),
    )
    terms = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), components)
    return terms.groupBy("key", "count").agg(
        F.expr("coalesce(sum(base), 0) AS base"),
        F.expr("coalesce(sum(weight), 0) AS weight"),
        F.expr("count(retained) > 0 AS retained"),
    )


def _score_batches(
    batches: Batches, head: Broadcast, bloom: Broadcast, max_depth: int
) -> Batches:
    """Sum the broadcast ``head`` weights per text and emit rare n-grams that may have a weight."""
    head_index = pd.Index(head.value["key"])
    head_bases, head_weights = (
        np.append(head.value[name], 0.0) for name in ("base", "weight")
    )
    for block in iter_text_blocks(batches):
        tokens = _tokenize(block["text"])
        keys, num_tokens = tokens.values.copy(), len(tokens.values)
        ends = np.arange(num_tokens)
        ngrams = tokens.values
        weight = np.zeros(num_tokens)
        rare_keys, rare_mask = (
            np.zeros((num_tokens, max_depth + 1), dtype) for dtype in (np.int64, bool)
        )
        for depth in range(max_depth + 1):
            if depth:
                ends = ends[ends >= depth]
                ends = (
                    ends[tokens.values[ends - depth + 1] != _BOUNDARY]
                    if depth > 1
                    else ends
                )
                keys[1:] = _hash_ngram(keys[:-1], keys[1:])
                ngrams = keys[ends]
            positions = head_index.get_indexer(ngrams)
            if not depth:
                base = head_bases[positions]
            weight[ends] += head_weights[positions]
            found = positions >= 0
            rare_idx = np.flatnonzero(~found)
            rare_idx = rare_idx[probe_bloom_filter(ngrams[rare_idx], bloom.value)]
            rare_keys[ends[rare_idx], depth], rare_mask[ends[rare_idx], depth] = (
                ngrams[rare_idx],
                True,
            )
            # An n-gram can only have a weight if its suffix does.
            found[rare_idx] = True
            ends = ends[found]
        rare_keys = RaggedArray(
            rare_keys.ravel(), tokens.bounds * (max_depth + 1)
        ).where(rare_mask.ravel())
        buckets = rare_keys.values % _RARE_PARTS
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": tokens.sizes,
                "n_known": RaggedArray(base > 0, tokens.bounds).sums(),
                "base": RaggedArray(base, tokens.bounds).sums(np.float64),
                "weight": RaggedArray(weight, tokens.bounds).sums(np.float64),
                **{
                    f"rare{n}": rare_keys.where(buckets == n).to_arrow()
                    for n in range(_RARE_PARTS)
                },
            }
        )


def _sum_rare_weights(scored: DataFrame, tail: DataFrame) -> DataFrame:
    """Sum the contributions of the ``tail`` n-grams for each scored ``row``."""
    # A shuffle hash join avoids sorting all occurrences, but each tail partition must fit in memory.
    fits_in_memory = tail.count() <= BROADCAST_ROWS * task_count(tail.sparkSession)
    tail = tail.selectExpr(
        "key",
        "int(base > 0) AS rare_known",
        "base AS rare_base",
        "weight AS rare_weight",
    )
    sum_exprs = [F.sum(name).alias(name) for name in tail.columns[1:]]

    def sum_bucket(bucket: int) -> DataFrame:
        weights = tail.where(f"pmod(key, {_RARE_PARTS}) = {bucket}")
        rare_keys = scored.select("row", F.explode(f"rare{bucket}").alias("key"))
        matched = rare_keys.join(
            weights.hint("shuffle_hash") if fits_in_memory else weights, "key"
        )
        return store(matched.groupBy("row").agg(*sum_exprs), "rare-sums")

    return (
        reduce(DataFrame.union, map(sum_bucket, range(_RARE_PARTS)))
        .groupBy("row")
        .agg(*sum_exprs)
    )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree, stored as a ``weights`` table of all training tokens and its longer n-grams.

    Each row holds an n-gram's ``key``, its ``count``, and whether it is a ``retained`` context.
    Each occurrence adds ``base`` to the root's log10 probability and ``base + weight`` to the tree's.
    """

    weights: DataFrame
    max_depth: int
    train_tokens: int
    distinct_tokens: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute each row's log10 probability, using each token's longest retained context.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (from
        the add-one smoothed root only) and ``score``. Null or empty texts contain only the
        end-of-text token, and long texts are not truncated. Duplicate rows get the same score, and
        empty input returns an empty DataFrame. Other columns are ignored.
        """
        broadcast = documents.sparkSession.sparkContext.broadcast
        is_frequent = F.col("count") >= HEAD_SHARE * self.train_tokens
        head, tail = self.weights.where(is_frequent).toArrow(), self.weights.where(
            ~is_frequent
        )
        head = broadcast(
            {name: head[name].to_numpy() for name in ("key", "base", "weight")}
        )
        bloom = broadcast(build_bloom_filter(tail, "key", MAX_FILTER_CELLS))
        scored = select_keyed_texts(documents).mapInArrow(
            partial(_score_batches, head=head, bloom=bloom, max_depth=self.max_depth),
            "doc_id long, n_tokens long, n_known long, base double, weight double, "
            + ", ".join(f"rare{bucket} array<long>" for bucket in range(_RARE_PARTS)),
        )
        scored = store(
            scored.withColumn("row", F.monotonically_increasing_id()), "scores"
        )
        root_total = self.train_tokens + self.distinct_tokens + 1
        base_score = f"base + coalesce(rare_base, 0) - n_tokens * log10({root_total})"
        return scored.join(_sum_rare_weights(scored, tail), "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(rare_known, 0) AS n_known",
            f"{base_score} AS base_score",
            f"{base_score} + weight + coalesce(rare_weight, 0) AS score",
        )


def fit_suffix_tree(
    train_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTreeModel:
    """Fit a suffix tree on all rows of ``train_df``, without deduplicating them.

    Empty input produces a root-only tree with an empty vocabulary, which scores every text as 0.
    """
    texts = select_keyed_texts(train_df)
    counts = texts.mapInArrow(_count_tokens, "key long, count long")
    vocabulary = store(
        counts.groupBy("key").agg(F.sum("count").alias("count")), "vocabulary"
    )
    num_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    build_weights = partial(
        _compute_weights,
        texts,
        vocabulary,
        num_tokens,
        num_tokens + vocab_size + 1,
        settings,
    )
    weights = materialize_result(train_df.sparkSession, build_weights, "weights")
    return SuffixTreeModel(weights, settings.max_depth, num_tokens, vocab_size)
