"""Prefix filtering for an exact set-similarity join (Bayardo, Ma and Srikant, 2007).

Shingles are ordered globally by descending document frequency. If two sets share ``k`` shingles,
the rarest shared shingle has a rank of at least ``k`` in both. A Jaccard similarity of ``t``
requires ``k`` to be at least a fraction ``t`` of each set and ``2t / (1 + t)`` of the smaller one.
Common boilerplate therefore yields no candidate pairs unless it makes up nearly all of a text.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.arrays import Batches, RaggedArray, iter_text_blocks
from quoteloom.llm.relational import join_lookup, store
from quoteloom.llm.words import shingle_sets


def _compute_shingles(batches: Batches, shingle_words: int) -> Batches:
    for block in iter_text_blocks(batches):
        sets = shingle_sets(block["text"], shingle_words)
        shingles = RaggedArray(sets.values.view(np.int64), sets.bounds).to_arrow()
        yield block.drop_columns("text").append_column("shingles", shingles)


def rare_shingle_buckets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Bucket texts by their rare shingles and return ``(bucket, *keys, n_shingles)`` rows.

    Texts with a similarity of at least ``threshold`` share a bucket. The keys are all columns
    except ``text``. They must include ``doc_id`` and together uniquely identify a row.
    """
    keys = texts.drop("text")
    shingled = texts.mapInArrow(
        partial(_compute_shingles, shingle_words=shingle_words),
        ", ".join([*map(" ".join, keys.dtypes), "shingles array<long>"]),
    )
    postings = shingled.selectExpr(
        "*", "bigint(size(shingles)) AS n_shingles"
    ).selectExpr("explode(shingles) AS bucket", *keys.columns, "n_shingles")
    shared_counts = postings.groupBy("bucket").count().where("count > 1")
    frequency_window = Window.partitionBy(*keys.columns).orderBy(
        F.desc("count"), "bucket"
    )
    ranked = join_lookup(postings, shared_counts, "bucket", salt_by="doc_id")
    ranked = ranked.withColumn(
        "rank", F.row_number().over(frequency_window).cast("long")
    )

    def rank_at_least(fraction: Fraction) -> Column:
        return (
            F.col("rank") * fraction.denominator
            >= F.col("n_shingles") * fraction.numerator
        )

    rare = store(ranked.where(rank_at_least(threshold)), "rare-shingles")
    rarest = (
        rare.where(rank_at_least(2 * threshold / (1 + threshold)))
        .select("bucket")
        .distinct()
    )
    return join_lookup(rare, rarest, "bucket", salt_by="doc_id").select(
        *postings.columns
    )
