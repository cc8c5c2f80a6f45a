"""Common factors of symbol returns: the leading eigenvectors of their cosine similarity matrix.

The matrix is ``A @ A.T`` for the normalized returns ``A`` and is never materialized. A block of
vectors is multiplied by it in two passes over the returns and refined with Knyazev's locally
optimal block iteration (LOBPCG, 2001). The vectors stay distributed, one row per group of symbols.
Only their fixed-size inner products are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.models.tiles import assign_groups
from quoteloom.operators.signals import MIN_SHARED_RETURNS
from quoteloom.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

GROUP_SYMBOLS = 256
CHUNK_BUCKETS = 2048
# Extra vectors beyond those requested, so that clustered eigenvalues do not slow convergence.
SPARE_VECTORS = 61
# Residual tolerance, relative to the largest eigenvalue. Iteration also stops at rounding noise.
TOLERANCE = 1e-11
_NOISE_THRESHOLD = 1e-8
_LINEAR_DEPENDENCE_THRESHOLD = 1e-6


def _map_rows(rows: DataFrame, row_fn: Callable[..., tuple], schema: str) -> DataFrame:
    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (pd.DataFrame([row_fn(row)]) for row in batch.itertuples())

    return rows.mapInPandas(map_partition, schema)


def _sum_matrices_by_key(
    rows: DataFrame, key: str, matrix_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Sum ``matrix_fn(row)`` per ``key`` into a flattened ``total``, streaming over the rows."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = (row for batch in batches for row in batch.itertuples())
        for key_value, group in groupby(stream, lambda row: getattr(row, key)):
            yield pd.DataFrame([(key_value, sum(map(matrix_fn, group)).ravel())])

    sorted_rows = rows.repartition(key).sortWithinPartitions(key)
    return sorted_rows.mapInPandas(sum_partition, f"{key} long, total array<double>")


def _total(rows: DataFrame, matrix_fn: Callable[..., np.ndarray]) -> np.ndarray:
    """Return the flattened sum of ``matrix_fn(row)``, collecting one partial sum per partition."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrices = (matrix_fn(row) for batch in batches for row in batch.itertuples())
        if (first := next(matrices, None)) is not None:
            yield pd.DataFrame({"total": [sum(matrices, first).ravel()]})

    partial_sums = rows.mapInPandas(sum_partition, "total array<double>").toArrow()[
        "total"
    ]
    return sum(matrix.values.to_numpy() for matrix in partial_sums)


def _multiply_by_cosine_matrix(
    blocks: DataFrame, state: DataFrame, num_vectors: int, num_buckets: int
) -> DataFrame:
    """Compute each symbol group's rows of ``A @ A.T @ fresh``."""

    def to_dense(block) -> np.ndarray:
        matrix = np.zeros((block.members, num_buckets))
        matrix[block.member, block.offset] = block.value
        return matrix

    with_vectors = blocks.join(state.select("group", "fresh"), "group")
    projections = _sum_matrices_by_key(
        with_vectors,
        "chunk",
        lambda block: to_dense(block).T @ block.fresh.reshape(-1, num_vectors),
    )
    with_projections = blocks.join(projections, "chunk")
    return _sum_matrices_by_key(
        with_projections,
        "group",
        lambda block: to_dense(block) @ block.total.reshape(-1, num_vectors),
    )


def _basis_and_image(row) -> tuple[np.ndarray, np.ndarray]:
    basis = (row.kept, row.fresh)
    image = (row.kept_image, row.total)
    return tuple(
        np.hstack([part.reshape(row.members, -1) for part in parts])
        for parts in (basis, image)
    )


def _inner_products(row) -> np.ndarray:
    basis, image = _basis_and_image(row)
    return np.stack([basis.T @ basis, basis.T @ image])


def _rayleigh_ritz(
    gram: np.ndarray, projected: np.ndarray, num_vectors: int
) -> tuple[np.ndarray, ...]:
    """Return the largest ``num_vectors`` Ritz values and the coefficients of the next basis.

    The next basis consists of the Ritz vectors followed by their latest search directions.
    """
    scale = 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), np.inf))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * np.outer(scale, scale))
    whitening = (
        scale[:, None]
        * gram_eigvecs[:, gram_eigvals > _LINEAR_DEPENDENCE_THRESHOLD]
        / np.sqrt(gram_eigvals[gram_eigvals > _LINEAR_DEPENDENCE_THRESHOLD])
    )
    values, vectors = np.linalg.eigh(
        whitening.T @ (projected + projected.T) @ whitening / 2
    )
    leading, remaining = np.split(whitening @ vectors[:, ::-1], [num_vectors], axis=1)
    directions, _ = np.linalg.qr(remaining.T @ gram[:, :num_vectors])
    return values[::-1][:num_vectors], np.hstack([leading, remaining @ directions])


def _update_basis(row, values: np.ndarray, combination: np.ndarray) -> tuple:
    basis, image = (matrix @ combination for matrix in _basis_and_image(row))
    residuals = image[:, : len(values)] - basis[:, : len(values)] * values
    return row.group, row.members, basis.ravel(), image.ravel(), residuals.ravel()


def _top_eigenvectors(
    blocks: DataFrame, sizes: DataFrame, count: int
) -> tuple[list, DataFrame]:
    """Return the top ``count`` eigenvalues and the final solver state.

    The eigenvectors are the leading columns of each group's ``kept`` matrix.
    """
    num_vectors = count + SPARE_VECTORS
    values = None
    prev_residual = math.inf
    state = sizes.selectExpr(
        "*",
        *(
            f"cast(array() AS array<double>) AS {name}"
            for name in ("kept", "kept_image")
        ),
        f"transform(sequence(1, members * {num_vectors}), n -> xxhash64(group, n) / 1e19) AS fresh",
    )
    schema = state.schema
    while True:
        images = _multiply_by_cosine_matrix(blocks, state, num_vectors, CHUNK_BUCKETS)
        state = materialize(state.join(images, "group"), "vectors")
        products = _total(state, _inner_products)
        basis_size = math.isqrt(len(products) // 2)
        gram, projected = products.reshape(2, basis_size, basis_size)
        if values is not None:
            residual = (
                math.sqrt(gram.diagonal()[-num_vectors:][:count].max()) / values[0]
            )
            if residual <= TOLERANCE or prev_residual <= residual <= _NOISE_THRESHOLD:
                return values[:count].tolist(), state
            prev_residual = residual
        values, combination = _rayleigh_ritz(gram, projected, num_vectors)
        update_row = partial(_update_basis, values=values, combination=combination)
        num_vectors = len(values)
        state = materialize(_map_rows(state, update_row, schema), "vectors")


def compute_pca_factors(returns: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return the ``eigenvalue`` and ``loading`` for each ``factor`` and symbol.

    Each symbol's returns are zero-filled and normalized to unit length. Symbols with too few
    returns, or only zeros, are excluded. Signs are chosen so that each factor's largest loading by
    magnitude is positive.
    """
    returns = materialize(returns, "returns")
    norms = materialize(
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("returns"), F.expr("sqrt(sum(value * value)) AS length")
        )
        .where((F.col("returns") >= MIN_SHARED_RETURNS) & (F.col("length") > 0))
    )
    if not (num_symbols := norms.count()):
        return norms.selectExpr(
            "0 AS factor", "symbol", "0D AS eigenvalue", "0D AS loading"
        )
    assignments = assign_groups(norms, math.ceil(num_symbols / GROUP_SYMBOLS))
    group_sizes = assignments.groupBy("group").agg(F.count("*").alias("members"))
    offset = F.pmod("bucket", F.lit(CHUNK_BUCKETS)).alias("offset")
    entry = F.struct("member", offset, F.expr("value / length AS value"))
    blocks = materialize(
        returns.join(assignments, "symbol")
        .groupBy("group", F.floor(F.col("bucket") / CHUNK_BUCKETS).alias("chunk"))
        .agg(F.collect_list(entry).alias("points"))
        .join(group_sizes, "group")
        .select(
            "group",
            "chunk",
            "members",
            "points.member",
            "points.offset",
            "points.value",
        ),
        "cells",
    )

    eigenvalues, vectors = _top_eigenvectors(blocks, group_sizes, num_factors)
    loadings = (
        vectors.selectExpr(
            "group", "size(kept) div members AS width", "posexplode(kept)"
        )
        .selectExpr(
            "group", "pos div width AS member", "int(pos % width) + 1 AS factor", "col"
        )
        .where(F.col("factor") <= len(eigenvalues))
    )
    signs = loadings.groupBy("factor").agg(
        F.expr("sign(max_by(col, abs(col))) AS sign")
    )
    return (
        loadings.join(F.broadcast(signs), "factor")
        .join(assignments, ["group", "member"])
        .select(
            "factor",
            "symbol",
            F.element_at(F.lit(eigenvalues), F.col("factor")).alias("eigenvalue"),
            F.expr("col * sign AS loading"),
        )
    )
