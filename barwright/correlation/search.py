"""Find highly correlated ticker pairs with locality-sensitive hashing (LSH), avoiding a cross join.

Two unit vectors at angle ``a`` lie on the same side of a random hyperplane with probability
``1 - a / pi`` (Charikar, 2002). Tickers collide only if they match on all planes of some band. A
longer signature then filters out random collisions, and the remaining candidates are verified
exactly, so the search can have false negatives but no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import (
    Panel,
    series_per_block,
    matrix_to_vectors,
    to_unit_vectors,
    iter_standardized_blocks,
)
from barwright.correlation.tiles import BLOCK_SIZE, replicate_to_tiles, with_blocks
from barwright.scaling.groups import find_skewed_groups
from barwright.scaling.scratch import materialize, materialize_and_count
from barwright.settings import DECIMALS

_SIGNATURE_WORDS = 8

# Unrelated stocks still follow the market, so about this fraction of their bits match. The number
# of planes per band is chosen to limit each ticker to a few dozen random collisions.
_RANDOM_BIT_MATCH_RATE = 0.58
_TARGET_RANDOM_COLLISIONS = 60

# Skip a pair that also collided in one of this many preceding bands, as it was already emitted.
_DEDUP_LOOKBACK_BANDS = 3

BUCKET_BLOCK_SIZE = 2_000
VERIFICATION_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Banding:
    """LSH parameters: band count, planes per band and maximum Hamming distance between signatures."""

    bands: int
    planes: int
    max_differing_bits: int

    @classmethod
    def choose(cls, ticker_count: int, threshold: float, miss_rate: float) -> "Banding":
        match_rate = 1 - math.acos(min(threshold, 0.9999)) / math.pi
        reduction_factor = max(ticker_count / _TARGET_RANDOM_COLLISIONS, 2)
        planes = min(
            math.ceil(math.log(reduction_factor, 1 / _RANDOM_BIT_MATCH_RATE)), 62
        )
        bands = math.ceil(math.log(miss_rate) / math.log1p(-(match_rate**planes)))
        mean_distance = 64 * _SIGNATURE_WORDS * (1 - match_rate)
        return cls(
            bands,
            planes,
            math.ceil(mean_distance + 4.5 * math.sqrt(mean_distance * match_rate)),
        )


def find_correlated_pairs(
    panel: Panel,
    threshold: float = 0.9,
    min_returns: int = 30,
    miss_rate: float = 1e-4,
    seed: int = 0,
    bucket_block: int = BUCKET_BLOCK_SIZE,
) -> DataFrame:
    """Return pairs with correlation >= ``threshold`` among tickers with at least ``min_returns`` returns.

    The false negative rate is ``miss_rate`` at the threshold and lower for higher correlations.
    """
    eligible = panel.moving().series.filter(F.col("return_count") >= min_returns)
    panel, ticker_count = Panel(
        eligible.select("ticker", "days", "returns"), panel.calendar
    ).stored()
    banding = Banding.choose(ticker_count, threshold, miss_rate)
    signatures = materialize(_compute_signatures(panel, banding, seed))
    candidates, pair_count = materialize_and_count(
        _candidates(signatures, banding, bucket_block)
    )
    return _verify_candidates(
        candidates,
        panel,
        math.isqrt(pair_count // VERIFICATION_BATCH_SIZE) + 1,
        threshold,
    )


def _compute_signatures(panel: Panel, banding: Banding, seed: int) -> DataFrame:
    """Compute each ticker's signature, packed into 64-bit ``words``, and its bucket in each band."""
    calendar = panel.calendar
    signature_bits = 64 * _SIGNATURE_WORDS

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = len(calendar), signature_bits + banding.bands * banding.planes
        planes = np.random.default_rng(seed).standard_normal(shape, dtype=np.float32)
        for block, (vectors, _) in iter_standardized_blocks(batches, calendar):
            hash_bits = vectors.astype(np.float32) @ planes > 0
            words = np.packbits(hash_bits[:, :signature_bits], axis=1).view(np.int64)
            band_bits = hash_bits[:, signature_bits:].reshape(
                len(block), banding.bands, banding.planes
            )
            buckets = band_bits @ (1 << np.arange(banding.planes))
            yield pa.record_batch(
                {
                    "ticker": block["ticker"],
                    "words": matrix_to_vectors(words),
                    "buckets": matrix_to_vectors(buckets),
                }
            )

    return panel.series.mapInArrow(
        hash_batches, "ticker string, words array<bigint>, buckets array<bigint>"
    )


def _candidates(
    signatures: DataFrame, banding: Banding, bucket_block: int
) -> DataFrame:
    """Return pairs that share a bucket and have similar signatures. Skewed buckets are split into tiles."""
    word_indices = range(_SIGNATURE_WORDS)
    lags = range(1, _DEDUP_LOOKBACK_BANDS + 1)
    entries = signatures.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).selectExpr(
        "ticker",
        "band",
        "bucket",
        *(f"words[{i}] AS word{i}" for i in word_indices),
        *(f"get(buckets, band - {lag}) AS earlier{lag}" for lag in lags),
    )
    keys = ["band", "bucket"]
    skewed_buckets = find_skewed_groups(entries, keys, bucket_block)
    tiled = replicate_to_tiles(with_blocks(entries, keys, skewed_buckets, bucket_block))
    hamming_distance = " + ".join(
        f"bit_count(low.word{i} ^ high.word{i})" for i in word_indices
    )
    conditions = [
        "(low.block < high.block OR low.ticker < high.ticker)",
        f"{hamming_distance} <= {banding.max_differing_bits}",
        *(f"(low.earlier{lag} = high.earlier{lag}) IS NOT TRUE" for lag in lags),
    ]
    return (
        tiled.filter("block = low_block")
        .alias("low")
        .hint("merge")
        .join(
            tiled.filter("block = high_block").alias("high"),
            [*keys, "low_block", "high_block"],
        )
        .filter(" AND ".join(conditions))
        .select(
            F.least("low.ticker", "high.ticker").alias("ticker1"),
            F.greatest("low.ticker", "high.ticker").alias("ticker2"),
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, panel: Panel, grid_size: int, threshold: float
) -> DataFrame:
    """Filter candidates by exact correlation, shuffling each series once per grid cell that needs it.

    A cluster of near-duplicates produces many pairs from few tickers, so this shuffles far less
    data than joining both series to every pair.
    """
    calendar = panel.calendar

    def verify_cell(pairs, members):
        pairs = pairs.select(["ticker1", "ticker2"]).sort_by("ticker1")
        batches = pairs.to_batches(series_per_block(calendar, BLOCK_SIZE))
        correlation = np.concatenate(
            [_compute_exact_correlations(batch, members, calendar) for batch in batches]
        )
        meets_threshold = np.round(correlation, DECIMALS) >= threshold
        return pairs.append_column("correlation", [correlation]).filter(meets_threshold)

    grid_row, grid_col = (
        F.pmod(F.xxhash64(ticker_col), grid_size)
        for ticker_col in ("ticker1", "ticker2")
    )
    # Compute the cell separately on each side, because a shared column is ambiguous in a cogroup.
    cell_pairs = candidates.withColumn("cell", grid_row * grid_size + grid_col)
    cell_tickers = candidates.select(
        (grid_row * grid_size + grid_col).alias("cell"),
        F.explode(F.array("ticker1", "ticker2")).alias("ticker"),
    )
    cell_series = cell_tickers.distinct().join(panel.series, "ticker")
    cogrouped = cell_pairs.groupBy("cell").cogroup(cell_series.groupBy("cell"))
    return cogrouped.applyInArrow(
        verify_cell, "ticker1 string, ticker2 string, correlation double"
    )


def _compute_exact_correlations(
    pairs: pa.RecordBatch, members: pa.Table, calendar: np.ndarray
) -> np.ndarray:
    """Compute exact correlations for a batch of pairs, unpacking each ticker's series once per side."""
    left_tickers, right_tickers = (
        pairs[ticker_col].dictionary_encode() for ticker_col in ("ticker1", "ticker2")
    )
    left_vectors, right_vectors = (
        to_unit_vectors(
            members.take(pc.index_in(side.dictionary, members["ticker"])), calendar
        )
        for side in (left_tickers, right_tickers)
    )
    return np.clip(
        (left_vectors @ right_vectors.T)[left_tickers.indices, right_tickers.indices],
        -1.0,
        1.0,
    )
