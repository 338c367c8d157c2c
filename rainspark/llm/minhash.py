"""Detect near-duplicate documents using LSH on DartMinHash signatures of weighted word shingles.

DartMinHash (Christiani, 2020) assigns each element a strip whose width is its weight and whose time
axis is unbounded. Points ("darts") are drawn on the strip from a Poisson process seeded only by the
element, so two texts share the same darts where their strips overlap. Each dart is hashed to one
signature coordinate, which keeps its earliest dart. The probability that two texts agree on a
coordinate therefore equals their weighted Jaccard similarity, and a signature of k coordinates
for n shingles costs O(n + k log k) rather than O(n k).
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rainspark.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    positions_within_runs,
    make_text_udf,
)
from rainspark.llm.components import connected_components, add_component_id
from rainspark.llm.steps import (
    assign_tiles,
    prefilter_by_keys,
    store,
    stores_result,
    text_or_empty,
)
from rainspark.operators.joins import lookup_join

WeightedSet = tuple[np.ndarray, np.ndarray]

_SKETCH_TYPE = pa.struct({"digest": pa.binary(), "bands": pa.list_(pa.int64())})
# Inverse CDF table that maps a 16-bit hash to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)
_NO_DART_SENTINEL = np.iinfo(np.uint64).max
# The signature prefilter only rejects pairs this many standard deviations below the threshold.
_PREFILTER_MARGIN = 4.5
_BLOCK_ROWS = 512
_TILE_COLUMNS = ["bucket", "tile", "band", "doc_id", "group", "is_left", "stray"]


@dataclass(frozen=True)
class DartMinHash:
    """Similarity and LSH settings. The default bands miss 5 in a million pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")
        if min(self.shingle_words, self.bands, self.rows) < 1 or self.rows > 63:
            raise ValueError(
                "shingle_words, bands and rows must be positive, and rows at most 63"
            )

    @property
    def label_bits(self) -> int:
        """Number of bits kept per signature coordinate, so that a band fits in one int64."""
        return min(63 // self.rows, 16)

    def shingles(self, text: str) -> WeightedSet:
        """Return the text's sorted shingle hashes and their weights, 1 + ln(occurrences).

        Words are lower-cased and split on whitespace. A text that is empty or has too few words
        yields one shingle. Log scaling prevents a repeated line from dominating the weights.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        num_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        rolling_hashes = np.zeros(num_shingles, np.uint64)
        for shift in range(min(self.shingle_words, len(word_hashes))):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + word_hashes[shift : shift + num_shingles]
            )
        elements, occurrences = np.unique(mix64(rolling_hashes), return_counts=True)
        return elements, 1 + np.log(occurrences)

    def signature(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each coordinate's earliest dart: time in the high bits, then a 16-bit label."""
        size = self.bands * self.rows
        segment_counts = np.ceil(weights).astype(np.int64)
        segment_indices = positions_within_runs(segment_counts)
        segment_keys = mix64(
            np.repeat(elements, segment_counts) + segment_indices.astype(np.uint64)
        )
        segment_widths = (
            (np.repeat(weights, segment_counts) - segment_indices) * 2**32
        ).astype(np.uint64)
        # The initial horizon usually fills every coordinate; it does not affect the result.
        horizon = size * (math.log(size) + 1.5) / weights.sum()
        while True:
            # Split the strips into unit cells, each with a Poisson-distributed number of darts.
            periods = np.arange(math.ceil(horizon), dtype=np.uint64)
            cell_hashes = mix64(periods[:, None] + segment_keys).ravel()
            dart_counts = _POISSON_LOOKUP.take(
                (cell_hashes >> 48).view(np.int64)
            ).astype(np.int64)
            dart_cells = np.repeat(np.arange(len(cell_hashes)), dart_counts)
            cell_hashes -= dart_counts.cumsum().view(np.uint64)
            darts = mix64(
                cell_hashes.take(dart_cells)
                + np.arange(len(dart_cells), dtype=np.uint64)
            )
            dart_periods = dart_cells // len(segment_keys)
            times = dart_periods.view(np.uint64) << 44 | darts * GOLDEN_GAMMA >> 20
            times[
                darts >> 32
                >= segment_widths.take(dart_cells - dart_periods * len(segment_keys))
            ] = _NO_DART_SENTINEL
            coordinates = (darts & 0xFFFFFFFF) * size >> 32
            earliest = np.full(size, _NO_DART_SENTINEL, np.uint64)
            np.minimum.at(earliest, coordinates.view(np.int64), times)
            if earliest.max() < _NO_DART_SENTINEL:
                return earliest
            horizon = 2 * len(periods)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's weighted set `digest` and its signature as one integer per band."""
        shifts = np.arange(self.rows, dtype=np.uint64) * self.label_bits

        def sketch_text(text: str) -> tuple[bytes, np.ndarray]:
            elements, weights = self.shingles(text)
            labels = self.signature(elements, weights) & (2**self.label_bits - 1)
            bands = (labels.reshape(self.bands, self.rows) << shifts).sum(axis=1)
            content = elements.tobytes() + weights.astype(np.float32).tobytes()
            return xxhash.xxh3_128_digest(content), bands.astype(np.int64)

        return pa.array(map(sketch_text, texts.to_pylist()), _SKETCH_TYPE)

    @property
    def most_flips(self) -> int:
        """Maximum Hamming distance between two signatures for the pair to be verified."""
        mismatch_rate = 1 - self.threshold
        half_bits = self.label_bits / 2
        mean = self.bands * self.rows * mismatch_rate * half_bits
        return math.ceil(
            mean
            + _PREFILTER_MARGIN * math.sqrt(mean * (0.5 + half_bits * self.threshold))
        )

    def may_be_similar(self, left_col: str, right_col: str) -> Column:
        """Check whether two signature columns are within a Hamming distance of `most_flips`."""
        band_distances = (
            f"bit_count({left_col}[{band}] ^ {right_col}[{band}])"
            for band in range(self.bands)
        )
        return expr(" + ".join(band_distances)) <= self.most_flips


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximum weights."""
    indices = np.searchsorted(right[0], left[0]).clip(max=len(right[0]) - 1)
    intersection = np.minimum(left[1], right[1][indices])[
        right[0][indices] == left[0]
    ].sum()
    return float(intersection / (left[1].sum() + right[1].sum() - intersection))


@stores_result
def find_near_copies(docs: DataFrame, method: DartMinHash = DartMinHash()) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Texts that share a band are linked if their exact weighted Jaccard similarity reaches the
    threshold. Identical shingle sets are deduplicated before bucketing. Each bucket member is first
    compared with the bucket's leader (its smallest id); after that, only members still in different
    groups are compared. Comparisons run in bounded tiles that emit only edges merging two groups,
    so buckets need no size cap and the pairs within a cluster are never materialized.

    Returns one row per id: `doc_id`, `group_id` (the group's smallest id) and `kept`. All blank
    texts form one group. Rows that share an id are treated as one document, which can match
    through any of their texts. Rows with a null id are excluded.
    """
    texts = docs.where(isnotnull("doc_id")).select(
        "doc_id", text_or_empty().alias("text")
    )
    sketch = make_text_udf(method.sketch, _SKETCH_TYPE)(col("text")).alias("sketch")
    sketches = store(
        texts.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
    )
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
    )
    distinct_sketches = store(distinct_sketches, "distinct-sketches")
    first_ids = distinct_sketches.select("digest", col("doc_id").alias("first_id"))
    exact_edges = sketches.join(first_ids, "digest").select("doc_id", "first_id")
    signatures = distinct_sketches.drop("digest")

    followers = store(_find_bucket_followers(signatures), "followers")
    leader_edges = _verify_candidate_tiles(
        _build_leader_tiles(followers, signatures, method), signatures, texts, method
    )
    groups = connected_components(leader_edges)
    residual_tiles = _build_residual_tiles(followers, groups, signatures, method)
    residual_edges = _verify_candidate_tiles(residual_tiles, signatures, texts, method)
    groups = connected_components(groups.union(residual_edges).union(exact_edges))

    labelled = add_component_id(
        sketches.select("doc_id").distinct(), "doc_id", groups, "group_id"
    )
    return labelled.withColumn("kept", col("doc_id") == col("group_id"))


def drop_near_duplicates(
    docs: DataFrame, method: DartMinHash = DartMinHash()
) -> DataFrame:
    """Keep one row per `find_near_copies` group, plus all rows with a null id."""
    duplicates = find_near_copies(docs, method).where(~col("kept"))
    rows = docs.where(isnotnull("doc_id")).select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    retained = rows.join(duplicates, "doc_id", "left_anti").withColumn(
        "repeat", row_number
    )
    return (
        retained.where(col("repeat") == 1)
        .select("row.*")
        .union(docs.where(isnull("doc_id")))
    )


def _find_bucket_followers(signatures: DataFrame) -> DataFrame:
    """Return `bucket`, `band`, `doc_id` and `leader` for all but each bucket's smallest id."""
    bands = signatures.select("doc_id", posexplode("bands").alias("band", "value"))
    members = bands.select(xxhash64("band", "value").alias("bucket"), "band", "doc_id")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    shared_buckets = store(
        buckets.where(col("members") > 1).drop("members"), "shared-buckets"
    )
    with_leaders = prefilter_by_keys(members, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    return with_leaders.where(col("doc_id") != col("leader"))


def _build_leader_tiles(
    followers: DataFrame, signatures: DataFrame, method: DartMinHash
) -> DataFrame:
    """Build tiles pairing each leader with its followers that pass the signature prefilter."""
    follower_signatures = (
        followers.select("doc_id", "leader").distinct().join(signatures, "doc_id")
    )
    pairs = lookup_join(
        follower_signatures,
        signatures.toDF("leader", "leader_bands"),
        ["leader"],
        "inner",
    )
    pairs = pairs.where(method.may_be_similar("bands", "leader_bands"))
    endpoints = pairs.selectExpr(
        "leader as bucket", "explode(array(leader, doc_id)) as doc_id"
    )
    members = store(endpoints.distinct(), "led-documents").selectExpr(
        "*",
        "int(null) as band",
        "doc_id as group",
        "doc_id = bucket as is_left",
        "false as stray",
    )
    return assign_tiles(members, "bucket", "doc_id", _BLOCK_ROWS)


def _build_residual_tiles(
    followers: DataFrame, groups: DataFrame, signatures: DataFrame, method: DartMinHash
) -> DataFrame:
    """Build tiles pairing followers outside a bucket's largest group with all its other followers.

    A row is kept in a tile only if it passes the signature prefilter with a row on the other side.
    Each pair is compared only in the first band it shares.
    """
    members = add_component_id(followers.drop("leader"), "doc_id", groups, "group")
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        count("*").alias("groups"),
    )
    is_residual = col("group") != col("largest")
    sides = when(is_residual, lit([True, False])).otherwise(lit([False]))
    members = lookup_join(
        members, bucket_stats.where(col("groups") > 1), ["bucket"], "inner"
    ).select(
        *members.columns, is_residual.alias("stray"), explode(sides).alias("is_left")
    )
    tiled = assign_tiles(
        store(members, "mixed-buckets"), "bucket", "doc_id", _BLOCK_ROWS
    )
    tiled = tiled.join(signatures, "doc_id")
    shared_band_cases = " ".join(
        f"when a.bands[{n}] = b.bands[{n}] then {n}" for n in range(method.bands)
    )
    is_candidate_pair = expr(
        "a.bucket = b.bucket and a.tile = b.tile and a.is_left != b.is_left and a.group != b.group"
        f" and least(a.band, b.band) = case {shared_band_cases} end"
    )
    join_condition = is_candidate_pair & method.may_be_similar("a.bands", "b.bands")
    candidates = tiled.alias("a").join(tiled.alias("b"), join_condition, "left_semi")
    return store(candidates.drop("bands"), "strays")


def _verify_candidate_tiles(
    tiles: DataFrame, signatures: DataFrame, texts: DataFrame, method: DartMinHash
) -> DataFrame:
    """Compare the texts in each tile and return the pairs of groups to merge."""

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(_find_tile_links(tile, method), np.int64).reshape(-1, 2)
        return pa.table({"group": edges[:, 0], "other_group": edges[:, 1]})

    candidate_texts = (
        prefilter_by_keys(texts, tiles, "doc_id").distinct().join(signatures, "doc_id")
    )
    tiles_with_text = lookup_join(
        tiles.select(*_TILE_COLUMNS), candidate_texts, ["doc_id"], "inner"
    )
    return tiles_with_text.groupBy("bucket", "tile").applyInArrow(
        find_edges, "group long, other_group long"
    )


def _find_tile_links(tile: pa.Table, method: DartMinHash) -> list[tuple[int, int]]:
    """Compare a tile's left and right texts, skipping pairs that are already in the same group."""
    get_shingles = cache(lambda row: method.shingles(tile["text"][row].as_py()))
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    is_left, is_residual, initial_groups = (
        tile[name].to_numpy() for name in ("is_left", "stray", "group")
    )
    band = tile["band"][0].as_py()
    groups = initial_groups.copy()
    edges = []
    for left_row in np.flatnonzero(is_left).tolist():
        # Residual rows appear on both sides, so compare each pair of them in one direction only.
        right_rows = np.flatnonzero(
            ~is_left & (~is_residual | (initial_groups < initial_groups[left_row]))
        )
        differences = bands[right_rows] ^ bands[left_row]
        is_candidate = np.bitwise_count(differences).sum(axis=1) <= method.most_flips
        if band is not None:
            is_candidate &= (differences == 0).argmax(axis=1) == band
        for right_row in right_rows[is_candidate].tolist():
            if groups[left_row] != groups[right_row]:
                if (
                    weighted_jaccard(get_shingles(left_row), get_shingles(right_row))
                    >= method.threshold
                ):
                    edges.append((initial_groups[left_row], initial_groups[right_row]))
                    groups[groups == groups[right_row]] = groups[left_row]
    return edges
