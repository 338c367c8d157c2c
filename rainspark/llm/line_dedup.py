"""Remove near-duplicate lines with an exact set-similarity join built from DataFrame operations.

Each line is treated as a set of lower-cased words, split on spaces and tabs. When all lines sort
their words in the same order, rarest first, two similar lines must share a word in a short prefix
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Lines are joined
only on prefix words, and must pass the length, positional and bitmap filters (Sandes et al., 2017)
before their Jaccard similarity is computed. The filters produce no false negatives.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import batched, pairwise
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_position,
    bit_count,
    bit_get,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rainspark.llm.steps import prefilter_by_keys, store, stores_result, text_or_empty
from rainspark.llm.word_order import WordOrder, plain, split_words
from rainspark.session import temporary_settings


class _LengthBucket(NamedTuple):
    """Bucket of pairs whose longer line has `fewest` to `most` words, with its bitmap `width`."""

    width: int
    fewest: int
    most: int

    def shortest_partner(self, min_similarity: Fraction) -> int:
        return math.ceil(self.fewest * min_similarity)


# A bitmap is only selective if it has more bits than the number of tokens two matching lines may
# differ in, so longer lines use more 64-bit words.
_LENGTH_BUCKETS = (
    _LengthBucket(1, 1, 88),
    _LengthBucket(4, 89, 380),
    _LengthBucket(16, 381, 2**31),
)
_PIVOTS_PER_TOKEN = 16
_ROW_KEY_COLUMNS = ["doc_id", "version"]
# HotSpot does not JIT-compile methods above this size, which whole-stage codegen would exceed for
# the widest bitmap.
_CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_slots: int = 1 << 20,
    counts: bool = False,
) -> DataFrame:
    """Remove duplicate lines, keeping blank lines and those returned by `find_original_lines`.

    All rows and columns are preserved, and only `text` changes. Texts with no duplicate lines,
    null texts and rows with a null id are returned unchanged. If `counts` is set, the columns
    `n_lines` (0 for null or empty text) and `n_removed` are added or replaced.
    """

    def line_no_if_blank(line: Column, line_no: Column) -> Column:
        return when(ltrim(line, lit(" \t\r")) == "", line_no)

    originals = find_original_lines(docs, threshold, rarity_slots)
    rows = docs.select("doc_id", _text_version_hash(), struct("*").alias("row"))
    lines = rows.join(originals, _ROW_KEY_COLUMNS, "left").withColumn(
        "lines", split("row.text", "\n")
    )
    blank_line_nos = array_compact(transform("lines", line_no_if_blank))
    retained_line_nos = sort_array(
        concat(blank_line_nos, coalesce("line_nos", array()))
    )
    has_text = col("row.text") != ""
    n_lines = when(has_text, F.size("lines")).otherwise(0).cast("long")
    n_removed = when(
        has_text & isnotnull("doc_id"), n_lines - F.size("staying")
    ).otherwise(0)
    deduped_text = array_join(
        transform("staying", lambda line_no: get("lines", line_no)), "\n"
    )
    text = when(n_removed > 0, deduped_text).otherwise(col("row.text"))
    row = col("row").withField("text", text)
    if counts:
        row = row.withField("n_lines", n_lines).withField("n_removed", n_removed)
    return (
        lines.withColumn("staying", retained_line_nos)
        .select(row.alias("row"))
        .select("row.*")
    )


@stores_result
def find_original_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_slots: int = 1 << 20
) -> DataFrame:
    """Find the lines whose Jaccard similarity to every earlier line is below `threshold`.

    Returns `doc_id`, `version` and the array `line_nos` (zero-based). Lines are ordered by these
    same three values. `version` is a hash of the text that distinguishes rows sharing an id, so
    identical rows count once. Blank lines and rows with a null id are ignored.

    Word frequencies are counted across all documents in `rarity_slots` hashed counters, which are
    sent to every task. `rarity_slots` must be a power of two and only affects performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.where(isnotnull("doc_id")).select(
        "doc_id", _text_version_hash(), "text"
    )
    lines = _compute_line_signatures(
        texts, WordOrder.of(texts, rarity_slots), min_similarity
    )
    with temporary_settings(docs.sparkSession, _CODEGEN_METHOD_LIMIT_CONF):
        distinct_lines = store(
            _deduplicate_exact_lines(lines), "distinct-lines", dictionary=False
        )

    bucket_candidates = (
        store(
            _find_candidate_lines(
                _build_prefix_index(distinct_lines, min_similarity, bucket),
                min_similarity,
                bucket,
            ),
            "meetings",
        )
        for bucket in _LENGTH_BUCKETS
    )
    candidates = store(
        _attach_candidate_text(
            reduce(DataFrame.union, bucket_candidates), distinct_lines, texts
        ),
        "suspects",
    )
    return _collect_line_numbers(
        distinct_lines.select("place").union(
            _verify_duplicate_lines(candidates, min_similarity)
        )
    )


def _collect_line_numbers(locations: DataFrame) -> DataFrame:
    """Collect the `line_nos` that occur once per row key. Those occurring twice cancel via XOR."""
    line_no = col("line_no")
    bit = call_function("shiftleft", lit(1).cast("long"), line_no % 64)
    blocks = locations.select("place.*").groupBy(
        *_ROW_KEY_COLUMNS, (line_no - line_no % 64).alias("start")
    )
    blocks = blocks.agg(bit_xor(bit).alias("bits"), F.max(line_no).alias("last"))
    block_line_nos = F.filter(
        sequence("start", "last"), lambda n: bit_get("bits", n % 64) == 1
    )
    return blocks.groupBy(*_ROW_KEY_COLUMNS).agg(
        flatten(collect_list(block_line_nos)).alias("line_nos")
    )


def _text_version_hash() -> Column:
    return xxhash64(text_or_empty()).alias("version")


def _add_bitmap(
    lines: DataFrame, word_order: WordOrder, min_similarity: Fraction
) -> DataFrame:
    """Add `bitmap`, with one 64-bit XOR bitmap for each of `width` ranges of the token order."""
    max_width = _LENGTH_BUCKETS[-1].width
    all_boundaries = word_order.even_cuts(max_width)

    def select_by_length(build_expr: Callable[[list[int]], Column]) -> Column:
        def bucket_case(bucket: _LengthBucket) -> Column:
            step = max_width // bucket.width
            is_long_enough = F.size("tokens") >= bucket.shortest_partner(min_similarity)
            return when(is_long_enough, build_expr(all_boundaries[step - 1 :: step]))

        return coalesce(*map(bucket_case, reversed(_LENGTH_BUCKETS)))

    # Sort the boundaries in with the tokens to delimit the ranges, so each token is read only once.
    def insert_boundaries(boundaries: list[int]) -> Column:
        return (
            sort_array(concat("tokens", lit(boundaries)))
            if boundaries
            else col("tokens")
        )

    def split_into_ranges(boundaries: list[int]) -> Column:
        positions = [
            lit(0),
            *(array_position("marked", boundary) for boundary in boundaries),
            F.size("marked") + 1,
        ]
        return array(
            *(F.slice("marked", a + 1, b - a - 1) for a, b in pairwise(positions))
        )

    def toggle_bit(bits: Column, token: Column) -> Column:
        masks = array(*(shiftleft(lit(1).cast("long"), shift) for shift in range(64)))
        return bits.bitwiseXOR(masks[token.bitwiseAND(63)])

    with_ranges = lines.withColumn(
        "marked", select_by_length(insert_boundaries)
    ).withColumn("ranges", select_by_length(split_into_ranges))
    bitmap = transform(
        "ranges", lambda tokens: aggregate(tokens, lit(0).cast("long"), toggle_bit)
    )
    return with_ranges.select(
        *lines.columns, F.size("ranges").alias("width"), bitmap.alias("bitmap")
    )


def _compute_line_signatures(
    texts: DataFrame, word_order: WordOrder, min_similarity: Fraction
) -> DataFrame:
    """Compute each non-blank line's location, 128-bit token set digest and filter columns."""
    exploded_lines = posexplode(split(plain(col("text")), "\n")).alias(
        "line_no", "text"
    )
    lines = texts.select(*_ROW_KEY_COLUMNS, exploded_lines).where(ltrim("text") != "")
    tokens = col("tokens")
    size = F.size("tokens").cast("long")
    max_unmatched = floor(
        size
        * (min_similarity.denominator - min_similarity.numerator)
        / min_similarity.denominator
    )
    return _add_bitmap(
        word_order.with_tokens(lines, split_words(col("text"))),
        word_order,
        min_similarity,
    ).select(
        xxhash64(tokens).alias("digest"),
        xxhash64(size, tokens).alias("check"),
        struct(*_ROW_KEY_COLUMNS, "line_no").alias("place"),
        size.alias("size"),
        F.slice(tokens, 1, (max_unmatched + 1).cast("int")).alias("prefix"),
        "width",
        "bitmap",
    )


def _deduplicate_exact_lines(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each token set and assign it a unique `line` id."""
    earliest = F.min(struct("place", "size", "prefix", "width", "bitmap"))
    first_occurrences = lines.groupBy("digest", "check").agg(earliest.alias("first"))
    return first_occurrences.select(
        monotonically_increasing_id().alias("line"), "first.*"
    )


def _build_prefix_index(
    lines: DataFrame, min_similarity: Fraction, bucket: _LengthBucket
) -> DataFrame:
    """Build an inverted index of the prefix tokens that can produce a match in a length bucket.

    `rest` is the number of tokens from the indexed token to the end of the line. At the first token
    two lines share, it is an upper bound on their overlap. Lines in the bucket index their whole
    prefix, because they may match a line too short for the bucket. Those shorter lines only need
    to match lines with at least `fewest` words.
    """

    def fold_bitmap(index: int) -> Column:
        def fold_from_width(width: int) -> Column:
            word_indices = list(batched(range(width), width // bucket.width))[index]
            bits = reduce(
                lambda a, b: a.bitwiseXOR(b), (get("bitmap", i) for i in word_indices)
            )
            return when(col("width") == width, bits)

        widths = (
            other.width for other in _LENGTH_BUCKETS if other.width >= bucket.width
        )
        return coalesce(*map(fold_from_width, widths), lit(0))

    size = col("size")
    suffix_size = col("size") - col("position")
    num = min_similarity.numerator
    denom = min_similarity.denominator
    can_match_bucket = suffix_size * (denom + num) >= (size + bucket.fewest) * num
    return (
        lines.where(size.between(bucket.shortest_partner(min_similarity), bucket.most))
        .withColumns(
            {
                name: fold_bitmap(index)
                for index, name in enumerate(_bitmap_column_names(bucket))
            }
        )
        .select("*", posexplode("prefix").alias("position", "token"))
        .withColumn("rest", suffix_size)
        .where((size >= bucket.fewest) | can_match_bucket)
    )


def _bitmap_column_names(bucket: _LengthBucket) -> list[str]:
    return [f"bits_{index}" for index in range(bucket.width)]


def _candidate_pair_condition(
    min_similarity: Fraction, bucket: _LengthBucket
) -> Column:
    """Combine the prefix, bitmap, positional and length filters for aliases `a` and `b`."""
    num = min_similarity.numerator
    denom = min_similarity.denominator
    total_size = col("a.size") + col("b.size")
    bitmap_diffs = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))
        for name in _bitmap_column_names(bucket)
    )
    return (
        (col("a.token") == col("b.token"))
        & (
            reduce(add, map(bit_count, bitmap_diffs)) * (denom + num)
            <= total_size * (denom - num)
        )
        & (least("a.rest", "b.rest") * (denom + num) >= total_size * num)
        & (least("a.size", "b.size") * denom >= greatest("a.size", "b.size") * num)
    )


def _find_candidate_lines(
    prefix_index: DataFrame, min_similarity: Fraction, bucket: _LengthBucket
) -> DataFrame:
    """Find lines that pass the filters with another line, and their most `common` matching token.

    A semi join stops at the first match, which avoids listing every pair in a duplicate cluster.
    """
    join_condition = _candidate_pair_condition(min_similarity, bucket) & (
        col("a.line") != col("b.line")
    )
    matched = prefix_index.alias("a").join(
        prefix_index.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return matched.groupBy("line").agg(F.max("token").alias("common"))


def _attach_candidate_text(
    bucket_candidates: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the candidate lines, each with its `common` token and its `text`."""
    candidates = bucket_candidates.groupBy("line").agg(F.max("common").alias("common"))
    candidates = store(
        prefilter_by_keys(lines, bucket_candidates, "line").join(candidates, "line"),
        "met",
        dictionary=False,
    )
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "text")
    line_texts = prefilter_by_keys(
        texts, candidates.select("place.doc_id"), "doc_id"
    ).select(*_ROW_KEY_COLUMNS, exploded_lines)
    line_texts = line_texts.select(
        struct(*_ROW_KEY_COLUMNS, "line_no").alias("place"), "text"
    )
    line_texts = prefilter_by_keys(line_texts, candidates, "place").select(
        "place.*", plain(col("text")).alias("text")
    )
    join_keys = [*_ROW_KEY_COLUMNS, "line_no"]
    return (
        candidates.select("*", "place.*")
        .join(line_texts.dropDuplicates(join_keys), join_keys)
        .drop(*join_keys)
    )


def _meets_jaccard_threshold(
    left_alias: str, right_alias: str, min_similarity: Fraction
) -> Column:
    """Check whether the Jaccard similarity of two lines is at least `min_similarity`."""
    overlap = F.size(
        array_intersect(
            *(split_words(col(f"{alias}.text")) for alias in (left_alias, right_alias))
        )
    )
    total_size = col(f"{left_alias}.size") + col(f"{right_alias}.size")
    return (
        overlap.cast("long") * (min_similarity.denominator + min_similarity.numerator)
        >= total_size * min_similarity.numerator
    )


def _select_pivot_lines(candidates: DataFrame) -> DataFrame:
    """Select a few early lines as pivots for each `common` token.

    If a token has more than `_PIVOTS_PER_TOKEN` lines, any candidate with that token in its prefix
    is eligible. This lets duplicates match their original even if its `common` token differs.
    """
    hot_tokens = (
        candidates.groupBy("common").count().where(col("count") > _PIVOTS_PER_TOKEN)
    )
    hot_tokens = store(hot_tokens, "crowded")
    prefix_entries = candidates.select(
        explode("prefix").alias("common"), "place", "line"
    )
    prefix_entries = prefilter_by_keys(prefix_entries, hot_tokens, "common").join(
        hot_tokens, "common", "left_semi"
    )
    salt = pmod(xxhash64("place"), lit(_PIVOTS_PER_TOKEN))
    salted_groups = (
        candidates.select(prefix_entries.columns)
        .union(prefix_entries)
        .groupBy("common", salt)
    )
    pivots = salted_groups.agg(min_by("line", "place").alias("line"))
    return pivots.join(candidates.select("line", "place", "size", "text"), "line")


def _verify_duplicate_lines(
    candidates: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the distinct `place` of each candidate that matches an earlier line.

    One match is enough, so each line is first compared with the pivots of its `common` token, which
    resolves a cluster of near duplicates in linear time. Only unresolved lines are then compared
    with all their possible matches.
    """
    is_earlier = col("b.place") < col("a.place")
    matches_pivot = (
        (col("a.common") == col("b.common"))
        & is_earlier
        & _meets_jaccard_threshold("a", "b", min_similarity)
    )
    resolved = candidates.alias("a").join(
        _select_pivot_lines(candidates).alias("b"), matches_pivot, "left_semi"
    )
    resolved = store(resolved.select("line", "place"), "settled")
    unresolved = candidates.join(resolved, "line", "left_anti")

    def find_candidate_pairs(bucket: _LengthBucket) -> DataFrame:
        token_may_match = col("token") <= col("common")
        unresolved_index = (
            _build_prefix_index(unresolved, min_similarity, bucket)
            .where(token_may_match)
            .alias("a")
        )
        candidate_index = (
            _build_prefix_index(candidates, min_similarity, bucket)
            .where(token_may_match)
            .alias("b")
        )
        pairs = unresolved_index.join(
            candidate_index,
            _candidate_pair_condition(min_similarity, bucket) & is_earlier,
        )
        return pairs.select(
            col("a.line").alias("later"), col("b.line").alias("earlier")
        )

    candidate_pairs = store(
        reduce(DataFrame.union, map(find_candidate_pairs, _LENGTH_BUCKETS)).distinct(),
        "pairs",
    )
    paired_lines = candidate_pairs.select(
        explode(array("later", "earlier")).alias("line")
    )
    paired_lines = prefilter_by_keys(candidates, paired_lines, "line")
    pairs = candidate_pairs.join(paired_lines.alias("a"), col("later") == col("a.line"))
    pairs = pairs.join(paired_lines.alias("b"), col("earlier") == col("b.line"))
    matched = (
        pairs.where(_meets_jaccard_threshold("a", "b", min_similarity))
        .select("a.place")
        .distinct()
    )
    return resolved.select("place").union(matched)
