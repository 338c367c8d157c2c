"""Test acoustic bin features against hand-computed values."""

from itertools import groupby, product

import pytest
from pyspark.sql.functions import expr, lit

from rainspark.functions import bins
from rainspark.functions.energy import BIN_LOWER_ENERGIES, energy_to_bin
from rainspark.operators import acoustics
from rainspark.operators.layout import nan_to_null, pack_bins, unpack_bins
from rainspark.session import create_local_dataframe
from tests.support import INF, NAN, assert_same_rows, records, spread, table, values


def features(spark, feature_group, *rows):
    df = table(
        spark, "dsd_raw", *(spread(**{feature_group.family: row}) for row in rows)
    )
    features_df = acoustics.add_bin_features(df, feature_group).select(
        *feature_group.names
    )
    return [tuple(row.values()) for row in records(features_df)]


def close(*rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def test_bin_edges_and_energy_to_bin_mapping(spark):
    edges = [BIN_LOWER_ENERGIES[i] for i in (0, 1, 2, 31)]
    assert edges == pytest.approx([0.6, 0.816667, 1.0615, 72.601608], abs=1e-6)
    energies = [(e,) for e in (-2.0, 0.0, 0.6, 1.0, 10.0, 100.0, INF, NAN)]
    binned_df = create_local_dataframe(spark, energies, "energy double").withColumn(
        "bin", energy_to_bin("energy")
    )
    assert values(binned_df, "bin") == [None, -4, 0, 1, 15, 33, None, None]


def test_mean_drop_of_single_bin_maps_to_same_bin(spark):
    rows = [spread(dsd=[0.0] * i + [3.0]) for i in range(32)] + [{}]
    features_df = acoustics.add_mean_drop(table(spark, "dsd_raw", *rows))
    assert values(features_df, "energy_bin") == [*range(32), None]


def test_drop_energy_skips_missing_bins(spark):
    actual = features(
        spark, acoustics.drop_energy("total"), [1.0] * 32, [], [1.0, NAN, INF]
    )
    assert actual == close((593.393463,), (0.0,), (0.6,))


def test_weighted_dsd_applies_and_validates_custom_weights(spark):
    df = table(spark, "dsd_raw", spread(dsd=[1.0, 2.0]))
    (row,) = records(acoustics.add_weighted_dsd(df, [1e-5, 10, *[0] * 30]))
    assert (row["dsd1_weighted"], row["dsd2_weighted"]) == (20, None)
    assert row["weighted_dsd_sum"] == 20.00001
    with pytest.raises(ValueError, match="expected 32 weights"):
        acoustics.add_weighted_dsd(df, [1.0])


def test_shape_requires_all_bins_and_is_numerically_stable(spark):
    skewed = [1.0, 2.0, 3.0, 10.0] * 8
    rows = (
        skewed,
        [1e9 + value for value in skewed],
        [0.1] * 32,
        skewed[:-1],
        [INF, *skewed[1:]],
    )
    assert features(spark, acoustics.shape("dsd"), *rows) == close(
        (1.018234, -0.7696),
        (1.018234, -0.7696),
        (0.0, -3.0),
        (None, None),
        (None, None),
    )


def test_statistics_skip_missing_bins(spark):
    actual = features(
        spark, acoustics.statistics("fft"), [1.0, 2.0, 3.0, 10.0, NAN], [0.1] * 3, []
    )
    assert actual == close((10, 1, 4, 3.535534), (0.1, 0.1, 0.1, 0), (None,) * 4)
    assert actual[1][3] == 0


def test_pft_summary_uses_sample_stddev_and_drops_raw_columns(spark):
    rows = (spread(pft=[2.0, 4.0, 6.0] + [0.0] * 27), spread(pft=[5.0]), {})
    summary_df = acoustics.summarize_pft(table(spark, "dsd_raw", *rows))
    columns = ["pft_max", "pft_min", "pft_mean", "pft_std", "pft_count"]
    assert sorted(
        name for name in summary_df.columns if name.startswith("pft")
    ) == sorted(columns)
    assert [tuple(row) for row in summary_df.select(*columns).collect()] == close(
        (6, 0, 0.4, 1.328728, 3), (5, 5, 5, None, 1), (None, None, None, None, 0)
    )


def test_missing_bin_nulls_only_its_own_band_integral(spark):
    rows = ([1.0] * 38, [float(i) for i in range(38)], [None] + [1.0] * 37)
    assert features(spark, acoustics.band_integrals(), *rows) == close(
        (378.947368, 378.947368), (3410.526316, 10610.526316), (None, 378.947368)
    )


def test_ratio_of_bins_4_and_7(spark):
    cases = {
        (6.0, 3.0): 2,
        (1.0, 0.0): 10_000,
        (20_000.0, 1.0): 10_000,
        (0.0, 0.0): 0,
        (0.0, None): 0,
        (1.0, None): None,
        (-1.0, 0.0): None,
        (INF, 1.0): None,
    }
    rows = ([0.0] * 4 + [bin4, 0.0, 0.0, bin7] for bin4, bin7 in cases)
    actual = features(spark, acoustics.spectral_ratios(["4to7"]), *rows)
    assert actual == [(ratio,) for ratio in cases.values()]


def test_rain_band_ratio_ignores_corrupt_last_bin(spark):
    rain_only = [float(i == 6) for i in range(38)]
    increasing = [float(i) for i in range(38)]
    rows = (
        [1.0] * 38,
        increasing,
        rain_only,
        [*rain_only[:-1], -1.72],
        [0.0] * 8,
        [1.0] * 8,
    )
    assert features(
        spark, acoustics.spectral_ratios(["integral_ratio"]), *rows
    ) == close((0.058824,), (0.018349,), (1e6,), (1e6,), (0.0,), (None,))
    with pytest.raises(ValueError, match="unknown ratio method"):
        acoustics.spectral_ratios(["5to8"])


def count_peaks(row):
    pad_value = (
        None if row[0] is None else min(value for value in row if value is not None)
    )
    runs = [value for value, _ in groupby([pad_value, *row, pad_value])]
    triples = zip(runs, runs[1:], runs[2:], strict=False)
    return sum(None not in (a, b, c) and a < b > c for a, b, c in triples)


def test_peak_count_matches_reference_for_all_short_rows(spark):
    assert [count_peaks(row) for row in ([5, 1, 5], [1, 3, 3, 1], [1, None, 1, 5])] == [
        2,
        1,
        1,
    ]
    columns = list("abcde")
    rows = list(product((None, 1.0, 2.0, 3.0), repeat=len(columns)))
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    peaks_df = df.withColumn(
        "peaks", expr(bins.peak_count(bins.slope_pattern(columns)))
    )
    assert values(peaks_df, "peaks") == [count_peaks(row) for row in rows]


def test_pack_bins_round_trips_and_preserves_features(spark):
    wide_df = table(
        spark, "dsd_raw", spread(dsd=[NAN, INF, *range(30)], fft=range(38)), {}
    )
    packed_df = pack_bins(wide_df)
    assert values(packed_df, "dsd") == [[None, INF, *range(30)], [None] * 32]
    assert_same_rows(unpack_bins(packed_df), nan_to_null(wide_df))
    feature_groups = (acoustics.shape("fft"), acoustics.peaks("dsd"))
    assert_same_rows(
        acoustics.add_bin_features(packed_df, *feature_groups),
        pack_bins(acoustics.add_bin_features(wide_df, *feature_groups)),
    )


def test_pack_bins_casts_types_and_rejects_missing_columns(spark):
    wide_df = table(spark, "dsd_raw", {})
    mixed_types_df = wide_df.withColumns(
        {"dsd0": lit(3), "dsd1": lit(None).cast("string")}
    )
    assert values(pack_bins(mixed_types_df), "dsd")[0][:2] == [3.0, None]
    with pytest.raises(ValueError, match="lacks: fft10"):
        pack_bins(wide_df.drop("fft10"))
