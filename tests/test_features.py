"""Tests for humidity validation and feature group selection in the feature job."""

import pytest
from pyspark.sql.functions import lit

from rainspark.operators import humidity
from rainspark.plans import features
from rainspark.sources.tables import read_table
from tests.support import INF, NAN, at, records, table, values, write_files


def history(spark, *rows):
    indexed_rows = (
        {"row_id": i, "device": "a", "time": at(i), **row} for i, row in enumerate(rows)
    )
    return table(spark, "merged_history", *indexed_rows)


@pytest.mark.parametrize(
    ("sent", "percent"),
    [
        ((0.9, 1.0, INF), [90, 100, None]),
        ((90.0, 0.5, NAN), [90, 0.5, None]),
        ((2.5, 100.0), [2.5, 100]),
        ((None,), [None]),
    ],
)
def test_humidity_unit_is_inferred_from_max_value(spark, sent, percent):
    df = history(spark, *({"rh": rh} for rh in sent))
    assert values(humidity.standardize_humidity(df), "rh") == percent


@pytest.mark.parametrize(
    "row", [{"rh": 1.5}, {"rh": 2.0}, {"rh": 100.1}, {"rh_u21": 1.0}]
)
def test_add_features_raises_on_implausible_humidity(spark, row):
    with pytest.raises(humidity.HumidityUnitError, match=next(iter(row))):
        features.add_features(history(spark, row))


def test_declared_units_are_validated(spark):
    df = history(spark, {"rh": 50.0})
    with pytest.raises(humidity.HumidityUnitError):
        humidity.to_percent(df, {"rh": humidity.UNITLESS})
    with pytest.raises(ValueError, match="unknown humidity unit"):
        humidity.to_percent(df, {"rh": "permille"})


def test_unit_detection_reports_invalid_devices_without_raising(spark):
    readings = {"a": (0.5, 40.0), "b": (1.5, 40.0), "c": (60.0, 0.4), "d": (None, None)}
    df = history(
        spark,
        *({"device": d, "rh": rh, "rh_u21": u21} for d, (rh, u21) in readings.items())
    )
    report = records(humidity.detect_humidity_units_by_device(df), "device")
    assert [(row["rh_unit"], row["mean_rh_percent"], row["ok"]) for row in report] == [
        ("unitless", 50, True),
        ("invalid", None, False),
        ("percent", 60, False),
        ("missing", None, True),
    ]


def test_requires_exactly_one_internal_rh_column(spark):
    u21_df = history(spark, {"rh": 80.0, "rh_u21": 40.0}, {"rh": 80.0, "rh_u21": 0.0})
    spec_df = u21_df.withColumnRenamed("rh_u21", "spec_rh_1")
    both_df = u21_df.withColumn("spec_rh_1", lit(9.0))
    for df in (u21_df, spec_df, humidity.coalesce_internal_rh(both_df)):
        assert values(humidity.add_internal_rh_features(df), "internal_rh_ratio") == [
            2,
            None,
        ]
    for df, expected_error in ((both_df, "both"), (u21_df.drop("rh_u21"), "neither")):
        with pytest.raises(ValueError, match=expected_error):
            features.add_features(df)


def test_precipitable_water(spark):
    cases = [
        (20.0, 50.0),
        (30.0, 80.0),
        (-40.0, 5.0),
        (-273.15, 50.0),
        (None, 50.0),
        (20.0, NAN),
    ]
    df = history(spark, *({"tair": tair, "rh": rh} for tair, rh in cases))
    assert values(
        humidity.add_precipitable_water(df), "precipitable_water"
    ) == pytest.approx([1.867349, 5.337559, 0.1, None, None, None])


def test_every_feature_group_can_be_toggled():
    assert len(features.DEFAULT_FEATURES) == 52
    for group, names in features.FEATURE_GROUPS.items():
        assert set(names) <= set(features.select_features(switch_on=[group]))
        assert set(names).isdisjoint(features.select_features(switch_off=[group]))
    assert "internal_rh_ratio_roc" not in features.select_features(
        switch_off=["internal_rh"]
    )
    assert "slp_roc" not in features.select_features(["slp_slope"], ["slopes"])
    with pytest.raises(ValueError, match="unknown feature groups"):
        features.select_features(["thunder"])


def test_only_enabled_groups_require_input_columns(spark):
    enabled_groups = ("dew_point", "slopes", "slp_slope", "precipitable_water")
    feature_names = features.select_features(
        enabled_groups, set(features.FEATURE_GROUPS) - set(enabled_groups)
    )
    rows = ({"slp": 1000.0}, {"slp": 1002.0, "device": "b"})
    weather_df = history(spark, *rows).select(
        "time", "tair", "tdew", "rh", "swdw", "slp"
    )
    features_df = features.add_features(weather_df, feature_names, by_device=False)
    assert set(features_df.columns) == {*weather_df.columns, *feature_names}
    assert values(features_df, "slp_roc", "time") == [None, 2]


def test_missing_feature_counts_are_zero_for_empty_table(spark):
    counts_df = features.count_missing_features(history(spark), ["swdw", "rh_roc"])
    assert [tuple(row) for row in counts_df.collect()] == [
        ("swdw", 0, 0, 0),
        ("rh_roc", 0, 0, 0),
    ]


def test_model_inputs_use_precomputed_features(spark, tmp_path):
    write_files(
        tmp_path, {"inputs.csv": "device,rh_ROC,swdw\na,0.5,10\nb,,10\nc,inf,10\n"}
    )
    inputs_df = features.build_model_inputs(
        read_table(spark, str(tmp_path)), ["swdw", "rh_roc"]
    )
    assert records(inputs_df) == [{"device": "a", "swdw": 10, "rh_roc": 0.5}]
