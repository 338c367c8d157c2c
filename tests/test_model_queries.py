"""End-to-end tests of the model queries on a synthetic fleet with known ground truth.

The rain rate is 1 mm/h per unit of loudness (FFT bin value); all other inputs are uninformative.
"""

import random
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from rainspark.queries import models, streams
from rainspark.schemas import TABLE_SCHEMAS
from tests.support import INF, NAN, at, records, spread, table

EDGE_CASE_ROWS = (
    {"device": None},
    {"swdw": INF},
    {"fft9": NAN},
    {"rh_u21": 0.0},
    {"time": None},
)


def observations():
    rng = random.Random(0)
    for device in "abc":
        for step in range(120):
            yield {
                "device": device,
                "time": at(10 * step),
                **{
                    name: rng.uniform(20, 90)
                    for name in ("tair", "tdew", "rh", "swdw", "rh_u21")
                },
                **spread(dsd=[0.0] * 32, fft=[float(rng.randrange(3))] * 38, pft=[0.0]),
            }


ROWS = list(observations())
ROWS += [ROWS[-1] | {"time": at(days=1)} | overrides for overrides in EDGE_CASE_ROWS]
# Expected rain by row ID. Each device's first row has no slope features, and the only
# edge-case row with a complete feature set is the one with a null timestamp.
RAIN = {
    i: ROWS[i]["fft0"]
    for i in (*range(len(ROWS) - len(EDGE_CASE_ROWS)), len(ROWS) - 1)
    if i % 120
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("lawful")
    rows = [
        row | {"row_id": i, "msg_id": i, "label": row["fft0"]}
        for i, row in enumerate(ROWS)
    ]
    rows_by_table = dict.fromkeys(
        ("merged_history", "calibrated", "dsd_raw", "internal_rh"), rows
    )
    rows_by_table["rain_labels"] = [*rows, rows[7], rows[8] | {"label": NAN}]
    hourly_row = {"device": "a", "time": at(60), "precip": 0.5}
    rows_by_table["hourly_weather"] = [hourly_row]
    rows_by_table["gauge_hourly"] = [
        hourly_row | {"ref_precip": mm} for mm in (1.0, 1.0, 4.0, 9999.0, NAN)
    ]
    for name, table_rows in rows_by_table.items():
        projected_rows = (
            {column: row.get(column) for column in TABLE_SCHEMAS[name].names}
            for row in table_rows
        )
        pq.write_table(
            table(spark, name, *projected_rows).toArrow(), path / f"{name}.parquet"
        )
    return str(path)


def get_rain_by_row_id(df, column="precip"):
    rows = records(df)
    assert len(rows) == len(RAIN)
    return {row["row_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.score_rainfall, "precip"),
        (models.model_roundtrip, "precip_reloaded"),
        (streams.stream_score_rainfall, "precip"),
        pytest.param(models.train_rain_model, "precip", marks=pytest.mark.slow),
    ],
)
def test_predicts_expected_rain_for_every_complete_row(spark, folder, query, column):
    assert get_rain_by_row_id(query(spark, folder), column) == pytest.approx(
        RAIN, abs=0.02
    )


def test_overriding_uninformative_features_leaves_predictions_unchanged(spark, folder):
    scored_df = models.what_if_scoring(spark, folder)
    for scenario in models.SCENARIOS:
        scenario_df = scored_df.where(scored_df.scenario == scenario.name)
        assert get_rain_by_row_id(scenario_df) == pytest.approx(RAIN)


def test_only_fft_features_have_nonzero_importance(spark, folder):
    used_features = (
        models.feature_importance(spark, folder).where("importance > 0").collect()
    )
    assert {row.feature for row in used_features} <= {
        "fft_integral_low",
        "fft_integral_high",
        "spectral_sensitivity_ratio_4to7",
    }
    assert sum(row.importance for row in used_features) == pytest.approx(1)


def test_boosting_stops_ten_trees_after_best_iteration(spark, folder):
    curve = records(models.boosting_error_curve(spark, folder), "trees")
    assert [row["best"] for row in curve] == [True] + [False] * 10


def test_cross_validation_breaks_ties_by_smallest_depth(spark, folder):
    trials = models.cross_validate_by_device(spark, folder).collect()
    assert [trial.mae for trial in trials] == pytest.approx([0] * 6)
    assert {trial.max_depth for trial in trials if trial.chosen} == {3}


@pytest.mark.parametrize(
    "query", [models.model_vs_backend_hourly, models.feeds_to_hourly_rain]
)
def test_hourly_rain_is_mean_of_row_predictions(spark, folder, query):
    rates_by_device_hour = defaultdict(list)
    for row_id, rate in RAIN.items():
        if time := ROWS[row_id]["time"]:
            rates_by_device_hour[ROWS[row_id]["device"], time.replace(minute=0)].append(
                rate
            )
    actual = {
        (row["device"], row["date"]): row for row in records(query(spark, folder))
    }
    assert actual.keys() == rates_by_device_hour.keys()
    for key, rates in rates_by_device_hour.items():
        assert actual[key]["scored"] == len(rates)
        assert actual[key]["model_precip"] == pytest.approx(fmean(rates))
        assert actual[key]["ref_precip"] == (2 if key == ("a", at(60)) else None)
