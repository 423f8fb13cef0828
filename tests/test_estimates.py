"""Tests for sketch and model accuracy, and for leakage of test data into training."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rooftally.operators import summaries
from rooftally.queries import estimates, statistics
from tests.support.tables import (
    assert_same_rows,
    day,
    make_df,
    make_listing,
    read_table,
    collect_rows,
    runs,
    run_duckdb_query,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def read_evaluation(warehouse, name: str) -> list[dict]:
    files = Path(warehouse.path(f"evaluations/{name}")).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def load_priced_listings(input_dir: str) -> pd.DataFrame:
    listings = pd.DataFrame(run_duckdb_query(input_dir, "current_listings")).astype(
        {"total_price": float, "gross_area": float}
    )
    return listings[(listings.total_price > 0) & (listings.gross_area > 0)]


def group_by_district_day(input_dir: str, column: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in run_duckdb_query(input_dir, "snapshots"):
        if row[column] is not None:
            groups[row["city"], row["snapshot_date"], row["district"]].append(
                row[column]
            )
    return dict(groups)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = group_by_district_day(data_dir, "unit_price")
    rows = statistics.approx_price_quantiles(spark, data_dir).collect()
    assert sorted((*row[:3], row.value_count) for row in rows) == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for row in rows:
        prices = sorted(groups[row[:3]])
        tolerance = 0.01 * row.value_count + 1
        for name, quantile in summaries.QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.value_count
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_each_listing_once_per_28_day_window(spark, data_dir):
    groups = group_by_district_day(data_dir, "listing_id")
    rows = statistics.approx_distinct_listings(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(ids)) for key, ids in groups.items()
    )
    for city, date, district, _, estimate in rows:
        window_ids = {
            n
            for lag in range(28)
            for n in groups.get((city, date - timedelta(lag), district), [])
        }
        assert estimate == pytest.approx(len(window_ids), rel=0.05, abs=2)


def test_sketches_stay_accurate_for_large_districts(spark):
    listings_df = spark.range(600_000).selectExpr(
        "'aa' AS city",
        f"DATE'{day(1)}' + int(id % 3) AS snapshot_date",
        "id div 2 AS listing_id",
        "'north' AS district",
        "CAST(id AS decimal(12,2)) AS unit_price",
    )
    runs_df = make_df(spark, "runs", runs(1, 2, 3))
    counts_df = summaries.distinct_listings(
        summaries.listing_sketches(listings_df, runs_df)
    ).orderBy("snapshot_date")
    assert [row.distinct_28d for row in counts_df.collect()] == pytest.approx(
        [200_000, 300_000, 300_000], rel=0.03
    )
    for row in summaries.compute_price_quantiles(listings_df, runs_df).collect():
        assert [float(row[name]) for name in summaries.QUANTILES] == pytest.approx(
            [6e4, 3e5, 5.4e5], abs=6000
        )


def test_price_model_beats_district_median_baseline_on_holdout_set(
    spark, large_dir, warehouse
):
    predicted = (
        estimates.asking_price_model(spark, large_dir, warehouse.root)
        .drop("total_price")
        .toPandas()
    )
    listings = load_priced_listings(large_dir).merge(
        predicted, on=["city", "listing_id"], validate="1:1"
    )
    train_unit_prices = (listings.total_price / listings.gross_area).where(
        ~listings.held_out
    )
    baseline = (
        train_unit_prices.groupby([listings.city, listings.district]).transform(
            "median"
        )
        * listings.gross_area
    )
    predictions = (listings.predicted_price, baseline)
    errors = [
        (prediction / listings.total_price - 1).abs()[listings.held_out].median()
        for prediction in predictions
    ]
    assert errors[0] <= 0.8 * errors[1]
    (metrics,) = read_evaluation(warehouse, "asking_price")
    assert [metrics["model_error"], metrics["baseline_error"]] == pytest.approx(
        errors, rel=0.02
    )


def test_holdout_prices_do_not_leak_into_price_model(spark, sample_dir, tmp_path):
    rows = read_table(sample_dir, "listings")
    for row in rows:
        if row["listing_id"] % 5 == 0:
            row |= {"total_price": row["total_price"] * 3, "unit_price": None}
    altered_dir = write_tables(
        tmp_path, listings=rows, runs=read_table(sample_dir, "runs")
    )
    assert_same_rows(
        *(
            estimates.asking_price_model(spark, path).drop("total_price")
            for path in (altered_dir, sample_dir)
        )
    )


def test_cut_risk_meets_auc_and_calibration_thresholds(spark, large_dir, warehouse):
    scored = estimates.price_cut_risk(spark, large_dir, warehouse.root).toPandas()
    n_pos = scored.was_cut.sum()
    n_neg = (~scored.was_cut).sum()
    auc = (
        scored.cut_probability.rank()[scored.was_cut].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.6
    assert read_evaluation(warehouse, "cut_risk")[0]["roc_area"] == pytest.approx(auc)
    assert scored.cut_probability.mean() == pytest.approx(
        scored.was_cut.mean(), abs=0.03
    )


def test_cut_risk_uses_rows_after_cutoff_for_labels_but_not_training(
    spark, data_dir, tmp_path
):
    finished_runs = read_table(data_dir, "runs")
    cutoff = max(run["snapshot_date"] for run in finished_runs) - timedelta(7)
    scoring_dates = dict(
        sorted(
            (run["city"], run["snapshot_date"])
            for run in finished_runs
            if run["snapshot_date"] <= cutoff
        )
    )
    labels, previous_prices = {}, {}
    for row in sorted(
        run_duckdb_query(data_dir, "snapshots"), key=lambda row: row["snapshot_date"]
    ):
        key = (row["city"], row["listing_id"])
        if row["snapshot_date"] == scoring_dates.get(row["city"]):
            labels[key] = False
        elif key in labels and row["total_price"] < previous_prices[key]:
            labels[key] = True
        previous_prices[key] = row["total_price"]

    scored_df = estimates.price_cut_risk(spark, data_dir)
    assert sorted(
        ((row.city, row.listing_id), row.was_cut) for row in scored_df.collect()
    ) == sorted(labels.items())
    assert all(0 <= row.cut_probability <= 1 for row in scored_df.collect())

    pre_cutoff_rows = [
        row
        for row in read_table(data_dir, "listings")
        if row["snapshot_date"] <= cutoff
    ]
    pre_cutoff_scored_df = estimates.price_cut_risk(
        spark, write_tables(tmp_path, listings=pre_cutoff_rows, runs=finished_runs)
    )
    assert_same_rows(scored_df.drop("was_cut"), pre_cutoff_scored_df.drop("was_cut"))


def test_cut_risk_learns_from_other_listings_in_tiny_dataset(spark, tmp_path):
    def predict_cut_probability(subdir: str, later_price: str) -> float:
        prices = {1: "100", 2: later_price, 8: later_price}
        rows = [
            make_listing(day_number, n, price if n else "100")
            for day_number, price in prices.items()
            for n in range(3)
        ]
        scored_df = estimates.price_cut_risk(
            spark,
            write_tables(tmp_path / subdir, listings=rows, runs=runs(1, 2, 8, 15)),
        )
        return scored_df.where("listing_id = 0").first().cut_probability

    assert (
        predict_cut_probability("steady", "100") < 0.05
        and predict_cut_probability("cutting", "90") > 0.3
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_market_segments_are_compact_and_non_empty(spark, data_root, warehouse, scale):
    input_dir = str(data_root / scale)
    listings = estimates.market_segments(spark, input_dir, warehouse.root).toPandas()
    features = listings[["log_price", "log_area"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(listings.segment).mean()
    assert list(centroids.index) == list(range(8))
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == listings.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(listings)), listings.segment].sum()
        <= 0.3 * (scaled.to_numpy() ** 2).sum()
    )
    assert sum(
        row["listing_count"] for row in read_evaluation(warehouse, "segments")
    ) == len(load_priced_listings(input_dir))


def test_deal_forecast_beats_mean_baseline_without_leakage(spark, sample_dir, tmp_path):
    deal_rows = read_table(sample_dir, "district_deals")
    cutoff = max(row["snapshot_date"] for row in deal_rows) - timedelta(7)
    train = pd.DataFrame(
        [row for row in deal_rows if row["snapshot_date"] <= cutoff]
    ).drop_duplicates()
    means = train.groupby(["city", "slug"]).deals.mean().dropna()
    forecast_df = estimates.deal_forecast(spark, sample_dir)
    holdout = forecast_df.toPandas().join(means, on=["city", "slug"])
    assert len(holdout) == 7 * len(means)
    assert (holdout.forecast - holdout.actual_deals).abs().mean() <= 0.75 * (
        holdout.deals - holdout.actual_deals
    ).abs().mean()

    altered_rows = [
        row | {"deals": 999} if row["snapshot_date"] > cutoff else row
        for row in deal_rows
    ]
    altered_forecast_df = estimates.deal_forecast(
        spark, write_tables(tmp_path, district_deals=altered_rows)
    )
    assert_same_rows(
        forecast_df.drop("actual_deals"), altered_forecast_df.drop("actual_deals")
    )


def test_deal_forecast_does_not_treat_missing_days_as_zero(spark, tmp_path):
    deals_by_day = {1: 10, 2: None, 9: 10, 30: 1}
    deal_rows = [
        runs(day_number)[0] | {"slug": "n", "deals": count}
        for day_number, count in deals_by_day.items()
    ]
    forecasts = estimates.deal_forecast(
        spark, write_tables(tmp_path, district_deals=deal_rows)
    ).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([10] * 7)


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (estimates.asking_price_model, "predicted_price", 1e-12, 1e12),
        (estimates.market_segments, "segment", 0, 7),
    ],
)
def test_models_score_every_priced_listing_on_edge_case_data(
    spark, awkward_dir, query, column, low, high
):
    rows = collect_rows(query(spark, awkward_dir))
    assert len(rows) == len(load_priced_listings(awkward_dir))
    assert all(low <= row[column] <= high for row in rows)


@pytest.mark.parametrize(
    ("ids", "price"), [([5], None), ([1, 5], 100), ([1, 2, 3, 5], 100)]
)
def test_models_handle_minimal_data(spark, tmp_path, ids, price):
    rows = [
        make_listing(day_number, listing_id)
        for day_number in (1, 8)
        for listing_id in ids
    ]
    input_dir = write_tables(tmp_path, listings=rows, runs=runs(1, 8))
    predicted = [
        row.predicted_price
        for row in estimates.asking_price_model(spark, input_dir).collect()
    ]
    assert predicted == pytest.approx([price] * len(ids))
    assert {
        row.segment for row in estimates.market_segments(spark, input_dir).collect()
    } == {0}
    assert all(
        0 < row.cut_probability < 1
        for row in estimates.price_cut_risk(spark, input_dir).collect()
    )
