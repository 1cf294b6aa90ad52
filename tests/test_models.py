"""Tests that models beat a constant baseline on held-out rows, avoid label leakage, and score edge-case rows."""

import math
from collections import defaultdict
from statistics import fmean, median, mode

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from aerolake.functions.labels import CATEGORY_CODES
from aerolake.functions.numbers import has_usable_position
from aerolake.models.anomalies import rank_for_review
from aerolake.models.classifiers import (
    train_category_classifier,
    train_ownership_classifier,
)
from aerolake.models.regions import divide_into_regions
from aerolake.models.surfaces import fit_declination_model, fit_elevation_model
from aerolake.plans.proximity import select_sites
from aerolake.schemas import AIRPORT_SCHEMA
from aerolake.sinks.parquet_table import ParquetTable
from aerolake.sources.tables import read_table
from tests.support.compare import assert_same_rows, values
from tests.support.rows import make_df


@pytest.fixture
def airports(spark, given_dir):
    return read_table(spark, given_dir, "airports")


@pytest.fixture
def with_odd_rows(spark, airports, odd_dir):
    """Return a function that unions the realistic table with edge-case rows whose label column is set to null."""

    def add_unlabelled_rows(label_col):
        return airports.union(
            read_table(spark, odd_dir, "airports").withColumn(label_col, lit(None))
        )

    return add_unlabelled_rows


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


def get_validated_splits(rows):
    """Check each row's split assignment, then return the training labels and the test rows."""
    for row in rows:
        expected_split = (
            "test" if (row.airport_id or "").endswith(("0", "1", "2")) else "train"
        )
        assert row.split == ("unknown" if row.actual is None else expected_split)
    test_rows = [row for row in rows if row.split == "test"]
    assert len(test_rows) >= 200
    return [row.actual for row in rows if row.split == "train"], test_rows


def assert_beats_the_median(result, airports, max_error_ratio):
    rows = result.rows.collect()
    train_labels, test_rows = get_validated_splits(rows)
    mae = fmean(abs(row.estimate - row.actual) for row in test_rows)
    train_median = median(train_labels)
    assert len(rows) == airports.filter(has_usable_position()).count()
    assert all(math.isfinite(row.estimate) for row in rows)
    assert len({(row.longitude, row.latitude, row.estimate) for row in rows}) == len(
        {row[1:3] for row in rows}
    )
    assert mae <= max_error_ratio * fmean(
        abs(train_median - row.actual) for row in test_rows
    )
    assert result.score == pytest.approx(mae)


def unit_vector(longitude, latitude):
    lon_rad = math.radians(longitude)
    lat_rad = math.radians(latitude)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


def test_ownership_classifier_beats_class_prior_baseline(with_odd_rows, model_path):
    airports = with_odd_rows("is_private")
    result = train_ownership_classifier(airports, model_path)
    rows = result.rows.collect()
    train_labels, test_rows = get_validated_splits(rows)
    prior = fmean(train_labels)
    brier_score = fmean((row.p_private - row.actual) ** 2 for row in test_rows)
    baseline_score = fmean((prior - row.actual) ** 2 for row in test_rows)
    assert len(rows) == airports.count()
    assert all(
        0 <= row.p_private <= 1 and row.predicted == (row.p_private >= 0.5)
        for row in rows
    )
    assert brier_score <= 0.85 * baseline_score
    assert result[1:] == pytest.approx((len(test_rows), brier_score, baseline_score))
    assert PipelineModel.load(model_path).stages


def test_category_classifier_beats_majority_class_baseline(with_odd_rows, model_path):
    airports = with_odd_rows("airport_type")
    rows = train_category_classifier(airports, model_path).rows.collect()
    train_labels, test_rows = get_validated_splits(rows)
    majority_class = mode(train_labels)
    assert len(rows) == airports.count()
    assert all(
        row.predicted in CATEGORY_CODES and 0 <= row.confidence <= 1 for row in rows
    )
    assert (
        fmean(
            (row.predicted == row.actual) - (majority_class == row.actual)
            for row in test_rows
        )
        >= 0.15
    )


def test_declination_model_beats_median_baseline(with_odd_rows, model_path):
    airports = with_odd_rows("mag_declination")
    assert_beats_the_median(fit_declination_model(airports, model_path), airports, 0.3)


def test_declination_model_is_robust_to_outlier_training_labels(
    spark, airports, model_path
):
    labels = enumerate([-9999, 3e38, -3e38, 179, -179] * 4)
    outliers = [
        {"longitude": 17 * n - 170, "latitude": 8 * n - 80, "mag_declination": label}
        for n, label in labels
    ]
    noisy_df = airports.union(make_df(spark, outliers, AIRPORT_SCHEMA))
    assert_beats_the_median(fit_declination_model(noisy_df, model_path), noisy_df, 0.3)


def test_ownership_classifier_learns_rare_tokens(spark, model_path):
    rows = [
        {"airport_id": "a", "country": "AA" if n >= 30 else "ZZ", "is_private": n < 30}
        for n in range(60_000)
    ]
    predictions = train_ownership_classifier(
        make_df(spark, rows, AIRPORT_SCHEMA), model_path
    ).rows
    assert predictions.filter("predicted != actual").isEmpty()


def test_elevation_model_beats_median_baseline(with_odd_rows):
    airports = with_odd_rows("elevation_meters").drop("hae", "geoid_height")
    assert_beats_the_median(fit_elevation_model(airports), airports, 0.6)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    train = {
        "airport_id": "a",
        "is_private": False,
        "airport_type": 7,
        "elevation_meters": 5,
        "mag_declination": 5,
    }
    test = {
        "airport_id": "a0",
        "is_private": True,
        "airport_type": 4,
        "elevation_meters": 90,
        "mag_declination": 90,
    }
    rows = [
        row | {"longitude": 3 * n, "latitude": 9}
        for n in range(9)
        for row in (train, test, test)
    ]
    airports = make_df(spark, rows, AIRPORT_SCHEMA)
    assert set(
        values(
            train_ownership_classifier(airports, f"{tmp_path}/ownership").rows,
            "p_private",
        )
    ) == {0}
    assert set(
        values(
            train_category_classifier(airports, f"{tmp_path}/category").rows,
            "predicted",
        )
    ) == {"Héliport"}
    assert all(
        PipelineModel.load(f"{tmp_path}/{name}").stages
        for name in ("ownership", "category")
    )
    assert values(fit_elevation_model(airports).rows, "estimate") == pytest.approx(
        [5] * 27
    )
    assert values(
        fit_declination_model(airports, f"{tmp_path}/declination").rows, "estimate"
    ) == pytest.approx([5] * 27)


def test_region_clusters_are_compact_and_converged(spark, airports, model_path):
    regions = divide_into_regions(airports, model_path)
    rows = regions.join(select_sites(airports), "airport_id", "full").collect()
    sites = np.array([unit_vector(row.longitude, row.latitude) for row in rows])
    centroids = np.array(
        [unit_vector(row.centre_longitude, row.centre_latitude) for row in rows]
    )
    region_ids = np.array([row.region_no for row in rows])
    assert set(region_ids) == set(range(20))

    cost = ((sites - centroids) ** 2).sum(axis=1).mean()
    reassigned_cost = (
        2 - 2 * (sites @ np.unique(centroids, axis=0).T).max(axis=1)
    ).mean()
    recentred_cost = 2 - 2 * sum(
        np.linalg.norm(sites[region_ids == n].sum(axis=0)) for n in range(20)
    ) / len(sites)
    assert cost <= 0.13
    assert min(reassigned_cost, recentred_cost) >= 0.98 * cost
    centroids_df = regions.drop("airport_id").distinct()
    assert_same_rows(
        ParquetTable(spark, model_path, centroids_df.schema).read(), centroids_df
    )


@pytest.mark.parametrize("positions", [1, 7, 25])
def test_nearby_distinct_positions_get_separate_regions_up_to_limit(
    spark, model_path, positions
):
    coords = [{"longitude": 180 - n / 99, "latitude": 5} for n in range(positions)]
    rows = [
        coord | {"airport_id": f"{n}/{suffix}"}
        for n, coord in enumerate(coords)
        for suffix in "ab"
    ]
    regions_by_position = defaultdict(set)
    for row in divide_into_regions(
        make_df(spark, rows, AIRPORT_SCHEMA), model_path
    ).collect():
        regions_by_position[row.airport_id.split("/")[0]].add(row.region_no)
    assert [len(region_ids) for region_ids in regions_by_position.values()] == [
        1
    ] * positions
    assert set().union(*regions_by_position.values()) == set(range(min(positions, 20)))


def test_injected_anomalies_rank_in_top_one_percent(spark, airports, model_path):
    base_rows = (
        airports.filter("airport_type = 7 AND runway_count = 0")
        .dropna(thresh=20)
        .orderBy("airport_id")
        .take(3)
    )
    overrides = [
        {"runway_count": 9, "winch_only": True, "skydive_activity": True, "hae": 7000},
        {"elevation_meters": 8000, "mag_declination": 170},
        {
            "longitude": base_rows[2].latitude,
            "latitude": 500,
            "runway_count": 9,
            "hae": -7000,
        },
    ]
    anomalies = [
        row.asDict() | override | {"airport_id": "planted"}
        for row, override in zip(base_rows, overrides)
    ]
    ranked = (
        rank_for_review(
            airports.union(make_df(spark, anomalies, AIRPORT_SCHEMA)), model_path
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in ranked] == list(
        range(1, airports.count() + len(anomalies) + 1)
    )
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert (
        sum(
            row.airport_id == "planted" and row.reason is not None
            for row in ranked[: len(ranked) // 100]
        )
        == 3
    )
