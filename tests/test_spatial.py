"""Tests that spatial jobs match a brute-force all-pairs reference on dense data, where they skip pair enumeration."""

import math
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import combinations
from random import Random
from statistics import median
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import monotonically_increasing_id

from aerolake.plans.duplicates import (
    find_candidate_pairs,
    duplicate_candidates,
    duplicate_groups,
)
from aerolake.plans.proximity import (
    density_clusters,
    elevation_outliers,
    legs_to_served_airport,
    nearest_airports,
)
from aerolake.spatial import closest, hops
from aerolake.spatial.crowd_medians import compute_dense_medians
from aerolake.spatial.local_medians import local_outliers
from aerolake.spatial.nearest import find_nearest_neighbours
from aerolake.spatial.sphere import AXES, EARTH_RADIUS_KM, km_to_chord, with_xyz
from tests.support.compare import (
    assert_same_rows,
    breadth_first_search,
    run_sql,
    get_reference_sql,
    values,
)
from tests.support.rows import make_df_from_tuples, write_data_folder

JOBS = (
    nearest_airports,
    elevation_outliers,
    legs_to_served_airport,
    duplicate_candidates,
    duplicate_groups,
)
KM_PER_DEGREE = 111.195


class _NearbyAirportGenerator(Random):
    """Generates random airports at given offsets from a point on the antimeridian."""

    def airport(self, east_km: float, north_km: float, iata: str | None = None) -> dict:
        longitude = east_km / KM_PER_DEGREE / math.cos(math.radians(40))
        use_feet = self.random() < 0.1
        return {
            "airport_id": f"{self.getrandbits(48):012x}",
            "name": "".join(self.choices("abcdeé", k=self.randrange(7, 11)))
            + self.choice(["", " Field"]),
            "iata": iata,
            "longitude": longitude % 360 - 180,
            "latitude": 40 + north_km / KM_PER_DEGREE,
            "elevation_meters": round(
                self.gauss(300 + 20 * east_km, 90) * (3.28 if use_feet else 1),
                self.randrange(3),
            ),
        }

    def crowd(
        self,
        size: int,
        east_km: float,
        north_km: float,
        stddev_km: float,
        served: float = 0,
    ) -> list[dict]:
        offsets = (
            (self.gauss(east_km, stddev_km), self.gauss(north_km, stddev_km))
            for _ in range(size)
        )
        return [
            self.airport(*offset, "XYZ" if self.random() < served else None)
            for offset in offsets
        ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, odd_rows):
    """Write a spatially skewed airport dataset and return its directory.

    It includes a dense cluster with sparse surroundings, many IDs at one position, one ID at many positions,
    two clusters about one search radius apart, and a chain of airports.
    """
    generator = _NearbyAirportGenerator(0)
    near_duplicates = [("robot", "Robot Strip")] * 600 + [
        ("before", "robot strap"),
        ("then", "Robots Strip"),
    ]
    airports = [
        *generator.crowd(2200, 0, 0, 0.6, served=0.1),
        *generator.crowd(500, 0, 0, 12),
        *generator.crowd(60, 9.5, 0, 0),
        *generator.crowd(150, 80, 0, 0.1),
        *generator.crowd(150, 80, 10.45, 0.1),
        *(generator.airport(-9.1 * step, 0.1 * step**2) for step in range(12)),
        *(
            generator.crowd(1, 2, 2, 0.01)[0] | {"airport_id": key, "name": name}
            for key, name in near_duplicates
        ),
        *odd_rows["airports"],
    ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), airports=airports)


@pytest.fixture(scope="module")
def results(spark, crowded_dir):
    """Yield a mapping of jobs to result futures. The jobs run concurrently because small jobs leave cores idle."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            job: pool.submit(lambda job_fn: job_fn(spark, crowded_dir).toArrow(), job)
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_brute_force_reference(results, crowded_dir, job):
    expected = run_sql(get_reference_sql(job), crowded_dir)
    assert_same_rows(results[job].result(), expected)


def test_dense_clusters_merge_only_when_a_pair_is_within_radius(spark, tmp_path):
    generator = _NearbyAirportGenerator(1)
    clusters = [
        generator.crowd(120, 100 * n, north_km, 0.1)
        for n in range(5)
        for north_km in (0, 10.3 + 0.1 * n)
    ]
    airports = [
        *generator.crowd(550, 0, -8, 1),
        *generator.crowd(100, 0, 0, 30),
        *(row for cluster in clusters for row in cluster),
    ]
    data_dir = write_data_folder(tmp_path, airports=airports)
    assert_same_rows(
        density_clusters(spark, data_dir),
        run_sql(get_reference_sql(density_clusters), data_dir),
    )


def test_dense_medians_are_exact_for_ties_duplicates_and_extreme_values(spark):
    rng = Random(2)
    chord = km_to_chord(10)
    tolerance = 200
    coords = [(rng.gauss(0, 0.1), rng.gauss(0, 0.1)) for _ in range(250)]
    elevations = [0.0, -0.0, 200.0, 200.5, 400.0, -9999.0, 3e38, -3e38, 1e-30]
    sparse_rows = [
        (50, 0, 0),
        (60, 0, 0),
        (60, 0, 900),
        (70, 0, 0),
        (70, 0.01, 500),
        (70, 0.01, 500),
    ]
    rows = [
        (*rng.choice(coords), rng.choice([*elevations, rng.uniform(0, 400)]))
        for _ in range(600)
    ] + sparse_rows
    readings = with_xyz(
        make_df_from_tuples(
            spark, rows, "longitude double, latitude double, value double"
        )
    )

    points = values(readings, *AXES, "value")
    expected = set()
    for n, (*xyz, value) in enumerate(points):
        neighbour_values = [
            other[3]
            for m, other in enumerate(points)
            if m != n and math.dist(xyz, other[:3]) <= chord
        ]
        if neighbour_values and abs(value - median(neighbour_values)) > tolerance:
            expected.add((*xyz, value, len(neighbour_values), median(neighbour_values)))
    dense_outliers_df = compute_dense_medians(readings, chord, tolerance).filter(
        f"abs(value - local_median) > {tolerance}"
    )
    assert values(
        dense_outliers_df, *AXES, "value", "neighbours", "local_median"
    ) == sorted(expected)
    local_outliers_df = local_outliers(
        readings.withColumn("node", monotonically_increasing_id()), 10, tolerance, 1
    )
    assert set(values(local_outliers_df, "value", "neighbours", "local_median")) == {
        row[3:] for row in expected
    }


@pytest.mark.parametrize(
    ("slope", "levels"),
    [(0, 10**6), (0, 3), (20_000, 50)],
    ids=["scattered", "tied", "hillside"],
)
def test_local_medians_match_brute_force_in_dense_cluster(spark, slope, levels):
    rng = Random(levels)
    coords = [(rng.gauss(7, 0.04), rng.gauss(45, 0.03)) for _ in range(6000)]
    rows = (
        (n, float(int(slope * coord[0]) + rng.randrange(levels)), *coord)
        for n, coord in enumerate(coords)
    )
    readings = with_xyz(
        make_df_from_tuples(
            spark, rows, "node bigint, value double, longitude double, latitude double"
        )
    )
    table = np.array(values(readings, "node", "value", *AXES))
    elevations = table[:, 1]
    xyz = table[:, 2:]
    expected = []
    for node, elevation in enumerate(elevations):
        is_neighbour = np.square(xyz - xyz[node]).sum(axis=1) <= km_to_chord(10) ** 2
        is_neighbour[node] = False
        if (
            is_neighbour.any()
            and abs(elevation - (local_median := np.median(elevations[is_neighbour])))
            > 0.5
        ):
            expected.append((node, elevation, is_neighbour.sum(), local_median))
    assert (
        values(local_outliers(readings.select("node", "value", *AXES), 10, 0.5, 1))
        == expected
    )


def test_outliers_are_unchanged_when_cell_exceeds_size_limit(
    spark, crowded_dir, results, monkeypatch
):
    expected = results[elevation_outliers].result()
    monkeypatch.setattr(
        "aerolake.plans.proximity.local_outliers",
        partial(local_outliers, most_per_cell=2048),
    )
    assert_same_rows(elevation_outliers(spark, crowded_dir), expected)


def test_outliers_are_unchanged_when_cell_is_split_across_tasks(
    spark, crowded_dir, results, monkeypatch
):
    expected = results[elevation_outliers].result()
    monkeypatch.setattr("aerolake.spatial.local_medians._READINGS_PER_TASK", 500)
    assert_same_rows(elevation_outliers(spark, crowded_dir), expected)


def test_nearest_neighbours_are_independent_of_arrow_batch_size(spark, configure):
    rng = Random(3)
    coords = [(rng.choice([180, -180, 3]), 90) for _ in range(20)] + [(7, 7)] * 30
    coords += [
        (7 + rng.gauss(0, stddev), 7 + rng.gauss(0, stddev))
        for stddev in (1e-7, 1e-3, 1)
        for _ in range(60)
    ]
    rows = [(n, *coord, rng.choice([None, n, n])) for n, coord in enumerate(coords)]
    points = make_df_from_tuples(
        spark, rows, "node int, longitude double, latitude double, label int"
    )
    expected = find_nearest_neighbours(points, 3, 100, value="label").toArrow()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert_same_rows(find_nearest_neighbours(points, 3, 100, value="label"), expected)


@pytest.mark.parametrize(
    ("block_points", "most_rounds"), [(hops.BLOCK_POINTS, 1), (700, 8)]
)
def test_iterations_on_dense_strip_scale_with_blocks_not_hops(
    spark, monkeypatch, block_points, most_rounds
):
    rng, sources = Random(4), {0: "b", 1: "a", 2: "c"}
    coords = sorted((rng.uniform(1, 9), rng.uniform(1, 1.05)) for _ in range(2500)) + [
        (50, 50)
    ]
    rows = ((n, sources.get(n), *coord) for n, coord in enumerate(coords))
    points = with_xyz(
        make_df_from_tuples(
            spark, rows, "node bigint, source string, longitude double, latitude double"
        )
    )
    xyz = np.array(values(points, "node", *AXES))[:, 1:]
    edges = np.argwhere(
        np.square(xyz[:, None] - xyz).sum(axis=2) <= km_to_chord(10) ** 2
    ).tolist()
    expected = sorted(
        (node, *label) for node, label in breadth_first_search(edges, sources).items()
    )
    monkeypatch.setattr(
        hops, "stage_counting", stage_spy := Mock(wraps=hops.stage_counting)
    )
    assert values(hops.compute_hops_to_source(points, 10, block_points)) == expected
    assert stage_spy.call_count <= most_rounds and expected[-1][1] > 80


def test_airports_with_many_rows_are_matched_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = Random(5)
    ids = "abcdef"
    rows_per_id = 2000
    staged_counts = []
    centres = [(key, 7 + 0.002 * n * n) for n, key in enumerate(ids)] * rows_per_id
    rows = [
        (key, "Robot Strip", rng.gauss(longitude, 0.001), rng.gauss(7, 0.001))
        for key, longitude in centres
    ]
    airports = make_df_from_tuples(
        spark, rows, "airport_id string, name string, longitude double, latitude double"
    )
    xyz = np.array(
        [row[1:] for row in values(with_xyz(airports), "airport_id", *AXES)]
    ).reshape(len(ids), rows_per_id, -1)
    chords = {
        (a, b): np.linalg.norm(p[:, None] - q, axis=2).min()
        for (a, p), (b, q) in combinations(zip(ids, xyz), 2)
    }
    expected = {
        pair: chord * EARTH_RADIUS_KM
        for pair, chord in chords.items()
        if chord <= km_to_chord(2)
    }

    def stage_and_count(*args, stage_counting=closest.stage_counting):
        staged_df, count = stage_counting(*args)
        staged_counts.append(staged_df.count())
        return staged_df, count

    monkeypatch.setattr(closest, "stage_counting", stage_and_count)
    actual = {(a, b): km for a, b, _, km in values(find_candidate_pairs(airports))}
    assert actual == pytest.approx(expected, abs=1e-7) and 0 < len(actual) < len(chords)
    assert sum(staged_counts) < 3 * len(rows)
