"""Tests for uniform, reproducible map sampling and the GeoJSON export round trip."""

import json
import math
from collections import Counter, defaultdict

import pytest

from aerolake.plans.maps import read_features, sample_by_cell, write_features
from aerolake.plans.shared_sql import HAS_VALID_POSITION
from aerolake.schemas import AIRPORT_SCHEMA
from aerolake.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.rows import make_df

DISPLAY_COLUMNS = ("airport_id", "name", "longitude", "latitude", "elevation_meters")


def test_samples_up_to_ten_rows_per_cell(spark, odd_dir):
    population = defaultdict(Counter)
    sampled = defaultdict(list)
    for row in run_sql(
        f"FROM airports WHERE {HAS_VALID_POSITION}", odd_dir
    ).to_pylist():
        population[row["longitude"] // 10, row["latitude"] // 10][
            repr([row[name] for name in DISPLAY_COLUMNS])
        ] += 1
    for row in (
        sample_by_cell(read_table(spark, odd_dir, "airports"))
        .orderBy("pick_no")
        .collect()
    ):
        sampled[row.cell_x, row.cell_y].append(row)

    assert sampled.keys() == population.keys()
    for cell, rows in sampled.items():
        size = population[cell].total()
        assert [row[2:5] for row in rows] == [
            (n + 1, size, size / len(rows)) for n in range(min(size, 10))
        ]
        assert (
            Counter(repr([row[name] for name in DISPLAY_COLUMNS]) for row in rows)
            <= population[cell]
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    airports = read_table(spark, odd_dir, "airports")
    sample_df = sample_by_cell(airports, seed=5)
    assert_same_rows(sample_by_cell(airports.repartition(7), seed=5), sample_df)
    assert not sample_by_cell(airports, seed=6).exceptAll(sample_df).isEmpty()


def test_sampling_is_uniform_with_duplicate_rows(spark):
    names = ["repeated"] * 20 + [f"single {n}" for n in range(20)]
    cells = [
        {"longitude": x, "latitude": y}
        for x in range(-175, 180, 10)
        for y in range(-85, 90, 10)
    ]
    airports = make_df(
        spark,
        [cell | {"name": name} for cell in cells for name in names],
        AIRPORT_SCHEMA,
    )
    sample_counts = Counter(values(sample_by_cell(airports), "name"))
    assert sample_counts.pop("repeated") == pytest.approx(5 * len(cells), rel=0.05)
    assert list(sample_counts.values()) == pytest.approx([len(cells) / 4] * 20, rel=0.3)


def test_export_writes_strict_geojson_and_round_trips(
    spark, odd_dir, odd_rows, tmp_path
):
    expected = run_sql(
        f"""SELECT airport_id, name, icao, if(isfinite(elevation_meters), elevation_meters, NULL) AS elevation_meters,
                   longitude, latitude FROM airports WHERE {HAS_VALID_POSITION}""",
        odd_dir,
    )
    skipped_count = write_features(
        read_table(spark, odd_dir, "airports"), f"{tmp_path}/markers"
    )
    assert skipped_count == len(odd_rows["airports"]) - expected.num_rows
    assert_same_rows(
        read_features(spark, f"{tmp_path}/markers").drop("feature"), expected
    )

    lines = [
        line
        for file in tmp_path.glob("markers/part-*")
        for line in file.read_bytes().splitlines()
    ]
    features = [json.loads(line.decode(), parse_constant=pytest.fail) for line in lines]
    assert Counter((f["type"], f["geometry"]["type"]) for f in features) == {
        ("Feature", "Point"): expected.num_rows
    }
    assert math.fsum(f["geometry"]["coordinates"][0] for f in features) == math.fsum(
        expected["longitude"].to_pylist()
    )
