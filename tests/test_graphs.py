"""Tests for connected components, spatial clusters, stations and smog regions against brute force."""

import json
import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from plumeline.operators import proximity
from plumeline.operators.components import with_components
from plumeline.operators.relational import create_local_df
from plumeline.quality.stations import site_identity_groups
from plumeline.reports import queries
from plumeline.reports.smog import smog_regions
from plumeline.schemas import MESSAGE_SCHEMA
from plumeline.sqltext import load_sql
from tests import brute_force
from tests.builders import make_daily_df, make_message_rows, make_df
from tests.compare import assert_same_rows, collect_rows, run_sql

RNG = random.Random(3)
NODES = RNG.sample(range(10**9), 400)

GRAPHS = {
    "none": [],
    "loops": [(node, node) for node in NODES],
    "chain": list(pairwise(NODES)),
    "star": [(max(NODES), node) for node in NODES],
    "sparse": [tuple(RNG.sample(NODES, 2)) for _ in range(250)],
    "dense": list(combinations(NODES[:30], 2)) + list(combinations(NODES[29:60], 2)),
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_with_edges_across_partitions(spark, as_if_huge, shape):
    nodes_df = create_local_df(spark, [(node,) for node in NODES], "node bigint")
    edges_df = create_local_df(
        spark, GRAPHS[shape], "node bigint, other bigint"
    ).repartition(9)
    expected = brute_force.find_components(NODES, GRAPHS[shape])
    assert_same_rows(
        with_components(nodes_df, edges_df), [(n, min(expected[n])) for n in NODES]
    )


def compute_clusters(spark, points):
    points_df = create_local_df(
        spark, [(0, *p) for p in points], "k int, x double, y double, z double"
    )
    by_component = proximity.with_clusters(points_df, ["k"], 1.0).groupBy("component")
    clusters = by_component.agg(
        F.collect_list(F.struct(*"xyz")).alias("points")
    ).collect()
    return {frozenset(map(tuple, row.points)) for row in clusters}


def generate_point_cloud(centre, radius, count):
    rng = random.Random(count)
    return [
        tuple(c + rng.uniform(-radius, radius) for c in centre) for _ in range(count)
    ]


@pytest.mark.parametrize("witnesses", [2, 16])
def test_clusters_are_independent_of_witness_point_count(spark, monkeypatch, witnesses):
    monkeypatch.setattr(proximity, "WITNESSES", witnesses)
    points = [
        p
        for n, c in enumerate(generate_point_cloud((0, 0, 0), 3, 70))
        for p in generate_point_cloud(c, 0.15, 1 + n % 12)
    ]
    edges = [(a, b) for a, b in combinations(points, 2) if math.dist(a, b) <= 1]
    assert compute_clusters(spark, points) == set(
        brute_force.find_components(points, edges).values()
    )


@pytest.mark.parametrize("distance, clusters", [(0.9999, 1), (1.0001, 2)])
def test_single_pair_merges_dense_clusters_only_within_radius(
    spark, distance, clusters
):
    left = generate_point_cloud((0.1, 0.3, 0.3), 0.09, 3000)
    right = generate_point_cloud((1.4, 0.3, 0.3), 0.09, 3001)
    bridge = [(0.25, 0.3, 0.3), (0.25 + distance, 0.3, 0.3)]
    assert len(compute_clusters(spark, left + right + bridge * 50)) == clusters


def test_long_chain_of_renumbered_sites_resolves_to_one_station(spark, as_if_huge):
    renumbered_rows = [
        {"site_num": str(n + k), "address": f"{n} Rd"}
        for n in range(99)
        for k in (1, 2)
    ]
    blank_address_rows = [
        {"site_num": "x", "address": ""},
        {"site_num": "y", "address": ""},
    ]
    other_county_rows = [
        {"county": "Other", "site_num": "5", "address": "1 Rd", "date_local": None}
    ]
    groups_df = site_identity_groups(
        make_daily_df(spark, renumbered_rows + blank_address_rows + other_county_rows)
    )
    assert_same_rows(
        groups_df.drop("state", "site_num").distinct(),
        [
            ("C", "1", 100, 198),
            ("C", "x", 1, 1),
            ("C", "y", 1, 1),
            ("Other", "5", 1, 1),
        ],
    )


def brute_force_regions(cities):
    """Compute the expected smog regions by comparing all pairs of cities.

    `cities` maps (date, state, city) to (max AQI, coordinates).
    """
    edges = [
        (a, b)
        for a, b in combinations(cities, 2)
        if a[0] == b[0]
        and brute_force.great_circle_km(cities[a][1], cities[b][1]) <= 50
    ]
    regions = brute_force.find_components(cities, edges)
    return [
        (*key, cities[key][0], *min(regions[key])[1:], len(regions[key]))
        for key in cities
    ]


def test_smog_regions_match_brute_force(spark, data_dir):
    polluted_responses = run_sql(data_dir, load_sql("reports/polluted_answers"))
    cities = {}
    for *key, aqi, payload in collect_rows(polluted_responses):
        coords = json.loads(payload)["data"].get("location", {}).get("coordinates", [])
        if len(coords) == 2 and all(type(value) in (int, float) for value in coords):
            if abs(coords[0]) <= 180 and abs(coords[1]) <= 90:
                cities[tuple(key)] = max(aqi, cities.get(tuple(key), [0])[0]), coords
    expected = brute_force_regions(cities)
    assert max(row[-1] for row in expected) > 2
    assert_same_rows(queries.smog_regions(spark, data_dir), expected)


def test_smog_regions_span_antimeridian_and_pole(spark):
    coords_by_city = {
        "east": [179.9, 10],
        "west": [-179.9, 10],
        "far": [179.4, 10],
        "near pole": [0, 89.9],
        "over pole": [180, 89.9],
    }
    current = {"pollution": {"ts": "2025-07-01T10:00:00Z", "aqius": 51}}
    responses = [
        {
            "data": {
                "state": "S",
                "city": city,
                "location": {"coordinates": coords},
                "current": current,
            }
        }
        for city, coords in coords_by_city.items()
    ]
    regions_df = smog_regions(
        make_df(spark, make_message_rows(map(json.dumps, responses)), MESSAGE_SCHEMA)
    )
    assert dict(regions_df.select("city", "region_city").collect()) == {
        "east": "east",
        "west": "east",
        "far": "far",
        "near pole": "near pole",
        "over pole": "near pole",
    }
