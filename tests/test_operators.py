"""Check the generic operators against brute-force implementations, on generated rows with ties and edge cases."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetsignals.operators.clipping import clip_outliers
from fleetsignals.operators.components import with_component
from fleetsignals.operators.density import cluster_by_density
from fleetsignals.operators.grouping import with_group_measures
from fleetsignals.operators.itemsets import frequent_pairs_and_triples
from fleetsignals.operators.measures import total
from fleetsignals.operators.previous import trailing_max, with_previous, with_lookback
from fleetsignals.operators.proximity import POINTS_PER_SALT, join_nearby
from fleetsignals.operators.ranks import exact_percentiles
from fleetsignals.operators.running import as_of, with_running
from fleetsignals.operators.runs import RunRule, find_runs
from fleetsignals.operators.surroundings import aggregate_around
from fleetsignals.operators.throttle import with_last_passed
from fleetsignals.operators.timeline import Timeline
from fleetsignals.plans import fleet, health
from fleetsignals.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from fleetsignals.session import session_settings
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    timestamp_at,
    make_df,
    read_rows,
    collect_rows,
)

ROWS_SCHEMA = struct(key=STRING, time=TIMESTAMP, id=BIGINT, value=BIGINT)
POINTS_SCHEMA = struct(
    id=BIGINT, vehicle_id=STRING, time=TIMESTAMP, lat=DOUBLE, lon=DOUBLE
)
TIMELINE = Timeline(("key",), "time", ("id",), slice=timedelta(seconds=8))

few_examples = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
spans = st.sampled_from([timedelta(seconds=seconds) for seconds in (1, 2, 3, 8, 30)])


@st.composite
def timelines(draw):
    """Generate rows sorted by time and ID, with timestamps on either side of midnight."""
    row_strategy = st.tuples(
        st.sampled_from(["a", "a", "b", None]),
        st.integers(-30, 30),
        st.sampled_from([None, 1, 1, 2, 5]),
    )
    samples = draw(
        st.lists(row_strategy, min_size=draw(st.sampled_from([0, 10, 60])), max_size=90)
    )
    rows = [
        {"key": key, "time": timestamp_at(1000 * s), "id": n, "value": value}
        for n, (key, s, value) in enumerate(samples)
    ]
    return sorted(rows, key=lambda row: (row["time"], row["id"]))


def find_neighboring_rows(rows, row, direction, within=None):
    """Return the rows with the same key that precede (direction -1) or follow (direction 1) ``row``."""
    index = rows.index(row)
    same_key = [
        other
        for other in (rows[:index] if direction < 0 else rows[index + 1 :])
        if other["key"] == row["key"]
    ]
    return [
        other
        for other in same_key
        if within is None or abs(other["time"] - row["time"]) <= within
    ]


def aggregate_values(rows, agg_func=sum):
    values = [row["value"] for row in rows if row["value"] is not None]
    return agg_func(values) if values else None


@few_examples
@given(rows=timelines(), within=st.none() | spans)
def test_previous_row(spark, rows, within):
    expected = [
        {**row, "prev_time": previous.get("time"), "prev_value": previous.get("value")}
        for row in rows
        for previous in [{}, *find_neighboring_rows(rows, row, -1, within)][-1:]
    ]
    assert_same_rows(
        with_previous(
            make_df(spark, rows, ROWS_SCHEMA), TIMELINE, {"prev_value": "value"}, within
        ),
        expected,
    )


@few_examples
@given(rows=timelines(), within=spans)
def test_trailing_max(spark, rows, within):
    expected = [
        {
            **row,
            "peak": aggregate_values(find_neighboring_rows(rows, row, -1, within), max),
        }
        for row in rows
    ]
    peak = trailing_max(TIMELINE, F.col("value"), within)
    assert_same_rows(
        with_lookback(
            make_df(spark, rows, ROWS_SCHEMA), TIMELINE, within, {"peak": peak}
        ),
        expected,
    )


@few_examples
@given(rows=timelines(), keyed=st.booleans())
def test_running_aggregates(spark, rows, keyed):
    timeline = TIMELINE if keyed else Timeline((), "time", ("id",), TIMELINE.slice)
    expected = [
        {
            **row,
            "so_far": aggregate_values(
                find_neighboring_rows(rows, row, -1) if keyed else rows[:n]
            ),
        }
        for n, row in enumerate(rows)
    ]
    assert_same_rows(
        with_running(
            make_df(spark, rows, ROWS_SCHEMA),
            timeline,
            {"so_far": total(F.col("value"))},
        ),
        expected,
    )


@few_examples
@given(rows=timelines(), probes=timelines(), inclusive=st.booleans())
def test_as_of_aggregates(spark, rows, probes, inclusive):
    def get_prior_rows(probe):
        cutoff = probe["time"] + timedelta(microseconds=inclusive)
        return [
            row for row in rows if row["key"] == probe["key"] and row["time"] < cutoff
        ]

    timeline = Timeline(("key",), "time", (), TIMELINE.slice)
    measures = {"so_far": total(F.col("value"))}
    result = as_of(
        make_df(spark, probes, ROWS_SCHEMA),
        make_df(spark, rows, ROWS_SCHEMA),
        timeline,
        measures,
        inclusive,
    )
    assert_same_rows(
        result,
        [
            {**probe, "so_far": aggregate_values(get_prior_rows(probe))}
            for probe in probes
        ],
    )


@few_examples
@given(rows=timelines(), reach=spans)
def test_aggregates_over_preceding_and_following_rows(spark, rows, reach):
    probes = rows[::2]
    expected = [
        {
            **probe,
            "before": aggregate_values(find_neighboring_rows(rows, probe, -1, reach)),
            "after": aggregate_values(find_neighboring_rows(rows, probe, 1, reach)),
        }
        for probe in probes
    ]
    measures = {"before": total(F.col("value"))}, {"after": total(F.col("value"))}
    assert_same_rows(
        aggregate_around(
            make_df(spark, probes, ROWS_SCHEMA),
            make_df(spark, rows, ROWS_SCHEMA),
            TIMELINE,
            reach,
            *measures,
        ),
        expected,
    )


@few_examples
@given(
    rows=timelines(),
    max_gap=st.none() | spans,
    same=st.sampled_from([(), ("value",)]),
    length=st.integers(1, 3),
)
def test_find_runs(spark, rows, max_gap, same, length):
    runs, open_runs = [], {}
    for row in rows:
        run = open_runs.get(row["key"])
        is_within_gap = run and (
            max_gap is None or row["time"] - run[-1]["time"] <= max_gap
        )
        if not is_within_gap or any(row[name] != run[-1][name] for name in same):
            runs.append(run := [])
            open_runs[row["key"]] = run
        run.append(row)
    expected = [
        {
            **{name: run[0][name] for name in ("key", *same)},
            "started_at": run[0]["time"],
            "ended_at": run[-1]["time"],
            "length": len(run),
            "first_id": run[0]["id"],
            "sum": aggregate_values(run),
        }
        for run in runs
        if len(run) >= length
    ]
    rule = RunRule(max_gap, same, min_length=length)
    measures = {"sum": total(F.col("value"))}
    assert_same_rows(
        find_runs(
            make_df(spark, rows, ROWS_SCHEMA),
            TIMELINE,
            rule,
            measures,
            {"first_id": "id"},
        ),
        expected,
    )


def test_skew_handling_splits_tied_timestamps_by_row_count(spark, monkeypatch):
    monkeypatch.setattr("fleetsignals.operators.timeline.MAX_SLICE_ROWS", 40)
    rows = [
        {"key": "aab"[n % 3], "time": timestamp_at(n // 250), "id": n, "value": n // 50}
        for n in range(300)
    ]
    df = make_df(spark, rows, ROWS_SCHEMA)
    probes_df = make_df(spark, rows[::7], ROWS_SCHEMA)
    value_sum = total(F.col("value"))
    skewed_timeline = replace(TIMELINE, crowded=True)
    assert (
        skewed_timeline.sliced(df)
        .groupBy(*TIMELINE.cell)
        .count()
        .filter("count > 40")
        .isEmpty()
    )
    assert not TIMELINE.as_configured(df).crowded
    operators = [
        lambda timeline: with_previous(
            df, timeline, {"prev_id": "id"}, timedelta(seconds=1)
        ),
        lambda timeline: with_running(df, timeline, {"so_far": value_sum}),
        lambda timeline: as_of(probes_df, df, timeline, {"so_far": value_sum}),
        lambda timeline: aggregate_around(
            probes_df,
            df,
            timeline,
            timedelta(seconds=1),
            {"before": value_sum},
            {"after": value_sum},
        ),
        lambda timeline: find_runs(
            df, timeline, RunRule(same=("value",)), {}, {"first_id": "id"}
        ),
    ]
    for operator in operators:
        assert_same_rows(operator(skewed_timeline), operator(TIMELINE))


@few_examples
@given(rows=timelines(), quiet_time=spans)
def test_throttling(spark, rows, quiet_time):
    expected, last_passed = [], {}
    for row in rows:
        last = last_passed.get(row["key"])
        expected.append({"id": row["id"], "last_id": last and last["id"]})
        if (
            last is None
            or row["time"] - last["time"] >= quiet_time
            or (row["value"] or 0) > (last["value"] or 0)
        ):
            last_passed[row["key"]] = row
    result = with_last_passed(
        make_df(spark, rows, ROWS_SCHEMA),
        TIMELINE,
        F.coalesce("value", F.lit(0)),
        5,
        quiet_time,
    )
    assert_same_rows(
        result.select("id", F.col("last_passed.id").alias("last_id")), expected
    )


@few_examples
@given(rows=timelines())
def test_group_aggregates(spark, rows):
    expected = [
        {
            **row,
            "all": row["key"]
            and aggregate_values(r for r in rows if r["key"] == row["key"]),
        }
        for row in rows
    ]
    result = with_group_measures(
        make_df(spark, rows, ROWS_SCHEMA), "key", {"all": total(F.col("value"))}, "id"
    )
    assert_same_rows(result, expected)


def test_exact_percentiles_over_full_bigint_range(spark):
    rng = random.Random(1)
    groups = {
        f"{bits} bits": [rng.randrange(-(2**bits), 2**bits) for _ in range(301)]
        for bits in (2, 22, 43, 63)
    }
    groups["single"] = [-7]
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in [*values, None]],
        "k string, v long",
    )
    expected = [
        {
            "k": key,
            **{
                name: sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for name, p in percentiles.items()
            },
        }
        for key, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["k"], "v", percentiles), expected)


def expected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_connected_components_with_long_chains_and_hubs_across_arrow_batches(spark):
    nodes = random.Random(2).sample(range(1000), 1000)
    edges = [
        *zip(nodes[:599], nodes[1:600]),
        *((max(nodes[600:]), node) for node in nodes[600:900]),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = with_component(
            spark.range(1000), "id", spark.createDataFrame(edges, "a long, b long")
        )
    assert dict(result.collect()) == expected_components(nodes, edges)


def test_vehicles_grouped_by_shared_devices(spark, data_dir):
    payloads = [
        row for row in brute_force.normalize_payloads(data_dir) if row["vehicle_id"]
    ]
    devices = {row["vehicle_id"]: set() for row in payloads}
    for row in payloads:
        devices[row["vehicle_id"]] |= {row["device_id"]} - {None, ""}
    group_by_vehicle = expected_components(
        devices,
        [(a, b) for a, b in combinations(devices, 2) if devices[a] & devices[b]],
    )
    expected = [
        {
            "vehicle_id": vehicle,
            "group_id": group,
            "devices": len(devices[vehicle]),
            "group_vehicles": len(member_device_sets),
            "group_devices": len(set().union(*member_device_sets)),
        }
        for vehicle, group in group_by_vehicle.items()
        for member_device_sets in [
            [devices[other] for other in devices if group_by_vehicle[other] == group]
        ]
    ]
    assert_same_rows(fleet.device_vehicle_groups(spark, data_dir), expected)


def generate_points(rng):
    """Generate dense and sparse point clusters with duplicates: at mid-latitude, across the antimeridian and at a pole."""
    regions = [
        (48, 11, 0.0004, 0.0006, 900),
        (48, 11, 0.01, 0.015, 500),
        (0, 180, 0.003, 0.003, 150),
    ]
    coords = [
        (rng.gauss(lat, lat_stddev), rng.gauss(lon, lon_stddev))
        for lat, lon, lat_stddev, lon_stddev, n in regions
        for _ in range(n)
    ]
    coords += [
        (-90 + abs(rng.gauss(0, 0.003)), rng.uniform(-180, 180)) for _ in range(100)
    ]
    coords += rng.choices(coords, k=100)
    rng.shuffle(coords)
    return [
        {
            "id": n,
            "vehicle_id": rng.choice("aaabcd"),
            "time": timestamp_at(rng.randrange(-60, 60) * 1000),
            "lat": lat,
        }
        | {"lon": (lon + 180) % 360 - 180}
        for n, (lat, lon) in enumerate(coords)
    ]


def haversine_distances(points):
    lat, lon = np.radians([[point["lat"], point["lon"]] for point in points]).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("min_points", [3, 8])
def test_density_clusters(spark, min_points):
    points = generate_points(random.Random(3))
    adjacency = haversine_distances(points) <= 100
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.arange(len(points))
    while not np.array_equal(
        labels,
        min_labels := np.where(adjacency & is_core, labels, len(points)).min(axis=1),
    ):
        labels = min_labels
    cluster_ids = [label if label < len(points) else None for label in labels.tolist()]
    expected = [
        {
            **point,
            "neighbours": int(adjacency[n].sum()),
            "role": (
                "core"
                if is_core[n]
                else "noise" if cluster_ids[n] is None else "border"
            ),
            "cluster_id": cluster_ids[n],
            "cluster_size": (
                None if cluster_ids[n] is None else cluster_ids.count(cluster_ids[n])
            ),
        }
        for n, point in enumerate(points)
    ]
    assert {row["role"] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(
        cluster_by_density(
            make_df(spark, points, POINTS_SCHEMA), "id", 100, min_points
        ),
        expected,
    )


@pytest.mark.parametrize("points_per_salt", [2, POINTS_PER_SALT])
def test_proximity_join_returns_each_pair_once(spark, points_per_salt):
    points = generate_points(random.Random(4))
    time_tolerance = timedelta(seconds=5)
    expected = [
        (a, b)
        for a, b in np.argwhere(haversine_distances(points)[:400] <= 80).tolist()
        if points[a]["vehicle_id"] != points[b]["vehicle_id"]
        and abs(points[a]["time"] - points[b]["time"]) <= time_tolerance
    ]
    pairs_df = join_nearby(
        make_df(spark, points[:400], POINTS_SCHEMA),
        make_df(spark, points, POINTS_SCHEMA),
        80,
        time_tolerance,
        points_per_salt,
    )
    assert (
        sorted(map(tuple, pairs_df.select("probe.id", "point.id").collect()))
        == expected
    )


def expected_clipped_stats(values):
    inliers, iterations = values, 0
    while len(set(inliers)) > 1:
        mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
        next_inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        statistics.fmean(inliers),
        statistics.stdev(inliers) if len(inliers) > 1 else None,
    )


def test_sigma_clipping(spark):
    rng = random.Random(5)
    groups = {
        "single": [3.0],
        "equal": [0.1] * 7,
        "equal once clipped": [0.1] * 30 + [99.0],
        "heavy tail": [1e6 + rng.paretovariate(2) for _ in range(400)],
    }
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], "k string, v double"
    )
    result = clip_outliers(df, "k", "v")
    assert_same_rows(
        result,
        [
            dict(zip(result.columns, (key, *expected_clipped_stats(values))))
            for key, values in groups.items()
        ],
    )
    assert {
        row["stddev"] for row in collect_rows(result) if row["k"].startswith("equal")
    } == {0.0}


def test_load_baselines(spark, data_dir):
    loads_by_vehicle = {}
    for row in read_rows(data_dir, "vehicle_telemetry"):
        if (
            row["vehicle_id"] is not None
            and brute_force.number(row["engine_load_pct"]) is not None
        ):
            loads_by_vehicle.setdefault(row["vehicle_id"], []).append(
                row["engine_load_pct"]
            )
    columns = ("vehicle_id", "loads", "kept", "rounds", "base_load", "base_stddev")
    expected = [
        dict(zip(columns, (vehicle, *expected_clipped_stats(values))))
        for vehicle, values in loads_by_vehicle.items()
    ]
    assert_same_rows(health.vehicle_load_baselines(spark, data_dir), expected)


def test_frequent_itemsets_do_not_truncate_large_baskets(spark):
    rng = random.Random(6)
    baskets = [rng.sample(range(12), rng.randrange(1, 5)) for _ in range(148)] + [
        list(range(180))
    ] * 2
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "b int, item int",
    )
    itemsets = frequent_pairs_and_triples(df, ["b"], "item", Fraction(2, 100)).collect()
    actual_counts = {
        tuple(item for item in row[:3] if item is not None): row.baskets
        for row in itemsets
    }
    assert actual_counts == {
        items: count for items, count in counts.items() if count >= 3
    }
