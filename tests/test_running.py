"""Check running aggregates over whole and sliced groups against plain Python reference implementations."""

from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgerlake.operators import running as folds
from ledgerlake.operators.as_of import VersionedLookup, aggregate_as_of
from ledgerlake.operators.quantiles import exact_percentiles
from ledgerlake.operators.running import with_running_aggregates
from tests.support import collect_by_key

SCHEMA = "id long, owner string, position long, value long"


@pytest.fixture(params=["whole groups", "sliced groups"])
def records(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")
    rng = Random(1)
    owners = ["hot"] * 6 + [None] * 3 + ["", 'quo"te', "🙂"]
    positions = [7] * 10 + list(range(-10, 10))
    return [
        (n, rng.choice(owners), rng.choice(positions), rng.choice([None, -3, n]))
        for n in range(400)
    ]


def test_running_aggregates_match_python_reference(spark, records):
    value = col("value")
    aggregates = {
        "count": folds.count_before(),
        "sum": folds.sum_before(value),
        "least": folds.min_before(value),
        "greatest": folds.max_before(value),
        "least_later": folds.min_after(value),
        "size": folds.count_all(),
    }
    expected = {}
    for n, owner, position, _ in records:
        group = [((p, m), v) for m, o, p, v in records if o == owner]
        preceding = [v for sort_key, v in group if sort_key < (position, n)]
        non_null = [v for v in preceding if v is not None]
        following = [
            v for sort_key, v in group if sort_key > (position, n) and v is not None
        ]
        extremes = (
            min(non_null, default=None),
            max(non_null, default=None),
            min(following, default=None),
        )
        expected[n] = (len(preceding), sum(non_null), *extremes, len(group))
    result = with_running_aggregates(
        spark.createDataFrame(records, SCHEMA),
        ["owner"],
        ["position", "id"],
        aggregates,
    )
    assert collect_by_key(result.select("id", *aggregates)) == expected


def test_running_count_excludes_tied_rows(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    result = with_running_aggregates(
        df, ["owner"], ["position"], {"count": folds.count_before()}, ties=True
    )
    assert collect_by_key(result.select("id", "count")) == {
        n: sum(o == owner and p < position for _, o, p, _ in records)
        for n, owner, position, _ in records
    }


def test_percentiles_match_nearest_rank_reference(spark, records):
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    result = exact_percentiles(
        spark.createDataFrame(records, SCHEMA),
        ["owner"],
        ["position", "id"],
        percentiles,
    )
    groups = {
        owner: sorted(p for _, o, p, _ in records if o == owner)
        for _, owner, _, _ in records
    }
    assert collect_by_key(result) == {
        owner: tuple(
            values[ceil(len(values) * percentile / 100) - 1]
            for percentile in percentiles.values()
        )
        for owner, values in groups.items()
    }


def test_as_of_aggregate_includes_events_at_or_before_probe_position(spark, records):
    probes, events = records[:150], records[150:]
    result = aggregate_as_of(
        spark.createDataFrame(probes, SCHEMA).drop("value"),
        spark.createDataFrame(events, SCHEMA),
        ["owner"],
        "position",
        {"sum": folds.sum_before(col("value"))},
        tie_breakers=["id"],
    )
    assert collect_by_key(result.select("id", "sum")) == {
        n: sum(v or 0 for _, o, p, v in events if o == owner and p <= position)
        for n, owner, position, _ in probes
    }


@pytest.mark.parametrize("page_size", [4, 1000])
def test_versioned_lookup_finds_effective_version_at_any_index_depth(spark, page_size):
    rng, owners = Random(6), [1] * 12 + [2, 2, 2, 3]
    versions = [
        (rng.choice(owners), rng.randrange(5, 40), serial, f"v{serial}")
        for serial in range(120)
    ]
    probes = [
        (n, rng.choice([*owners, 4, None]), rng.randrange(45)) for n in range(200)
    ]
    lookup = VersionedLookup(
        spark.createDataFrame(versions, ["id", "valid_from", "serial", "value"]),
        page_size,
    )
    result = lookup.attach(
        spark.createDataFrame(probes, ["n", "owner", "time"]),
        "owner",
        "time",
        "in_force",
    )
    assert collect_by_key(result.select("n", "in_force")) == {
        n: max(
            (
                version
                for version in versions
                if version[0] == owner and version[1] <= time
            ),
            default=[None],
        )[-1]
        for n, owner, time in probes
    }
