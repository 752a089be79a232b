"""Distributed window operators must match brute-force results when a group spans many partitions."""

import random

import pytest
from pyspark.sql.functions import col, desc

from rosterlake.operators.ordering import (
    with_comparison_counts,
    with_positions,
    with_running_totals,
)
from tests.helpers import bag, make_df

DDL = "id int, team string, value int"


@pytest.fixture
def rows(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    skewed_keys = ["hot"] * 12 + [None] * 5 + list("abcdef")
    return [
        (n, rng.choice(skewed_keys), rng.choice([0, 0, 0, 0, 1, 2, -3]))
        for n in range(600)
    ]


def get_team_rows(rows, row):
    return [other for other in rows if other[1] == row[1]]


def test_positions(rows):
    expected = []
    for row in rows:
        sorted_rows = sorted(
            get_team_rows(rows, row), key=lambda other: (-other[2], other[0])
        )
        expected.append((*row, sorted_rows.index(row) + 1, len(sorted_rows)))
    assert bag(
        with_positions(make_df(rows, DDL), ["team"], [desc("value"), "id"])
    ) == bag(expected)


def test_running_totals(rows):
    expected = []
    for row in rows:
        team_rows = get_team_rows(rows, row)
        running_total = sum(value for row_id, _, value in team_rows if row_id <= row[0])
        expected.append((*row, running_total, sum(value for _, _, value in team_rows)))
    totals = with_running_totals(
        make_df(rows, DDL), ["team"], ["id"], {"sum": col("value")}
    )
    assert bag(totals) == bag(expected)


@pytest.mark.parametrize("group", [["team"], []])
def test_comparison_counts_with_many_ties(rows, group):
    expected = []
    for row in rows:
        diffs = [
            other[2] - row[2] for other in (get_team_rows(rows, row) if group else rows)
        ]
        lower_count = sum(diff < 0 for diff in diffs)
        higher_count = sum(diff > 0 for diff in diffs)
        others_total = sum(diffs) + row[2] * (len(diffs) - 1)
        expected.append(
            (*row, lower_count, diffs.count(0) - 1, higher_count, others_total)
        )
    assert bag(with_comparison_counts(make_df(rows, DDL), group, "value")) == bag(
        expected
    )


def test_positions_with_empty_input():
    assert with_positions(make_df([], DDL), ["team"], ["id"]).isEmpty()
