"""Tests for iterative reports against pure-Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from carparc.models.sql import MUNICIPALITY_MART
from carparc.quality.sql import OFFICIAL_COVERAGE
from carparc.reports import queries
from carparc.reports.sql import TYRE_OPTIONS
from tests.comparison import rows, fetch_sql_rows


def iterative_proportional_fit(cells, state_targets):
    def compute_marginals(values, axis):
        totals = Counter()
        for cell, value in values.items():
            totals[cell[axis]] += value
        return totals

    scale = sum(state_targets[state] for state in compute_marginals(cells, 0)) / sum(
        cells.values()
    )
    brand_targets = {
        brand: vehicles * scale
        for brand, vehicles in compute_marginals(cells, 1).items()
    }
    for axis, targets in [(1, brand_targets), (0, state_targets)] * 20:
        marginals = compute_marginals(cells, axis)
        cells = {
            cell: value * targets[cell[axis]] / marginals[cell[axis]]
            for cell, value in cells.items()
        }
    return cells


def test_calibration(spark, any_dir):
    targets = defaultdict(dict)
    cells = defaultdict(Counter)
    for month, _, uf, _, official_total, *_ in fetch_sql_rows(
        OFFICIAL_COVERAGE, any_dir
    ):
        if uf is not None and official_total > 0:
            targets[month][uf] = official_total
    for brand, _, _, uf, _, vehicles, month in fetch_sql_rows(
        MUNICIPALITY_MART, any_dir
    ):
        if uf in targets[month]:
            cells[month][uf, brand] += vehicles
    expected = {
        (month, *cell, cells[month][cell]): fitted
        for month in cells
        for cell, fitted in iterative_proportional_fit(
            cells[month], targets[month]
        ).items()
    }
    actual = rows(queries.calibrate_to_official(spark, any_dir))
    assert len(actual) == len(expected)
    assert {row[:4]: row[4] for row in actual} == pytest.approx(expected, rel=1e-9)


def test_tyre_assortment(spark, any_dir):
    groups, expected = defaultdict(list), []
    for month, uf, vehicles, sizes in fetch_sql_rows(TYRE_OPTIONS, any_dir):
        groups[month, uf].append((vehicles, set(sizes) - {None}))
    for key, uncovered in groups.items():
        total = sum(vehicles for vehicles, _ in uncovered)
        covered = 0
        for rank in range(1, 11):
            gains = Counter()
            for vehicles, sizes in uncovered:
                gains.update(dict.fromkeys(sizes, vehicles))
            if not gains:
                break
            best_size = min(gains, key=lambda size: (-gains[size], size))
            covered += gains[best_size]
            uncovered = [
                (vehicles, sizes)
                for vehicles, sizes in uncovered
                if best_size not in sizes
            ]
            expected.append(
                (*key, rank, best_size, gains[best_size], covered, covered / total)
            )
    assert Counter(rows(queries.tyre_assortment(spark, any_dir))) == Counter(expected)
