"""Approximate percentiles: every value must sit at an allowed rank of the
group's sorted values (rank error at most 1% of the group plus one)."""

from __future__ import annotations

import pytest

from storefront.operators.schedule import parsed_clock_times, report_input, with_weekly_seconds
from storefront.plans import reports
from storefront.sources import tables

AREA = ("state", "city", "postal_code")


def _groups(rows, value_cols):
    groups = {}
    for r in rows:
        g = groups.setdefault(tuple(r[k] for k in AREA), {c: [] for c in value_cols})
        for c in value_cols:
            g[c].append(r[c])
    return {k: {c: sorted(v) for c, v in g.items()} for k, g in groups.items()}


def _within_rank(values, got, p):
    n = len(values)
    target = p / 100 * (n - 1)
    return any(v == got and abs(r - target) <= 0.01 * n + 1 for r, v in enumerate(values))


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_approx_hours_percentiles_rank_error(spark, request, folder_fixture):
    b = tables.businesses(spark, request.getfixturevalue(folder_fixture))
    rows = with_weekly_seconds(report_input(b)).select(*AREA, "open_seconds", "closed_seconds").collect()
    groups = _groups(rows, ("open_seconds", "closed_seconds"))
    got = reports.approx_hours_percentiles(b).collect()
    assert len(got) == len(groups)
    for r in got:
        g = groups[tuple(r[k] for k in AREA)]
        assert _within_rank(g["open_seconds"], r.open_p50, 50) and _within_rank(g["open_seconds"], r.open_p95, 95)
        assert _within_rank(g["closed_seconds"], r.close_p50, 50) and _within_rank(g["closed_seconds"], r.close_p95, 95)


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_approx_clock_percentiles_rank_error(spark, request, folder_fixture):
    b = tables.businesses(spark, request.getfixturevalue(folder_fixture))
    rows = parsed_clock_times(report_input(b)).collect()
    groups = _groups(rows, ("open_clock_seconds", "close_clock_seconds"))
    got = reports.approx_clock_time_percentiles(b).collect()
    assert len(got) == len(groups)
    for r in got:
        g = groups[tuple(r[k] for k in AREA)]
        assert _within_rank(g["open_clock_seconds"], r.open_p50, 50)
        assert _within_rank(g["open_clock_seconds"], r.open_p95, 95)
        assert _within_rank(g["close_clock_seconds"], r.close_p50, 50)
        assert _within_rank(g["close_clock_seconds"], r.close_p95, 95)
