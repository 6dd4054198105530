"""Nearest open businesses and duplicate listings against comparing all pairs."""

from __future__ import annotations

import math
import random

import pytest

from storefront.plans import nearby


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


PLACE = "business_id string, latitude double, longitude double"


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_equals_comparing_all(spark, seed):
    draw = random.Random(seed)
    centres = [(draw.uniform(-89, 89), draw.uniform(-180, 180)) for _ in range(6)] + [(0.0, 179.9999), (90.0, 0.0)]

    def rows(n, ids):
        found = []
        for _ in range(n):
            lat, lon = draw.choice(centres)
            spread = draw.choice([0, 1e-5, 0.01, 3])
            lat, lon = max(-90.0, min(90.0, lat + draw.gauss(0, spread))), (lon + draw.gauss(0, spread) + 180) % 360 - 180
            found.append((f"b{draw.randrange(ids)}", lat, lon))
        return found

    closed, opened = rows(120, 60), rows(150, 60)
    closed += closed[:5]
    found = nearby.nearest(spark.createDataFrame(closed, PLACE), spark.createDataFrame(opened, PLACE)).collect()
    best = sorted((b, min(km(p, q) for i, *q in opened if i != b)) for b, *p in closed)
    assert [row.business_id for row in sorted(found, key=lambda r: (r.business_id, r.distance_km))] == [b for b, _ in best]
    for row, (_, distance) in zip(sorted(found, key=lambda r: (r.business_id, r.distance_km)), best, strict=True):
        assert row.distance_km == pytest.approx(distance, abs=1e-6) and row.nearest_id != row.business_id


def test_nothing_else_is_open(spark):
    one, none = spark.createDataFrame([("a", 1.0, 2.0)], PLACE), spark.createDataFrame([], PLACE)
    assert list(map(tuple, nearby.nearest(one, one).collect())) == [("a", None, None)]
    assert list(map(tuple, nearby.nearest(one, none).collect())) == [("a", None, None)]
    assert nearby.nearest(none, one).collect() == []


def test_ties_go_to_the_smallest_id(spark):
    shared = spark.createDataFrame([(name, 5.0, 5.0) for name in "cbad"], PLACE)
    found = dict((a, b) for a, b, _ in nearby.nearest(shared, shared).collect())
    assert found == {"a": "b", "b": "a", "c": "a", "d": "a"}


def test_duplicates_equal_comparing_all(spark):
    draw = random.Random(5)
    centres = [(52.1, 4.3), (0.0, 180.0), (0.0, -179.9999), (-89.9995, 10.0), (70.0027, 20.0)]
    names = ["", "a", "Ab", " Café Été ", "café ete", "The Long Name Diner", "Diner", "Pho 99"]
    rows = []
    for k in range(260):
        lat, lon = draw.choice(centres)
        name = list(draw.choice(names))
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            at = draw.randrange(len(name) + 1)
            name[at : at + draw.randrange(2)] = draw.choice(["", "x", "É"])
        step = draw.choice([0, 0.001, 0.004])
        rows.append((f"{k:03d}", "".join(name), max(-90.0, lat + draw.uniform(-step, step)), lon + draw.uniform(-step, step)))
    rows += [("900", None, 52.1, 4.3), ("901", "Diner", None, 4.3), ("902", "Diner", 52.1, None)]
    found = nearby.duplicate_listings(spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")).collect()
    tidy = [(i, name.strip(" ").lower(), (lat, lon)) for i, name, lat, lon in rows if None not in (name, lat, lon)]
    want = {(a, b): (edits(m, n), km(p, q)) for a, m, p in tidy for b, n, q in tidy if a < b and km(p, q) <= 0.3 and edits(m, n) <= 2}
    assert len(want) > 100 and {(r.business_id, r.other_id): r.name_edits for r in found} == {pair: n for pair, (n, _) in want.items()}
    assert len(found) == len(want)
    assert all(r.distance_km == pytest.approx(want[r.business_id, r.other_id][1], abs=1e-6) for r in found)
