"""Overtakes, streaks, profiles and coverage against plain versions over all rows."""

import json
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from pitlane.plans import profiles
from pitlane.plans.processed import processed
from pitlane.session import new_work_dir
from pitlane.sources.archive import read_raw


def plain_passes(laps, stops):
    place, made, suffered = defaultdict(dict), Counter(), Counter()
    for race, driver, lap, position in laps:
        place[race, lap][driver] = position
    for race, lap in list(place):
        before, after = place[race, lap], place.get((race, lap + 1), {})
        free = [d for d in before if None not in (before[d], after.get(d)) and not {(race, d, lap), (race, d, lap + 1)} & stops]
        for a, b in permutations(free, 2):
            if before[a] > before[b] and after[a] < after[b]:
                made[race, a] += 1
                suffered[race, b] += 1
    return {(race, d): (made[race, d], suffered[race, d]) for race, d, *_ in laps}


def passes_of(frame):
    return {(r.race_id, r.driver_id): (r.passes_made, r.passes_suffered) for r in frame.collect()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_circuit_profile(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    race, rows = {r.race_id: r for r in processed(spark, root, "races").collect()}, defaultdict(list)
    for r in processed(spark, root, "results").collect():
        if r.race_id in race:
            rows[race[r.race_id].circuit_id].append(r)
    circuits = {r.circuit_id: r.name for r in processed(spark, root, "circuits").collect()}
    got = {r.circuit_id: r for r in profiles.circuit_profile(spark, root).collect()}
    assert {c: r.name for c, r in got.items()} == circuits
    for c, r in got.items():
        here, years = rows[c], [race[x.race_id].race_year for x in rows[c] if race[x.race_id].race_year is not None]
        wins = [x for x in here if x.position == 1]
        by = Counter(x.driver_id for x in wins if x.driver_id is not None)
        top = max(by.values(), default=0)
        assert (r.races, r.first_season, r.last_season) == (len({x.race_id for x in here}), min(years, default=None), max(years, default=None))
        assert (r.wins, r.pole_wins, r.winners, r.top_wins) == (len(wins), sum(x.grid == 1 for x in wins), len(by), top)
        assert r.top_winners == sorted(d for d, n in by.items() if n == top)
        assert r.dnf_rate == (pytest.approx(sum(x.position is None for x in here) / len(here)) if here else None)


def test_season_coverage(spark, data_dir):
    root = f"{data_dir}/odd"
    year = {r.raceId: r.year for r in read_raw(spark, root, "races").collect() if r.year is not None}
    got = {(r.race_year, r.dataset): tuple(r)[2:] for r in profiles.season_coverage(spark, root).collect()}
    assert len(got) == 4 * len(set(year.values()))
    for dataset in ("results", "qualifying", "lap_times", "pit_stops"):
        held = defaultdict(list)
        for r in read_raw(spark, root, dataset).collect():
            held[year.get(r.raceId)].append(r)
        for y, races in Counter(year.values()).items():
            rows = held[y]
            assert got[y, dataset] == (races, len({r.raceId for r in rows}), len({r.driverId for r in rows} - {None}), max((r.file_date for r in rows), default=None))


def test_race_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    target = new_work_dir(spark, "test-documents")
    documents, rows = profiles.race_documents(spark, root, target), profiles.nested_races(spark, root)
    assert documents.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(str, documents.collect())) == sorted(map(str, rows.collect()))
    results = defaultdict(list)
    for r in processed(spark, root, "results").collect():
        results[r.race_id].append(r)
    names = {r.driver_id: r.name for r in processed(spark, root, "drivers").collect()}
    lines = [json.loads(r.value) for r in spark.read.text(target).collect()]
    assert {d["race_id"] for d in lines} == {r.race_id for r in processed(spark, root, "races").collect()} and len(lines) == documents.count()
    for d in lines:
        order = sorted(results[d["race_id"]], key=lambda r: (r.position_order is None, r.position_order or 0, r.result_id))
        assert [(e["result_id"], e["driver"]) for e in d["classification"]] == [(r.result_id, names.get(r.driver_id)) for r in order]
        assert d["entries"] == len(order) and all(len(e) == 9 for e in d["classification"])
