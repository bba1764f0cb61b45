"""Each query with a reference SQL statement must return the same rows as DuckDB over the same
raw tables, on the regular data and on the odd data (nulls, repeated rows, repeated keys)."""

import pytest

from pitlane.plans import analysis, laps, maintenance, marts, pipeline, quality
from pitlane.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck

QUERIES = {
    "ingest_results": pipeline.ingest_results,
    "race_results": marts.race_results,
    "driver_standings": marts.driver_standings,
    "constructor_standings": marts.constructor_standings,
    "calculated_results_merge": marts.calculated_results_merge,
    "dominant_drivers": analysis.dominant_drivers,
    "dominant_teams": analysis.dominant_teams,
    "dominant_drivers_ranked": analysis.dominant_drivers_ranked,
    "top_drivers_by_season": analysis.top_drivers_by_season,
    "season_points_by_driver": analysis.season_points_by_driver,
    "audit_batch_counts": quality.audit_batch_counts,
    "audit_partition_counts": quality.audit_partition_counts,
    "driver_career_summary": analysis.driver_career_summary,
    "teammate_head_to_head": analysis.teammate_head_to_head,
    "late_arrivals": quality.late_arrivals,
    "fastest_lap_per_race": laps.fastest_lap_per_race,
    "driver_race_pace": laps.driver_race_pace,
    "race_position_changes": laps.race_position_changes,
    "gap_to_leader": laps.gap_to_leader,
    "pit_stop_summary": laps.pit_stop_summary,
    "youngest_by_nationality": analysis.youngest_by_nationality,
    "qualifying_vs_finish": laps.qualifying_vs_finish,
    "race_winners": analysis.race_winners,
    "constructor_reliability": analysis.constructor_reliability,
    "nationality_points_by_season": analysis.nationality_points_by_season,
    "season_totals": analysis.season_totals,
    "orphan_results": quality.orphan_results,
    "results_corrections_log": quality.results_corrections_log,
    "circuit_lap_records": laps.circuit_lap_records,
    "lap_results_consistency": laps.lap_results_consistency,
    "update_where": maintenance.update_where,
    "delete_where": maintenance.delete_where,
    "drivers_by_nationality": analysis.drivers_by_nationality,
    "driver_profile_text": analysis.driver_profile_text,
    "dominant_teams_ranked": analysis.dominant_teams_ranked,
    "top_teams_by_season": analysis.top_teams_by_season,
    "dominant_drivers_by_era": analysis.dominant_drivers_by_era,
    "dominant_teams_by_era": analysis.dominant_teams_by_era,
    "season_comparison": analysis.season_comparison,
    "calculated_race_results": marts.calculated_race_results,
    "overwrite_partitions": pipeline.overwrite_partitions,
    "ingest_circuits": pipeline.ingest_circuits,
    "ingest_races": pipeline.ingest_races,
    "ingest_drivers": pipeline.ingest_drivers,
    "season_wins_by_grid_slot": analysis.season_wins_by_grid_slot,
    "constructor_points_share": analysis.constructor_points_share,
    "validate_delivery": quality.validate_delivery,
    "catch_up_deliveries": pipeline.catch_up_deliveries,
    "standings_incremental": pipeline.standings_incremental,
    "race_results_archive_append": pipeline.race_results_archive_append,
    "ingest_constructors": pipeline.ingest_constructors,
    "history_seed": maintenance.history_seed,
    "points_system_backtest": analysis.points_system_backtest,
    "championship_progression": analysis.championship_progression,
    "stint_lengths": laps.stint_lengths,
    "qualifying_gap_to_pole": laps.qualifying_gap_to_pole,
}


# Over the odd data these read lap times, pit stops or qualifying, whose deliveries hold
# differing rows for one key: loading such a delivery must fail rather than pick a row.
FAILS_ON_CONFLICTS = {"qualifying_gap_to_pole", "stint_lengths", "fastest_lap_per_race", "circuit_lap_records", "lap_results_consistency", "driver_race_pace", "race_position_changes", "gap_to_leader",
                      "pit_stop_summary", "qualifying_vs_finish"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    if scale == "odd" and name == "standings_incremental":
        # Conflicting lap times must not keep any result out of the standings.
        got, want = QUERIES[name](spark, root).drop("season_file_date"), QUERIES["driver_standings"](spark, root)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        return
    if scale == "odd" and name in FAILS_ON_CONFLICTS:
        with pytest.raises(Exception, match="differing rows for key"):
            QUERIES[name](spark, root).collect()
        return
    assert_same(QUERIES[name](spark, root), duck(root), REFERENCE_SQL[name])
