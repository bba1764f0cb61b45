"""Reference SQL (DuckDB dialect) stating what the main queries return, over the raw archive
tables registered as views under their own names. Tests compare each query with its statement.

Differences from Spark that these statements account for: DuckDB arrays start at 1, float to
int casts round (so truncation is explicit), integer sums widen (so they are cast to BIGINT),
and ranks are BIGINT (cast to INT).
"""

# Cleaned rows of each delivery (lowest result id per race and driver) and the processed
# results table (newest delivery per result key).
_RESULTS_CTES = """
kept_results AS (
  SELECT * FROM raw_results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId,
      driverId DESC NULLS LAST, constructorId DESC NULLS LAST, number DESC NULLS LAST, grid DESC NULLS LAST, position DESC NULLS LAST,
      positionText DESC NULLS LAST, positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST, time DESC NULLS LAST,
      milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST, rank DESC NULLS LAST, fastestLapTime DESC NULLS LAST, fastestLapSpeed DESC NULLS LAST,
      statusId DESC NULLS LAST) = 1),
written AS (
  SELECT * FROM kept_results
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId, file_date ORDER BY
      driverId DESC NULLS LAST, constructorId DESC NULLS LAST, number DESC NULLS LAST, grid DESC NULLS LAST, position DESC NULLS LAST,
      positionText DESC NULLS LAST, positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST, time DESC NULLS LAST,
      milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST, rank DESC NULLS LAST, fastestLapTime DESC NULLS LAST, fastestLapSpeed DESC NULLS LAST,
      statusId DESC NULLS LAST) = 1),
results AS (
  SELECT * FROM written QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1),
races AS (
  SELECT raceId, year AS race_year, name AS race_name, circuitId,
         try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_ts
  FROM raw_races),
drivers AS (
  SELECT driverId, name.forename || ' ' || name.surname AS driver_name, number, nationality, dob, driverRef, code
  FROM raw_drivers)
"""

_MART_CTES = _RESULTS_CTES + """,
batch AS (
  SELECT k.raceId AS race_id, r.race_year, r.race_name, r.race_ts AS race_date, c.location AS circuit_location,
         d.driver_name, d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team,
         k.grid, k.fastestLap AS fastest_lap, k.time AS race_time, k.points, k.position, k.file_date
  FROM written k
  JOIN races r ON k.raceId = r.raceId
  JOIN raw_circuits c ON r.circuitId = c.circuitId
  JOIN drivers d ON k.driverId = d.driverId
  JOIN raw_constructors co ON k.constructorId = co.constructorId),
race_results AS (
  SELECT * FROM batch
  QUALIFY driver_name IS NULL OR file_date = max(file_date) OVER (PARTITION BY driver_name, race_id)),
calc_batch AS (
  SELECT r.race_year, co.name AS team_name, k.driverId AS driver_id, d.driver_name, k.raceId AS race_id,
         k.position, CAST(trunc(k.points) AS INTEGER) AS points, CAST(11 - k.position AS INTEGER) AS calculated_points,
         k.file_date
  FROM written k
  JOIN drivers d ON k.driverId = d.driverId
  JOIN raw_constructors co ON k.constructorId = co.constructorId
  JOIN races r ON k.raceId = r.raceId
  WHERE k.position <= 10),
calc AS (
  SELECT arg_min_null(race_year, file_date) AS race_year, arg_min_null(team_name, file_date) AS team_name, driver_id,
         arg_min_null(driver_name, file_date) AS driver_name, race_id, arg_max_null(position, file_date) AS position,
         arg_max_null(points, file_date) AS points, arg_max_null(calculated_points, file_date) AS calculated_points,
         count(DISTINCT file_date) > 1 AS updated
  FROM calc_batch GROUP BY driver_id, race_id)
"""

_LAP_CTES = """
laps AS (
  SELECT DISTINCT ON (raceId, driverId, lap) raceId AS race_id, driverId AS driver_id, lap, position, time,
         milliseconds, file_date
  FROM raw_lap_times ORDER BY raceId, driverId, lap, file_date DESC)
"""

PROCESSED_RESULTS_SQL = "WITH " + _RESULTS_CTES + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
       position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
       file_date
FROM results"""

RACE_RESULTS_SQL = "WITH " + _MART_CTES + "SELECT * FROM race_results"

DRIVER_STANDINGS_SQL = "WITH " + _MART_CTES + """,
agg AS (
  SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM agg"""

CONSTRUCTOR_STANDINGS_SQL = "WITH " + _MART_CTES + """,
agg AS (
  SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM agg"""

CALCULATED_RESULTS_MERGE_SQL = "WITH " + _MART_CTES + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points FROM calc"""

DOMINANT_DRIVERS_SQL = "WITH " + _MART_CTES + """
SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC"""

DOMINANT_TEAMS_SQL = "WITH " + _MART_CTES + """
SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC"""

DOMINANT_DRIVERS_RANKED_SQL = "WITH " + _MART_CTES + """,
dom AS (
  SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
         avg(calculated_points) AS avg_points
  FROM calc GROUP BY driver_name HAVING count(*) >= 50)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM dom"""

TOP_DRIVERS_BY_SEASON_SQL = "WITH " + _MART_CTES + """,
dom AS (
  SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS driver_rank
  FROM calc GROUP BY driver_name HAVING count(*) >= 50)
SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE driver_name IN (SELECT driver_name FROM dom WHERE driver_rank <= 10)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC"""

SEASON_POINTS_BY_DRIVER_SQL = "WITH " + _MART_CTES + """,
agg AS (
  SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
         count(DISTINCT race_name) AS number_of_races
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS rank FROM agg"""

AUDIT_BATCH_COUNTS_SQL = "WITH " + _RESULTS_CTES + """
SELECT file_date, count(*) AS rows FROM results GROUP BY file_date ORDER BY file_date"""

AUDIT_PARTITION_COUNTS_SQL = "WITH " + _RESULTS_CTES + """
SELECT raceId AS race_id, count(*) AS rows FROM results GROUP BY raceId ORDER BY race_id DESC"""

DRIVER_CAREER_SUMMARY_SQL = "WITH " + _RESULTS_CTES + """
SELECT r.driverId AS driver_id, d.driver_name AS name, count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE grid = 1) AS poles, coalesce(sum(CAST(points AS DOUBLE)), 0) AS points,
       count(*) FILTER (WHERE position IS NULL) AS dnfs, min(ra.race_year) AS first_season,
       max(ra.race_year) AS last_season
FROM results r JOIN races ra ON r.raceId = ra.raceId LEFT JOIN drivers d ON r.driverId = d.driverId
WHERE r.driverId IS NOT NULL GROUP BY r.driverId, d.driver_name"""

TEAMMATE_HEAD_TO_HEAD_SQL = "WITH " + _RESULTS_CTES + """,
cls AS (
  SELECT ra.race_year, r.raceId, r.constructorId, r.driverId, min(r.position) AS position
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.constructorId IS NOT NULL AND r.driverId IS NOT NULL AND r.position IS NOT NULL GROUP BY ALL)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_id, b.driverId AS teammate_id,
       count(*) AS races, count(*) FILTER (WHERE a.position < b.position) AS ahead
FROM cls a JOIN cls b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId
GROUP BY ALL"""

LATE_ARRIVALS_SQL = """
WITH facts AS (
  SELECT 'results' AS dataset, raceId, file_date FROM raw_results
  UNION ALL SELECT 'pit_stops', raceId, file_date FROM raw_pit_stops
  UNION ALL SELECT 'lap_times', raceId, file_date FROM raw_lap_times
  UNION ALL SELECT 'qualifying', raceId, file_date FROM raw_qualifying),
firsts AS (SELECT dataset, raceId, min(file_date) AS first_date FROM facts GROUP BY ALL)
SELECT f.dataset, f.file_date, count(*) AS late_rows, count(DISTINCT f.raceId) AS late_races
FROM facts f JOIN firsts USING (dataset, raceId) WHERE f.file_date > first_date GROUP BY ALL"""

FASTEST_LAP_PER_RACE_SQL = "WITH " + _LAP_CTES + """,
best AS (SELECT race_id, min(milliseconds) AS best_ms FROM laps GROUP BY race_id)
SELECT l.race_id, l.driver_id, min(l.lap) AS lap, b.best_ms, arg_min_null(l.time, l.lap) AS lap_time
FROM laps l JOIN best b ON l.race_id = b.race_id AND l.milliseconds = b.best_ms GROUP BY l.race_id, l.driver_id, b.best_ms"""

DRIVER_RACE_PACE_SQL = "WITH " + _LAP_CTES + """
SELECT race_id, driver_id, count(*) AS laps, count(milliseconds) AS timed_laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, quantile_cont(milliseconds, 0.5) AS median_ms
FROM laps GROUP BY race_id, driver_id"""

RACE_POSITION_CHANGES_SQL = "WITH " + _LAP_CTES + """,
per AS (
  SELECT race_id, driver_id, max(position) FILTER (WHERE lap = 1) AS first_position, max(lap) AS last_lap,
         count(*) FILTER (WHERE position = 1) AS laps_led
  FROM laps GROUP BY race_id, driver_id)
SELECT p.race_id, p.driver_id, p.first_position, p.last_lap, l.position AS last_position,
       p.first_position - l.position AS places_gained, p.laps_led
FROM per p JOIN laps l ON l.race_id = p.race_id AND l.driver_id = p.driver_id AND l.lap = p.last_lap"""

GAP_TO_LEADER_SQL = "WITH " + _LAP_CTES + """,
run AS (
  SELECT race_id, driver_id, lap,
         sum(milliseconds) OVER w AS ms, count(milliseconds) FILTER (WHERE lap >= 1) OVER w AS good
  FROM laps WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS UNBOUNDED PRECEDING)),
el AS (SELECT race_id, driver_id, lap, CASE WHEN good = lap THEN CAST(ms AS BIGINT) END AS elapsed_ms FROM run)
SELECT race_id, driver_id, lap, elapsed_ms, min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM el"""

PIT_STOP_SUMMARY_SQL = """
WITH stops AS (
  SELECT DISTINCT ON (raceId, driverId, stop) raceId, driverId, stop, lap, milliseconds
  FROM raw_pit_stops ORDER BY raceId, driverId, stop, file_date DESC)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS shortest_ms, max(milliseconds) AS longest_ms, max(lap) AS last_lap
FROM stops GROUP BY ALL"""

YOUNGEST_BY_NATIONALITY_SQL = """
SELECT driverId AS driver_id, nationality, name.forename || ' ' || name.surname AS name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM raw_drivers"""

QUALIFYING_VS_FINISH_SQL = "WITH " + _RESULTS_CTES + """,
q AS (
  SELECT DISTINCT ON (qualifyId, raceId) qualifyId, raceId, driverId, position
  FROM raw_qualifying ORDER BY qualifyId, raceId, file_date DESC),
qf AS (SELECT raceId, driverId, arg_min_null(position, qualifyId) AS qualifying_position FROM q GROUP BY ALL)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, qf.qualifying_position, r.grid,
       r.position, CASE WHEN r.position IS NOT NULL AND r.grid <> 0 THEN r.grid - r.position END AS places_gained
FROM results r LEFT JOIN qf ON r.raceId = qf.raceId AND r.driverId = qf.driverId"""

REFERENCE_SQL = {
    "ingest_results": PROCESSED_RESULTS_SQL,
    "race_results": RACE_RESULTS_SQL,
    "driver_standings": DRIVER_STANDINGS_SQL,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SQL,
    "calculated_results_merge": CALCULATED_RESULTS_MERGE_SQL,
    "dominant_drivers": DOMINANT_DRIVERS_SQL,
    "dominant_teams": DOMINANT_TEAMS_SQL,
    "dominant_drivers_ranked": DOMINANT_DRIVERS_RANKED_SQL,
    "top_drivers_by_season": TOP_DRIVERS_BY_SEASON_SQL,
    "season_points_by_driver": SEASON_POINTS_BY_DRIVER_SQL,
    "audit_batch_counts": AUDIT_BATCH_COUNTS_SQL,
    "audit_partition_counts": AUDIT_PARTITION_COUNTS_SQL,
    "driver_career_summary": DRIVER_CAREER_SUMMARY_SQL,
    "teammate_head_to_head": TEAMMATE_HEAD_TO_HEAD_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE_SQL,
    "driver_race_pace": DRIVER_RACE_PACE_SQL,
    "race_position_changes": RACE_POSITION_CHANGES_SQL,
    "gap_to_leader": GAP_TO_LEADER_SQL,
    "pit_stop_summary": PIT_STOP_SUMMARY_SQL,
    "youngest_by_nationality": YOUNGEST_BY_NATIONALITY_SQL,
    "qualifying_vs_finish": QUALIFYING_VS_FINISH_SQL,
}

# ---------------------------------------------------------------- further statements

_DIM_CTES = """
races_p AS (SELECT raceId AS race_id, year AS race_year, name AS race_name, circuitId AS circuit_id FROM raw_races),
drivers_p AS (SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name, nationality, dob,
                     driverRef AS driver_ref, code FROM raw_drivers)
"""

RACE_WINNERS_SQL = "WITH " + _RESULTS_CTES + "," + _DIM_CTES + """
SELECT r.raceId AS race_id, ra.race_year, ra.race_name, r.driverId AS driver_id, d.driver_name, co.name AS team,
       r.time AS winning_time
FROM results r LEFT JOIN races_p ra ON r.raceId = ra.race_id LEFT JOIN drivers_p d ON r.driverId = d.driver_id
LEFT JOIN raw_constructors co ON r.constructorId = co.constructorId
WHERE r.position = 1"""

CONSTRUCTOR_RELIABILITY_SQL = "WITH " + _RESULTS_CTES + "," + _DIM_CTES + """
SELECT ra.race_year, r.constructorId AS constructor_id, any_value(co.name) AS team, count(*) AS entries,
       count(*) FILTER (WHERE r.position IS NULL) AS dnfs,
       CAST(count(*) FILTER (WHERE r.position IS NULL) AS DOUBLE) / count(*) AS dnf_rate
FROM results r JOIN races_p ra ON r.raceId = ra.race_id
LEFT JOIN raw_constructors co ON r.constructorId = co.constructorId
GROUP BY ra.race_year, r.constructorId"""

NATIONALITY_POINTS_BY_SEASON_SQL = "WITH " + _MART_CTES + """
SELECT race_year, driver_nationality, sum(CAST(points AS DOUBLE)) AS points,
       count(DISTINCT driver_name) AS drivers, count(*) FILTER (WHERE position = 1) AS wins
FROM race_results GROUP BY ALL"""

SEASON_TOTALS_SQL = "WITH " + _MART_CTES + """
SELECT CAST(2020 AS INTEGER) AS season, count(*) AS rows, count(race_name) AS named_rows,
       count(DISTINCT race_name) AS distinct_races, sum(CAST(points AS DOUBLE)) AS total_points,
       max(race_date) AS latest_race_date
FROM race_results WHERE race_year = 2020"""

ORPHAN_RESULTS_SQL = "WITH " + _RESULTS_CTES + """,
flags AS (
  SELECT r.resultId AS result_id, r.raceId AS race_id,
         ra.raceId IS NULL AS unknown_race, d.driverId IS NULL AS unknown_driver,
         co.constructorId IS NULL AS unknown_constructor,
         ra.raceId IS NOT NULL AND c.circuitId IS NULL AS race_without_circuit
  FROM results r LEFT JOIN raw_races ra ON r.raceId = ra.raceId
  LEFT JOIN raw_circuits c ON ra.circuitId = c.circuitId
  LEFT JOIN raw_drivers d ON r.driverId = d.driverId
  LEFT JOIN raw_constructors co ON r.constructorId = co.constructorId)
SELECT * FROM flags WHERE unknown_race OR unknown_driver OR unknown_constructor OR race_without_circuit"""

RESULTS_CORRECTIONS_LOG_SQL = "WITH " + _RESULTS_CTES + """,
seq AS (
  SELECT resultId AS result_id, raceId AS race_id, file_date, points, position, grid,
         lag(file_date) OVER w AS prev_file_date, lag(points) OVER w AS prev_points,
         lag(position) OVER w AS prev_position, lag(grid) OVER w AS prev_grid,
         row(driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time,
             milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId) AS v,
         lag(row(driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time,
                 milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId)) OVER w AS pv
  FROM written WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date))
SELECT result_id, race_id, file_date, prev_file_date, prev_points, points, prev_position, position, prev_grid, grid
FROM seq WHERE prev_file_date IS NOT NULL AND v IS DISTINCT FROM pv"""

CIRCUIT_LAP_RECORDS_SQL = "WITH " + _LAP_CTES + """,
j AS (SELECT l.*, r.circuitId AS circuit_id, r.year AS race_year FROM laps l JOIN raw_races r ON l.race_id = r.raceId
      WHERE l.milliseconds IS NOT NULL)
SELECT circuit_id, race_id, race_year, driver_id, lap, milliseconds AS record_ms FROM j
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY circuit_id)"""

LAP_RESULTS_CONSISTENCY_SQL = "WITH " + _RESULTS_CTES + "," + _LAP_CTES + """,
per AS (SELECT race_id, driver_id, count(*) AS lap_rows, count(milliseconds) AS timed, sum(milliseconds) AS ms
        FROM laps GROUP BY ALL)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.laps,
       coalesce(p.lap_rows, 0) AS lap_rows, r.milliseconds,
       CASE WHEN p.timed = p.lap_rows THEN CAST(p.ms AS BIGINT) END AS lap_ms,
       r.laps = coalesce(p.lap_rows, 0) AS laps_match,
       r.milliseconds = CASE WHEN p.timed = p.lap_rows THEN CAST(p.ms AS BIGINT) END AS time_match
FROM results r JOIN raw_races ra ON r.raceId = ra.raceId
LEFT JOIN per p ON r.raceId = p.race_id AND r.driverId = p.driver_id
WHERE ra.year >= 1996 AND r.driverId IS NOT NULL"""

UPDATE_WHERE_SQL = "WITH " + _RESULTS_CTES + """
SELECT resultId AS result_id, raceId AS race_id, position,
       CASE WHEN position <= 10 THEN CAST(21 - position AS FLOAT) ELSE points END AS points
FROM results"""

DELETE_WHERE_SQL = "WITH " + _RESULTS_CTES + """
SELECT resultId AS result_id, raceId AS race_id, position, points FROM results WHERE position IS NULL OR position <= 10"""

DRIVERS_BY_NATIONALITY_SQL = """
SELECT nationality, count(*) AS drivers FROM raw_drivers GROUP BY nationality HAVING count(*) > 0
ORDER BY nationality NULLS FIRST"""

CIRCUITS_WITHOUT_RACES_SQL = """
SELECT c.circuitId AS circuit_id, c.name,
       EXISTS (SELECT 1 FROM raw_races r WHERE r.year = 2019 AND r.circuitId = c.circuitId) AS hosted
FROM raw_circuits c"""

CIRCUITS_RACES_JOIN_SQL = """
WITH r AS (SELECT raceId, name, circuitId FROM raw_races WHERE year = 2019)
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, c.location, r.raceId AS race_id, r.name AS race_name,
       r.circuitId AS race_circuit_id,
       CASE WHEN c.circuitId IS NOT NULL AND r.raceId IS NOT NULL THEN 'both'
            WHEN c.circuitId IS NOT NULL THEN 'circuit_only' ELSE 'race_only' END AS join_side
FROM raw_circuits c FULL JOIN r ON c.circuitId = r.circuitId"""

DRIVER_PROFILE_TEXT_SQL = """
WITH d AS (SELECT driverId, driverRef, code, name.forename || ' ' || name.surname AS name, dob FROM raw_drivers)
SELECT driverId AS driver_id, driverRef || '-' || code AS ref_code,
       string_split(name, ' ')[1] AS first_token,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS second_token,
       strftime(dob, '%d-%m-%Y') AS dob_text, (SELECT max(dob) FROM raw_drivers) AS latest_dob
FROM d"""

DOMINANT_TEAMS_RANKED_SQL = "WITH " + _MART_CTES + """,
dom AS (
  SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
         avg(calculated_points) AS avg_points
  FROM calc GROUP BY team_name HAVING count(*) >= 100)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM dom"""

TOP_TEAMS_BY_SEASON_SQL = "WITH " + _MART_CTES + """,
dom AS (
  SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS team_rank
  FROM calc GROUP BY team_name HAVING count(*) >= 100)
SELECT race_year, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE team_name IN (SELECT team_name FROM dom WHERE team_rank <= 5)
GROUP BY race_year, team_name"""

DOMINANT_DRIVERS_BY_ERA_SQL = "WITH " + _MART_CTES + """
SELECT '2011-2020' AS era, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE race_year BETWEEN 2011 AND 2020 GROUP BY driver_name HAVING count(*) >= 50
UNION ALL
SELECT '2001-2010', driver_name, count(*), CAST(sum(calculated_points) AS BIGINT), avg(calculated_points)
FROM calc WHERE race_year BETWEEN 2001 AND 2010 GROUP BY driver_name HAVING count(*) >= 50"""

DOMINANT_TEAMS_BY_ERA_SQL = "WITH " + _MART_CTES + """
SELECT '2011-2020' AS era, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE race_year BETWEEN 2011 AND 2020 GROUP BY team_name HAVING count(*) >= 100
UNION ALL
SELECT '2001-2011', team_name, count(*), CAST(sum(calculated_points) AS BIGINT), avg(calculated_points)
FROM calc WHERE race_year BETWEEN 2001 AND 2011 GROUP BY team_name HAVING count(*) >= 100"""

SEASON_COMPARISON_SQL = "WITH " + _MART_CTES + """,
agg AS (
  SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL),
st AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rnk
       FROM agg),
a AS (SELECT driver_name, sum(total_points) AS points_a, min(rnk) AS rank_a FROM st
      WHERE race_year = 2018 AND driver_name IS NOT NULL GROUP BY driver_name),
b AS (SELECT driver_name, sum(total_points) AS points_b, min(rnk) AS rank_b FROM st
      WHERE race_year = 2020 AND driver_name IS NOT NULL GROUP BY driver_name)
SELECT coalesce(a.driver_name, b.driver_name) AS driver_name,
       CASE WHEN a.driver_name IS NOT NULL AND b.driver_name IS NOT NULL THEN 'stayed'
            WHEN a.driver_name IS NOT NULL THEN 'left' ELSE 'joined' END AS status,
       points_a, rank_a, points_b, rank_b
FROM a FULL JOIN b ON a.driver_name = b.driver_name"""

CALCULATED_RACE_RESULTS_SQL = "WITH " + _MART_CTES + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points
FROM calc_batch WHERE file_date = '2021-03-21'"""

OVERWRITE_PARTITIONS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position,
       points, file_date
FROM raw_results QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)"""

CIRCUITS_INGEST_SQL = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, '2021-03-21' AS file_date
FROM raw_circuits"""

RACES_INGEST_SQL = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       '2021-03-21' AS file_date
FROM raw_races"""

DRIVERS_INGEST_SQL = """
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name,
       dob, nationality, '2021-03-21' AS file_date
FROM raw_drivers"""

LAP_TIMES_INGEST_SQL = "WITH " + _LAP_CTES + "SELECT * FROM laps"

REFERENCE_SQL.update({
    "race_winners": RACE_WINNERS_SQL,
    "constructor_reliability": CONSTRUCTOR_RELIABILITY_SQL,
    "nationality_points_by_season": NATIONALITY_POINTS_BY_SEASON_SQL,
    "season_totals": SEASON_TOTALS_SQL,
    "orphan_results": ORPHAN_RESULTS_SQL,
    "results_corrections_log": RESULTS_CORRECTIONS_LOG_SQL,
    "circuit_lap_records": CIRCUIT_LAP_RECORDS_SQL,
    "lap_results_consistency": LAP_RESULTS_CONSISTENCY_SQL,
    "update_where": UPDATE_WHERE_SQL,
    "delete_where": DELETE_WHERE_SQL,
    "drivers_by_nationality": DRIVERS_BY_NATIONALITY_SQL,
    "driver_profile_text": DRIVER_PROFILE_TEXT_SQL,
    "dominant_teams_ranked": DOMINANT_TEAMS_RANKED_SQL,
    "top_teams_by_season": TOP_TEAMS_BY_SEASON_SQL,
    "dominant_drivers_by_era": DOMINANT_DRIVERS_BY_ERA_SQL,
    "dominant_teams_by_era": DOMINANT_TEAMS_BY_ERA_SQL,
    "season_comparison": SEASON_COMPARISON_SQL,
    "calculated_race_results": CALCULATED_RACE_RESULTS_SQL,
    "overwrite_partitions": OVERWRITE_PARTITIONS_SQL,
    "ingest_circuits": CIRCUITS_INGEST_SQL,
    "ingest_races": RACES_INGEST_SQL,
    "ingest_drivers": DRIVERS_INGEST_SQL,
})

SEASON_WINS_BY_GRID_SLOT_SQL = "WITH " + _RESULTS_CTES + """
SELECT ra.race_year, r.grid, count(*) AS starts, count(*) FILTER (WHERE r.position = 1) AS wins,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
       CAST(count(*) FILTER (WHERE r.position = 1) AS DOUBLE) / count(*) AS win_rate
FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.race_year, r.grid"""

CONSTRUCTOR_POINTS_SHARE_SQL = "WITH " + _RESULTS_CTES + """,
t AS (SELECT ra.race_year, r.constructorId AS constructor_id, coalesce(sum(CAST(r.points AS DOUBLE)), 0) AS points,
             count(*) AS entries
      FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ALL)
SELECT race_year, constructor_id, points, entries,
       CASE WHEN sum(points) OVER (PARTITION BY race_year) > 0 THEN points / sum(points) OVER (PARTITION BY race_year) END
         AS points_share,
       CAST(entries AS DOUBLE) / sum(entries) OVER (PARTITION BY race_year) AS entry_share
FROM t"""

REFERENCE_SQL.update({
    "season_wins_by_grid_slot": SEASON_WINS_BY_GRID_SLOT_SQL,
    "constructor_points_share": CONSTRUCTOR_POINTS_SHARE_SQL,
})

# Delivery validation: one statement per fact dataset, one row per (row, failed rule).
_VALIDATION = {
    # dataset: (raw table, columns, key columns that must be present, merge key, checked references)
    "results": ("raw_results", ["resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
                                "positionText", "positionOrder", "points", "laps", "time", "milliseconds",
                                "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId", "file_date"],
                ["resultId", "raceId", "driverId"], ["resultId", "raceId"], ["raceId", "driverId", "constructorId"]),
    "pit_stops": ("raw_pit_stops", ["raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds",
                                    "file_date"],
                  ["raceId", "driverId", "stop"], ["raceId", "driverId", "stop"], ["raceId", "driverId"]),
    "lap_times": ("raw_lap_times", ["raceId", "driverId", "lap", "position", "time", "milliseconds", "file_date"],
                  ["raceId", "driverId", "lap"], ["raceId", "driverId", "lap"], ["raceId", "driverId"]),
    "qualifying": ("raw_qualifying", ["qualifyId", "raceId", "driverId", "constructorId", "number", "position",
                                      "q1", "q2", "q3", "file_date"],
                   ["qualifyId", "raceId", "driverId"], ["qualifyId", "raceId"],
                   ["raceId", "driverId", "constructorId"]),
}
_DIMENSION_OF = {"raceId": ("raw_races", "unknown_race"), "driverId": ("raw_drivers", "unknown_driver"),
                 "constructorId": ("raw_constructors", "unknown_constructor")}


def _validation_sql(dataset: str, file_date: str) -> str:
    table, cols, required, key, refs = _VALIDATION[dataset]
    key_text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in key)
    pick = f"SELECT '{file_date}' AS file_date, '{dataset}' AS dataset, {key_text} AS row_key"
    parts = [f"{pick}, 'null_key' AS rule FROM d WHERE " + " OR ".join(f"{c} IS NULL" for c in required)]
    for c in refs:
        dim, rule = _DIMENSION_OF[c]
        parts.append(f"{pick}, '{rule}' FROM d WHERE {c} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {dim} x WHERE x.{c} = d.{c})")
    all_cols = ", ".join(cols)
    parts.append(f"{pick}, 'repeated_row' FROM (SELECT *, row_number() OVER (PARTITION BY {all_cols}) AS copy FROM d) d "
                 "WHERE copy > 1")
    key_cols = ", ".join(key)
    match = " AND ".join(f"d.{c} IS NOT DISTINCT FROM k.{c}" for c in key)
    parts.append(f"{pick}, 'conflicting_key' FROM d WHERE EXISTS (SELECT 1 FROM (SELECT {key_cols} FROM d "
                 f"GROUP BY {key_cols} HAVING count(DISTINCT row({all_cols})) > 1) k WHERE {match})")
    return f"(WITH d AS (SELECT * FROM {table} WHERE file_date = '{file_date}')\n" + "\nUNION ALL\n".join(parts) + ")"


VALIDATE_DELIVERY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM {_validation_sql(d, '2021-03-21')}" for d in ("results", "pit_stops", "lap_times", "qualifying"))

REFERENCE_SQL["validate_delivery"] = VALIDATE_DELIVERY_SQL

CATCH_UP_DELIVERIES_SQL = """
WITH dates AS (
  SELECT file_date FROM raw_results UNION SELECT file_date FROM raw_lap_times
  UNION SELECT file_date FROM raw_pit_stops UNION SELECT file_date FROM raw_qualifying),
r AS (SELECT file_date, count(*) AS n FROM raw_results GROUP BY ALL),
l AS (SELECT file_date, count(*) AS n FROM raw_lap_times GROUP BY ALL),
p AS (SELECT file_date, count(*) AS n FROM raw_pit_stops GROUP BY ALL),
q AS (SELECT file_date, count(*) AS n FROM raw_qualifying GROUP BY ALL)
SELECT d.file_date, coalesce(r.n, 0) AS results_rows, coalesce(l.n, 0) AS lap_rows, coalesce(p.n, 0) AS pit_stop_rows,
       coalesce(q.n, 0) AS qualifying_rows
FROM dates d LEFT JOIN r USING (file_date) LEFT JOIN l USING (file_date) LEFT JOIN p USING (file_date)
LEFT JOIN q USING (file_date)"""

STANDINGS_INCREMENTAL_SQL = "WITH " + _MART_CTES + """,
agg AS (
  SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY ALL),
touched AS (SELECT race_year, max(file_date) AS season_file_date FROM batch GROUP BY race_year)
SELECT agg.*, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER)
       AS rank, touched.season_file_date
FROM agg JOIN touched USING (race_year)"""

RACE_RESULTS_ARCHIVE_APPEND_SQL = "WITH " + _MART_CTES + "SELECT * FROM batch"

LAYER_VIEWS_SQL = "SELECT * FROM (" + DRIVER_STANDINGS_SQL + ") WHERE race_year = 2020"

SNAPSHOT_TABLE_AS_SELECT_SQL = "WITH " + _MART_CTES + """
SELECT race_id, race_year, race_name, driver_name, team, points, position, file_date
FROM race_results WHERE race_year = 2020"""

PIT_STOPS_INGEST_SQL = """
SELECT DISTINCT ON (raceId, driverId, stop) raceId AS race_id, driverId AS driver_id, stop, lap, time, duration,
       milliseconds, file_date
FROM raw_pit_stops ORDER BY raceId, driverId, stop, file_date DESC"""

QUALIFYING_INGEST_SQL = """
SELECT DISTINCT ON (qualifyId, raceId) qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, position, q1, q2, q3, file_date
FROM raw_qualifying ORDER BY qualifyId, raceId, file_date DESC"""

CONSTRUCTORS_INGEST_SQL = """
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       '2021-03-21' AS file_date
FROM raw_constructors"""

REFERENCE_SQL.update({
    "catch_up_deliveries": CATCH_UP_DELIVERIES_SQL,
    "standings_incremental": STANDINGS_INCREMENTAL_SQL,
    "race_results_archive_append": RACE_RESULTS_ARCHIVE_APPEND_SQL,
    "ingest_constructors": CONSTRUCTORS_INGEST_SQL,
})

HISTORY_SEED_SQL = """
SELECT DISTINCT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, 0 AS from_version, CAST(NULL AS INTEGER) AS to_version,
       TIMESTAMP '2021-03-21' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM raw_circuits"""

REFERENCE_SQL["history_seed"] = HISTORY_SEED_SQL

POINTS_SYSTEM_BACKTEST_SQL = "WITH " + _RESULTS_CTES + """,
per AS (
  SELECT ra.race_year, r.driverId AS driver_id,
         sum(CASE WHEN r.position BETWEEN 1 AND 10
                  THEN CAST([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][r.position] AS DOUBLE) ELSE 0.0 END) AS rescored,
         coalesce(sum(CAST(r.points AS DOUBLE)), 0.0) AS official
  FROM results r JOIN races ra ON r.raceId = ra.raceId WHERE r.driverId IS NOT NULL GROUP BY ALL)
SELECT race_year, driver_id, rescored, official FROM per
QUALIFY rescored = max(rescored) OVER (PARTITION BY race_year)"""

CHAMPIONSHIP_PROGRESSION_SQL = "WITH " + _MART_CTES + """,
rs AS (SELECT DISTINCT race_year, race_id, race_date FROM race_results),
num AS (SELECT race_year, race_id,
               row_number() OVER (PARTITION BY race_year ORDER BY race_date NULLS LAST, race_id) AS race_no FROM rs),
raced AS (
  SELECT rr.race_year, rr.race_id, rr.driver_name, coalesce(sum(CAST(rr.points AS DOUBLE)), 0.0) AS race_points
  FROM race_results rr WHERE rr.driver_name IS NOT NULL GROUP BY ALL),
firsts AS (SELECT r.race_year, r.driver_name, min(n.race_no) AS first_no
           FROM raced r JOIN num n USING (race_year, race_id) GROUP BY ALL),
slots AS (SELECT f.race_year, f.driver_name, n.race_id, n.race_no
          FROM firsts f JOIN num n ON n.race_year = f.race_year AND n.race_no >= f.first_no),
tot AS (
  SELECT s.race_year, s.race_id, s.driver_name,
         sum(coalesce(r.race_points, 0.0)) OVER (PARTITION BY s.race_year, s.driver_name ORDER BY s.race_no
                                                ROWS UNBOUNDED PRECEDING) AS cumulative_points
  FROM slots s LEFT JOIN raced r USING (race_year, race_id, driver_name))
SELECT *, CAST(rank() OVER (PARTITION BY race_year, race_id ORDER BY cumulative_points DESC) AS INTEGER)
       AS cumulative_rank
FROM tot"""

REFERENCE_SQL.update({
    "points_system_backtest": POINTS_SYSTEM_BACKTEST_SQL,
    "championship_progression": CHAMPIONSHIP_PROGRESSION_SQL,
})

STINT_LENGTHS_SQL = "WITH " + _LAP_CTES + """,
stops AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap FROM (
    SELECT DISTINCT ON (raceId, driverId, stop) raceId, driverId, stop, lap
    FROM raw_pit_stops ORDER BY raceId, driverId, stop, file_date DESC) WHERE lap IS NOT NULL),
ends AS (
  SELECT race_id, driver_id, CAST(row_number() OVER w AS INTEGER) AS stint,
         coalesce(lag(lap) OVER w + 1, 1) AS start_lap, lap AS end_lap
  FROM stops WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)),
fin AS (
  SELECT s.race_id, s.driver_id, CAST(count(*) + 1 AS INTEGER) AS stint, max(s.lap) + 1 AS start_lap,
         any_value(l.last_lap) AS end_lap
  FROM stops s LEFT JOIN (SELECT race_id, driver_id, max(lap) AS last_lap FROM laps GROUP BY ALL) l
    USING (race_id, driver_id)
  GROUP BY s.race_id, s.driver_id HAVING any_value(l.last_lap) > max(s.lap))
SELECT *, end_lap - start_lap + 1 AS laps FROM (SELECT * FROM ends UNION ALL SELECT * FROM fin)"""

REFERENCE_SQL["stint_lengths"] = STINT_LENGTHS_SQL

QUALIFYING_GAP_TO_POLE_SQL = """
WITH q AS (
  SELECT DISTINCT ON (qualifyId, raceId) qualifyId, raceId, driverId, q1, q2, q3
  FROM raw_qualifying ORDER BY qualifyId, raceId, file_date DESC),
t AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         least(
           CASE WHEN regexp_full_match(trim(q1), '(\\d+):(\\d{1,2})\\.(\\d{3})')
                THEN CAST(regexp_extract(trim(q1), '(\\d+):', 1) AS BIGINT) * 60000
                   + CAST(regexp_extract(trim(q1), ':(\\d{1,2})\\.', 1) AS BIGINT) * 1000
                   + CAST(regexp_extract(trim(q1), '\\.(\\d{3})', 1) AS BIGINT) END,
           CASE WHEN regexp_full_match(trim(q2), '(\\d+):(\\d{1,2})\\.(\\d{3})')
                THEN CAST(regexp_extract(trim(q2), '(\\d+):', 1) AS BIGINT) * 60000
                   + CAST(regexp_extract(trim(q2), ':(\\d{1,2})\\.', 1) AS BIGINT) * 1000
                   + CAST(regexp_extract(trim(q2), '\\.(\\d{3})', 1) AS BIGINT) END,
           CASE WHEN regexp_full_match(trim(q3), '(\\d+):(\\d{1,2})\\.(\\d{3})')
                THEN CAST(regexp_extract(trim(q3), '(\\d+):', 1) AS BIGINT) * 60000
                   + CAST(regexp_extract(trim(q3), ':(\\d{1,2})\\.', 1) AS BIGINT) * 1000
                   + CAST(regexp_extract(trim(q3), '\\.(\\d{3})', 1) AS BIGINT) END) AS best_ms
  FROM q)
SELECT *, min(best_ms) OVER (PARTITION BY race_id) AS pole_ms,
       best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms
FROM t"""

REFERENCE_SQL["qualifying_gap_to_pole"] = QUALIFYING_GAP_TO_POLE_SQL
