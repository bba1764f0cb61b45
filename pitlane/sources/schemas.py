"""Declared schemas and load specs for the eight raw datasets.

Every reader applies one of these schemas instead of inferring, so a mistyped value becomes
NULL rather than changing a column's type, and no file listing pass is needed to sample types.
Identifiers are 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, I, S, D, F, DB = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.FloatType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CIRCUITS = _schema(("circuitId", L), ("circuitRef", S), ("name", S), ("location", S), ("country", S),
                   ("lat", DB), ("lng", DB), ("alt", I), ("url", S))
RACES = _schema(("raceId", L), ("year", I), ("round", I), ("circuitId", L), ("name", S), ("date", D),
                ("time", S), ("url", S))
CONSTRUCTORS = _schema(("constructorId", L), ("constructorRef", S), ("name", S), ("nationality", S), ("url", S))
DRIVER_NAME = _schema(("forename", S), ("surname", S))
DRIVERS = _schema(("driverId", L), ("driverRef", S), ("number", I), ("code", S), ("name", DRIVER_NAME),
                  ("dob", D), ("nationality", S), ("url", S))
RESULTS = _schema(("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
                  ("grid", I), ("position", I), ("positionText", S), ("positionOrder", I), ("points", F),
                  ("laps", I), ("time", S), ("milliseconds", I), ("fastestLap", I), ("rank", I),
                  ("fastestLapTime", S), ("fastestLapSpeed", F), ("statusId", I))
PIT_STOPS = _schema(("raceId", L), ("driverId", L), ("stop", S), ("lap", I), ("time", S), ("duration", S),
                    ("milliseconds", I))
LAP_TIMES = _schema(("raceId", L), ("driverId", L), ("lap", I), ("position", I), ("time", S), ("milliseconds", I))
QUALIFYING = _schema(("qualifyId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
                     ("position", I), ("q1", S), ("q2", S), ("q3", S))


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset is delivered and how it lands in the processed layer.

    ``renames`` override the default camelCase → snake_case naming; ``keys`` are the processed
    merge keys of a fact (empty for a dimension, which is replaced whole); ``partition`` is the
    processed table's partition column; ``file_format`` and ``file_name`` describe the source's
    delivery layout under ``<root>/<file_date>/``.
    """

    name: str
    schema: T.StructType
    fact: bool
    keys: tuple[str, ...] = ()
    partition: str | None = None
    renames: dict[str, str] = field(default_factory=dict)
    drop: tuple[str, ...] = ("url",)
    file_format: str = "json_lines"
    file_name: str = ""

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"


DATASETS: dict[str, DatasetSpec] = {
    "circuits": DatasetSpec("circuits", CIRCUITS, False,
                            renames={"lat": "latitude", "lng": "longitude", "alt": "altitude"},
                            file_format="csv_header", file_name="circuits.csv"),
    "races": DatasetSpec("races", RACES, False, partition="race_year", renames={"year": "race_year"},
                         drop=("url", "date", "time"), file_format="csv_header", file_name="races.csv"),
    "constructors": DatasetSpec("constructors", CONSTRUCTORS, False, file_format="json_lines",
                                file_name="constructors.json"),
    "drivers": DatasetSpec("drivers", DRIVERS, False, file_format="json_nested", file_name="drivers.json"),
    "results": DatasetSpec("results", RESULTS, True, keys=("result_id", "race_id"), partition="race_id",
                           drop=("statusId",), file_format="json_lines", file_name="results.json"),
    "pit_stops": DatasetSpec("pit_stops", PIT_STOPS, True, keys=("race_id", "driver_id", "stop"),
                             partition="race_id", drop=(), file_format="json_array", file_name="pit_stops.json"),
    "lap_times": DatasetSpec("lap_times", LAP_TIMES, True, keys=("race_id", "driver_id", "lap"),
                             partition="race_id", drop=(), file_format="csv_folder", file_name="lap_times"),
    "qualifying": DatasetSpec("qualifying", QUALIFYING, True, keys=("qualify_id", "race_id"), partition="race_id",
                              drop=(), file_format="json_array_folder", file_name="qualifying"),
}

# Load order of one delivery: dimensions first, then facts.
LOAD_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
