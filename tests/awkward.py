"""Generate a small test dataset with a high rate of edge cases.

All data is synthetic, and the malformed payloads and invalid values are intentional. Keys and
timestamps have low cardinality to produce many ties, duplicates and exact boundary values.
"""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

from plumeline.schemas import MEASURE_COLUMNS, RURAL, TABLE_SCHEMAS
from tests.builders import add_parquet_file, at

NULL_AND_NON_FINITE_VALUES = [None, None, math.nan, math.inf, -math.inf]

# The last two values sort differently in code point order and UTF-16 order.
STATES = ["North", "north", "Süd", "\uff21", "\U0001f600"]
CITIES = ["Ash", "ASH", " Ash", 'O"Hara, Mt', "Peña\\", RURAL, ""]

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "<4",
        "3,5",
        "1d",
        "2F",
        "0x1p3",
        "1e",
        ".",
        "+NaN",
        "1_0",
        "\u0663",
    ),
    *(
        " 7 ",
        "\t8\n",
        "+.5",
        "5.",
        "-1.5E+2",
        "nan",
        "NaN",
        "-inf",
        "+Infinity",
        "1e999",
    ),
]
EDGE_CASE_DATES = [
    *(None, "", "2015-02-30", "2015-1-5", " 2015-01-05", "2015-01-05T00", "20150105"),
    *("0215-01-05", "1582-10-10", "9999-12-31"),
]


def write_tables(folder: Path, empty: bool = False, seed: int = 0) -> str:
    """Write each table as a directory of two Parquet files and return the data directory."""
    generator = EdgeCaseGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [] if empty else getattr(generator, name)()
        generator.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            add_parquet_file(folder / f"{name}.parquet", file_rows, schema)
    return str(folder)


class EdgeCaseGenerator(random.Random):
    """Random test data generator. Each table has a method of the same name returning its rows."""

    def mostly(
        self, default: object, alternatives: list, alternative_rate: float = 0.05
    ) -> object:
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def place(self) -> dict:
        state = self.mostly(STATES[0], STATES, 0.5)
        city = self.mostly(CITIES[0], CITIES, 0.5)
        return {"state": self.mostly(state, [None]), "city": self.mostly(city, [None])}

    def site(self) -> dict:
        return {
            **self.place(),
            "county": self.mostly("Elm", ["Oak", "elm", "", None], 0.3),
            "site_num": self.mostly("7", ["07", "1001", "2", None], 0.3),
            "address": self.mostly(
                "1 Main St", ["2 Side St", "3 Far Rd", "", None], 0.3
            ),
        }

    def date(self) -> date:
        start = date(self.choice([2011, 2012, 2013, 2014]), 12, 15)
        return start + timedelta(self.mostly(self.randrange(30), list(range(365)), 0.3))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40

    def daily_history(self) -> list[dict]:
        def generate_measure(name: str) -> float | None:
            typical_value = (
                self.randrange(24) if "hour" in name else self.randrange(640) / 8
            )
            value = self.mostly(typical_value, [-1, 0, 0.5, 24, 100, 150, 400])
            return self.mostly(value, NULL_AND_NON_FINITE_VALUES, 0.02)

        rows = [
            {**self.site(), "date_local": self.mostly(self.date(), [None])}
            | {name: generate_measure(name) for name in MEASURE_COLUMNS}
            for _ in range(2500)
        ]
        fixed_site = {"county": "Elm", "site_num": "9", "address": "4 Hill Rd"}
        constant_measures = dict.fromkeys(MEASURE_COLUMNS, 0.25)
        constant_rows = [
            {
                **fixed_site,
                **constant_measures,
                "state": "Stuck",
                "city": "Flat",
                "date_local": date(year, 3, day),
            }
            for year in (2011, 2015)
            for day in (1, 2, 8, 15, 20, 21)
        ]
        single_day_rows = [
            {
                **fixed_site,
                "state": "Brief",
                "city": city,
                "date_local": date(2012, 2, 29),
                "no2_aqi": aqi,
            }
            for city, aqi in [("Once", 3.0), ("Other", 4.0), ("Never", None)]
        ]
        july_rows = [
            {
                **fixed_site,
                "state": "Süd",
                "city": city,
                "date_local": date(2013, 7, day),
                "co_aqi": 32 + day,
            }
            for city in CITIES[:3]
            for day in range(1, 21)
        ]
        return (
            self.with_copies(rows) + constant_rows + single_day_rows + july_rows + [{}]
        )

    def daily_raw(self) -> list[dict]:
        rows = [
            {
                **self.site(),
                "date_local": self.mostly(
                    self.date().isoformat(), EDGE_CASE_DATES, 0.1
                ),
            }
            | {
                name: self.mostly(str(self.randrange(12) / 2), EDGE_CASE_NUMBERS, 0.1)
                for name in MEASURE_COLUMNS.values()
            }
            for _ in range(600)
        ]
        return [*self.with_copies(rows), {}]

    def poll_locations(self) -> list[dict]:
        locations = [
            (state, city) for state in [*STATES[:3], "Quiet"] for city in CITIES[:4]
        ]
        return [
            {"location_id": location_id, "state": state, "city": city, "country": "X"}
            for location_id, (state, city) in enumerate(locations + locations[:2])
        ]

    def observations(self) -> list[dict]:
        def generate_observation(observation_id: int) -> dict:
            observed_at = at(
                self.randrange(-48, 144) / 2, micros=self.mostly(0, [-1, 1], 0.2)
            )
            delay = self.choice([0, 0, 10, 60, 10.01, -0.001, 1500])
            values = {
                "observed_at": observed_at,
                "aqi": self.choice(
                    [10, 11, 21, 50, 51, 100, 101, self.randrange(-5, 300)]
                ),
                "pollutant": self.choice(["p1", "p2", "p2", "P1", "o3"]),
                "temperature": self.choice([-3, 30, 31, self.randrange(45)]),
                "air_pressure": self.randrange(990, 1030),
                "humidity": self.choice([29, 30, self.randrange(100)]),
                "wind_speed": self.mostly(
                    self.choice([0.0, 3.0, 15.0, 15.1, -1.0]),
                    NULL_AND_NON_FINITE_VALUES,
                ),
                "wind_direction": self.choice(
                    [-1, 22, 23, 337, 338, 361, self.randrange(361)]
                ),
            }
            fields = self.place() | {
                k: self.mostly(value, [None]) for k, value in values.items()
            }
            metadata = {
                "observation_id": observation_id,
                "received_at": observed_at + timedelta(minutes=delay),
            }
            return metadata | self.mostly(fields, [{}])

        return [generate_observation(observation_id) for observation_id in range(1500)]

    def feed_record(self, observation: dict) -> dict:
        """Convert an observation to a JSON-serializable record with occasional type mismatches."""
        record = dict(observation)
        del record["observation_id"], record["received_at"]
        if observed_at := record.pop("observed_at", None):
            utc_offset = self.choice(["Z", "-05:00"])
            record["timestamp"] = observed_at.isoformat().replace("+00:00", utc_offset)
        if not math.isfinite(record.get("wind_speed") or 0):
            record["wind_speed"] = "NaN"
        mistyped = [
            "12",
            "true",
            "soon",
            "2025-07-01",
            "",
            12.5,
            40,
            True,
            [1],
            {"aqi": 99},
            2**40,
        ]
        return {name: self.mostly(value, mistyped) for name, value in record.items()}

    def message(self, observation: dict, body: dict) -> dict:
        payload = json.dumps(body, ensure_ascii=self.random() < 0.5).encode()
        malformed = [
            None,
            b"",
            b"<html>",
            b"null",
            b"[" + payload + b"]",
            payload[:-1],
            payload + b"x",
        ]
        return {
            "message_id": observation["observation_id"],
            "received_at": observation["received_at"],
            "payload": self.mostly(
                payload,
                [*malformed, payload + payload, payload.replace(b'"', b"'")],
                0.1,
            ),
        }

    def feed_messages(self) -> list[dict]:
        return [
            self.message(row, self.feed_record(row))
            for row in self.observations()[:800]
        ]

    def api_messages(self) -> list[dict]:
        def build_response(record: dict) -> dict:
            def build_section(**field_mapping: str) -> dict:
                fields = {
                    api_name: record[name]
                    for api_name, name in field_mapping.items()
                    if name in record
                }
                return self.mostly(fields, [None, "down", []], 0.02)

            coordinates = [
                self.choice([179.6, -179.9]) + self.random() / 3,
                self.random() * 2,
            ]
            data = {
                "city": record.get("city"),
                "state": record.get("state"),
                "country": self.mostly("X", ["x", None]),
                "location": {
                    "coordinates": self.mostly(
                        coordinates, [[], [1], [200, 0], ["1", 2]]
                    )
                },
                "current": {
                    "weather": build_section(
                        tp="temperature",
                        pr="air_pressure",
                        hu="humidity",
                        ws="wind_speed",
                        wd="wind_direction",
                    ),
                    "pollution": build_section(
                        ts="timestamp", aqius="aqi", mainus="pollutant"
                    ),
                },
            }
            error_responses = [
                {"status": "fail", "data": {"message": "busý"}},
                {"data": 1},
                {},
            ]
            return self.mostly(
                {"status": self.mostly("success", ["OK"]), "data": data},
                error_responses,
            )

        return [
            self.message(row, build_response(self.feed_record(row)))
            for row in self.observations()[:800]
        ]

    def counter_increments(self) -> list[dict]:
        rows = [
            {"counter_id": counter, "replica_id": replica, "seq": seq * 10**12}
            | {"delta": self.mostly(self.randrange(5), [None, 2**33], 0.2)}
            for counter in ("a", "A", "b")
            for replica in STATES
            for seq in self.sample(range(-200, 200), 150 if replica == "North" else 4)
        ]
        return self.with_copies(rows)

    def counter_states(self) -> list[dict]:
        return self.with_copies(
            [
                {
                    "counter_id": str(int(self.expovariate(0.1))),
                    "holder_id": self.choice(STATES[:3]),
                    "replica_id": self.choice(STATES),
                    "slot_value": self.mostly(
                        self.randrange(3), [None, None, 2**33], 0.3
                    ),
                }
                for _ in range(200)
            ]
        )
