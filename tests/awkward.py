"""A small dataset with edge cases in nearly every field.

All data is synthetic, including the deliberately corrupted export lines.
"""

import random
from datetime import date, datetime

from cabcarbon.operators.export_lines import REQUIRED_COLUMNS
from tests.builders import make_null_row, offset_timestamp, make_trip, write_dataset

NAN = float("nan")
INFINITY = float("inf")

# Both daylight-saving changes, ISO weeks 53 and 1, both ends of the reporting period, a leap day,
# the Unix epoch, and a far-future timestamp.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2023, 11, 5, 0, 55),
    datetime(2020, 12, 31, 23, 40),
    datetime(2014, 12, 31, 23, 50),
    datetime(2024, 12, 31, 23, 50),
    datetime(2016, 2, 29, 11, 55),
    datetime(1969, 12, 31, 23, 45),
    datetime(2066, 6, 6, 5, 58),
]
EDGE_CASE_FILE_NAMES = [
    "",
    "yellow_tripdata_2024-13.parquet",
    "Yellow_tripdata_2024-03.parquet",
    "green_tripdata_2021-01.parquet",
    "yellow_tripdata_2024-04.parquet",
    "yellow_tripdata_2024-03.parquet\n",
    "retry/a=b: 100% é_2016-03.parquet",
    "_" + "long" * 80,
]
EDGE_CASE_VALUES = {
    "vendorid": [None, 2],
    "pickup_datetime": [None],
    "dropoff_datetime": [None],
    "passenger_count": [None, 0, -1, 4, 9, 10, 100],
    "trip_distance": [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        -1.0,
        100.0,
        100.01,
        1e-9,
    ],
    "ratecodeid": [1, 99],
    "payment_type": [1, 4],
    "store_and_fwd_flag": ["", "N", "n", "N ", "Ñ"],
    "pulocationid": [None, -1, 2**40],
    "dolocationid": [None, 0, 2**40],
    "fare_amount": [None, NAN, INFINITY, 0.0],
    "tip_amount": [NAN, 1.0],
    "total_amount": [None, NAN, INFINITY, -INFINITY, 0.0, -25.0],
    "source_file": EDGE_CASE_FILE_NAMES,
}


def generate_random_trip(rng: random.Random) -> dict:
    row = make_trip(
        pickup=offset_timestamp(
            rng.randrange(80) * 30 + rng.choice([0, 0, 1e-6]),
            rng.choice(EDGE_CASE_TIMESTAMPS),
        ),
        seconds=rng.choice(
            [-90, 0, 20, 60, 300, 300, 600, 600, 900, 4000, 86_400, 86_400.000001]
        ),
        miles=rng.choice([0.5, 1.0, 1.0, 2.0, 2.25, 7.5, 31.0]),
        route=(rng.choice([1, 1, 1, 2, 3, 4]), rng.choice([1, 2, 2, 3, 5])),
        fleet=rng.choice(["yellow", "yellow", "green"]),
        passenger_count=rng.choice([1, 2, 3, 3]),
    )
    overrides = {
        name: rng.choice(candidates)
        for name, candidates in EDGE_CASE_VALUES.items()
        if rng.random() < 0.06
    }
    return row | overrides


def generate_edge_case_trips(seed: int = 1, count: int = 1500) -> list[dict]:
    """Generate time-clustered trips, plus same-file and cross-file duplicates, refunds and null rows."""
    rng = random.Random(seed)
    rows = [generate_random_trip(rng) for _ in range(count)]
    duplicates = rng.choices(rows, k=count // 20)
    cross_file_duplicates = [
        row | {"source_file": rng.choice(EDGE_CASE_FILE_NAMES)}
        for row in duplicates[::2] + rows[::30]
    ]
    refunds = [
        row | {"total_amount": -25.0}
        for row in duplicates[::3] + cross_file_duplicates[::3] + rows[::25]
    ]
    return (
        rows
        + duplicates
        + cross_file_duplicates
        + refunds
        + [make_null_row(), make_null_row(), make_null_row("green")]
    )


def generate_edge_case_reissues(trips: list[dict]) -> list[dict]:
    march_trips = [
        row for row in trips if row["source_file"] == "yellow_tripdata_2024-03.parquet"
    ]
    revised_trips = [
        march_trips[0] | {"passenger_count": count} for count in (1.5, NAN, 1e30, 2.0)
    ]
    reissues = {
        datetime(2024, 5, 1): march_trips[:10],
        datetime(2024, 6, 1): march_trips[5:] + march_trips[-3:] + revised_trips,
        datetime(2024, 3, 10, 2, 30): [
            make_trip(source_file=name) for name in EDGE_CASE_FILE_NAMES
        ],
        datetime(2024, 7, 1): [
            make_trip(datetime(2018, 5, 5)),
            make_trip(EDGE_CASE_TIMESTAMPS[-1], miles=0.0),
        ],
    }
    return [
        row | {"issued_at": issued_at}
        for issued_at, rows in reissues.items()
        for row in rows
    ]


def generate_edge_case_export_lines() -> list[tuple]:
    rng = random.Random(2)
    numeric_cases = [
        "",
        " ",
        " 3 ",
        "03",
        "3.0",
        "3.5",
        "5.",
        ".5",
        ".",
        "+2",
        "-1",
        "0",
        "1.2e+01",
    ]
    numeric_cases += ["1e999", "NaN", "Infinity", "x", "2.4 mi", "1d", "0x10"]
    numeric_cases += ["\t3", "3\n", "٣", "77"]
    timestamp_cases = [
        "",
        "2024-02-30 10:00:00",
        "2024-01-07",
        "2024-01-07T10:00:00",
        "2024-1-7 1:2:3",
    ]
    timestamp_cases += [
        "2024-01-07 24:00:00",
        "2024-03-10 02:30:00.5",
        "2024-01-07 10:00:00.1234567",
    ]

    def generate_value(name: str) -> str:
        if name.endswith("datetime"):
            return (
                rng.choice(timestamp_cases)
                if rng.random() < 0.1
                else str(rng.choice(EDGE_CASE_TIMESTAMPS))
            )
        return (
            rng.choice(numeric_cases) if rng.random() < 0.15 else str(rng.randint(1, 7))
        )

    def generate_lines(header: list[str]) -> list[str]:
        data = [",".join(map(generate_value, header)) for _ in range(120)]
        return [
            ",".join(header),
            *data,
            "",
            data[0],
            data[1][:30],
            data[2] * 2,
            ",".join(header),
        ]

    columns = list(REQUIRED_COLUMNS)
    files = {
        ("usual.csv", "yellow"): generate_lines(columns),
        ("reordered.csv", "green"): generate_lines(["extra", *reversed(columns), ""]),
        ("repeated name.csv", "Green "): generate_lines([*columns, "trip_distance"]),
        ("short.csv", "yellow"): generate_lines(columns[:5] + columns[7:]),
        ("upper.csv", "green"): generate_lines([name.upper() for name in columns]),
        ("header only.csv", "green"): generate_lines(columns)[:1],
    }
    numbered_lines = [
        (*file, n, text)
        for file in files
        for n, text in enumerate(files[file], start=1)
    ]
    misnumbered_lines = [
        ("headless.csv", "yellow", 2, ",".join(columns)),
        ("usual.csv", "yellow", 0, ""),
    ]
    return numbered_lines + misnumbered_lines


def write_edge_case_dataset(directory) -> str:
    trips = generate_edge_case_trips()
    revisions = [
        ("yellow_taxi", 390, date(2021, 1, 1)),
        ("yellow_taxi", 380, date(2021, 1, 1)),
        ("yellow_taxi", 350, date(2025, 1, 1)),
        ("yellow_taxi", 410, date(2016, 2, 29)),
        ("yellow_taxi", None, date(2023, 1, 1)),
        ("green_taxi", 0, None),
        ("Green_Taxi", 290, date(2015, 1, 1)),
        ("green_taxi ", 280, date(2024, 12, 31)),
        (None, 100, date(2015, 1, 1)),
    ]
    return write_dataset(
        directory,
        trips,
        generate_edge_case_reissues(trips),
        emission_revisions=[
            (revision_id, vehicle_type, None, 21, None, co2_grams, 2020, effective_date)
            for revision_id, (vehicle_type, co2_grams, effective_date) in enumerate(
                revisions
            )
        ],
        taxi_zones=[
            (1, "North", "Quay"),
            (2, "North", None),
            (3, None, "Quay"),
            (4, "", "Île"),
        ],
        trip_export_lines=generate_edge_case_export_lines(),
    )
