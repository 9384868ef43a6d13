"""Small test datasets. All names, speeches and scores are synthetic."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from podium.schema import DELIVERY_SCHEMA, FILE_COLUMNS, STAGED_TABLES, TABLES
from podium.sources.archive import ARCHIVE_SCHEMA
from podium.sources.tables import literal_table

HEADER = ",".join(FILE_COLUMNS).encode() + b"\n"
RECORD = b"2020-03-01,Ada,Red,Order,1,0,0,0,0\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    **{name: table.schema for name, table in TABLES.items()},
    **{staged_name: TABLES[name].schema for name, staged_name in STAGED_TABLES.items()},
    **dict.fromkeys(["scored_speeches", "counted_speeches"], DELIVERY_SCHEMA),
    **dict.fromkeys(["csv_files", "rds_files"], ARCHIVE_SCHEMA),
}

_PARTIES = ["Red", "red", "Red ", "", "NA", "Blå", "Blå", 'It\'s "ours", \\ too']
_NAMES = [
    "Chair",
    "Ada",
    "ada",
    " Ada  ",
    "Adam",
    "Adamo",
    "",
    "Zoë",
    "Zoë",
    "～",
    "😀",
]
_TEXTS = [
    None,
    "",
    "Order, order!",
    'He said "no",\r\nthen\tleft \\',
    "Мир мир peace2peace",
    "Café café 😀 ORDER",
    "long " * 9000 + "end",
]


def write_table(path: Path, rows: list[tuple], schema: str) -> None:
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet, leaving those not provided empty."""
    for name, schema in _SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_files(parent: Path, **files: bytes) -> str:
    """Write the given files to a `files` subfolder and return its path."""
    folder = parent / "files"
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_delivery_row(
    row_id,
    day="2020-03-01",
    speaker="Ada",
    party="Red",
    text="Order!",
    scores=(1.0, 0.0, 0.0, 0.0, 0.0),
    ref=None,
    received=None,
) -> tuple:
    """Build a row that matches `DELIVERY_SCHEMA`."""
    return (row_id, day, speaker, party, text, *scores, ref, received)


def delivery(spark: SparkSession, *rows: tuple) -> DataFrame:
    return literal_table(spark, rows, DELIVERY_SCHEMA)


def calendar_row(key: int, day: date) -> tuple:
    return (key, day, day.day, day.month, day.year)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables that satisfy their primary key constraints but otherwise hold dirty data."""
    rng = random.Random(seed)
    warehouse_tables = _make_edge_case_warehouse(rng)
    return {
        **warehouse_tables,
        **_make_edge_case_staged_rows(rng, warehouse_tables),
        "scored_speeches": _make_edge_case_delivery(
            rng, [0.0, 0.0, -0.0, 0.25, 0.1, 0.3, 1.5, -0.5]
        ),
        "counted_speeches": _make_edge_case_delivery(
            rng, [0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 7.0, -1.0]
        ),
    }


def _make_edge_case_warehouse(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate skewed tables: one speaker, date and score row each cover a third of speeches."""
    party = list(zip(range(-2, 99, 3), _PARTIES))
    party_keys = [key for key, _ in party[:-1]] + [None, 21]
    politician = [
        (key, rng.choice(_NAMES), rng.choice(party_keys)) for key in range(-3, 40)
    ]
    politician += [(50, "Chair", -2), (51, "Chair", -2), (52, "Chair", 1)]

    days = [
        date(2019, 12, 1) + timedelta(offset)
        for offset in [*range(0, 200, 4), 1300, 1301]
    ]
    date_dim = list(map(calendar_row, rng.sample(range(100), len(days)), days))
    score_values = [0.0, 0.0, -0.0, 0.125, 0.25, 0.1, 1 / 64, 1.0, 1.5, -0.05]
    scores = [(key, *rng.choices(score_values, k=4), 0.3) for key in range(500)]

    def sample_foreign_key(
        hot_key: int, dimension: list[tuple], orphan_key: int
    ) -> int | None:
        return rng.choices(
            [hot_key, rng.choice(dimension)[0], None, orphan_key], [33, 60, 4, 3]
        )[0]

    sparse_ids = [
        rng.getrandbits(bits) + 400 for bits in range(15, 60) for _ in range(3)
    ]
    ids = sorted({*range(-50, 400), *sparse_ids})
    speech = [
        (
            speech_id,
            sample_foreign_key(50, politician[2:], 53),
            sample_foreign_key(date_dim[9][0], date_dim, 101),
            rng.choices(_TEXTS, [9, 9, 9, 9, 9, 9, 3])[0],
            sample_foreign_key(0, scores, 501),
        )
        for speech_id in rng.sample(ids, len(ids))
    ]
    return dict(zip(TABLES, (party, date_dim, politician, scores, speech)))


def _make_edge_case_staged_rows(
    rng: random.Random, warehouse_tables: dict
) -> dict[str, list[tuple]]:
    def sample_key(low: int, high: int) -> int | None:
        return rng.choices([rng.randint(low, high), None], [12, 1])[0]

    names = [None, *_NAMES, *(f"New {number}" for number in range(30))]
    date_keys = [None, 999, *(row[0] for row in warehouse_tables["date_dim"])]
    tables = {
        "staged_politician": [
            (sample_key(30, 130), rng.choice(names), rng.choice([None, -2, 1, 4, 5]))
            for _ in range(60)
        ],
        "staged_score": [
            (
                sample_key(480, 600),
                *rng.choices([0.0, 0.5, None, nan], [20, 20, 1, 1], k=5),
            )
            for _ in range(60)
        ],
        "staged_speech": [
            (
                sample_key(380, 600),
                sample_key(20, 80),
                rng.choice(date_keys),
                rng.choice(_TEXTS[:4]),
                sample_key(450, 540),
            )
            for _ in range(90)
        ],
    }
    return {name: rows + rows[::4] for name, rows in tables.items()}


def _make_edge_case_delivery(
    rng: random.Random, score_values: list[float]
) -> list[tuple]:
    invalid_dates = [
        None,
        "",
        " 2020-03-01",
        "2020-02-30",
        "2020-3-1",
        "2020",
        "0000-01-01",
        "soon",
    ]
    boundary_dates = [
        "1999-12-31",
        "2000-01-01",
        "2025-12-31T23:30:00-05:00",
        "2026-01-01",
    ]
    invalid_scores = [None, nan, None, nan, inf, -inf, 1e300]
    rows = []
    for row_id in rng.sample(range(-20, 900), 400):
        day = date(2019, 10, 1) + timedelta(
            rng.choice([0, 30, 61, 90, 91, 121, 152, 400])
        )
        raw_date = rng.choices(
            [str(day), f"{day}x", *boundary_dates, *invalid_dates], [50, 5] + [1] * 12
        )[0]
        scores = [
            rng.choice(invalid_scores if rng.random() < 0.03 else score_values)
            for _ in range(5)
        ]
        received_offset = timedelta(
            weeks=rng.randrange(4), microseconds=rng.randrange(2)
        )
        row = make_delivery_row(
            row_id,
            raw_date,
            rng.choice([None, " ", "New", *_NAMES, *["Chair"] * 6]),
            rng.choice([None, "-", *_PARTIES, *["Red"] * 9]),
            rng.choices(_TEXTS, [9, 9, 9, 9, 9, 9, 1])[0],
            scores,
            rng.choices(
                [5, rng.randrange(90), rng.randint(-2, 2) << 40, None], [20, 70, 5, 5]
            )[0],
            rng.choices(
                [datetime(2019, 12, 20, 23, 59) + received_offset, None], [15, 1]
            )[0],
        )
        is_duplicate = rows and rng.random() < 0.15
        rows.append((row_id, *rng.choice(rows)[1:-1], row[-1]) if is_duplicate else row)
    return rows
