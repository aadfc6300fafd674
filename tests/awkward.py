"""Generator for an edge-case test dataset. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    CATEGORIES,
    CSV_HEADER,
    to_lon_lat,
    make_box,
    make_csv_bytes,
    make_incident,
    make_ring,
    make_shapefile,
    write_data_folder,
)

# The last vocabulary category never occurs, and one unknown category matches another's English label.
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "Damage",
    "DÉGRADATION",
    "dégradation",
    'a.b`c, "d" \\ e\nf',
    "Vol de   vélo",
]
EDGE_CASE_LOCATIONS = [
    (None, None),
    (0.0, 0.0),
    (math.nan, 46.0),
    (-74.0, math.inf),
    (-math.inf, 46.0),
    (-70.0, 46.0),
    (-74.0, 45.0),
]
EDGE_CASE_LOCATIONS += [(-200.0, 46.0), (-74.0, 89.0), (-1e300, 1e300)]

SHAPES = [
    *([[make_box(x, y, x + 1, y + 1)]] for y in range(3) for x in range(4)),
    [
        [make_box(4, 0, 8, 4), make_box(5, 1, 6, 2)[::-1]],
        [make_box(5.25, 1.25, 5.75, 1.75)],
    ],
    [[make_ring((0, 3), (4, 3), (4, 6), (2, 4), (0, 6))]],
    [[make_box(0, 0, 1, 1)]],
    [[make_box(1.5, 0.5, 2.5, 1.5)]],
    [[make_box(8.5, -40, 120, 40)]],
    [[make_box(-9, -9, -8, -8)]],
    None,
]


def write_edge_case_dataset(folder: Path) -> str:
    rng = random.Random(7)
    incident_rows = [_random_incident(rng) for _ in range(2_500)]
    incident_rows += [
        make_incident("Extorsion", "2023-02-01", place=to_lon_lat(3.5, 2.5))
    ] * 12
    incident_rows += [
        make_incident("Extorsion", "2024-02-01", place=to_lon_lat(2.5, 2.5))
    ] * 11
    incident_rows += [
        make_incident("Effraction", "2023-07-14", place=to_lon_lat(1.5, 2.5))
    ] * 25
    incident_rows += [
        make_incident(None, "2024-03-15"),
        make_incident(day="2024-03-31", place=(0.0, 0.0)),
    ]
    seqs = sorted(rng.sample(range(-5_000, 50_000), len(incident_rows) - 1)) + [2**62]
    return write_data_folder(
        folder,
        incidents=[(seq, *row) for seq, row in zip(seqs, incident_rows)],
        incident_updates=_generate_updates(rng, seqs),
        incident_files=_generate_downloads(rng),
        zones=[
            (
                3 * i - 7,
                "east" if i % 4 == 3 else "west",
                rng.choice([0.0, None, math.nan, 5.0, 80.0, 900.0]),
                shape,
            )
            for i, shape in enumerate(SHAPES)
        ],
        precincts=[
            (1, 9.0, [[make_ring((0, 0), (8, 0), (0, 6))]]),
            (2, None, [[make_box(2, 1, 7, 5)]]),
            (3, 1.0, None),
        ],
        zone_files=[
            (
                "_île a/b%",
                *make_shapefile(
                    [
                        (
                            [make_box(0, 0, 4, 4)[::-1], make_box(1, 1, 2, 2)],
                            "1.5",
                            "Pré",
                        ),
                        (None, "", ""),
                    ]
                ),
                None,
                None,
            ),
            (
                "cut",
                *(
                    content[:-9]
                    for content in make_shapefile(
                        [([make_box(0, 0, 1, 1)[::-1]], "1", "x")]
                    )
                ),
                None,
                None,
            ),
        ],
    )


def _random_incident(rng: random.Random) -> tuple:
    grid_point = to_lon_lat(rng.randrange(-2, 38) / 4, rng.randrange(-2, 26) / 4)
    random_point = to_lon_lat(rng.uniform(-3, 10), rng.uniform(-3, 8))
    return make_incident(
        rng.choice(list(CATEGORIES)[:4] * 6 + EDGE_CASE_CATEGORIES),
        rng.choice(
            [None] + [date(2022, 9, 20) + timedelta(days=rng.randrange(540))] * 30
        ),
        rng.choice(["jour", "soir", "nuit"] * 4 + [None, "Jour", ""]),
        rng.choice([1, 1, 1, 2, 99, -1, None]),
        rng.choice(
            [to_lon_lat(0.5, 0.5), grid_point, random_point] * 5
            + [rng.choice(EDGE_CASE_LOCATIONS)]
        ),
    )


def _generate_updates(rng: random.Random, seqs: list[int]) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(10_000), 400):
        seq = rng.choice([seqs[0], rng.choice(seqs[:150]), 60_000 + rng.randrange(30)])
        issued_at = datetime(2024, 3, 8) + timedelta(hours=rng.randrange(90))
        received_at = issued_at + rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(days=1, microseconds=1),
                timedelta(40),
            ]
        )
        is_withdrawn = rng.random() < 0.3
        rows.append(
            (
                update_id,
                seq,
                is_withdrawn,
                issued_at,
                received_at,
                *([None] * 6 if is_withdrawn else _random_incident(rng)),
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_downloads(rng: random.Random) -> list[tuple]:
    def generate_csv_line(latest_month: int) -> str:
        category = rng.choice(
            ["Effraction", "Dégradation", '"Autre, dit ""à voir"""', "", '""', " x\\"]
        )
        day = (
            f"2023-{rng.randint(1, latest_month):02d}-{rng.choice([1, 15, 30, 31]):02d}"
        )
        day = rng.choice([day] * 12 + ["", "2023-1-5", "0000-01-01", " 2023-01-05"])
        lon, lat = rng.choice(
            [
                to_lon_lat(0.5, 0.5),
                to_lon_lat(3, 3),
                ("1e999", "NaN"),
                ('"-73,9"', " 46"),
                ("-0.0", "+.5"),
            ]
        )
        shift = rng.choice(["jour", "nuit", ""])
        precinct = rng.choice(["7", "-7", "7.0", "7b"])
        line = f"{category},{day},{shift},{precinct},{lon},{lat}"
        return rng.choice([line] * 20 + ["", " ", line + ",", '"' + line, line[:9]])

    def generate_csv_file(latest_month: int, ending: str = "\n") -> bytes:
        return make_csv_bytes(
            "",
            CSV_HEADER,
            *[generate_csv_line(latest_month) for _ in range(60)],
            ending=ending,
        )

    special_char_name = "_L'Île d+e 100%/é"
    files = [
        ("north", "2023-04-01", generate_csv_file(3)),
        ("north", "2023-10-01", generate_csv_file(9, "\r\n")),
        ("north", "2023-07-01", generate_csv_file(11)),
        ("north", "2023-10-01", generate_csv_file(8)),
        ("north", "2024-01-01", b"<html>\nNot found\n</html>"),
        (special_char_name, "2023-04-01", generate_csv_file(3)),
        (special_char_name, "2023-07-01", make_csv_bytes(CSV_HEADER)),
        (special_char_name, "2023-10-01", generate_csv_file(6)),
        ("emptied", "2023-04-01", generate_csv_file(3)),
        ("emptied", "2024-01-01", make_csv_bytes(CSV_HEADER)),
        ("lost", "2023-04-01", None),
        ("lost", "2023-07-01", b""),
        ("lost", "2023-10-01", b"\r\n\n"),
        ("lost", "2024-01-01", generate_csv_file(3).replace(b"LAT", b"LATITUDE")),
    ]
    return [
        (i - 2, name, date.fromisoformat(day), content)
        for i, (name, day, content) in enumerate(files)
    ]
