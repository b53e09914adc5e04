"""A small league dataset with a high rate of edge cases and data quality issues.

All names and the deliberately corrupted CSV lines are synthetic.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtside.sources.schemas import (
    BOX_SCORE_STATISTICS,
    REQUEST_COLUMNS,
    SOURCE_COLUMNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}
_SCHEMAS = {
    **{
        name: {"row_no": "bigint", **columns}
        for name, columns in SOURCE_COLUMNS.items()
    },
    "matchups": REQUEST_COLUMNS,
    "drop_lines": {
        "row_no": "bigint",
        "drop_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
}

# Team 1 and player 1 are hot keys. A null team ID is stored as 0, so child rows with a null team ID join to that team.
TEAM_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, -7, 2**62, None, 999]
PLAYER_IDS = [1] * 12 + list(range(2, 30)) + [None, 0, -5, 2**63 - 1, -(2**40)]
SEASONS = [2017, 2019, 2019, 2020, 2020, None]
CODES = ["WQJL", "wq́jl", "GKZR", "GKZR ", "ÉCU", "ecu", "", None, "BIG", "NIL"]
NAMES = [
    "Ada Lin",
    "ADA LIN",
    "Lin, Ada",
    'Bö "Bo" Ek',
    "",
    " ",
    None,
    "𠌫" * 120,
    "two\nlines",
    "NA",
    "Ｚed",
]
TIMES = [
    "31:07",
    "12",
    "0",
    "120:59",
    "12:75",
    "",
    None,
    " 21:04",
    "5:3",
    "7\n",
    "٣",
    "1000",
] + ["24:30"] * 8
REMARKS = [
    None,
    None,
    None,
    "",
    "INJURY: knee",
    "reinjured",
    "İNJURY",
    "rested",
    "x" * 500,
]
NUMBERS = [None, math.nan, -3.0, 0.5, -0.0, *map(float, range(9))]
FIELDS = [
    "1",
    "2",
    "3",
    "+4",
    "-7",
    "2.13e0",
    "3d",
    ".5",
    "5.",
    " 6",
    "",
    '""',
    "NA",
    '"NULL"',
    "n/A",
    "TRUE",
    "false",
    '"1"',
    '"a, ""b"""',
    "2020-02-29",
    "2021-02-29",
    "2020-01-01 23:59:59",
    "2020-01-01 24:00:00",
    "12:34",
    "1" * 18,
    "1" * 19,
    "٣",
    "é",
]
MALFORMED_FIELDS = ['a"b', '"open', '"closed" late', ' "padded"']


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all source tables, without row numbers."""
    choice = random.Random(seed).choice
    dates = [None] + [
        datetime.date(2019, 12, 20) + datetime.timedelta(offset)
        for offset in range(0, 75, 3)
    ]
    dates += [datetime.date(2020, 1, 4)] * 10
    scores = [None, math.nan, 0.0, -1.0, 99.5, *map(float, range(92, 110))]
    game_ids = [None, *range(1, 260)]

    def generate_row(table):
        values_by_type = {
            "bigint": [None, 0, 1, 2, 3],
            "double": NUMBERS,
            "string": NAMES,
            "date": dates,
            "boolean": [None, True, False],
        }
        return {
            name: choice(values_by_type[dtype])
            for name, dtype in SOURCE_COLUMNS[table].items()
        }

    teams = [
        {**generate_row("teams"), "team_id": team_id, "abbreviation": code}
        for team_id, code in zip(
            [1, 2, 3, 4, 5, 6, -7, None, 2**62, 8, 2, 0, 50],
            [*CODES, "NEW", "ZERO", "wqjl"],
        )
    ]
    players = [
        {
            "player_name": choice(NAMES),
            "team_id": choice(TEAM_IDS),
            "player_id": choice(PLAYER_IDS),
            "season": choice(SEASONS),
        }
        for _ in range(50)
    ]
    games = [
        {
            **generate_row("games"),
            "game_id": choice(game_ids),
            "season": choice(SEASONS),
            "team_id_home": choice(TEAM_IDS),
            "team_id_away": choice(TEAM_IDS),
            "pts_home": choice(scores),
            "pts_away": choice(scores),
        }
        for _ in range(400)
    ]
    games += [
        {},
        {"game_id": 900, "season": 2021, "team_id_home": 8, "team_id_away": 8},
    ]
    box_scores = [
        {
            **generate_row("games_details"),
            **{name: choice(NUMBERS) for name in BOX_SCORE_STATISTICS},
            "game_id": choice(game_ids + [5] * 40),
            "team_id": choice(TEAM_IDS),
            "team_abbreviation": choice(CODES),
            "player_id": choice(PLAYER_IDS),
            "start_position": choice([None, "", "G", "g", "F "]),
            "remark": choice(REMARKS),
            "play_time": choice(TIMES),
        }
        for _ in range(3000)
    ]
    records = [
        "7-2",
        "0-0",
        "4-Mar",
        "",
        None,
        "1-2-3",
        "1234567890-1",
        "007-10",
        "3-4\n",
    ]
    ranking = [
        {
            **generate_row("ranking"),
            "team_id": choice(TEAM_IDS),
            "season_id": choice(SEASONS),
            "home_record": choice(records),
            "road_record": choice(records),
        }
        for _ in range(300)
    ]
    seasons = [*SEASONS, 0, 2021, 2109]
    codes = [*CODES, "ÉCU", "unknown"]
    matchups = [
        dict(
            zip(
                REQUEST_COLUMNS,
                (
                    request_id,
                    choice(seasons),
                    choice(codes),
                    choice(seasons),
                    choice(codes),
                ),
            )
        )
        for request_id in range(400)
    ]
    matchups.append(dict(zip(REQUEST_COLUMNS, (400, 2021, "NIL", 2021, "nil"))))
    tables = {
        "teams": teams,
        "players": players,
        "games": games,
        "games_details": box_scores,
        "ranking": ranking,
        "matchups": matchups,
    }
    return {
        **{name: rows + rows[::9] for name, rows in tables.items()},
        "drop_lines": _generate_drop_lines(random.Random(seed)),
    }


def _generate_drop_lines(rng: random.Random) -> list[dict]:
    headers, lines = [], []
    for drop_id in range(8):
        for source, columns in SOURCE_COLUMNS.items():
            names = (
                rng.sample([*columns, "extra", "pts", ""], len(columns))
                if drop_id % 2
                else list(columns)
            )
            header_fields = [
                rng.choice([name, name.upper(), f'"{name}"']) for name in names
            ]
            file_key = {"drop_id": drop_id, "file_name": f"{source}.csv"}
            headers.append(
                {
                    **file_key,
                    "line_text": ",".join(header_fields)
                    + ('"' if drop_id == 0 else ""),
                }
            )
            choices = [rng.sample(FIELDS, rng.choice([1, 2, 9])) for _ in names]
            choices = [
                FIELDS[:7] if "_id" in name else values
                for name, values in zip(names, choices)
            ]
            for _ in range(rng.choice([0, 3, 25])):
                fields = [rng.choice(values) for values in choices]
                malformed_rows = [
                    [],
                    fields[:2],
                    [*fields, ""],
                    [rng.choice(MALFORMED_FIELDS), *fields[1:]],
                ]
                lines.append(
                    {
                        **file_key,
                        "line_text": ",".join(
                            rng.choice([fields] * 12 + malformed_rows)
                        ),
                    }
                )
    headers.append({"drop_id": 9, "file_name": "notes.txt", "line_text": ""})
    lines.append(
        {
            "drop_id": 9,
            "file_name": "notes.txt",
            "line_text": '"' + '"",' * 20_000 + '"',
        }
    )
    lines.append({"drop_id": 9, "file_name": "notes.txt", "line_text": '"a",' * 20_000})
    rng.shuffle(lines)
    return headers + lines


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each source as Parquet with row numbers. Missing sources are empty and missing values are null."""
    for name, column_types in _SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
        )
        rows = [
            {"row_no": 10 * i, **row}
            for i, row in enumerate(tables.get(name, []), start=1)
        ]
        # Reverse the rows so tests cannot pass by relying on physical row order.
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
