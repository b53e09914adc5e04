"""Synthetic league CSV files, small enough to compute the expected results by hand."""

from pathlib import Path

FILES = {
    # Team 2 is duplicated with a different abbreviation.
    "teams.csv": """\
TEAM_ID,ABBREVIATION
1,AAA
2,BBB
3,CCC
2,DUP
""",
    # Covers an exact duplicate, a name variant (10) and an unknown team (30).
    "players.csv": """\
PLAYER_ID,PLAYER_NAME,TEAM_ID,SEASON
10,Ada,1,2019
10,Ada,1,2019
10,Ada R.,2,2020
20,Bo,2,2019
30,Cy,9,2019
""",
    # Covers a week spanning a year boundary (100, 101), a duplicate key (102), an unknown team (103),
    # missing scores (104) and inconsistent team columns (201).
    "games.csv": """\
GAME_ID,GAME_DATE_EST,SEASON,HOME_TEAM_ID,VISITOR_TEAM_ID,TEAM_ID_home,TEAM_ID_away,PTS_home,PTS_away
100,2019-12-29,2019,1,2,1,2,110,100
101,2020-01-04,2019,2,1,2,1,104,98
102,2020-01-05,2019,1,2,1,2,106,102
102,2020-01-05,2019,1,2,1,2,1,1
103,2020-01-06,2019,9,2,9,2,90,80
104,2020-01-07,2019,1,3,1,3,,
200,2021-01-02,2020,1,2,1,2,120,115
201,2021-01-03,2020,2,3,2,1,112,108
""",
    # Covers a name that must not overwrite the roster name (10), missing statistics (20, 30), a key with an
    # orphan row, then a valid row, then a duplicate (40), and a row referencing a rejected game (50).
    "games_details.csv": """\
GAME_ID,TEAM_ID,TEAM_ABBREVIATION,TEAM_CITY,PLAYER_ID,PLAYER_NAME,PTS,REB,AST
100,1,AAA,Alpha,10,A. Other,20,5,5
100,2,BBB,Beta,20,Bo,25,5,5
101,1,AAA,Alpha,10,Ada,15,3,2
101,2,BBB,Beta,20,Bo,10,,5
102,9,ZZZ,Nowhere,40,Di,99,9,9
102,1,AAA,Alpha,40,Di B.,30,6,4
102,1,AAA,Alpha,40,Di B.,50,0,0
102,2,BBB,Beta,20,Bo,12,4,4
103,2,BBB,Beta,50,Ed,60,1,1
104,3,CCC,Gamma,30,Cy,,,
200,2,BBB,Beta,10,Ada R.,22,7,3
201,2,BBB,Beta,20,Bo,18,2,8
""",
    "ranking.csv": """\
SEASON_ID,STANDINGSDATE
2019,2020-01-04
2019,
2020,2021-01-03
""",
}

EXPECTED_ROW_COUNTS = {
    "teams": 3,
    "players": 5,
    "player_seasons": 3,
    "games": 6,
    "games_details": 9,
}

EXPECTED_LEADERS = [
    (2019, 201952, 10, "Ada", 50.0),
    (2019, 201952, 20, "Bo", 50.0),
    (2019, 202001, 40, "Di", 40.0),
    (2020, 202052, 10, "Ada", 32.0),
    (2020, 202101, 20, "Bo", 28.0),
]


def write_files(output_dir: Path) -> str:
    """Write the five CSV files and return the directory path."""
    for name, text in FILES.items():
        (output_dir / name).write_text(text)
    return str(output_dir)
