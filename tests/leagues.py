"""Small league datasets for tests. All players, texts and data quality issues are synthetic."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from careerrank.config import season_label
from careerrank.sources import schemas

League = dict[schemas.Table, list[dict]]

FIRST_PULL = datetime(2026, 7, 1, 23, 30, tzinfo=UTC)
INPUT_TABLES = (
    *schemas.FEEDS,
    schemas.NAME_FIXES,
    schemas.LINK_REVIEWS,
    schemas.SAVED_DESCRIPTIONS,
    schemas.WEIGHT_MIXES,
    schemas.SITE_REQUESTS,
    schemas.WATCH_NAMES,
    schemas.FALLBACK_CSV_LINES,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(table: schemas.Table, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def write_inputs(folder: Path, league: League) -> str:
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, league.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def build_tiny_league() -> League:
    """Eleven player seasons whose scores can be worked out by hand. Text ids are legacy, numbers modern."""
    players = [
        (
            "a01",
            "Ana Šimić",
            "Ana Šimić",
            "1995-96",
            "RED",
            80,
            36.0,
            12,
            0.200,
            6,
            0.600,
        ),
        ("b01", "Bo Lee", "Bo Lee", "1995-96", "RED", 70, 20.0, 3, 0.100, 0, 0.520),
        ("c01", "Cy Dunn", "Cy Dunn", "1995-96", "BLUE", 50, 10.0, 1, 0.090, -1, 0.500),
        ("d01", "Di Ross", "Di Ross", "1995-96", "BLUE", 49, 10.2, 3, 0.290, 9, 0.700),
        (1, "Ana Simic", "Ana Šimić", "1996-97", 10, 82, 38.0, 14, 0.220, 7, 0.610),
        (2, "CJ Oak", "C.J. Oak", "1996-97", 10, 60, 25.0, 4, 0.120, 1, 0.540),
        (3, "Ed Fox Jr.", "Ed Fox", "1996-97", 20, 75, 30.0, 5, 0.100, 0.5, 0.530),
        (4, "Gil Hart", None, "1996-97", 20, 40, 15.0, None, None, None, None),
        (1, "Ana Simic", "Ana Šimić", "1997-98", 10, 78, 34.0, 6, 0.110, 2, 0.550),
        (2, "CJ Oak", "C.J. Oak", "1997-98", 10, 80, 37.0, 15, 0.240, 8, 0.620),
        (3, "Ed Fox Jr.", "Ed Fox", "1997-98", 20, 70, 28.0, 4, 0.100, 0, 0.510),
    ]
    standings = [
        ("RED", "1995-96", 60, 20),
        ("BLUE", "1995-96", 20, 60),
        (10, "1996-97", 56, 24),
        (20, "1996-97", 32, 48),
        (10, "1997-98", 52, 28),
        (20, "1997-98", 24, 56),
    ]
    league = defaultdict(list)
    for (
        player_id,
        name,
        archive_name,
        season,
        team,
        games,
        minutes,
        *metrics,
    ) in players:
        common_fields = {"season": season, "pulled_at": FIRST_PULL}
        if isinstance(player_id, str):
            stint = dict(
                slug=player_id,
                name=name,
                team=team,
                games_played=games,
                minutes_played=round(games * minutes),
            )
            league[schemas.LEGACY_STINT_FEED].append(common_fields | stint)
        else:
            stat_line = dict(
                player_id=player_id,
                player_name=name,
                team_id=team,
                gp=games,
                mins=minutes,
            )
            league[schemas.MODERN_PLAYER_FEED].append(common_fields | stat_line)
        if archive_name:
            columns = (
                "win_shares",
                "win_shares_per_48_minutes",
                "box_plus_minus",
                "true_shooting_percentage",
            )
            stat_line = dict(
                zip(columns, metrics),
                slug=str(player_id),
                name=archive_name,
                is_combined_totals=False,
            )
            league[schemas.ADVANCED_FEED].append(common_fields | stat_line)
    for team, season, wins, losses in standings:
        record = {
            "season": season,
            "pulled_at": FIRST_PULL,
            "wins": wins,
            "losses": losses,
        }
        if isinstance(team, str):
            league[schemas.LEGACY_STANDINGS_FEED].append(record | {"team": team})
        else:
            league[schemas.MODERN_STANDINGS_FEED].append(
                record | {"teamid": team, "winpct": wins / (wins + losses)}
            )
    return league


# Each group lists spelling variants of one name. Several players share a group, which creates name collisions.
_SPELLINGS = [
    ["Ana Šimić", "Ana Simic", "Ana S\u030cimic\u0301", "ANA SIMIC Jr.", "Ana Simci"],
    ["T.J. O'Vel-Dax, Jr.", "TJ OVelDax,", "TJ O’Vel-Dax"],
    ['Bo "Stilts" Lee', ' Bo "Stilts" Lee ', 'Bo "Stilts"\xa0Lee'],
    ["Навар Ромдёп", "Навар Ромдеп", "Навар Ромдап"],
    ["İzel {peak_z} 100%_", "Izel {peak_z} 100%_"],
    ["Line\nBreak\\", "Line\r\nBreak\\"],
    ["Unknown Player"],
    ["", ".", "Al"],
    ["Lon " + "ga" * 150, "Lon " + "ga" * 149 + "g"],
    *(
        [f"Player{letter} Plain", f"Player{letter} X. Plain"]
        for letter in "abcdefghijklmno"
    ),
]
_QUERY_STRINGS = [
    "peak=35&win=30&era=20&long=15",
    "peak=70&win=60&era=40&long=30",
    "peak=0&win=0&era=0&long=0",
    "peak=0&win=0&era=0&long=100",
    "peak=0&win=9&era=0&long=0",
    "peak=-5&win=250&era=NaN&long=15px",
    "pe%61k=%34%30&win=+20+&era=%2B1e1&long=5%",
    "peak=x&peak=90&win&era=&long=1=2",
    "",
    None,
]
_SEARCH_TERMS = [
    None,
    "",
    "  ",
    "a",
    "\xa0ANA\t",
    "ši",
    "%",
    "_",
    ".",
    "\\",
    "izel",
    "ромд",
    "PLAIN",
    "ga" * 100,
    "zq" * 40,
]
_TEXTS = [
    "",
    "…",
    'Two\nlines, "quoted" \\ é 🏀',
    "DRAFTED by the Red-Foxes; awards.",
    "Redraft the st blues",
    "st. blue",
]
_CSV_LINES = [
    "player_id,player_name,season,team_id,gp,mp_pg,pts_pg,reb_pg,ast_pg,stl_pg,blk_pg,tov_pg",
    "",
    '1,"Lee, ""Bo""",1990-91,RED,80,30.5,1,2,3,4,5,6',
    '1,"Lee, ""Bo""",1990-91,RED,80,30.5,1,2,3,4,5,6',
    ', Šimić\\ ,1991,"",,.5,1e1,-2,"3",,,',
    "2,Short,1990-91,RED,80",
    "3,Long,1990-91,RED,80,1,1,1,1,1,1,1,",
    "4,Half,1990-91,RED,41.5,1,1,1,1,1,1,1",
    "5,Huge,1990-91,RED,8200000000,1,1,1,1,1,1,1",
    "6,Clock,1990-91,RED,8,31:20,1,1,1,1,1,1",
    "7,Typed,1990-91,RED,8,1d,1,1,1,1,1,1",
    "8,Undefined,1990-91,RED,8,NaN,1,1,1,1,1,1",
    "9;Semicolons;1990-91;RED;8;1;1;1;1;1;1;1",
    "#10,Comment,1990-91,RED,8,1,1,1,1,1,1,1",
    "   ",
    "," * 30_000,
    "11,Tab\tand\rreturn," + "x" * 70_000 + ",RED,8,1,1,1,1,1,1,1",
]


def build_messy_league(seed: int = 7, num_players: int = 40) -> League:
    """Build a league with nulls, NaNs, duplicates, corrections, trades, name collisions and edge-case strings."""
    rng = random.Random(seed)
    league = defaultdict(list)

    def add_pulls(feed: schemas.Feed, key: dict, generate_row) -> None:
        day_offsets = rng.choice([[0], [0], [0], [0], [70], [0, 70], [3, 62, 100]])
        for offset in day_offsets:
            row = (
                key
                | generate_row()
                | {
                    "pulled_at": FIRST_PULL
                    + timedelta(days=offset, hours=rng.randrange(3))
                }
            )
            for column, dtype in feed.types.items():
                if column not in (*feed.key, "pulled_at") and rng.random() < 0.05:
                    row[column] = (
                        rng.choice([None, float("nan"), float("inf"), 99999.0])
                        if dtype == "double"
                        else None
                    )
            league[feed] += [row] * rng.choice([1, 1, 1, 1, 2])

    def generate_metrics(feed: schemas.Feed, dtype: str, generate_value) -> dict:
        return {
            column: generate_value()
            for column in feed.columns
            if feed.types[column] == dtype
        }

    def generate_stint(names: list[str]) -> dict:
        playing_time = {
            "games_played": rng.choice([0, 20, 20, 40, 61]),
            "minutes_played": rng.randrange(201, 2400, 20),
        }
        counts = generate_metrics(
            schemas.LEGACY_STINT_FEED, "int", lambda: rng.randrange(400)
        )
        return counts | playing_time | {"name": rng.choice(names)}

    def generate_modern_stats(names: list[str]) -> dict:
        rates = generate_metrics(
            schemas.MODERN_PLAYER_FEED, "double", lambda: rng.randrange(100, 800) / 20
        )
        team = rng.choice([1, 2, 40000000000, 40000000000, 9, None])
        return rates | {
            "player_name": rng.choice(names),
            "team_id": team,
            "gp": rng.randrange(83),
            "age": 25,
        }

    def generate_advanced_stats(names: list[str]) -> dict:
        return generate_metrics(
            schemas.ADVANCED_FEED, "double", lambda: rng.randrange(-2000, 20000) / 2000
        ) | {
            "name": rng.choice(names),
            "positions": rng.choice(
                [[], [None], ["CENTER"], ["POINT GUARD", None, "CENTER"]]
            ),
            "games_played": rng.choice([20, 40]),
            "minutes_played": rng.choice([500, 1000]),
        }

    def generate_team_record() -> dict:
        return {
            "wins": rng.choice([0, 5, 50]),
            "losses": rng.choice([0, 11, 32]),
            "winpct": rng.randrange(17) / 16,
        }

    for year in (
        1962,
        1972,
        1990,
        1992,
        1994,
        1995,
        1996,
        1997,
        1999,
        2000,
        2001,
        2024,
        2025,
        2026,
    ):
        season_key = {"season": season_label(year)}
        for team, team_id in [("RED FOXES", 1), ("St. Blue", 2), (None, 40000000000)]:
            add_pulls(
                schemas.LEGACY_STANDINGS_FEED,
                season_key | {"team": team},
                generate_team_record,
            )
            add_pulls(
                schemas.MODERN_STANDINGS_FEED,
                season_key | {"teamid": team_id},
                generate_team_record,
            )
        for player in rng.sample(range(num_players), num_players * 2 // 3):
            names, player_key = _SPELLINGS[player % len(_SPELLINGS)], season_key | {
                "slug": f"slug{player}"
            }
            teams = rng.sample(
                ["RED FOXES", "St. Blue", "red foxes", "--", None],
                rng.choice([1, 1, 2]),
            )
            if year >= 1995:
                add_pulls(
                    schemas.MODERN_PLAYER_FEED,
                    season_key | {"player_id": player * 7},
                    lambda: generate_modern_stats(names),
                )
            for team in teams:
                if year <= 1996:
                    add_pulls(
                        schemas.LEGACY_STINT_FEED,
                        player_key | {"team": team},
                        lambda: generate_stint(names),
                    )
                advanced_key = player_key | {
                    "team": team,
                    "is_combined_totals": rng.random() < 0.05,
                }
                add_pulls(
                    schemas.ADVANCED_FEED,
                    advanced_key,
                    lambda: generate_advanced_stats(names),
                )
            if len(teams) > 1 and None not in teams and rng.random() < 0.8:
                combined_key = player_key | {"team": None, "is_combined_totals": True}
                add_pulls(
                    schemas.ADVANCED_FEED,
                    combined_key,
                    lambda: generate_advanced_stats(names),
                )
    for feed in schemas.FEEDS:
        rng.shuffle(league[feed])
    return league | _build_manual_tables(rng, num_players)


def _build_manual_tables(rng: random.Random, num_players: int) -> League:
    names = [name for spellings in _SPELLINGS for name in spellings]
    career_ids = [str(player * 7) for player in range(num_players)] + [
        "slug1",
        "slug2",
        "nobody",
        "007",
    ]
    reviews = [
        {
            "review_id": i,
            "old_player_id": f"slug{i % num_players}",
            "modern_player_id": i % num_players * 7,
            "name_old": rng.choice([*names, None]),
            "verdict": rng.choice(
                ["same", "same", "same", "different", "Different", None]
            ),
        }
        for i in range(num_players + 10)
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": FIRST_PULL + timedelta(hours=rng.randrange(500)),
            "kind": rng.choice(
                ["search", "search", "detail", "compare", "opponent", "surprise"]
            ),
            "mix_id": rng.choice([None, 99, *range(len(_QUERY_STRINGS))]),
            "player_id": rng.choice([*career_ids, None]),
            "opponent_id": rng.choice([*career_ids, None]),
            "search_term": rng.choice(_SEARCH_TERMS),
        }
        for i in range(400)
    ]
    return {
        schemas.NAME_FIXES: [
            {"player_id": player_id, "corrected_name": "Ana Šimić II"}
            for player_id in (7, 70, 999)
        ],
        schemas.LINK_REVIEWS: reviews,
        schemas.SAVED_DESCRIPTIONS: [
            {"player_id": career_id, "description": _TEXTS[i % len(_TEXTS)]}
            for i, career_id in enumerate(career_ids[::2])
        ],
        schemas.WEIGHT_MIXES: [
            {"mix_id": i, "query_string": query}
            for i, query in enumerate(_QUERY_STRINGS)
        ],
        schemas.SITE_REQUESTS: requests + rng.sample(requests, 60),
        schemas.WATCH_NAMES: [
            {"player_name": name}
            for name in [*names[:20], *names[:3], None, "ana simic"]
        ],
        schemas.FALLBACK_CSV_LINES: [
            {"line_id": i, "file_name": f"file{i // 8}.csv", "line_text": line}
            for i, line in enumerate(_CSV_LINES)
        ],
    }
