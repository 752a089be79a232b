"""Generate small league datasets with frequent edge cases and data quality issues.

All names, ids and documents are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from rosterlake.sources.schemas import SCHEMAS
from tests.helpers import make_arrow_table

LEAGUE_IDS = [str(900_000_000_000_000_001 + i) for i in range(16)]
USER_IDS = [str(400_000_000_000_000_001 + i) for i in range(30)]
NAMES = [
    "ash",
    "Ash",
    "ash ",
    "o'ak",
    "oak",
    "elm, the",
    'say "yew"',
    "Öl",
    "ﬁr",
    "🌲",
    "",
    "NA",
]
PLAYER_IDS = [
    "1",
    "10",
    "101",
    "2",
    "20",
    "3",
    "4",
    "5",
    "6",
    "7",
    "8",
    "9",
    "11",
    "12",
    "DEF",
]
START_TIME = datetime(2024, 9, 1, tzinfo=UTC)
SEASON_STATE = [("2023", 18), ("2024", 10), ("next", 3)]


def write_edge_case_leagues(folder: Path, seed: int = 7) -> str:
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        return {
            "leagues": self.leagues(),
            "season_state": SEASON_STATE,
            **dict(zip(("league_users", "rosters"), map(self.repeated, self.people()))),
            "matchups": self.repeated(self.matchups()),
            "league_transactions": self.repeated(self.transactions()),
            "player_docs": self.player_docs(),
            "podium": self.repeated(self.podium()),
            "standings": self.repeated(self.standings()),
            "payouts": self.payouts(),
            "schedule_candidates": self.repeated(self.drafts()),
            "schedule_rules": self.repeated(self.rules()),
            "playoff_settings": [
                (league, self.choice([0, 2, 4, None])) for league in LEAGUE_IDS[1:]
            ],
            "playoff_matchups": self.repeated(self.playoff_scores()),
        }

    def maybe(self, value, null_rate: float = 0.07):
        return None if self.random() < null_rate else value

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def some(self, values, max_size: int) -> list:
        return self.sample(values, self.randint(0, max_size))

    def roster(self) -> int | None:
        return self.maybe(self.randint(1, 7))

    def fetch_times(self) -> list[datetime]:
        offsets = [
            timedelta(microseconds=1),
            *(timedelta(days=day) for day in (0, 9, 32, 60)),
        ]
        return [
            START_TIME + offset
            for offset in self.sample(offsets, self.choice([1, 1, 2, 3]))
        ]

    def leagues(self) -> list[tuple]:
        seasons = [
            "2019",
            "2021",
            "2022",
            "2023",
            "2023",
            "2024",
            "2024",
            "2025",
            "2021",
            "2022",
        ]
        seasons += ["2023\n", "２０２３", "23", "2020", "2020"]
        playoff_weeks = [5, 4, 9, 11, 10, 3, None, 4, 9, 10, 5, 5, 5, 0, None]
        return [
            (
                league,
                season,
                self.choice(["complete", "complete", "in_season"]),
                self.choice([None, "0", league, *self.sample(LEAGUE_IDS, 3)]),
                (
                    None
                    if league == LEAGUE_IDS[14]
                    else (week, self.choice([0, 1, 2, 2, None]))
                ),
            )
            for league, season, week in zip(LEAGUE_IDS, seasons, playoff_weeks)
        ]

    def people(self) -> tuple[list[tuple], list[tuple]]:
        members, rosters = [], []
        for i, league in enumerate(LEAGUE_IDS):
            users = self.sample(USER_IDS[:20] if i % 4 else USER_IDS[20:], 8)
            members += [
                (league, user, self.maybe(self.choice(NAMES))) for user in users
            ]
            for roster, user in enumerate(users[: self.choice([1, 6, 7, 7, 7, 7])], 1):
                owner = self.choice(
                    [user] * 9 + [users[0], self.choice(USER_IDS), None]
                )
                rosters.append((league, roster, owner))
        return members, rosters

    def matchups(self) -> list[tuple]:
        return [
            (league, week, roster, *self.lineup(week, roster), fetched_at)
            for league in LEAGUE_IDS
            for week in self.sample(range(13), 12)
            for roster in range(1, self.choice([7, 9, 9]))
            for fetched_at in (
                self.fetch_times() if league > LEAGUE_IDS[1] else [START_TIME]
            )
        ]

    def lineup(self, week: int, roster: int) -> tuple:
        players = self.sample(PLAYER_IDS, self.choice([0, 2, 3, 5, 5, 8, 14]))
        scores = ["0.10", "0.20", "0.30", "0", "0", "-1.50", "7"]
        points = [
            (player, self.maybe(Decimal(self.choice(scores)))) for player in players
        ]
        starters = self.sample(players, max(len(players) - self.randint(0, 2), 0))
        for extra in self.some(["0", "0", None, self.choice(PLAYER_IDS)], 2):
            starters.insert(self.randint(0, len(starters)), extra)
        if week == 2 and roster % 2:
            # Add a high-scoring bench player whose id is a substring of a starter's id.
            points = list({**dict(points), "10": Decimal(30)}.items())
            starters = ["101", *(player for player in starters if player != "10")]
        matchup_id = self.choice([(roster + week) % 8 // 2] * 6 + [1, None])
        return matchup_id, self.maybe(starters), self.maybe(points)

    def playoff_scores(self) -> list[tuple]:
        brackets = {
            1: "winners",
            2: "winners",
            3: "consolation",
            4: "consolation",
            9: "Winners",
        }
        return [
            (
                league,
                12,
                roster,
                *map(self.maybe, (bracket, 1, self.randint(0, 3))),
                fetched_at,
            )
            for league in LEAGUE_IDS
            for roster, bracket in brackets.items()
            for fetched_at in self.fetch_times()
        ]

    def transactions(self) -> list[tuple]:
        rows = []
        for i in range(900):
            league = self.choice(LEAGUE_IDS[:8] + LEAGUE_IDS)
            week = self.choice([0, 1, 2, 2, 3, 3, 4, 5])
            txn_type = self.choice(
                ["waiver", "waiver", "free_agent", "trade", "trade", "Trade"]
            )
            offset = timedelta(
                minutes=30 * self.randint(-4, 4), microseconds=self.choice([0, 0, 1])
            )
            created = START_TIME + timedelta(days=self.randint(0, 2)) + offset
            for fetched_at in self.fetch_times():
                if self.random() < 0.1:
                    txn_type = self.choice(["waiver", "trade"])
                    week = week + 1
                status = self.choice(
                    ["complete", "complete", "complete", "failed", "pending"]
                )
                id_fields = (str(700_000_000_000_000_001 + i), league, week)
                rows.append(
                    (*id_fields, txn_type, status, created, *self.payload(), fetched_at)
                )
        return rows

    def payload(self) -> tuple:
        players = self.sample(PLAYER_IDS[: self.choice([4, 15])], 3)
        adds, drops = (
            [(p, self.roster()) for p in self.some(players, 3)] for _ in range(2)
        )
        notes = self.some(
            [("z", 'a "long"\r\nnote ' * 3000), ("a", "naïve"), ("m", None)], 2
        )
        transfer = (self.roster(), self.roster(), self.maybe(self.randint(0, 3)))
        fields = (
            [self.roster() for _ in range(self.choice([0, 1, 1, 1, 2, 3]))],
            [],
            adds,
            drops,
            notes if self.random() < 0.2 else [],
            (self.maybe(self.randint(0, 9)),),
            self.some([transfer, transfer, None, (None, None, None)], 3),
        )
        return tuple(map(self.maybe, fields))

    def player_docs(self) -> list[tuple]:
        invalid_docs = [
            None,
            "",
            "[]",
            "7",
            '{"player_id": "x"',
            '{"player_id": "x"} tail',
            "{}",
        ]
        rows = []
        for day in range(4):
            snapshot_at = START_TIME + timedelta(days=day)
            rows += [(f"x{i}", snapshot_at, doc) for i, doc in enumerate(invalid_docs)]
            rows += [
                (player, snapshot_at, self.doc(player))
                for player in self.sample(PLAYER_IDS, 13)
            ]
        return rows

    def doc(self, player: str) -> str:
        fields = [
            ("player_id", self.choice([player] * 9 + ["other", None])),
            ("full_name", self.choice(["Zoë O'Test", "nan", None, " Pad "])),
            ("position", self.choice(["RB"] * 6 + ["unknown", None])),
            *self.some([("team", "AAA"), ("team", None), ("Team", {"deep": [1]})], 1),
            *[("age", age) for age in self.some([25, "026", 1000, -1, 25.5, None], 2)],
            *self.some(
                [("share", 1), ("share", 0.5), ("whole", 2.0), ("active", True)], 3
            ),
            *self.some([("gone", None), ("digits", "7"), ("quoted", "true")], 2),
        ]
        escape = self.random() < 0.5
        entries = [
            f'"{key}": {json.dumps(value, ensure_ascii=escape)}'
            for key, value in fields
        ]
        return "{" + ", ".join(entries) + "}"

    def prize_cells(self) -> tuple:
        values = (
            self.randint(2018, 2021),
            self.randint(1, 5),
            self.choice([*NAMES, "two\nlines", "back\\slash", " pad", "cr\r\nlf"]),
            self.choice([*USER_IDS, "NA", "", "4e17"]),
            Decimal(self.choice(["0", "35", "110.01", "-5", "410"])),
        )
        return tuple(self.maybe(value, 0.04) for value in values)

    def podium(self) -> list[tuple]:
        labels = ["S1"] * 9 + ["NA", "", None]
        return [(self.choice(labels), *self.prize_cells()) for _ in range(300)] + [
            (None,) * 6
        ]

    def standings(self) -> list[tuple]:
        leagues = [*LEAGUE_IDS, "NA", None]
        return [
            (self.choice(leagues), *self.prize_cells(), self.choice([0, 1, 1, 2, None]))
            for _ in range(300)
        ]

    def payouts(self) -> list[tuple]:
        return [
            (
                placement,
                *[
                    self.maybe(Decimal(self.randint(1, 9999)) / 100, 0.2)
                    for _ in range(3)
                ],
            )
            for placement in (
                "1",
                "2",
                "2",
                "3",
                " 3",
                "01",
                "4",
                "Bonus",
                "Total",
                None,
            )
        ]

    def drafts(self) -> list[tuple]:
        def make_game() -> list | None:
            names = self.choices(NAMES[:6], k=self.choice([0, 1, 2, 2, 2, 2, 2, 2, 3]))
            return self.maybe([self.maybe(name) for name in names])

        def make_schedule() -> list | None:
            n_weeks = self.choice([0, 1, 4, 8, 14, 16])
            n_games = self.choice([1, 2, 4])
            return self.maybe(
                [
                    self.maybe([make_game() for _ in range(n_games)])
                    for _ in range(n_weeks)
                ]
            )

        return [
            (league, i, make_schedule())
            for league in LEAGUE_IDS[1:]
            for i in range(1, 7)
        ]

    def rules(self) -> list[tuple]:
        rules = [
            (
                self.choice(LEAGUE_IDS[:12]),
                self.choice(["marquee", "marquee", "marquee", "pinned", "Pinned"]),
                *self.choices(NAMES[:6], k=2),
                self.randint(1, 4),
            )
            for _ in range(30)
        ]
        return [tuple(map(self.maybe, rule)) for rule in rules]
