"""Explicit schemas for all inputs and stored league tables.

IDs have 18 digits, which exceeds double precision, so they are always strings. Points and money are
decimals so that sums don't depend on row order. Schema inference is never used, as it would turn
maps keyed by player ID into structs with one field per player.
"""

LEAGUE_FEEDS = {
    "leagues": """
        league_id string, season string, status string, previous_league_id string,
        settings struct<playoff_week_start: int, waiver_type: int>""",
    "season_state": "season string, week int",
    "league_users": "league_id string, user_id string, display_name string",
    "rosters": "league_id string, roster_id bigint, owner_id string",
    "matchups": """
        league_id string, week int, roster_id bigint, matchup_id bigint, starters array<string>,
        players_points map<string, decimal(10,2)>, fetched_at timestamp""",
    "league_transactions": """
        transaction_id string, league_id string, week int, type string, status string,
        created timestamp, roster_ids array<bigint>, consenter_ids array<bigint>,
        adds map<string, bigint>, drops map<string, bigint>, metadata map<string, string>,
        settings struct<waiver_bid: int>,
        waiver_budget array<struct<sender: bigint, receiver: bigint, amount: int>>,
        fetched_at timestamp""",
}

# Optional feeds that may be missing from a data directory.
PLAYOFF_FEEDS = {
    "playoff_settings": "league_id string, playoff_teams int",
    "playoff_matchups": """
        league_id string, week int, roster_id bigint, bracket string, matchup_id bigint,
        points decimal(10,2), fetched_at timestamp""",
}

PRIZE_SHEETS = {
    "podium": """
        season string, year int, placement int, username string, user_id string,
        payout decimal(12,2)""",
    "standings": """
        league_id string, year int, placement int, username string, user_id string,
        payout decimal(12,2), playoff int""",
    "payouts": """
        placement string, scenario_1 decimal(12,2), scenario_2 decimal(12,2),
        scenario_3 decimal(12,2)""",
}

SCHEMAS = {
    **LEAGUE_FEEDS,
    **PLAYOFF_FEEDS,
    **PRIZE_SHEETS,
    "player_docs": "player_key string, fetched_at timestamp, doc string",
    "schedule_candidates": "league_id string, candidate bigint, rounds array<array<array<string>>>",
    "schedule_rules": "league_id string, kind string, team_a string, team_b string, week int",
}

STORED_SCHEMAS = {
    "users": "league_id string, season int, user_id string, username string, roster_id bigint",
    "matchup": """
        league_id string, season int, week int, matchup_id bigint, roster_id_root bigint,
        user_id_root string, username_root string, points_root decimal(16,2),
        roster_id_challenger bigint, user_id_challenger string, username_challenger string,
        points_challenger decimal(16,2)""",
    "results": """
        league_id string, week int, user_id string, username string, roster_id bigint,
        matchup_id bigint, player_id string, points decimal(10,2), is_starter boolean,
        season int""",
    "trades_transactions": """
        league_id string, season int, transaction_id string, week int, player_id string,
        roster_id_to bigint, waiver_amount int, roster_id_from bigint""",
    "free_agent_transactions": """
        league_id string, season int, type string, week int, transaction_id string, status string,
        bid int, roster_id bigint, player_add string, player_drop string, notes string""",
}
