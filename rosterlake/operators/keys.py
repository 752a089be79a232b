"""Key columns for each entity. Roster and matchup IDs are scoped to a league."""

TEAM_KEY = ["league_id", "roster_id"]
LEAGUE_WEEK_KEY = ["league_id", "week"]
TEAM_WEEK_KEY = ["league_id", "week", "roster_id"]
GAME_KEY = ["league_id", "week", "matchup_id"]
GAME_SIDE_KEY = ["league_id", "week", "roster_id_root", "roster_id_challenger"]
PLAYER_WEEK_KEY = ["league_id", "week", "roster_id", "player_id"]
ROSTER_SPOT_KEY = ["league_id", "roster_id", "player_id"]
TRANSACTION_KEY = ["transaction_id"]
DRAFT_KEY = ["league_id", "candidate"]
