-- uses: current_lineups
WITH facts AS (
    SELECT m.*, list_filter(m.starters, lambda id: id <> '0') AS named,
           coalesce(map_keys(m.players_points), []) AS rostered,
           EXISTS (FROM leagues l WHERE l.league_id = m.league_id) AS league_known,
           EXISTS (FROM rosters r WHERE r.league_id = m.league_id AND r.roster_id = m.roster_id)
               AS roster_known,
           EXISTS (FROM rosters r
                   JOIN league_users u ON u.league_id = r.league_id AND u.user_id = r.owner_id
                   WHERE r.league_id = m.league_id AND r.roster_id = m.roster_id) AS owned
    FROM current_lineups m
)
SELECT * FROM (
    SELECT league_id, week, roster_id, unnest([
        CASE WHEN NOT league_known THEN 'unknown_league' END,
        CASE WHEN NOT roster_known THEN 'unknown_roster' END,
        CASE WHEN roster_known AND NOT owned THEN 'no_owner' END,
        CASE WHEN len(rostered) = 0 THEN 'no_points' END,
        CASE WHEN list_count(map_values(players_points)) < len(rostered) THEN 'null_points' END,
        CASE WHEN coalesce(len(starters), 0) = 0 THEN 'no_starters' END,
        CASE WHEN NOT list_has_all(rostered, named) THEN 'unscored_starter' END,
        CASE WHEN list_unique(named) < len(named) THEN 'repeated_starter' END]) AS reason
    FROM facts)
WHERE reason IS NOT NULL
