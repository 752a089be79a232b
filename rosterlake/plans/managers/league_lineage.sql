WITH RECURSIVE links AS (
    SELECT unnest([a.league_id, b.league_id]) AS one, unnest([b.league_id, a.league_id]) AS other
    FROM leagues a JOIN leagues b ON a.previous_league_id = b.league_id
), reached(league_id, relative) AS (
    SELECT league_id, league_id FROM leagues
    UNION
    SELECT r.league_id, l.other FROM reached r JOIN links l ON l.one = r.relative
), founded AS (
    SELECT r.league_id, first(l.league_id ORDER BY l.season, l.league_id) AS lineage_id
    FROM reached r JOIN leagues l ON l.league_id = r.relative GROUP BY r.league_id
)
SELECT league_id, lineage_id,
       row_number() OVER (PARTITION BY lineage_id ORDER BY season, league_id) AS edition,
       count(*) OVER (PARTITION BY lineage_id) AS editions
FROM founded JOIN leagues USING (league_id)
