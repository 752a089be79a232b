WITH RECURSIVE links AS (
    SELECT DISTINCT a.league_id AS one, b.league_id AS other
    FROM league_users a JOIN league_users b USING (user_id)
), reached(league_id, member) AS (
    SELECT league_id, min(user_id) FROM league_users GROUP BY league_id
    UNION
    SELECT l.other, r.member FROM reached r JOIN links l ON l.one = r.league_id
), labelled AS (
    SELECT user_id, league_id, community_id FROM league_users
    JOIN (SELECT league_id, min(member) AS community_id FROM reached GROUP BY league_id)
    USING (league_id)
)
SELECT DISTINCT user_id, community_id,
       count(DISTINCT user_id) OVER (PARTITION BY community_id) AS users,
       count(DISTINCT league_id) OVER (PARTITION BY community_id) AS leagues
FROM labelled
