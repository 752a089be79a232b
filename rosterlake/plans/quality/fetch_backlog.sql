-- uses: week_horizon
SELECT league_id, season, week, count(*) AS expected, count(*) - count(landed) AS missing,
       CASE WHEN count(landed) = 0 THEN 'absent' ELSE 'incomplete' END AS state
FROM week_horizon
JOIN (SELECT DISTINCT league_id, roster_id FROM rosters) USING (league_id)
LEFT JOIN (SELECT DISTINCT league_id, week, roster_id, true AS landed FROM matchups)
    USING (league_id, week, roster_id)
GROUP BY league_id, season, week
HAVING count(landed) < count(*)
