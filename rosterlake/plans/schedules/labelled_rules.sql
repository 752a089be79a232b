SELECT DISTINCT league_id, kind, CASE WHEN kind = 'pinned' THEN week END AS week,
       replace('[' || least(team_a, team_b) || ', ' || greatest(team_a, team_b) || ']', chr(39), '')
           AS mu
FROM schedule_rules
WHERE team_a IS NOT NULL AND team_b IS NOT NULL
  AND (kind = 'marquee' OR (kind = 'pinned' AND week IS NOT NULL))
