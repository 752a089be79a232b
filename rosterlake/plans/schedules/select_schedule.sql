-- uses: schedule_checks, schedule_long
SELECT league_id, candidate, week, slot, team_a, team_b
FROM (SELECT DISTINCT league_id FROM schedule_candidates)
LEFT JOIN (SELECT * FROM schedule_long JOIN schedule_checks USING (league_id, candidate)
           WHERE passed
           QUALIFY candidate = min(candidate) OVER (PARTITION BY league_id)) USING (league_id)
