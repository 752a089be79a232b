-- uses: schedule_long
SELECT DISTINCT league_id, candidate, mu, week FROM schedule_long WHERE mu IS NOT NULL
