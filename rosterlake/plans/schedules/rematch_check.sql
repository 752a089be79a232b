-- uses: schedule_checks
SELECT league_id, candidate, min_gap, rematch_ok FROM schedule_checks
