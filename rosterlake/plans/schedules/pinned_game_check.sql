-- uses: schedule_checks
SELECT league_id, candidate, pinned_ok FROM schedule_checks
