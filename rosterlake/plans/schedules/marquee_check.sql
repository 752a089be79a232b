-- uses: schedule_checks
SELECT league_id, candidate, marquee_ok FROM schedule_checks
