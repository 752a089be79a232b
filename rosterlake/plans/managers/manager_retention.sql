-- uses: users_table
WITH played AS (
    SELECT user_id, season, min(season) OVER (PARTITION BY user_id) AS cohort,
           lag(season) OVER (PARTITION BY user_id ORDER BY season) AS previous
    FROM (SELECT DISTINCT user_id, season FROM users_table WHERE season IS NOT NULL)
)
SELECT cohort, season, cohort_size, count(*) AS active,
       count(*) FILTER (previous < season - 1) AS returned, count(*) / cohort_size AS retention
FROM played
JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM played GROUP BY cohort)
    USING (cohort)
GROUP BY cohort, season, cohort_size
