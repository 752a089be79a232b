-- uses: users_table
WITH strays AS (
    SELECT user_id, nullif(nullif(username, ''), 'NA') AS username, count(*) AS sheet_rows,
           CAST(coalesce(sum(payout), 0) AS DOUBLE) AS payout
    FROM podium
    WHERE user_id NOT IN ('', 'NA') AND user_id NOT IN (SELECT user_id FROM users_table)
    GROUP BY 1, 2
), matched AS (
    SELECT *,
           (SELECT min(u.user_id) FROM users_table u WHERE u.user_id[:15] = s.user_id[:15]
            HAVING count(DISTINCT u.user_id) = 1) AS by_digits,
           (SELECT min(u.user_id) FROM users_table u WHERE u.username = s.username
            HAVING count(DISTINCT u.user_id) = 1) AS by_name
    FROM strays s
)
SELECT user_id, username, sheet_rows, payout, coalesce(by_digits, by_name) AS proposed_user_id,
       CASE WHEN by_digits IS NOT NULL THEN 'digits' WHEN by_name IS NOT NULL THEN 'username' END
           AS evidence
FROM matched
