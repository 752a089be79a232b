SELECT * FROM podium
WHERE year >= 2019 AND placement IS NOT NULL AND payout IS NOT NULL
  AND season NOT IN ('', 'NA') AND username NOT IN ('', 'NA') AND user_id NOT IN ('', 'NA')
