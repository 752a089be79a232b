-- uses: results_table
SELECT * FROM results_table WHERE is_starter
