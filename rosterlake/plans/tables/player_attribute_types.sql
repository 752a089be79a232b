-- uses: doc_attributes
SELECT make_timestamp(epoch_us(fetched_at)) AS fetched_at, attribute, count(*) AS present,
       count(*) FILTER (json_kind <> 'NULL') AS filled,
       CASE WHEN bool_and(json_kind = 'NULL') THEN 'empty'
            WHEN bool_and(json_kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_or(json_kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'string'
            WHEN bool_and(TRY_CAST(text AS DOUBLE) % 1 = 0) THEN 'integer'
            ELSE 'double' END AS inferred_type
FROM doc_attributes
GROUP BY 1, 2
