SELECT query_id, query, k,
    CASE WHEN query IS NULL THEN 'missing_query'
        WHEN length(query) < 2 THEN 'query_too_short'
        ELSE 'k_out_of_range' END AS reason
FROM search_queries
WHERE query IS NULL OR length(query) < 2 OR COALESCE(k, 3) NOT BETWEEN 1 AND 10
