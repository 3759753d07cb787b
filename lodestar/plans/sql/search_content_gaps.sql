WITH known AS (
    SELECT DISTINCT unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}')) AS term
    FROM doc_files WHERE regexp_full_match(path, 'docs/[^/]+\.md')
),
words AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}_]{2,}')) AS term FROM search_queries),
asked AS (SELECT w.*, k.term IS NOT NULL AS known FROM words w LEFT JOIN known k USING (term) WHERE w.term NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'for', 'on', 'with', 'at', 'by', 'an', 'be', 'this', 'that', 'it', 'as', 'or', 'from', 'was', 'are', 'not', 'we', 'you', 'when', 'if', 'all', 'our', 'can')),
answered AS (SELECT *, bool_or(known) OVER (PARTITION BY query_id) AS answered FROM asked)
SELECT term, COUNT(*) AS requests, COUNT(*) FILTER (NOT answered) AS unanswered FROM answered WHERE NOT known GROUP BY term
