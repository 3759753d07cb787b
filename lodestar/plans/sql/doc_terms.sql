WITH corpus_raw AS (
    SELECT regexp_extract(path, '^docs/([^/]+)\.md$', 1) AS doc_id,
        replace(content, chr(13) || chr(10), chr(10)) AS body
    FROM doc_files
    WHERE regexp_full_match(path, 'docs/[^/]+\.md')
),
corpus AS (
    SELECT doc_id, regexp_replace(body, '^\s+|\s+$', '', 'g') AS text FROM corpus_raw
),
n_docs AS (SELECT COUNT(*) AS n FROM corpus),
tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM corpus
),
doc_terms AS (
    SELECT doc_id, term, COUNT(*) AS tf FROM tokens
    WHERE term NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'for', 'on', 'with', 'at', 'by', 'an', 'be', 'this', 'that', 'it', 'as', 'or', 'from', 'was', 'are', 'not', 'we', 'you', 'when', 'if', 'all', 'our', 'can')
    GROUP BY doc_id, term
),
terms AS (
    SELECT term, COUNT(*) AS df, ln((1 + (SELECT n FROM n_docs)) / (1.0 + COUNT(*))) + 1 AS idf
    FROM doc_terms GROUP BY term
),
raw_w AS (
    SELECT d.doc_id, d.term, d.tf * t.idf AS raw FROM doc_terms d JOIN terms t USING (term)
),
postings AS (
    SELECT doc_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM raw_w
)
SELECT doc_id, term, tf FROM doc_terms
