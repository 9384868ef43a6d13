"""Reference implementations for testing the corpus queries that DuckDB SQL can express."""

BEST_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT false, item_id, text FROM benchmark
), uses AS (
    SELECT is_document, id, term, count(*) AS tf
    FROM (
        SELECT is_document, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY id) AS doc_length,
        count(DISTINCT id) OVER () AS doc_count, sum(tf) OVER () AS corpus_length
    FROM uses WHERE is_document
), scores AS (
    SELECT item.id AS item_id, doc_id, sum(
        item.tf * floor(1000 * ln((2 * doc_count + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * p.tf)
            // (1000 * p.tf + 12 * (75 + (25 * doc_length * doc_count) // corpus_length)))
    )::BIGINT AS score
    FROM uses item JOIN postings p USING (term) WHERE NOT is_document GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
