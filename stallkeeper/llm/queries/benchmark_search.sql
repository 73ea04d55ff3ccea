-- Scores every document that shares a term with an item, without any pruning.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, row_number() OVER () AS row_no, text FROM documents
    UNION ALL
    SELECT 'item', item_id, row_number() OVER (), text FROM benchmark
), occurrences AS (
    SELECT side, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS MATERIALIZED (
    SELECT side, id, row_no, term, count(*) AS tf FROM occurrences GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY row_no) AS n, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT row_no) OVER () AS documents, sum(tf) OVER () AS terms
    FROM counts WHERE side = 'document'
), scores AS (
    SELECT item.id AS item_id, item.row_no AS item_no, p.id AS doc_id, p.row_no,
        sum(item.tf * floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * df + 1)))::BIGINT
            * (1000000000 * p.tf // (1000 * p.tf + 8 * (25 + 75 * n * documents // terms))))::BIGINT AS score
    FROM counts item JOIN postings p USING (term) WHERE item.side = 'item' GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
