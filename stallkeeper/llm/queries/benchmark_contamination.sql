-- Compares every stretch of every document with every window of that length, without an index.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[place:place + 12], ' ')
                   FOR place IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[begin:begin + width - 1], ' ')
                   FOR begin IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
), postings AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM texts WHERE NOT is_item
), window_words AS (
    SELECT window_no, item_id, len(terms) AS width, unnest(terms) AS word, unnest(range(len(terms))) AS term_no
    FROM (SELECT row_number() OVER (ORDER BY item_id, terms) AS window_no, item_id, terms
          FROM (SELECT id::VARCHAR AS item_id,
                       unnest([words[begin:begin + 12] FOR begin IN range(1, greatest(len(words) - 11, 2))]) AS terms
                FROM texts WHERE is_item))
), rarest AS (
    SELECT window_no, word, term_no
    FROM window_words LEFT JOIN (SELECT word, count(*) AS frequency FROM postings GROUP BY word) USING (word)
    QUALIFY row_number() OVER (PARTITION BY window_no ORDER BY frequency NULLS FIRST, term_no) = 1
), expected AS MATERIALIZED (
    SELECT doc_id, window_no, item_id, width, place, term_no, word, place + term_no + unnest([-1, 0, 1]) AS word_no
    FROM (SELECT DISTINCT doc_id, window_no, word_no - term_no + unnest([-1, 0, 1]) AS place
          FROM postings JOIN rarest USING (word))
    JOIN window_words USING (window_no) WHERE place >= 0
), near_hits AS (
    SELECT doc_id AS near_id, count(DISTINCT word_no) AS n_near_hit, count(DISTINCT item_id) AS n_near_items
    FROM (SELECT doc_id, item_id, unnest(list(word_no)) AS word_no
          FROM expected JOIN postings USING (doc_id, word, word_no)
          GROUP BY doc_id, window_no, item_id, width, place HAVING count(DISTINCT term_no) = width)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated,
       coalesce(n_near_hit, 0) AS n_near_hit, coalesce(n_near_items, 0) AS n_near_items,
       coalesce(20 * n_near_hit >= len(words), false) AS near_contaminated
FROM texts LEFT JOIN hits ON doc_id = id LEFT JOIN near_hits ON near_id = id WHERE NOT is_item
