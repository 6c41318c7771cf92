"""Brute-force reference implementations of three corpus jobs in plain DuckDB SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed
    ) WHERE place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT src, dst FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPETITION = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, n ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS gram
    FROM (SELECT *, unnest([3, 4, 5, 7, 10]) AS n FROM placed)
), repeats AS (
    SELECT *, place + n - 1 <= n_words AND count(*) OVER (PARTITION BY doc_id, n, gram) > 1 AS repeated FROM grams
), covered AS (
    SELECT doc_id, n, length(word) AS chars FROM repeats
    QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id, n ORDER BY place ROWS BETWEEN n - 1 PRECEDING AND CURRENT ROW)
), coverage AS (
    SELECT doc_id, count(*) FILTER (n = 5) AS n_repeat_words,
        sum(if(n = 3, chars, 0))::BIGINT AS dup_3gram_chars, sum(if(n = 4, chars, 0))::BIGINT AS dup_4gram_chars,
        sum(if(n = 5, chars, 0))::BIGINT AS dup_5gram_chars, sum(if(n = 7, chars, 0))::BIGINT AS dup_7gram_chars,
        sum(if(n = 10, chars, 0))::BIGINT AS dup_10gram_chars
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
), line_repeats AS (
    SELECT doc_id, sum(if(chars > 0, copies - 1, 0))::BIGINT AS n_dup_lines,
        sum(chars * (copies - 1))::BIGINT AS dup_line_chars
    FROM (
        SELECT doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars, count(*) AS copies
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts) GROUP BY doc_id, line
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * dup_line_chars <= 20 * word_chars AND 100 * dup_3gram_chars <= 50 * word_chars
        AND 100 * dup_4gram_chars <= 30 * word_chars AND 100 * dup_5gram_chars <= 20 * word_chars
        AND 100 * dup_7gram_chars <= 18 * word_chars AND 100 * dup_10gram_chars <= 15 * word_chars AS kept,
    dup_line_chars, dup_3gram_chars, dup_4gram_chars, dup_5gram_chars, dup_7gram_chars, dup_10gram_chars
FROM texts JOIN coverage USING (doc_id) JOIN line_repeats USING (doc_id)
"""

CONTAMINATION = r"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, item_id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), grams AS MATERIALIZED (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY number, n ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS gram
    FROM placed JOIN (SELECT DISTINCT least(n_words, 13) AS n FROM placed WHERE doc_id IS NULL) ON n <= n_words
), hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + n)) AS place
    FROM grams d JOIN grams b USING (n, gram)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL AND n = least(b.n_words, 13) AND b.place + n - 1 <= b.n_words
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
