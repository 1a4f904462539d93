"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests to verify results."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, CAST(item_id AS VARCHAR), text FROM benchmark
),
worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT item_id, least(10, len(words)) AS size,
           unnest([array_to_string(words[i + 1 : i + 10], ' ') FOR i IN range(greatest(1, len(words) - 9))]) AS run
    FROM worded WHERE side = 'item' AND len(words) > 0
),
runs AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS first,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS run
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE side = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE side = 'document'
"""

ROTATED_CHATS = r"""
WITH cleaned AS (
    SELECT conv_id, turn, coalesce(text, '') AS text,
           coalesce(nullif(trim(regexp_replace(role, '[\s\v\x85\pZ]+', ' ', 'g')), ''), 'unknown') AS speaker
    FROM conversations
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, text) AS place,
           (place - 1) // 256 AS part
    FROM cleaned
),
lines AS (
    SELECT conv_id, part, perspective, place, speaker = perspective AS is_own,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body,
           '<|im_start|>' || CASE speaker
               WHEN 'system' THEN 'system' WHEN perspective THEN 'assistant' ELSE 'user name=' || speaker
           END || chr(10) || body || chr(10) AS line
    FROM numbered
    JOIN (SELECT DISTINCT conv_id, part, speaker AS perspective FROM numbered WHERE speaker != 'system')
    USING (conv_id, part)
),
placed AS (
    SELECT *, sum(length(line)) OVER (PARTITION BY conv_id, part, perspective ORDER BY place) - 1 AS stop FROM lines
)
SELECT conv_id, part, perspective, count(*)::INT AS n_turns, string_agg(line, '' ORDER BY place) AS text,
       list({'start': (stop - length(body))::INT, 'end': stop::INT} ORDER BY place) FILTER (is_own) AS mask
FROM placed
GROUP BY conv_id, part, perspective
"""
