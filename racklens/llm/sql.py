"""DuckDB SQL reference implementations of selected jobs, used by the tests to verify results."""

CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' ')
    )) AS phrase
    FROM (SELECT *, least(len(words), 13) AS width FROM split WHERE NOT is_document)
    WHERE width > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' ')
    )) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows)
    WHERE is_document
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (phrase)
), findings AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * findings.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN findings USING (doc_id)
WHERE is_document
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1 : 5 * i + 5])::INT + 1]
    ), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

# Formatting a turn adds 14 characters of control strings, one backslash per control string in its
# text, and one per backslash if any backslash could be parsed as an escape.
CHAT_DIGESTS = r"""
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256, formatted_chars
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS lines,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained,
        sum(14 + length(role) + length(text) + len(regexp_extract_all(text, '### |</turn>'))
            + if(regexp_matches(text, '\\[\\#/ ]'), len(regexp_extract_all(text, '\\')), 0)
        )::BIGINT AS formatted_chars
    FROM (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    )
    GROUP BY conv_id
)
"""
