"""DuckDB reference SQL for the corpus queries, or for the parts that can be expressed in SQL.

The statements cross-check results on small datasets. Each input table must be registered as a view
of the same name.
"""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> 15 - 5 * (i % 4)) % 32]
           FOR i IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWERCASE_ARGS}) AS key
    FROM numbered),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same_key >= 3
              AND doc_id < max(doc_id) OVER same_key AS dropped
    FROM keyed WINDOW same_key AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

BASIC_TEXT_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS} AS words,
           [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM split),
repeated AS (
    SELECT doc_id, start FROM starts
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start : start + 7]) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Takes the ids of the held-out documents as the $held_out parameter.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, list_contains($held_out, doc_id) AS held_out,
           translate(unnest(list_append({_WORDS}, ' ')), {_ASCII_LOWERCASE_ARGS}) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
