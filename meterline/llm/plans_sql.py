"""DuckDB reference queries for the plans in ``plans``, covering the outputs that SQL can express."""

import string


def _split_words_sql(pattern: str) -> str:
    lowercase_sql = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_WHITESPACE_WORDS = _split_words_sql(r"[^\x20\x09-\x0D]+")
_BENCHMARK_WORDS = _split_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# All columns of ``chat_digests`` except the formatted text length, which depends on the template.
CONVERSATION_DIGESTS = """
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS turns,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id)"""

# The first three columns of ``source_mix``.
SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WHITESPACE_WORDS}) AS size FROM documents)"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_BENCHMARK_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
        AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, ahead[1:width] AS phrase FROM places, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (phrase, width))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

# All columns of ``language_model_scores`` except the Katz score. DuckDB has no CRC-32, so the
# connection must provide a ``held_out_ids`` table.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(list_append({_WHITESPACE_WORDS}, 'END')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 0.5)::DOUBLE / (train_tokens + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, text, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))"""
