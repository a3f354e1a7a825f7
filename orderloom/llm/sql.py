"""Brute-force reference queries (DuckDB SQL) that tests use to verify the results of the corpus jobs."""

from orderloom.llm.texts import WORD_PATTERN

_WORDS_EXPR = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

# Computes connected components. Requires the CTEs nodes (id) and links (a, b), with edges in both directions.
_COMPONENTS_CTE = """
reached (id, via) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON via = a),
components AS (SELECT id, min(via) AS component_id FROM reached GROUP BY id)"""


def _windows_cte(window_words: int) -> str:
    """Build CTEs for tokenized ``docs`` and sliding ``windows`` of ``window_words`` words with a 1-based ``start``."""
    return f"""
    docs AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents),
    each_word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT doc_id, place AS start, md5_number(string_agg(word, ' ') OVER frame) AS content FROM each_word
        WINDOW frame AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_words - 1} FOLLOWING)
        QUALIFY count(*) OVER frame = {window_words})"""


VECTOR_GROUPS = f"""WITH RECURSIVE
nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id, embedding::double[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT l.vec_id AS a, r.vec_id AS b FROM usable l JOIN usable r
    ON l.vec_id != r.vec_id AND list_cosine_similarity(l.vector, r.vector) >= 0.9),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components"""

SHINGLE_GROUPS = f"""WITH RECURSIVE
nodes AS (SELECT doc_id AS id FROM documents),
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: words[i:i + 4])) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS common FROM shingles l JOIN shingles r USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT a, b FROM pairs JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * common >= 75 * (l.size + r.size - common)),
{_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes ON doc_id = id"""

WORDS_AFTER_SUBSTRING_DEDUP = f"""WITH {_windows_cte(50)},
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS rest
    FROM each_word ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

QUALITY_VERDICTS = rf"""WITH {_windows_cte(8)},
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 8)) FROM repeats),
frequencies AS (SELECT doc_id, word, count(*) AS uses FROM each_word GROUP BY ALL),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM covered c WHERE c.doc_id = docs.doc_id) AS n_repeat_words,
        (SELECT max(uses) FROM frequencies f WHERE f.doc_id = docs.doc_id) AS n_top_word,
        len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) AS n_letter_words,
        len(list_filter(words, lambda word: word ~ '\P{{Ll}}*\p{{Lu}}\P{{Ll}}*')) AS n_capital_words
    FROM docs)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND (n_dup_lines <= 2 OR 100 * n_dup_lines <= 30 * len(lines))
        AND 100 * n_top_word <= 30 * n_words AND 100 * n_symbols <= 20 * n_words
        AND 100 * n_letter_words >= 70 * n_words AND 100 * n_capital_words <= 50 * n_words
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words AS kept
FROM counts"""
