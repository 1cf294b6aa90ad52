"""DuckDB reference queries for the :mod:`aerolake.llm.jobs` outputs and columns that SQL can reproduce exactly."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _word_windows_sql(text_expr: str) -> str:
    """Build a query for each word's position, the remaining word count and the five-word shingle starting there."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER onwards" for offset in range(1, 5)
    )
    return f"""
        SELECT doc_id, place, total - place AS words_left, concat_ws(' ', word, {lead_exprs}) AS shingle
        FROM (SELECT doc_id, len(words) AS total, unnest(range(len(words))) AS place, unnest(words) AS word
              FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS words FROM documents))
        WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)"""


NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, shingle FROM ({_word_windows_sql(f"translate(text, {_LOWERCASE_TRANSLATE_ARGS})")})
        WHERE words_left >= 5 OR place = 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT shared.doc_id, other_id FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT other_id, reached FROM reach JOIN links USING (doc_id))
    SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

BASE_RULE_COUNTS = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
               list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
        FROM documents),
    recurring AS (
        SELECT doc_id, place FROM ({_word_windows_sql("text")}) WHERE words_left >= 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS repeated FROM recurring, range(5) AS steps(step) GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""

MATCHING_URL_RULES = f"""
    WITH rules(rule_host, rule_path) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
    parts AS (
        SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT *, (
        SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
    FROM parts"""
