"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from barwright.llm.queries import RESULTS_PER_ITEM, URL_RULES

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

_RULE_VALUES = ", ".join(
    "('{verdict}', '{host}', '{path}')".format_map(rule) for rule in URL_RULES
)

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES {_RULE_VALUES}),
addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
        translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts['path'] AS path
    FROM pages)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERM = rf"unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'))"

RANKED_SEARCH = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERM} AS term FROM documents) GROUP BY doc_id, term),
corpus AS (SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total_length FROM counts),
scores AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * size // total_length))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM} AS term FROM benchmark) JOIN counts USING (term), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= {RESULTS_PER_ITEM}"""

LINE_DEDUP = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_LOWER_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
common AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM keyed JOIN common USING (key) GROUP BY doc_id"""
