"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

from moodtide.llm.queries import URL_RULES
from moodtide.llm.url_filter import SOFT_TERMS, STRICT_TERMS


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


JACCARD_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({ascii_lower("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words), 3) - 1)]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = rf"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
urls AS (
    SELECT page_id,
           {ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           ' ' || regexp_replace(lower(url_decode(coalesce(url, ''))), '\PL', ' ', 'g') || ' ' AS letters,
           [t FOR t IN {sorted(STRICT_TERMS)} IF contains(letters, ' ' || t || ' ')] AS strict_hits,
           [t FOR t IN {sorted(SOFT_TERMS)} IF contains(letters, ' ' || t || ' ')] AS soft_hits,
           round(coalesce(list_sum([(MAP {SOFT_TERMS})[t] FOR t IN soft_hits]), 0)::DOUBLE, 9) AS soft_score
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(verdict, if(len(strict_hits) > 0 OR len(soft_hits) > 1 AND soft_score >= 1, 'block', 'allow'))
           AS verdict,
       strict_hits, soft_hits, soft_score
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
