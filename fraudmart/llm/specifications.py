"""Straightforward DuckDB SQL reference implementations of the corpus jobs, for small tables."""

URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns(word) AS (
    VALUES ('bets'), ('betting'), ('casino'), ('pills'), ('poker'), ('porn'), ('viagra'), ('xxx')
), parsed AS (
    SELECT page_id, url,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), judged AS (
    SELECT *,
           (SELECT arg_max({'name': r.host || r.path, 'verdict': r.verdict},
                           length(r.host || r.path))
            FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS site,
           (SELECT arg_max(word, (length(word), word))
            FROM patterns
            WHERE word IN regexp_extract_all(lower(p.url), '[a-z0-9]+')) AS word
    FROM parsed p
)
SELECT page_id, host, path, site.name AS rule,
       coalesce(site.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(site.name IS NULL, word, NULL) AS pattern
FROM judged
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place
          FROM worded WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared s JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.size >= 85 * (a.size + b.size - s.size)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
