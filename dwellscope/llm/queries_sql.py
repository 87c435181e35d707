"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

RULE_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER w AS second, lead(word, 2) OVER w AS third
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS covered_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

URL_VERDICTS = r"""
WITH site_rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), patterns(name, regex) AS (
    VALUES ('||ads.', '^([^/?]*\.)?ads\.'), ('||ads-', '^([^/?]*\.)?ads-'),
           ('||adult-', '^([^/?]*\.)?adult-'), ('||casino-', '^([^/?]*\.)?casino-'),
           ('||free-bets.', '^([^/?]*\.)?free-bets\.'),
           ('||cheap-pills.', '^([^/?]*\.)?cheap-pills\.'), ('||spam-', '^([^/?]*\.)?spam-'),
           ('/wp-login.php^', '/wp-login\.php([^\w.%-]|$)'),
           ('/download/*.exe|', '/download/.*\.exe$')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS subject,
           translate(
               regexp_extract(subject, '^[^/?]*'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(subject, '^[^/?]*([^?]*)', 1) AS path
    FROM pages
), matched AS (
    SELECT page_id, host, path,
           (SELECT arg_max([rule_host || rule_path, rule_verdict], length(rule_host || rule_path))
            FROM site_rules
            WHERE ends_with('.' || host, '.' || rule_host)
              AND starts_with(path, rule_path)) AS site,
           (SELECT first(name ORDER BY length(name) DESC, name DESC)
            FROM patterns WHERE regexp_matches(subject, regex, 'is')) AS unwanted
    FROM parts
)
SELECT page_id, host, path, site[1] AS rule,
       coalesce(site[2], CASE WHEN unwanted IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN site IS NULL THEN unwanted END AS pattern
FROM matched
"""
