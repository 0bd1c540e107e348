WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), words(word) AS (
    SELECT unnest(['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx'])
), patterns(pattern, regex) AS (
    SELECT '||' || word || '.', '^([^/?#]*\.)?' || word || '\.' FROM words
    UNION ALL SELECT '||' || word || '-', '^([^/?#]*\.)?' || word || '-' FROM words
    UNION ALL SELECT '-' || word || '.*/', '-' || word || '\..*/' FROM words
    UNION ALL VALUES ('/wp-login.php^', '/wp-login\.php([^\w.%-]|$)'),
                     ('/checkout^', '/checkout([^\w.%-]|$)'),
                     ('^sessionid=', '[^\w.%-]sessionid='),
                     ('.exe|', '\.exe$')
), matches AS (
    SELECT page_id, site || prefix AS rule, '||' || site || prefix AS pattern, verdict
    FROM parsed JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    UNION ALL
    SELECT page_id, NULL, pattern, 'block'
    FROM parsed JOIN patterns ON regexp_matches(address, regex, 'is')
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM parsed LEFT JOIN matches USING (page_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY page_id ORDER BY rule IS NULL, length(pattern) DESC, pattern DESC
)
