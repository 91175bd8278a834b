"""DuckDB query that applies the default allow/block list from `urls` to each page."""

LISTED_URLS_SQL = """
WITH listed(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
        CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest,
        split_part(split_part(rest, '#', 1), '?', 1) AS address,
        translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(host) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN listed ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
