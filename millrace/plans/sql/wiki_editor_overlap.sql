WITH editors AS (
    SELECT wiki, "user", count(*) OVER (PARTITION BY wiki) AS editors
    FROM landed_events
    WHERE NOT is_bot AND "user" IS NOT NULL
    GROUP BY wiki, "user"
)
SELECT a.wiki AS wiki_a, b.wiki AS wiki_b,
    count(*) AS shared_editors,
    a.editors AS editors_a, b.editors AS editors_b,
    count(*) / (a.editors + b.editors - count(*)) AS overlap
FROM editors a
JOIN editors b ON a."user" = b."user" AND a.wiki < b.wiki
GROUP BY a.wiki, b.wiki, a.editors, b.editors
HAVING count(*) >= 2
