WITH fallbacks AS (
    SELECT domain, count(*) AS fallback_rows FROM landed_events WHERE wiki = domain GROUP BY ALL
), best AS (
    SELECT domain, wiki, count(DISTINCT event_id) AS ids
    FROM landed_events
    WHERE wiki <> domain
    GROUP BY domain, wiki
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY ids DESC, wiki) = 1
)
SELECT domain, fallback_rows, wiki AS resolved_wiki, coalesce(ids, 0) AS evidence
FROM fallbacks
LEFT JOIN best USING (domain)
