WITH records AS (
    SELECT side, site_id, day, id, list_sort(list_distinct(list(value))) AS numbers
    FROM (SELECT 'archive' AS side, site_id, day, id, value FROM ({{readings}})
          UNION ALL
          SELECT 'feed', site_id, day, id, value FROM ({{feed}}))
    WHERE site_id IS NOT NULL AND day IS NOT NULL AND id IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, day AS date,
       count(*) FILTER (f.side IS NULL) AS n_archive_only, count(*) FILTER (a.side IS NULL) AS n_feed_only,
       count(*) FILTER (a.numbers = f.numbers) AS n_same, count(*) FILTER (a.numbers <> f.numbers) AS n_different
FROM (SELECT * FROM records WHERE side = 'archive') a
FULL JOIN (SELECT * FROM records WHERE side = 'feed') f USING (site_id, day, id)
GROUP BY ALL
