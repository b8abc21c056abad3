-- uses: eligible_listings
SELECT typeLine, to_timestamp(h * 3600) AS hour, listed,
       listed - coalesce(lag(listed) OVER (PARTITION BY typeLine ORDER BY h), 0) AS change
FROM (SELECT s.typeLine, s.h, coalesce(c.listed, 0) AS listed
      FROM (SELECT typeLine, unnest(range(min(epoch_us(ts) // 3600000000), max(epoch_us(ts) // 3600000000) + 1)) AS h
            FROM eligible_listings GROUP BY typeLine) s
      LEFT JOIN (SELECT typeLine, epoch_us(ts) // 3600000000 AS h, count(*) AS listed
                 FROM eligible_listings GROUP BY 1, 2) c ON c.typeLine = s.typeLine AND c.h = s.h)
