-- uses: eligible_listings
SELECT typeLine, to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 21600) AS window_end, count(*) AS supply
FROM (SELECT typeLine, unnest(range(epoch_us(ts) // 3600000000 - 5, epoch_us(ts) // 3600000000 + 1)) AS h
      FROM eligible_listings)
GROUP BY typeLine, h
