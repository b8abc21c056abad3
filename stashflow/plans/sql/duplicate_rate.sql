-- uses: dedup_listings
SELECT l.hour, l.landed, l.landed - l.distinct_seq AS replayed, coalesce(k.kept, 0) AS kept,
       1 - coalesce(k.kept, 0) / l.distinct_seq AS removed_share
FROM (SELECT epoch_us(ts) // 3600000000 AS h, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour,
             count(*) AS landed, count(DISTINCT seq) AS distinct_seq
      FROM listings GROUP BY 1, 2) l
LEFT JOIN (SELECT epoch_us(ts) // 3600000000 AS h, count(*) AS kept FROM dedup_listings GROUP BY 1) k ON k.h = l.h
