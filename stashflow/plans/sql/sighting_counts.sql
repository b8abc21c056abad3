-- uses: sightings
SELECT accountName, id, note, to_timestamp(start_slot * 300) AS window_start,
       to_timestamp(start_slot * 300 + 1200) AS window_end, count(*) AS sightings
FROM (SELECT accountName, id, note,
             unnest(range(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) - 3,
                          CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) + 1)) AS start_slot
      FROM sightings)
GROUP BY accountName, id, note, start_slot
