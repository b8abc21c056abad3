-- uses: sightings
SELECT id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS sightings,
       count(DISTINCT note) AS notes, count(DISTINCT accountName) AS sellers
FROM sightings GROUP BY id
