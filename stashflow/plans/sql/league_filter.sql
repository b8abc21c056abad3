-- uses: sightings
SELECT * FROM sightings WHERE strpos(league, 'Standard') > 0
