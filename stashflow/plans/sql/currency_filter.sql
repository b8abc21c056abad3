-- uses: sightings
SELECT * FROM sightings
WHERE strpos(lower(note), 'chaos') > 0 OR strpos(lower(note), 'exa') > 0 OR strpos(lower(note), 'jeweller') > 0
   OR strpos(lower(note), 'fusing') > 0 OR strpos(lower(note), 'alchemy') > 0
