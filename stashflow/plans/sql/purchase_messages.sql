-- uses: eligible_listings
SELECT seq, concat('@', coalesce(accountName, 'null'), ' Hi, I would like to buy your ', cleanName, ' listed for ',
                   coalesce(note, 'null'), ' in ', coalesce(league, 'null'), ' (stash tab ', coalesce(stashName, 'null'),
                   '; position: left ', coalesce(CAST(x AS VARCHAR), 'null'), ', top ', coalesce(CAST(y AS VARCHAR), 'null'), ')') AS privateMessage
FROM eligible_listings
