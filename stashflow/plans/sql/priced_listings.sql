-- uses: eligible_listings
SELECT * FROM eligible_listings WHERE price >= 0
