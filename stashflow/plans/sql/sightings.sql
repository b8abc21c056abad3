SELECT DISTINCT * FROM listings
