SELECT * FROM {typical_listings} WHERE type = 'town' AND days IS NOT NULL
