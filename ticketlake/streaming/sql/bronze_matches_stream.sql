SELECT * EXCLUDE (stage) FROM parsed_matches WHERE stage = 'landed'
