SELECT * EXCLUDE (stage) FROM parsed_events WHERE stage = 'landed'
