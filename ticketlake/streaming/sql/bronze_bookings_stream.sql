SELECT * EXCLUDE (stage) FROM parsed_bookings WHERE stage = 'landed'
