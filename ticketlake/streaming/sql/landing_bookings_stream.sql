SELECT * FROM record_texts WHERE topic = 'movies'
