SELECT * FROM record_texts WHERE topic = 'ipl2026'
