SELECT * FROM stored_silver
