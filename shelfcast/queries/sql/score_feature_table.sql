SELECT * EXCLUDE (frame, label) FROM features WHERE frame = 'score'
