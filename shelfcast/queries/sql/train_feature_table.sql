SELECT * EXCLUDE (frame) FROM features WHERE frame = 'train'
