SELECT * FROM activity_weeks
