SELECT * FROM standing
