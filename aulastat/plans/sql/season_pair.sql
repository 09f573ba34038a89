SELECT * FROM status_pair
