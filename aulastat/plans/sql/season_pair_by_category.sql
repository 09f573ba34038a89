SELECT * FROM cell_pair
