SELECT * FROM towns
