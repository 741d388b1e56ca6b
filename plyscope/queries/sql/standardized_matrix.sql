SELECT * FROM standardized
