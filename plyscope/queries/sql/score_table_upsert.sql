SELECT * FROM score_table
