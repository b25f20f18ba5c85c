SELECT * FROM ch_data
