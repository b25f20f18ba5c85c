SELECT * FROM uploads
