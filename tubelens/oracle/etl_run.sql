SELECT * FROM report ORDER BY year DESC, month DESC, name
