SELECT c.id AS channel_id, c.video_count AS declared, COUNT(b.video_id) AS found
FROM ch_data c LEFT JOIN bridge b ON b.channel_id = c.id GROUP BY 1, 2
