SELECT request_id AS channel_id FROM found
