SELECT * FROM vid_data
