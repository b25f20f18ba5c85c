SELECT COUNT(*) AS found_channels, COUNT(*) > 0 AS will_write FROM found
