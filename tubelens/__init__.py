"""tubelens: video-channel analytics on Spark.

Reads landed answers of a video platform's data API (channel lookups, uploads
playlist pages, upload-status lookups and video detail lookups), keeps the
current answer of every request, flattens the answers into typed channel,
video and channel-to-video tables, reports gaps and dirt in the landing, and
computes each channel's monthly video count, total views and mean engagement
rate.  Every step is a DataFrame plan, so the same code runs on one machine or
on a cluster.
"""

from tubelens.sources.landing import Landing, read_landing

__all__ = ["Landing", "read_landing"]
