"""Schemas of the landed answer tables and of the tables the jobs produce."""

from __future__ import annotations

# Landed answers: one line per request and its raw answer, nested as the API
# returns it.  Counts are decimal text, times RFC 3339 text.
CHANNEL_REQUESTS = "channel_id STRING, requested_at TIMESTAMP"

CHANNEL_RESPONSES = (
    "request_id STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, "
    "response STRUCT<kind: STRING, items: ARRAY<STRUCT<"
    "id: STRING, "
    "snippet: STRUCT<title: STRING, description: STRING, customUrl: STRING, "
    "publishedAt: STRING, country: STRING>, "
    "statistics: STRUCT<viewCount: STRING, subscriberCount: STRING, "
    "hiddenSubscriberCount: BOOLEAN, videoCount: STRING>, "
    "contentDetails: STRUCT<relatedPlaylists: STRUCT<uploads: STRING>>>>>"
)

PLAYLIST_PAGES = (
    "request_id STRING, page_token STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, "
    "response STRUCT<nextPageToken: STRING, "
    "pageInfo: STRUCT<totalResults: BIGINT, resultsPerPage: BIGINT>, "
    "items: ARRAY<STRUCT<contentDetails: STRUCT<videoId: STRING, videoPublishedAt: STRING>>>>"
)

STATUS_RESPONSES = (
    "request_id STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, "
    "response STRUCT<items: ARRAY<STRUCT<id: STRING, "
    "status: STRUCT<uploadStatus: STRING, privacyStatus: STRING, embeddable: BOOLEAN>>>>"
)

VIDEO_RESPONSES = (
    "request_id STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, "
    "response STRUCT<items: ARRAY<STRUCT<"
    "id: STRING, "
    "snippet: STRUCT<channelId: STRING, title: STRING, description: STRING, "
    "publishedAt: STRING, tags: ARRAY<STRING>, categoryId: STRING, "
    "defaultAudioLanguage: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, favoriteCount: STRING, "
    "commentCount: STRING>, "
    "contentDetails: STRUCT<duration: STRING, definition: STRING, caption: STRING>>>>"
)

LANDED = {
    "channel_requests": CHANNEL_REQUESTS,
    "channel_responses": CHANNEL_RESPONSES,
    "playlist_pages": PLAYLIST_PAGES,
    "status_responses": STATUS_RESPONSES,
    "video_responses": VIDEO_RESPONSES,
}

# The staged tables and the monthly report.
CHANNEL_DATA = (
    "id STRING, name STRING, published_at DATE, video_count BIGINT, "
    "subscriber_count BIGINT, view_count BIGINT"
)
VIDEO_DATA = (
    "id STRING, title STRING, published_at DATE, duration BIGINT, view_count BIGINT, "
    "like_count BIGINT, comment_count BIGINT"
)
CHANNEL_TO_VIDEO = "channel_id STRING, video_id STRING"
MONTHLY_METRICS = (
    "name STRING, year INT, month INT, number_of_videos BIGINT, "
    "total_view_count BIGINT, engagement_rate DOUBLE"
)

STAGED = {
    "channel_data": CHANNEL_DATA,
    "video_data": VIDEO_DATA,
    "channel_to_video": CHANNEL_TO_VIDEO,
}
