SELECT video_id, item.id AS item_id, item.snippet.channelId AS channel_id, item.snippet.title AS title,
       item.snippet.publishedAt AS published_text, CAST(len(item.snippet.tags) AS INT) AS tag_count,
       CAST(item.statistics.viewCount AS BIGINT) AS view_count,
       CAST(item.statistics.likeCount AS BIGINT) AS like_count,
       CAST(item.statistics.commentCount AS BIGINT) AS comment_count,
       item.contentDetails.duration AS duration_text
FROM vd_cur WHERE item_count > 0
