"""A small invented landing (made up for the tests) and helpers to write variants of it."""

from __future__ import annotations

import copy
import json
import os

FETCHED = "2026-11-02T10:00:00Z"
LANDED = "2026-11-02T10:00:05Z"


def _line(request_id, response, **extra):
    return {"request_id": request_id, "fetched_at": FETCHED, "landed_at": LANDED,
            "response": response, **extra}


def _video(vid, title, published, views, likes, comments, duration):
    snippet = {"publishedAt": published}
    if title is not None:
        snippet["title"] = title
    stats = {"viewCount": views, "likeCount": likes, "commentCount": comments}
    return _line(vid, {"items": [{"id": vid, "snippet": snippet, "statistics": stats,
                                  "contentDetails": {"duration": duration}}]})


def golden() -> dict[str, list[dict]]:
    """Three found channels (two named Alpha), one unknown id, two pages, an unprocessed video."""
    channels = [
        _line("chA", {"items": [{"id": "chA", "snippet": {"title": "Alpha", "publishedAt": "2015-03-01T08:00:00Z"},
                                 "statistics": {"videoCount": "3", "subscriberCount": "120", "viewCount": "9000"},
                                 "contentDetails": {"relatedPlaylists": {"uploads": "plA"}}}]}),
        _line("chB", {"items": [{"id": "chB", "snippet": {"title": "Beta", "publishedAt": "2018-07-09T23:59:59Z"},
                                 "statistics": {"videoCount": "3", "viewCount": "4000000000"},
                                 "contentDetails": {"relatedPlaylists": {"uploads": "plB"}}}]}),
        _line("chC", {"items": [{"id": "chC", "snippet": {"title": "Alpha", "publishedAt": "2020-02-29T00:00:00Z"},
                                 "statistics": {"videoCount": "1", "subscriberCount": "7", "viewCount": "250"},
                                 "contentDetails": {"relatedPlaylists": {"uploads": "plC"}}}]}),
        _line("chX", {}),
    ]

    def page(pl, token, nxt, vids):
        response = {"items": [{"contentDetails": {"videoId": v}} for v in vids]}
        if nxt is not None:
            response["nextPageToken"] = nxt
        return _line(pl, response, page_token=token)

    pages = [page("plA", None, "t1", ["v1", "v2"]), page("plA", "t1", None, ["v3", "v4"]),
             page("plB", None, None, ["v5", "v6", "v8"]), page("plC", None, "", ["v7"])]
    statuses = [_line(v, {"items": [{"id": v, "status": {"uploadStatus": "uploaded" if v == "v4" else "processed"}}]})
                for v in ["v1", "v2", "v3", "v4", "v5", "v6", "v7", "v8"]]
    videos = [
        _video("v1", "One", "2023-01-05T10:00:00Z", "1000", "100", "10", "PT1H2M3S"),
        _video("v2", "Two", "2023-01-31T23:59:59Z", "16", "1", "0", "PT15M"),
        _video("v3", None, "2023-02-01T00:00:00Z", "400", "200", "3", "PT45S"),
        _video("v5", "Five", "2023-01-10T12:00:00Z", "3000000000", "30000000", "3000000", "PT2H"),
        _video("v6", "Six", "2023-01-20T12:00:00Z", "0", "0", "0", "P0D"),
        _video("v7", "Seven", "2023-01-15T12:00:00Z", "200", "10", "2", "P1DT2H3M4S"),
        _video("v8", "Eight", "2022-12-31T23:00:00Z", "50", "5", "0", "PT1H5S"),
    ]
    requests = [{"channel_id": c, "requested_at": FETCHED} for c in ["chA", "chB", "chC", "chX"]]
    return {"channel_requests": requests, "channel_responses": channels, "playlist_pages": pages,
            "status_responses": statuses, "video_responses": videos}


def variant(change) -> dict[str, list[dict]]:
    tables = copy.deepcopy(golden())
    change(tables)
    return tables


def find(rows, request_id, page_token="absent"):
    for row in rows:
        if row["request_id"] == request_id and (page_token == "absent" or row.get("page_token") == page_token):
            return row
    raise KeyError(request_id)


def write(folder: str, tables: dict[str, list[dict]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        with open(os.path.join(folder, f"{name}.json"), "w") as out:
            for row in rows:
                out.write(json.dumps(row) + "\n")
    return folder
