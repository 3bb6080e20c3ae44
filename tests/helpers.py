"""Small builders of post documents for tests (all content is made up for the tests)."""

from __future__ import annotations

import json


def post(pid, ts_ms, mentions=(), hashtags=(), quoted=None, retweeted=None, reply=None, user="someone",
         text="made-up text", ts_quoted=True):
    doc = {"id": pid, "id_str": str(pid), "text": text,
           "timestamp_ms": str(ts_ms) if ts_quoted else ts_ms,
           "in_reply_to_status_id": reply,
           "entities": {"user_mentions": [{"screen_name": m, "name": m, "id": 1, "indices": [0, 1]} for m in mentions],
                        "hashtags": [{"text": h, "indices": [0, 1]} for h in hashtags],
                        "urls": [], "symbols": []}}
    if user is not None:
        doc["user"] = {"screen_name": user, "id": 7}
    if quoted is not None:
        doc["is_quote_status"] = True
        doc["quoted_status"] = quoted
    if retweeted is not None:
        doc["retweeted_status"] = retweeted
    return json.dumps(doc, ensure_ascii=False)


def quoted(ts_ms, mentions=(), hashtags=(), inner=None):
    q = {"id": 1, "timestamp_ms": str(ts_ms),
         "entities": {"user_mentions": [{"screen_name": m} for m in mentions],
                      "hashtags": [{"text": h} for h in hashtags]}}
    if inner is not None:
        q["quoted_status"] = inner
    return q


OPENING = 1_741_000_200_000  # 2025-03-03 11:10:00 UTC


def matinee_posts():
    """Five made-up posts, two minutes apart: one says nothing, one repeats a tag, one quotes a quote, one is a reply, one is in Greek."""
    minutes = [OPENING + i * 120_000 for i in range(5)]
    return [
        post(71, minutes[0], text="doors open"),
        post(72, minutes[1], hashtags=["Matinee", "MATINEE", "popcorn"]),
        post(73, minutes[2], mentions=["usher_9"], quoted=quoted(OPENING - 9_000_000, hashtags=["popcorn"],
                                                                 inner=quoted(OPENING, hashtags=["unseen"]))),
        post(74, minutes[3], mentions=["Usher_9", "box_office"], reply=73),
        post(75, minutes[4], hashtags=["ΤΑΙΝΙΑ"]),
    ]
