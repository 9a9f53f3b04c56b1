"""Plain-Python statements of job results that SQL cannot state simply."""

from __future__ import annotations

import json
from collections import Counter


def envelope_events(posts):
    """posts: iterable of (post_id, payload) -> Counter of (post_id, idx, headers, body)."""
    out = Counter()
    for post_id, payload in posts:
        try:
            doc = json.loads(payload)
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, list):
            continue
        for idx, item in enumerate(doc):
            if not isinstance(item, dict):
                continue
            headers = item.get("headers")
            hmap = {k: v for k, v in headers.items() if isinstance(v, str)} \
                if isinstance(headers, dict) else {}
            body = item.get("body") if isinstance(item.get("body"), str) else None
            out[(post_id, idx, tuple(sorted(hmap.items())), body)] += 1
    return out
