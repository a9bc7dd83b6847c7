"""A small synthetic feed of edge cases and deliberately malformed records.

The data is skewed: a third of the posts share an author, location and hashtag, and reply to the same post.
"""

from __future__ import annotations

import json
from functools import cache
from random import Random

from tests.building import GAZETTEER, at, to_utc_datetime, payload, make_post

_FIRST_ID = 2**60
_SKEWED_AUTHOR_ID = 2**53 + 1

_LOCATIONS = [
    None,
    "",
    " , ",
    "the moon",
    "The  Moon!",
    "🇺🇦",
    "❤️Ukraine",
    "УКРАЇНА",
    "Ukrainian",
    "Ukrane",
    "Ukraiine",
    "Urkaine",
    "Polamd",
    "Berlin, Poland",
    "Berlin\nLviv",
    "Germany / Ukraine",
    "Guinea-Bissau",
    "New Mexico",
    "New Mexico City",
    "Georgia",
    "Paris",
    "Brest",
    "Odesa",
    "far " * 300 + "Lviv",
]
_HASHTAG_VARIANTS = ["Peace", "peace", "ＰＥＡＣＥ", "caf\u00e9", "cafe\u0301"]
_HASHTAGS = [*_HASHTAG_VARIANTS, "мир", "\U0001d400", "\uffee", "", " ", None, "a", "b"]
_TEXTS = [
    None,
    "",
    "#UKRAINE",
    'first line\r\n"Ukraine": \\ second',
    "❤️ukraine❤️ stand with ukraine",
    "ukraine_now 2ukraine Ukrainian",
    "c++ and a.b in Ukraine",
    "axb, c+++",
    "word " * 500 + "ukraine",
]
_INVALID_TIMESTAMPS = [None, -1, at(5) * 10**6, 2**63 - 1, -(2**63), 4_102_444_800_000]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"oops",
    b"{}",
    b"42",
    b"null",
    b'[{"Id":1,"CreatedAt":1704067200000}]',
    b'{"Id":1,"CreatedAt":1704067200000,"Text":"cut',
    b'{"Id":1,"CreatedAt":1704067200000} and more',
    b'{"Id":1,"CreatedAt":1704067200000,"Source":"\xff"}',
    b'{"Id":1,"createdat":1704067200000}',
    b'{"Id":"1","CreatedAt":"1704067200000","Lang":"uk"}',
    b'{"Id":1,"CreatedAt":1704067200000.5}',
    b'{"CreatedAt":1704067200000,"User":"nobody","HashtagEntities":{"Text":"a"},"Id":2}',
    b'{"HashtagEntities":[null,{"Text":null},7,{"Text":"a"}],\n"CreatedAt":1704067200000}',
    b'{"Id":3,"CreatedAt":1704067200000,"EditCount":2,"Place":{"Name":"Lviv"},"User":{"Badge":{"Kind":"gold"}}}',
    b'{"Id":4,"CreatedAt":1704067200000,"GeoLocation":{"Latitude":50,"Longitude":"east"},"User":{"Badge":[1]}}',
]


@cache
def odd_tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(7)
    posts = _generate_posts(rng)
    return {
        "posts": posts,
        "post_topic": _generate_records(rng, posts),
        "delete_notices": _generate_notices(rng, posts),
        "gazetteer": GAZETTEER,
        "gazetteer_changes": [
            (5, "delete", "Paris", "city", "France", None),
            (1, "upsert", "Paris", "city", "France", 7),
            (2, "delete", "Odesa", "city", "Ukraine", None),
            (3, "upsert", "Odesa", "city", "Ukraine", None),
            (4, "delete", "Nowhere", "city", "Poland", 0),
            (6, "delete", "New Mexico", "region", "United States", 0),
            (7, "upsert", "Berlin", "city", "El Salvador", 1),
        ],
        "tracked_keywords": [
            ("news", "Ukraine"),
            ("news", " ukraine "),
            ("news", "stand with ukraine"),
            ("News", "with"),
            ("code/odd=name", "c++"),
            ("code/odd=name", "a.b"),
            ("", "❤️"),
            ("007", "#ukraine"),
            ("idle", None),
            ("idle", "  "),
            ("idle", "unheard"),
        ],
        "location_labels": [
            (
                i,
                rng.choice(_LOCATIONS) or "",
                rng.choice(["Ukraine", "Unknown", "Mars", None]),
                i < 20,
            )
            for i in range(80)
        ],
        "panel_requests": _generate_requests(rng, posts),
    }


def _generate_posts(rng: Random) -> list[dict]:
    # Event times span midnight and include a burst, a gap, and values on minute boundaries.
    event_times = [
        at(rng.randrange(-30, 10), rng.choice([0, 0, 30, 59])) for _ in range(110)
    ]
    event_times += [at(rng.randrange(10, 14), rng.randrange(60)) for _ in range(170)]
    event_times += [
        at(rng.randrange(40, 76), rng.choice([0, 1, 59])) for _ in range(110)
    ]
    posts = [
        _generate_post(rng, index, event_time)
        for index, event_time in enumerate(sorted(event_times))
    ]
    posts += [
        make_post(None, at(3), "Kyiv", ["a"], created_at=timestamp)
        for timestamp in _INVALID_TIMESTAMPS
    ]
    posts += [
        make_post(
            -5, event_time, "Lviv", ["Peace"], received_at=to_utc_datetime(at(50))
        )
        for event_time in (0, at(-2 * 24 * 60))
    ]
    posts += [make_post(9, at(minute), "Paris", ["gap"]) for minute in (-20, -10)] + [
        make_post(9, at(0, 1), "Paris", ["gap"])
    ]
    # Duplicates of one post with conflicting event times and retweet flags.
    posts += [
        make_post(8, at(minute), None, ["copy"], retweet=minute % 2 == 0)
        for minute in (-25, -22, -21, -12, -1, 0)
    ]
    posts += 3 * [make_post(10, at(41), "Brest", [f"many{i}" for i in range(70)])]
    posts += 3 * [
        make_post(11 + i, at(42), None, [f"chain{i}", f"chain{i * 3 % 7}"])
        for i in range(1, 7)
    ]
    # Authors without a location: a chain of mentions leading to the skewed author, and a disconnected pair.
    posts += [
        make_post(author_id, at(43), None, [], author_id, [author_id - 1])
        for author_id in (201, 202, 203, 301)
    ]
    posts += [
        make_post(200, at(43), None, [], 200, [_SKEWED_AUTHOR_ID]),
        make_post(300, at(43), None, [], 300, [300]),
    ]
    for original in rng.sample(posts, 30):
        redelivered_at = original["received_at"] + (
            to_utc_datetime(rng.choice([0, 0, 1500])) - to_utc_datetime(0)
        )
        posts.append(
            original
            | {
                "received_at": redelivered_at,
                "text": rng.choice(_TEXTS),
                "retweet": None,
            }
        )
    rng.shuffle(posts)
    return posts


def _generate_post(rng: Random, index: int, event_time: int) -> dict:
    is_skewed = index % 3 == 0
    hashtags = rng.choices(_HASHTAGS, k=rng.randrange(4))
    row = make_post(
        rng.choice([None, *20 * [_FIRST_ID + index]]) if index else _FIRST_ID,
        event_time + rng.choice([0, 0.999]),
        "Kyiv" if is_skewed and index % 60 else rng.choice(_LOCATIONS),
        ["Ukraine", *hashtags] if is_skewed else rng.choice([None, hashtags, hashtags]),
        _SKEWED_AUTHOR_ID if is_skewed else rng.choice([None, *range(120)]),
        rng.choices(
            [None, 999, _SKEWED_AUTHOR_ID, *range(120)], k=rng.choice([0, 0, 1, 2])
        ),
        received_at=to_utc_datetime(
            event_time + rng.choice([-2, 0, 0.000001, 3, 3, 3, 59, 600, 601, 900, 2000])
        ),
        text=rng.choice(_TEXTS),
        retweet=rng.choice([True, False, None]),
        in_reply_to_status_id=_FIRST_ID
        + (0 if is_skewed else index + rng.choice([-1, -1, -2, 0, 1, -5000])),
        symbol_entities=rng.choice([None, [], ["UAH", "uah", "", None]]),
        url_entities=rng.choice(
            [
                None,
                [None, {"ExpandedURL": "no scheme"}],
                [{"ExpandedURL": "https://A.example?x=b://c"}, {}],
            ]
        ),
        media_entities=rng.choice(
            [
                None,
                [None, {"Type": "photo"}],
                [{"Type": "video", "VideoVariants": [None, {}, {"Bitrate": index}]}],
            ]
        ),
        place=rng.choice([None, "", '{"Name": "Lviv"}']),
    )
    row["author"] |= {
        "FollowersCount": rng.choice([None, 1, 2]),
        "ScreenName": rng.choice([None, "x", "y"]),
    }
    if index % 40 == 1:
        row |= {
            "author": None,
            "hashtag_entities": [None],
            "user_mention_entities": [None, {"Id": 998}],
        }
    return row


def _generate_records(rng: Random, posts: list[dict]) -> list[tuple]:
    messages = [(row["received_at"], row["post_id"], payload(row)) for row in posts]
    messages += [
        (to_utc_datetime(at(minute)), None, malformed)
        for minute, malformed in enumerate(_MALFORMED_PAYLOADS)
    ]
    offsets = {0: -1, 1: 60, 7: 2**62}
    records = []
    for received_at, post_id, body in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([*12 * [1], 2, 63, 1000])
        key = None if post_id is None else json.dumps({"Id": post_id}).encode()
        records.append((partition, offsets[partition], received_at, key, body))
    return records


def _generate_notices(rng: Random, posts: list[dict]) -> list[tuple]:
    lags = [-601, -600, 0, 0.5, 3600, 3600.000001]
    deleted_posts = rng.choices(
        [row for row in posts if row["post_id"] is not None], k=60
    )
    notices = [
        (
            row["post_id"],
            row["received_at"]
            + (to_utc_datetime(rng.choice(lags)) - to_utc_datetime(0)),
        )
        for row in deleted_posts
    ]
    return [
        *notices,
        *notices[:5],
        (404, to_utc_datetime(at(1))),
        (-(2**63), to_utc_datetime(at(2))),
    ]


def _generate_requests(rng: Random, posts: list[dict]) -> list[tuple]:
    range_bounds = [
        None,
        None,
        *(
            to_utc_datetime(timestamp)
            for timestamp in (
                -1e9,
                0,
                at(-(10**4)),
                at(0),
                at(11) + 1e-6,
                at(41),
                at(70),
                5e9,
            )
        ),
    ]
    request_times = [
        to_utc_datetime(at(-60)),
        to_utc_datetime(at(500)),
        *(row["received_at"] for row in posts[:40]),
    ]
    panels = [
        "minute_series",
        "minute_series",
        "headline_count",
        "headline_count",
        "Headline_Count",
    ]
    return [
        (
            request_id,
            rng.choice(request_times),
            rng.choice(panels),
            rng.choice(range_bounds),
            rng.choice(range_bounds),
        )
        for request_id in range(-5, 200)
    ]
