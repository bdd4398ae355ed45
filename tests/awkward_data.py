"""A small ratings dataset covering all known edge cases. All rows, including the corrupt ones, are synthetic."""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta, timezone

HUGE_ID = 2**62 + 1
HOT_ITEM, HOT_USER = 1, 1

TITLES = [
    "Harbour Lights (1994)",
    "Harbour Lights (1994)",
    "harbour lights (1994)",
    "Twice (1950) (2001)",
    "Under__Score (2001)",
    "Tabbed\t(1977)",
    "Two\nLines (1980)",
    "Trailing (1999) ",
    "Line End (1999)\n",
    "Glued(1999)",
    "Range (1999-2003)",
    "Hard\u00a0(1999)",
    "Wide (\uff11\uff19\uff19\uff19)",
    " (1999)",
    "Cafe\u0301 (0001)",
    "Caf\u00e9 (2030)",
    "\U0001f3ac (2010)",
    "\uff21 (2010)",
    'Quote " and \\ (1988)',
    "",
    None,
]
GENRES = [
    "Drama",
    "Comedy|Drama",
    "Drama|Drama",
    "Dark Comedy|",
    "|",
    "",
    None,
    "drama| Comedy",
    "Docudrama",
    "null",
]
TIMESTAMPS = [
    None,
    0,
    -1,
    946_684_799,
    946_684_800,
    1_500_000_000,
    1_500_000_000_000,
    253_402_300_799,
    2**63 - 1,
    -(2**63),
]
INVALID_RATINGS = [None, math.nan, math.inf, 0.0, -1.0, 3.7, 99.0]

RATING_LINES = [
    "1::2::4::100",
    "1::2::4::100",
    " 3 :: 4 :: 3.50 :: 7 ",
    "1::2::4::",
    "1::2::4::2020-01-01",
    None,
    "",
    "   ",
    "\t",
    "1::2::4",
    "1::2::4::5::6",
    "1,2,4,5",
    "1:::2::4::5",
    "::::::",
    "user::movie::rating::time",
    "-1::2::4::5",
    "1\t::2::4::5",
    "\u0661::2::4::5",
    "1234567890123456789::2::4::5",
    "123456789012345678::002::4::5",
    "1::2.0::4::5",
    "1::2::NaN::5",
    "1::2::4.::5",
    "1::2::.5::5",
    "1::2::4d::5",
    "1::2::3.7::5",
    "1::2::0::5",
]
MOVIE_LINES = [
    "1::Harbour Lights (1994)::Drama",
    "2::Old Name::Drama",
    "2::New Name::Comedy::restored",
    " 3 :: spaced ::",
    '500::"Quoted, \\ (2001)::Nature',
    "501",
    "502::No Genres",
    "21::::Drama",
    "m7::Bad Id::Drama",
    "::No Id::Drama",
    "",
    None,
]
TRIPLET_FILES = {
    1: [("1 2 4", "3.5"), ("1 2 4", " 4.5e+00 "), (" 3  4  -3.1e-06 ", "-0.25")],
    2: [
        ("1 2 NA", "1"),
        ("1 2 3", "nan"),
        (None, "2"),
        ("5 6 +2", "1e999"),
        ("7 8 1E2", None),
        ("1 2 3 4", "1"),
    ],
    3: [
        ("1\t2\t3", "1"),
        ("1 2 1e999", "1"),
        ("", "1"),
        ("1 2", "1"),
        ("x 2 3", "1"),
        ("1 -2 3", "1"),
    ],
}


def make_zip(*members: tuple[str, bytes | str]) -> bytes:
    """Build an in-memory zip archive from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def tables() -> dict[str, list[tuple]]:
    """Generate the rows for every table. A third of the ratings are duplicates of a single row."""
    rng = random.Random(7)
    user_ids = [*range(-1, 25), HUGE_ID]
    item_ids = [*range(0, len(TITLES) + 4), HUGE_ID]

    def make_rating(extra_ids: tuple = ()) -> tuple:
        value = (
            rng.choice(INVALID_RATINGS)
            if rng.random() < 0.1
            else rng.randint(1, 10) / 2
        )
        return (
            rng.choice([*user_ids, *extra_ids]),
            rng.choice([*item_ids, *extra_ids]),
            value,
            rng.choice(TIMESTAMPS),
        )

    def make_factors(keys: list[int]) -> list[tuple]:
        edge_case_vectors = [None, [], [1.0] * 9, [1.0] * 11, [0.0] * 10, [0.0] * 10]
        edge_case_vectors += [[None] + [1.0] * 9, [math.nan] * 10, [math.inf] * 10]
        valid_vectors = [
            [rng.randint(-8, 8) / 8 for _ in range(10)]
            for _ in keys[len(edge_case_vectors) :]
        ]
        return list(
            zip(
                keys,
                [*valid_vectors[:3], *edge_case_vectors, *valid_vectors[3:]],
                strict=True,
            )
        )

    long_tail_ratings = [
        (100 + i, 100 + i // 2, rng.choice([0.5, 5.0]), i) for i in range(60)
    ]
    ratings = (
        [make_rating() for _ in range(340)]
        + long_tail_ratings
        + [(HOT_USER, HOT_ITEM, 4.0, 1_000_000_000)] * 200
    )
    rng.shuffle(ratings)
    midnight = datetime(2024, 1, 2, tzinfo=timezone.utc)
    events = [
        (
            event_id,
            *make_rating((None, 900, 901, 902)),
            midnight + timedelta(milliseconds=rng.choice([-1, 0, 10**8, 10**10])),
        )
        for event_id in range(150)
    ]
    rating_text = "\n".join("::".join(map(str, row)) for row in ratings)
    malformed_text = "\n".join(filter(None, RATING_LINES))
    paired_lines = [
        (file_id, line_no, *pair)
        for file_id, pairs in TRIPLET_FILES.items()
        for line_no, pair in enumerate(pairs, 1)
    ]
    return {
        "ratings": ratings,
        "probe_ratings": [make_rating((100, 800)) for _ in range(80)],
        "movies": [
            (item_id, title, GENRES[(item_id - 1) % len(GENRES)])
            for item_id, title in enumerate(TITLES, start=1)
        ],
        "rating_feed": events + events[::4],
        "score_requests": [
            (request_id, *make_rating((None, 800))[:2]) for request_id in range(80)
        ],
        "user_factors": make_factors([*user_ids, 700]),
        "movie_factors": make_factors([*item_ids, 700, 701]),
        "rating_lines": list(enumerate(RATING_LINES)),
        "movie_lines": list(enumerate(MOVIE_LINES)),
        "triplet_lines": [row[:3] for row in paired_lines]
        + [(2, 50, "9 9 1"), (4, 1, "1 2 0.5")],
        "prediction_lines": [(*row[:2], row[3]) for row in paired_lines]
        + [(1, 99, "5"), (5, 1, "5")],
        "rating_archives": [
            (
                1,
                "a.zip",
                make_zip(
                    ("x/ratings.dat", rating_text),
                    ("x/movies.dat", "\r\n".join(MOVIE_LINES[:-1])),
                ),
            ),
            (
                2,
                "b.zip",
                make_zip(
                    ("ratings.dat", malformed_text), ("movies.dat", b"2::Caf\xe9::\n")
                ),
            ),
            (3, "c.zip", None),
            (4, "d.zip", b"no zip"),
        ],
    }
