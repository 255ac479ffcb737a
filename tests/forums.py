"""Small forum datasets for tests. All names and text, including malformed lines, are synthetic."""

import gzip
import json
import random
from calendar import timegm
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from releasewake.sources import schemas

SCHEMAS = {
    "forum_submissions": schemas.SUBMISSIONS,
    "forum_comments": schemas.COMMENTS,
    "submission_lines": schemas.DELIVERY_LINES,
    "comment_lines": schemas.DELIVERY_LINES,
    "releases": schemas.RELEASES,
    "titles": schemas.TITLES,
    "title_docs": schemas.TITLE_DOCS,
}

_ROWS_PER_FILE = 1_000

_HIGH_VOLUME_SUBREDDITS = [
    "alpha",
    "Alpha",
    "alpha ",
    " alpha",
    "beta",
    "gamma",
    "delta",
    "ÉCLAT",
    "éclat",
    "",
]
_LOW_VOLUME_SUBREDDITS = ["￮", "😀", "(none)", *(f"town_{i}" for i in range(60))]
_WORDS = [
    *(
        "episode",
        "Episode",
        "chapter",
        "the",
        "café",
        "café",
        "CAFÉ",
        "星砂",
        "x²",
        "😀",
    ),
    *(
        "r/alpha",
        "/R/BETA,",
        "or/alpha",
        "r/r/gamma",
        "r/gamma_",
        "ér/delta",
        'a"b\\',
        "\n",
        "\t",
    ),
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "1600000000.0",
    "-5",
    " 1600000000",
    "1600000000\n",
    "16000000000",
    "١٢٣",
]
_MALFORMED_LINES = [
    *(
        "",
        " \t",
        "not json",
        "null",
        "7",
        '"id"',
        "[]",
        '[{"id":"a"},{"id":"b"}]',
        "{}",
    ),
    *("{'id':'a','subreddit':'alpha'}", '{"id":"a","subreddit":"alpha"} and more'),
    *('{"id":"a","subreddit":"alpha"}{"id":"b"}', '{"id":"a","subreddit":"alpha"}}'),
    '{"id":"a","subreddit":"alpha","author":"raw tab\t}"}',
]
_AIR_DATES = [
    *(
        "2020-10-03T00:00:00+00:00",
        "2021-01-01T00:30:00+09:00",
        "2020-4-9",
        "2020-10-10T",
    ),
    *("2021-04-11", "2020-10-1", "2021-10-02"),
    *("2020-02-30", "2020-04-09 ", "soon", "2021", None, 7),
]


def to_epoch_seconds(year: int, month: int, day: int = 1, hour: int = 0) -> int:
    """Convert a UTC date and hour to epoch seconds."""
    return timegm((year, month, day, hour, 0, 0))


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_forum_tables(data_dir: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Append the rows as Parquet files to the input tables in ``data_dir`` and return its path."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for start in range(0, max(len(rows), 1), _ROWS_PER_FILE):
            path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                _to_arrow_table(schema, rows[start : start + _ROWS_PER_FILE]), path
            )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write a text file, gzip-compressed if its name ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


def make_monthly_rows(
    subreddit: str, start_month: tuple[int, int], counts: Iterable[int]
) -> list[dict]:
    """Generate archive rows with the given counts for consecutive months from ``(year, month)``."""
    start_index = start_month[0] * 12 + start_month[1] - 1
    return [
        {
            "subreddit": subreddit,
            "year": month_index // 12,
            "month": month_index % 12 + 1,
        }
        for month_index, count in enumerate(counts, start_index)
        for _ in range(count)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables with nulls, duplicates, shared ids, ties, reply cycles and similar names."""
    rng = random.Random(seed)
    posts = [_make_post(rng) for _ in range(1_500)]
    comments = [_make_comment(rng, rng.choice(posts)) for _ in range(6_000)]
    comments += [
        {**_make_comment(rng, rng.choice(posts)), "subreddit": name, "author": author}
        for author, n_subreddits in [
            ("bot", 63),
            ("bot51", 51),
            ("roamer", 50),
            ("tourist", 40),
        ]
        for name in _LOW_VOLUME_SUBREDDITS[:n_subreddits]
    ]
    releases = [
        (
            name,
            rng.choice([2020, 2021]),
            rng.choice([1, 4, 10]),
            rng.choice([1, 3, 10, 11, 28]),
        )
        for name in _HIGH_VOLUME_SUBREDDITS[:2]
        + _HIGH_VOLUME_SUBREDDITS[4:]
        + _LOW_VOLUME_SUBREDDITS[:25]
    ]
    releases += [
        ("silent", 2020, 10, 1),
        ("town_58", 2031, 1, 1),
        ("town_59", 1999, 12, 31),
    ]
    titles = [
        (name, rng.randrange(45))
        for name in _HIGH_VOLUME_SUBREDDITS[3:] + _LOW_VOLUME_SUBREDDITS[15:40]
    ]
    documents = [(title_id, _make_payload(rng)) for title_id in range(40)]
    return {
        "forum_submissions": _inject_duplicates(
            rng, [_inject_nulls(rng, row) for row in posts]
        ),
        "forum_comments": _inject_duplicates(
            rng, [_inject_nulls(rng, row) for row in comments]
        ),
        "submission_lines": _make_raw_lines(rng, posts),
        "comment_lines": _make_raw_lines(rng, comments),
        "releases": _inject_duplicates(rng, releases),
        "titles": _inject_duplicates(rng, titles),
        "title_docs": _inject_duplicates(rng, documents),
    }


def _inject_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    row = {name: value for name, value in row.items() if rng.random() > 0.04}
    return (
        {**row, "created_utc": rng.choice(_INVALID_TIMESTAMPS)}
        if rng.random() < 0.05
        else row
    )


def _make_text(rng: random.Random) -> str:
    text = " ".join(rng.choices(_WORDS, k=rng.randrange(6)))
    return rng.choices([text, "[deleted]", "[removed]"], [12, 1, 1])[0]


def _make_common_fields(rng: random.Random) -> dict:
    author = f"user{int(rng.random() ** 3 * 400)}"
    return {
        "author": rng.choices([author, author.upper(), "[deleted]", ""], [40, 2, 4, 1])[
            0
        ],
        "score": rng.choice([-1, 0, 1, 1, 2, rng.randrange(-5_000, 5_000)]),
        "retrieved_on": rng.randrange(3),
        "archived": rng.random() < 0.5,
    }


def _make_post(rng: random.Random) -> dict:
    year = rng.choice([2016, 2018, 2019, 2020, 2020, 2020, 2021, 2021, 2022])
    month = rng.choice([1, 3, 4, 9, 10, 12, rng.randint(1, 12)])
    created_utc = to_epoch_seconds(year, month, rng.choice([1, 3, 11])) + rng.choice(
        [-1, 0, 900]
    )
    return {
        **_make_common_fields(rng),
        "id": f"p{rng.randrange(1_200)}",
        "subreddit": rng.choice(
            rng.choice(
                [
                    _HIGH_VOLUME_SUBREDDITS,
                    _HIGH_VOLUME_SUBREDDITS,
                    _LOW_VOLUME_SUBREDDITS,
                ]
            )
        ),
        "year": year,
        "month": month,
        "created_utc": str(created_utc),
        "title": _make_text(rng),
        "selftext": _make_text(rng),
        "num_comments": rng.choice([-2, 0, 0, 1, 3, 3, rng.randrange(3_000)]),
        "link_flair_text": rng.choice(["News", "News", "news", "", None]),
    }


def _make_comment(rng: random.Random, post: dict) -> dict:
    comment_num = rng.randrange(4_000)
    parent_ids = [
        f"t3_{post['id']}",
        f"t1_c{comment_num - 1}",
        f"t1_c{rng.randrange(4_000)}",
    ]
    edge_case_parent_ids = [
        f"t1_c{comment_num}",
        f"t1_c{comment_num + 1}",
        f"c{comment_num - 1}",
        "t1_",
    ]
    delay = rng.choice(
        [-1, 0, 0, 1_800, 1_801, 3_600, 3_601, rng.randrange(10_000_000)]
    )
    return {
        **_make_common_fields(rng),
        **{name: post[name] for name in ("subreddit", "year", "month")},
        "id": f"c{comment_num}",
        "link_id": rng.choices([f"t3_{post['id']}", post["id"], "t3_gone"], [30, 1, 1])[
            0
        ],
        "parent_id": rng.choice(
            rng.choices([parent_ids, edge_case_parent_ids], [12, 1])[0]
        ),
        "created_utc": str(int(post["created_utc"]) + delay),
        "body": _make_text(rng),
        "controversiality": rng.choice([-1, 0, 0, 1]),
        "distinguished": rng.choice([None, None, "moderator", "Moderator"]),
    }


def _make_raw_lines(rng: random.Random, rows: list[dict]) -> list[tuple]:
    def make_line(row: dict) -> str:
        record = {
            name: value for name, value in row.items() if name not in ("year", "month")
        }
        record |= {
            "id": row["id"] + rng.choice(["", "n"]),
            "retrieved_on": rng.randrange(4),
        }
        keys = [
            "id",
            "subreddit",
            "score",
            "Score",
            "archived",
            "created_utc",
            "year",
            "extra",
            "",
        ]
        values = [None, "", "12", 12, 1600000100.0, True, "true", {"a": [1, "é"]}, []]
        record |= {
            key: rng.choice(values) for key in rng.sample(keys, rng.randrange(3))
        }
        text = json.dumps(
            record, ensure_ascii=rng.random() < 0.5, separators=(",", ":")
        )
        truncated = text[: rng.randrange(len(text))]
        return rng.choices(
            [text, f" {text} ", truncated, rng.choice(_MALFORMED_LINES)], [10, 1, 1, 2]
        )[0]

    lines = _inject_duplicates(
        rng, [(row["year"], row["month"], make_line(row)) for row in rows[:500]]
    )
    return [(line_id, *fields) for line_id, fields in enumerate(lines)]


def _make_payload(rng: random.Random) -> str | None:
    genres = [
        {"name": "Drama"},
        {"name": "drama"},
        {"name": "Épique"},
        {"name": None},
        {},
        None,
    ]
    data = {
        "title": rng.choice([_make_text(rng), None, 5]),
        "episodes": rng.choice([12, None, "12", 1.5]),
        "aired": {
            key: rng.choice(_AIR_DATES + 3 * _AIR_DATES[:7]) for key in ("from", "to")
        },
        "genres": rng.choice(
            [rng.choices(genres, k=3), rng.choices(genres, k=2), [], None, "x"]
        ),
    }
    if rng.random() < 0.1:
        data["aired"] = rng.choice([None, "2020-10-03", []])
    text = json.dumps({"data": data}, indent=rng.choice([None, 1]))
    invalid_payloads = [
        None,
        text[:-1],
        f"{text}]",
        '{"data": []}',
        '{"data": {}}',
        '{"status": 429}',
        "",
    ]
    return rng.choices([text, rng.choice(invalid_payloads)], [3, 1])[0]
