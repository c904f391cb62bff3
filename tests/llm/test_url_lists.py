"""Test the as-of join of captures and URL lists against a changelog replay. Hosts are fictional."""

import random
import re
from datetime import UTC, datetime, timedelta

from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm.made_up import create_dataframe, add_conflicting_columns
from tillhouse.llm import joins
from tillhouse.llm.url_lists import screen_captures, build_validity_intervals

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"
ENTRIES_SCHEMA = "list_name string, effect string, pattern string, change string, changed_at timestamp"
PATTERNS = [
    "a.example",
    "www.a.example",
    "a.example/docs",
    "www.a.example/docs/old",
    "b.example",
]


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(offset)


def replay_list_changes(
    entries: list[tuple], host: str, path: str, fetched_at: datetime
) -> tuple:
    active_entries = set()
    for list_name, effect, pattern, change, changed_at in sorted(
        entries, key=lambda e: (e[4], e[3])
    ):
        domain, slash, prefix = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if matches_url and changed_at <= fetched_at:
            sort_key = (
                -pattern.count("/"),
                -domain.count("."),
                effect == "allow",
                list_name,
                pattern,
            )
            (active_entries.add if change == "add" else active_entries.discard)(
                sort_key
            )
    *_, allowed, list_name, pattern = min(active_entries, default=(True, None, None))
    return not allowed, len(active_entries), list_name, pattern


def test_screening_matches_changelog_replay_as_of_fetch_time(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    rng = random.Random(1)
    url_lists = [("spam", "block"), ("adult", "block"), ("appeals", "allow")]
    entries = [
        (*rng.choice(url_lists), rng.choice(PATTERNS), change, day(rng.randrange(20)))
        for change in ["add", "remove"] * 45
    ]
    hosts = [
        "a.example",
        "www.a.example",
        "x.www.a.example",
        "aa.example",
        "b.example",
        "example",
    ]
    paths = ["", "/docs", "/docs2", "/docs/old/1", "/old"]
    fetches = [(rng.choice(hosts), rng.choice(paths), day(n % 22)) for n in range(600)]
    captures = [
        (n, f"https://{host}{path}?q", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    result_df = screen_captures(
        create_dataframe(spark, captures, CAPTURES_SCHEMA),
        create_dataframe(spark, entries * 2, ENTRIES_SCHEMA),
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )
    assert collect_sorted_rows(
        result_df, "page_id", "blocked", "n_active", "list_name", "pattern"
    ) == [
        (page_id, *replay_list_changes(entries, *fetch))
        for page_id, fetch in enumerate(fetches)
    ]


def test_repeated_adds_form_one_interval_and_removal_wins_timestamp_ties(spark):
    changes = [
        ("remove", 0),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("add", 3),
        ("add", 5),
    ]
    entries = [
        ("spam", "block", "HTTP://A.example./x/", change, day(n))
        for change, n in changes
    ]
    intervals_df = build_validity_intervals(
        create_dataframe(spark, entries, ENTRIES_SCHEMA)
    )
    assert collect_sorted_rows(
        intervals_df.selectExpr("pattern", "day(valid_from)", "day(valid_to)")
    ) == [
        ("a.example/x", 2, 4),
        ("a.example/x", 6, None),
    ]


def test_handles_obfuscated_and_malformed_urls_and_empty_tables(spark):
    blocked_by_url = {
        "HTTPS://user:made-up@WWW.Bad.Example.:8080//%61ds/1#top": True,
        " bad.example/ads ": True,
        f"http://{'sub.' * 3_000}bad.example/ads{'/%zz' * 20_000}": True,
        "http://bad.example@good.example/ads": False,
        "http://good.example/?next=http://bad.example/ads": False,
        "http://[::1]/ads": False,
        "://": False,
        "": False,
        None: False,
    }
    entry = (None, "block", "bad.example/ads", "add", day(0))
    invalid_entries = [(*entry[:i], None, *entry[i + 1 :]) for i in range(1, 5)]
    entries_df = add_conflicting_columns(
        create_dataframe(spark, [entry, *invalid_entries], ENTRIES_SCHEMA)
    )
    rows = [
        (None, url, fetched_at)
        for url in blocked_by_url
        for fetched_at in (day(1), day(1), None)
    ]
    captures_df = add_conflicting_columns(
        create_dataframe(spark, rows, CAPTURES_SCHEMA)
    )
    actual = collect_sorted_rows(
        screen_captures(captures_df, entries_df), "url", "blocked"
    )
    assert len(actual) == 2 * len(blocked_by_url) and set(actual) == set(
        blocked_by_url.items()
    )
    unmatched_df = screen_captures(captures_df, entries_df.limit(0))
    assert collect_sorted_rows(unmatched_df, "blocked") == [(False,)] * len(actual)
    assert screen_captures(captures_df.limit(0), entries_df).isEmpty()
