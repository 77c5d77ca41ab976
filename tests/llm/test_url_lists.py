"""Test URL blocking against a chronological replay of the lists. All hosts and lists are synthetic."""

import random
from datetime import UTC, date, datetime, time, timedelta

import pytest

from sectorflow.llm.url_lists import (
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_rows_equal, table

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)


def day(offset):
    return date(2023, 12, 20) + timedelta(days=offset)


def midnight(day_offset):
    return datetime.combine(day(day_offset), time(), UTC)


def reference_block_decision(entries, host, path, as_of_date):
    """Return whether a capture is blocked and the number of active entries that match it."""
    latest_actions = {}
    for list_name, pattern, action, listed_on, expires_on in sorted(
        entries, key=lambda row: row[3]
    ):
        if listed_on <= as_of_date:
            latest_actions[list_name, pattern] = (
                action if as_of_date < (expires_on or date.max) else "remove"
            )
    matches = []
    for (_, pattern), action in latest_actions.items():
        domain, _, prefix = f"{pattern}/".partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(prefix)
        if is_match and action != "remove":
            matches.append((len(domain), len(prefix), action))
    return bool(matches) and max(matches)[2] == "block", len(matches)


@pytest.mark.usefixtures("many_partitions")
def test_block_decisions_match_reference(spark):
    rng = random.Random(5)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.test"]
    paths = ["forum", "forum/old", "forums", "news/1"]
    patterns = [
        *hosts,
        "test",
        "a.example/forum",
        "www.a.example/forum/old",
        "b.test/news",
    ]
    day_offsets = range(-800, 800, 10)
    actions = ["block", "allow", "remove"]
    keys = {
        (rng.choice("LM"), rng.choice(patterns), rng.choice(day_offsets))
        for _ in range(150)
    }
    entries = [
        (
            list_name,
            pattern,
            rng.choice(actions),
            day(offset),
            rng.choice([None, day(offset + 90)]),
        )
        for list_name, pattern, offset in sorted(keys)
    ]
    visits = [
        tuple(map(rng.choice, [hosts, paths, range(-400, 900, 5)])) for _ in range(600)
    ]
    visits += visits[:1] * 300
    captures = [
        (page_id, f"https://{host}/{path}?q=1", midnight(offset))
        for page_id, (host, path, offset) in enumerate(visits)
    ]
    flagged_df = flag_blocked_captures(
        table(spark, CAPTURES_SCHEMA, captures), table(spark, ENTRIES_SCHEMA, entries)
    )
    expected = [
        (page_id, *reference_block_decision(entries, host, path, day(offset)))
        for page_id, (host, path, offset) in enumerate(visits)
    ]
    assert_rows_equal(flagged_df.select("page_id", "blocked", "n_active"), expected)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("L", "A.example.", "block", day(0), None),
        ("L", "http://a.example/", "remove", day(5), None),
        *[
            ("L", "a.example", action, day(9), day(12))
            for action in ("allow", "block", "remove")
        ],
        ("L", "a.example", "block", day(9), day(10)),
        *[(None, "b.example/X", "allow", day(1), None)] * 2,
        ("L", "c.example", "block", day(3), day(3)),
        ("L", "c.example", "BLOCK", day(4), None),
        ("L", "c.example", "block", None, None),
        ("L", None, "block", day(0), None),
        ("L", "/path", None, day(0), None),
    ]
    assert_rows_equal(
        build_validity_intervals(table(spark, ENTRIES_SCHEMA, entries)).drop(
            "n_labels", "n_segments"
        ),
        [
            ("L", "a.example", "block", day(0), day(5)),
            ("L", "a.example", "block", day(9), day(12)),
            (None, "b.example/X", "allow", day(1), None),
        ],
    )


def test_blocks_obfuscated_urls_and_allows_unmatched_captures(spark):
    obfuscated_urls = [
        " HTTPS://user:made-up@WWW.Bad.Example.:8080/ads/1#top",
        "bad.example//%61ds/",
        "//bad.example/news/../ads?x=/y",
        "http://" + "sub." * 3000 + "bad.example/ads" + "/deep" * 3000,
    ]
    unmatched_urls = [
        "http://bad.example@good.example/ads",
        "bad.example/Ads",
        "bad.example/%",
        "",
        None,
    ]
    just_before_expiry = midnight(2) - timedelta(microseconds=1)
    blocked_rows = [(None, url, just_before_expiry) for url in obfuscated_urls]
    blocked_rows += [(1, "bad.example/ads", midnight(0))] * 2
    allowed_rows = [(2, url, midnight(1)) for url in unmatched_urls]
    just_before_listing = just_before_expiry - timedelta(days=2)
    allowed_rows += [
        (3, "bad.example/ads", fetched_at)
        for fetched_at in (None, midnight(2), just_before_listing)
    ]
    captures_df = with_conflicting_columns(
        table(spark, CAPTURES_SCHEMA, blocked_rows + allowed_rows)
    ).selectExpr("*", "1 AS visit", "2 AS day", "3 AS pattern", "4 AS capture")
    entries_df = table(
        spark, ENTRIES_SCHEMA, [("L", "bad.example/ads", "block", day(0), day(2))]
    )
    assert_rows_equal(
        flag_blocked_captures(captures_df, with_conflicting_columns(entries_df)),
        [(*row, True, 1, "L", "bad.example/ads", day(0)) for row in blocked_rows]
        + [(*row, False, 0, None, None, None) for row in allowed_rows],
    )
    filtered_df = drop_blocked(captures_df, entries_df)
    assert filtered_df.columns == captures_df.columns
    assert_rows_equal(filtered_df.select("page_id", "url", "fetched_at"), allowed_rows)


def test_handles_empty_captures_or_entries(spark):
    capture = (1, "a.example", midnight(0))
    entry = ("L", "a.example", "block", day(0), None)
    assert flag_blocked_captures(
        table(spark, CAPTURES_SCHEMA, []), table(spark, ENTRIES_SCHEMA, [entry])
    ).isEmpty()
    flagged_df = flag_blocked_captures(
        table(spark, CAPTURES_SCHEMA, [capture]), table(spark, ENTRIES_SCHEMA, [])
    )
    assert_rows_equal(flagged_df, [(*capture, False, 0, None, None, None)])
