"""Tests for point-in-time URL filtering. All hosts and filter lists are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

from linkloom.llm import queries
from linkloom.llm.url_filter import ACTIONS, filter_urls, validity_intervals
from linkloom.settings import overridden
from tests.support.compare import assert_rows

CAPTURES_SCHEMA = "url string, fetched_at timestamp"
ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"


def day(offset):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def expected_decision(url, fetched_at, entries):
    """Compute a capture's expected decision by replaying the change log up to its fetch time."""
    host, *path = url.removeprefix("http://").split("/")
    state = {}
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4])
    )
    for list_name, pattern, action, effective_at, expires_at in sorted_entries:
        domain, *path_prefix = pattern.split("/")
        if (
            effective_at <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and path[: len(path_prefix)] == path_prefix
        ):
            is_active = action != "remove" and fetched_at < expires_at
            state[list_name, pattern] = is_active and (
                domain.count("."),
                len(path_prefix),
                action,
                pattern,
                list_name,
                effective_at,
            )
    *_, action, pattern, list_name, effective_at = max(
        filter(None, state.values()), default=[None] * 4
    )
    return url, fetched_at, action == "block", list_name, pattern, effective_at


def test_matches_log_replay_with_frequent_updates_and_skewed_host(
    spark, table, split_everything
):
    rng = random.Random(8)
    hosts = ["hot.example"] * 4 + [
        "a.hot.example",
        "shot.example",
        "b.example",
        "example",
    ]

    def random_address():
        return "/".join(
            [rng.choice(hosts), *rng.choices(["x", "xy"], k=rng.randint(0, 2))]
        )

    def random_entry(start_day):
        dates = day(start_day), day(start_day + rng.randint(0, 15))
        return rng.choice("pq"), random_address(), rng.choice(ACTIONS), *dates

    entries = [random_entry(rng.randrange(60)) for _ in range(200)]
    captures = [
        (f"http://{random_address()}", day(rng.randrange(-3, 70))) for _ in range(600)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        result_df = filter_urls(
            table(captures, CAPTURES_SCHEMA), table(entries, ENTRIES_SCHEMA)
        )
    assert_rows(
        result_df, [expected_decision(*capture, entries) for capture in captures]
    )


def test_converts_entries_to_validity_intervals(table):
    entries = [
        ("bad", "*.A.example/", "block", None, None),
        ("bad", "https://a.example", "remove", day(2), None),
        *[("bad", "a.example", "BLOCK", day(5), day(7))] * 2,
        ("bad", "a.example", "remove", day(5), None),
        (None, "a.example/ok", "allow", day(1), None),
        ("bad", None, "block", None, None),
        ("bad", "b.example", None, None, None),
    ]
    expected = [
        ("a.example", "bad", "block", None, day(2)),
        ("a.example", "bad", "block", day(5), day(7)),
        ("a.example/ok", "", "allow", day(1), None),
    ]
    assert_rows(validity_intervals(table(entries, ENTRIES_SCHEMA)), expected)


def test_handles_edge_case_captures(table):
    entries = [
        ("bad", "a.example/bet", "block", day(1), None),
        ("old", "b.example", "block", None, day(9)),
    ]
    expected = [
        *[("HTTPS://user:x@WWW.A.Example.:8080/ok/../%42et/?q#f", day(1), True)] * 2,
        ("a.example/bet/" + "x/" * 100_000, day(2), True),
        ("http://a.example/bet", None, True),
        ("http://b.example/", None, False),
        ("http://a.example/better", day(2), False),
        ("http://a.example@c.example/bet?a.example/bet", day(2), False),
        (None, day(2), False),
        ("", None, False),
        (":::", day(2), False),
    ]
    captures_df = table([row[:2] for row in expected], CAPTURES_SCHEMA)
    result_df = filter_urls(captures_df, table(entries, ENTRIES_SCHEMA))
    assert_rows(result_df.select("url", "fetched_at", "blocked"), expected)
    assert filter_urls(captures_df, table([], ENTRIES_SCHEMA)).filter(
        "NOT blocked"
    ).count() == len(expected)


def test_report_includes_matched_entry_for_each_page(table):
    entries = [("bad", "a.example", "block", day(1), None)]
    entries += [("ok", "a.example/x", "allow", None, None)]
    expected = [
        *[(1, "http://a.example/y", day(2), True, "bad", "a.example", day(1))] * 2,
        (None, "http://a.example/x", day(2), False, "ok", "a.example/x", None),
        (3, "http://a.example/y", day(0), False, None, None, None),
        (4, None, None, False, None, None, None),
    ]
    captures_df = table(
        [row[:3] for row in expected], f"page_id bigint, {CAPTURES_SCHEMA}"
    )
    assert_rows(
        queries.url_report(captures_df, table(entries, ENTRIES_SCHEMA)), expected
    )
