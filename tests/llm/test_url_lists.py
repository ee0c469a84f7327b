"""Tests for URL allowlist and blocklist rules. All URLs and list entries are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from martwright.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from martwright.sources.scratch import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import session_settings, sorted_rows


def day_to_datetime(day_offset):
    return None if day_offset is None else datetime(2025, 1, 1) + timedelta(day_offset)


def make_url_list_df(spark, entries):
    schema = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
    rows = [
        (pattern, action, day_to_datetime(start), day_to_datetime(end))
        for pattern, action, start, end in entries
    ]
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def get_filter_results(spark, captures, entries):
    rows = [
        (capture_id, url, day_to_datetime(day)) for capture_id, url, day in captures
    ]
    captures_df = with_conflicting_columns(
        create_small_df(spark, rows, "id int, url string, fetched_at timestamp_ntz")
    )
    result_df = apply_url_rules(captures_df, make_url_list_df(spark, entries))
    return sorted_rows(result_df.select("id", "pattern", "kept"))


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example", "block", None, None),
        ("a.example", "remove", 3, None),
        ("a.example", "allow", 5, None),
        *[("a.example/", "block", 5, 7)] * 2,
        ("b.example", "block", 4, 2),
        (None, "block", 1, None),
        ("c.example", None, 1, None),
    ]
    assert sorted_rows(build_validity_intervals(make_url_list_df(spark, entries))) == [
        ("a.example", "block", day_to_datetime(5), day_to_datetime(7)),
        ("a.example", "block", None, day_to_datetime(3)),
    ]


def test_handles_edge_case_urls_and_interval_boundaries(spark):
    entries = [("a.example", "block", 2, 5), ("a.example/ok", "allow", 3, None)]
    cases = [
        ("https://me@WWW.A.example:8080/x?y#z", 2, "a.example", False),
        ("https://a.example/", 5, None, True),
        ("https://nota.example/", 3, None, True),
        ("https://a.example/okay", 3, "a.example", False),
        ("https://a.example/ok" + "/deep" * 20_000, 3, "a.example/ok", True),
        ("a.example/ok", 2, "a.example", False),
        ("a.example/ok", None, "a.example/ok", True),
        ("", 3, None, True),
        (None, 3, None, True),
    ]
    captures = [(capture_id, *case[:2]) for capture_id, case in enumerate(cases)]
    expected = [(capture_id, *case[2:]) for capture_id, case in enumerate(cases)]
    assert Counter(get_filter_results(spark, captures * 2, entries)) == Counter(
        expected * 2
    )


def test_results_match_sequential_replay_when_host_spans_partitions(spark):
    rng = random.Random(3)
    patterns = ["a.example", "a.example/x", "w.a.example"]
    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), day, day + 9)
        for day in range(0, 90, 3)
    ]
    captures = [
        (capture_id, "http://w.a.example/x/y", rng.randrange(100))
        for capture_id in range(400)
    ]

    def replay_rules(day):
        for pattern in reversed(patterns):
            history = [
                entry for entry in entries if entry[0] == pattern and entry[2] <= day
            ]
            if history and history[-1][1] != "remove" and day < history[-1][3]:
                return pattern, history[-1][1] == "allow"
        return None, True

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert get_filter_results(spark, captures, entries) == [
            (capture_id, *replay_rules(day)) for capture_id, _, day in captures
        ]


def test_empty_tables(spark):
    assert get_filter_results(spark, [(1, "a.example", 1)], []) == [(1, None, True)]
    assert get_filter_results(spark, [], [("a.example", "block", 1, None)]) == []
