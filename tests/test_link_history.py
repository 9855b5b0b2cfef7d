"""Tests for link history with synthetic late-arriving, duplicate and corrupt fetches."""

import random

import pytest

from linkloom import cli, settings
from linkloom.operators import crawl
from linkloom.streaming.history import LinkHistory
from tests.support import plain_crawl
from tests.support.compare import assert_rows
from tests.support.traffic import shuffled
from tests.support.warehouse import SITE, at, page

URLS = [(1, SITE), (2, f"{SITE}/two"), (3, f"{SITE}/two")]
A, B = f"{SITE}/a", f"{SITE}/b"


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Provide a function that reopens the history and adds ``doc_id, fetched_at, payload`` rows."""

    def add_batch(fetches, batch_id):
        records = table(fetches, "doc_id bigint, fetched_at timestamp, payload string")
        scanned_df = crawl.scan_records(
            records, table(URLS, "doc_id bigint, url string")
        )
        history = LinkHistory(spark, f"{tmp_path}/history")
        history.add(crawl.accepted(scanned_df), batch_id)
        return history

    return add_batch


def test_late_fetches_split_and_merge_validity_periods(spark, deliver, tmp_path):
    day1, day2, day3 = at(3, 1), at(3, 2), at(3, 3)
    payload = page("/a", "/b")
    deliver(
        [
            (1, day1, payload),
            (1, day3, payload),
            (1, day2, payload[:-9]),
            (1, None, page()),
        ],
        0,
    )
    split_df = deliver([(1, day2, page())], 1).read()
    periods = [(day1, day2, day1, 1), (day3, None, day3, 1)]
    assert_rows(
        split_df,
        [(1, SITE, target, *period) for target in (A, B) for period in periods],
    )
    for batch_id in (2, 2, 3):
        history = deliver([(1, day2, page("/a"))] * 2, batch_id)
    merged_row = (1, SITE, A, day1, None, day3, 3)
    assert_rows(
        history.read(), [merged_row, *((1, SITE, B, *period) for period in periods)]
    )
    assert not list(tmp_path.glob("history/periods/*/level-0/delivery=3/*.parquet"))
    assert history.links_at(at(2, 28)).isEmpty() and history.links_at(day3).count() == 2
    options = ["--link-history", f"{tmp_path}/history", "--moment", "2024-03-02T00:00"]
    assert cli.main(["export-links-at", *options, "--output", str(tmp_path)]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/links"), [(1, SITE, A)])


def test_history_matches_reference_after_each_out_of_order_batch(
    deliver, split_everything
):
    rng = random.Random(0)

    def make_random_fetch():
        hrefs = [href for href in ("/a", "/b", "/c", "::") if rng.random() < 0.7]
        return (
            rng.choice([1, 1, 1, 2, 3]),
            at(3, 1, minutes=rng.randrange(150)),
            page(*hrefs),
        )

    fetches = [make_random_fetch() for _ in range(300)]
    fetches[200:] = sorted(fetches[200:], key=lambda row: row[1])
    for batch_id, (start, end) in enumerate([(0, 120), (120, 280), (280, 300)]):
        history = deliver(fetches[start:end], batch_id)
        assert_rows(
            history.read(), plain_crawl.Crawl(fetches[:end], URLS).link_periods()
        )


def test_batch_shuffle_rows_are_bounded_per_link(spark, deliver):
    hrefs = [f"/{number}" for number in range(2000)]
    fetches = [(1, at(3, 1), page(*hrefs[:1000])), (1, at(3, 2), page(*hrefs[1000:]))]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings.overridden(spark, no_broadcast_conf), shuffled(
        spark
    ) as shuffle_metrics:
        history = deliver(fetches, 0)
    assert_rows(history.read(), plain_crawl.Crawl(fetches, URLS).link_periods())
    assert shuffle_metrics.rows < 5 * len(hrefs)
