import gzip
import hashlib
import itertools
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from seriesml.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from seriesml.llm.files import list_files
from seriesml.llm.queries import archived_pages
from seriesml.llm.warc import read_archives, write_archives
from tests.llm.support import PAGE_SCHEMA, to_row_multiset
from tests.support import column_values, collect_sorted_rows, table

NOON = datetime(2024, 3, 31, 12, 0, 0, 5, tzinfo=UTC)


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(itertools.chain(*runs))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.com:443#top": "com,example)/",
        "http://a.b.org/X?y#z": "org,b,a)/X?y",
    }
    expected_keys |= {"x": "x", None: ""}
    assert set(
        to_row_multiset(
            table(spark, zip(expected_keys), "url string").select("url", url_key("url"))
        )
    ) == set(expected_keys.items())


def test_records_round_trip_and_support_random_access(spark, tmp_path):
    adversarial_payload = (
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
        + random.Random(0).randbytes(50_000).hex()
    )
    rows = [
        (1, "http://a/ b\n", adversarial_payload, NOON),
        (2, "http://b/", adversarial_payload, None),
        (3, None, None, NOON),
    ]
    output_dir = tmp_path / "my archives"
    pages_df = table(spark, rows, f"{PAGE_SCHEMA}, seen timestamp").coalesce(2)
    archives_df = write_archives(pages_df, str(output_dir), time_column="seen")
    records = collect_sorted_rows(read_archives(archives_df), "page_id")
    assert column_values(records, "payload") == [
        None,
        adversarial_payload.encode(),
        b"",
    ]
    assert column_values(records, "url") == ["http://a/%20b%0A", "http://b/", None]
    assert column_values(records, "fetched_at") == [
        NOON,
        datetime(1970, 1, 1, tzinfo=UTC),
        NOON,
    ]

    def read_headers_at_offset(record):
        archive_bytes = Path(unquote(urlparse(record["archive"]).path)).read_bytes()
        text = gzip.decompress(
            archive_bytes[record["offset"] :][: record["length"]]
        ).decode()
        return dict(
            line.split(": ") for line in text.split("\r\n\r\n")[0].split("\r\n")[1:]
        )

    revisit, response, _ = map(read_headers_at_offset, records)
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGE_SCHEMA), str(output_dir))


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately corrupted for this test.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1")[:-3])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(list_files(spark, str(tmp_path), "*.gz")).collect()


def test_capture_history_is_globally_ordered_across_range_partitions(spark, tmp_path):
    rng = random.Random(1)
    urls = ["http://hot.com/"] * 60 + [
        f"http://{rng.choice('aéZ😀')}.{rng.choice(['com', 'org'])}" for _ in range(60)
    ]
    rows = [
        (n, url, rng.choice("ab"), NOON + timedelta(rng.randrange(40)))
        for n, url in enumerate([*urls, None])
    ]
    pages_df = table(
        spark, rng.sample(rows, len(rows)), f"{PAGE_SCHEMA}, seen timestamp"
    )
    captures_df = read_archives(
        write_archives(pages_df, str(tmp_path), time_column="seen")
    )
    index_rows = collect_sorted_rows(
        build_capture_index(captures_df, range_captures=9),
        "url_key",
        "fetched_at",
        "archive",
        "offset",
    )
    assert column_values(index_rows, "position") == list(range(1, len(rows) + 1))
    for _, url_captures in itertools.groupby(
        index_rows, key=lambda row: row["url_key"]
    ):
        history = list(url_captures)
        digests = column_values(history, "payload_digest")
        assert column_values(history, "capture_number") == list(
            range(1, len(history) + 1)
        )
        assert column_values(history, "is_changed") == [
            False,
            *(a != b for a, b in itertools.pairwise(digests)),
        ]


def test_query_deduplicates_large_payloads(spark, corpus):
    payloads = [(page_id, (page or "").encode()) for page_id, _, page in corpus.pages]
    expected = Counter()
    for page_id, payload in payloads:
        canonical_id = (
            max(
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload
            )
            if len(payload) >= 1000
            else page_id
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
    assert sum(n for row, n in expected.items() if row[3] == "revisit") == 4
    assert (
        Counter(
            row[:5]
            for row in to_row_multiset(archived_pages(spark, corpus.folder)).elements()
        )
        == expected
    )


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(archived_pages(spark, empty_corpus.folder))
