import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from starmart.llm.revisits import canonical_url, resolve_revisits
from starmart.llm.warc import RECORD_SCHEMA, parse_archives, read_archives
from tests.llm.support import collect_dicts
from tests.support import make_df, collect_sorted

# All page URLs and captures in these tests are synthetic.
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_record(
    name: str | None,
    url_path: str | None,
    hour: int | None,
    headers: str | None,
    **fields,
) -> dict:
    parsed_headers = headers and [
        dict(zip(("name", "value"), header.split(": ")))
        for header in headers.split("; ")
    ]
    captured_at = (
        None
        if hour is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )
    url = url_path and f"http://example.org/{url_path}"
    return {
        "record_id": name,
        "url": url,
        "captured_at": captured_at,
        "headers": parsed_headers or None,
        **fields,
    }


def make_response(name, url_path, hour, headers=None, **fields) -> dict:
    defaults = {
        "record_type": "response",
        "status": 200,
        "payload": f"body of {name}".encode(),
    }
    return make_record(name, url_path, hour, headers, **defaults | fields)


def make_revisit(name, url_path, hour, headers=None, **fields) -> dict:
    return make_record(
        name,
        url_path,
        hour,
        headers,
        **{"record_type": "revisit", "profile": NOT_MODIFIED} | fields,
    )


def make_warc_bytes(
    record_type: str, hour: int, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nwarc-target-uri: <http://example.org/é>\r\n{extra_headers}"
    header += (
        f"WARC-Date: 2024-01-01T0{hour}:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_canonicalizes_url_variants(spark):
    expected = {
        " HTTPS://user@WWW.Example.ORG:443/A/b/?z=1&utm_source=x&a=2#top ": "example.org/A/b?a=2&z=1",
        "<http://example.org./A/b?a=2&&z=1>": "example.org/A/b?a=2&z=1",
        "http://example.org:8080?gclid=1": "example.org:8080",
        "dns:example.org": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", zip(expected))
    assert (
        dict(collect_sorted(urls_df.withColumn("canonical", canonical_url(col("url")))))
        == expected
    )


def test_assigns_expected_outcome_to_each_revisit_case(spark):
    captures = [
        make_response("v1", "a", 1, 'ETag: "1"; Last-Modified: Monday'),
        make_response("v1", "a", 1, 'ETag: "1"; Last-Modified: Monday'),
        make_response("error", "a", 2, 'ETag: "1"', status=500),
        make_response("cut", "a", 2, 'ETag: "1"', truncated="length"),
        make_response("no body", "a", 2, 'ETag: "1"', payload=None),
        make_response("no time", "a", None, 'ETag: "1"'),
        make_response("no address", None, 0, 'ETag: "1"'),
        make_response("v2", "a", 5, 'etag: W/"2"', payload=bytes(3_000_000)),
        make_response(None, "b", 1, payload=b"unnamed"),
        make_response("tie 1", "b", 1),
        make_response("tie 2", "b", 1, payload=b""),
        make_revisit("other profile", "a", 3, profile="identical-payload-digest"),
        {},
    ]
    expected = [
        (
            make_revisit("by tag", "a/#x", 3, 'ETag: "1"; Last-Modified: Friday'),
            "resolved",
            "v1",
        ),
        (make_revisit("by date", "a", 3, "Last-Modified: Monday"), "resolved", "v1"),
        (make_revisit("by reference", "a", 3, refers_to="v1"), "resolved", "v1"),
        (make_revisit("same instant", "a", 5, 'ETag: "1"'), "resolved", "v1"),
        (make_revisit("twice", "a", 6, 'ETag: "2"'), "resolved", "v2"),
        (make_revisit("twice", "a", 6, 'ETag: "2"'), "resolved", "v2"),
        (make_revisit("neither has a validator", "b", 2), "resolved", "tie 2"),
        (make_revisit("older tag", "a", 6, 'ETag: "1"'), "mismatch", "v2"),
        (make_revisit("other date", "a", 3, "Last-Modified: Friday"), "mismatch", "v1"),
        (
            make_revisit("other reference", "a", 3, 'ETag: "1"', refers_to="v0"),
            "mismatch",
            "v1",
        ),
        (make_revisit("no validator", "a", 3), "unverified", "v1"),
        (make_revisit("too early", "a", 1, 'ETag: "1"'), "no_response", None),
        (make_revisit("no time", "a", None, 'ETag: "1"'), "invalid", None),
        (make_revisit("no address", None, 3, 'ETag: "1"'), "invalid", None),
    ]
    records_df = make_df(
        spark, RECORD_SCHEMA, [*captures, *(row for row, _, _ in expected)]
    )
    result_df = resolve_revisits(
        records_df.selectExpr(
            "*", "0 AS outcome", "0 AS digest", "0 AS is_full", "0 AS original"
        )
    )
    payloads = {row.get("record_id"): row.get("payload") for row in captures}
    assert collect_sorted(
        result_df, "record_id", "outcome", "original_id", "payload"
    ) == sorted(
        (
            row["record_id"],
            outcome,
            original_id,
            payloads[original_id] if outcome == "resolved" else None,
        )
        for row, outcome, original_id in expected
    )


def test_only_permitted_headers_are_updated(spark):
    original_headers = (
        'ETag: "1"; Content-Length: 10; Link: a; Link: b; Server: old; X-Hop: old'
    )
    revisit_headers = 'etag: "1"; Content-Length: 0; LINK: c; Link: d; Connection: close, X-Hop; X-Hop: new; Expires: soon'
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        [
            make_response("v", "a", 1, original_headers),
            make_revisit("r", "a", 2, revisit_headers),
        ],
    )
    (row,) = collect_dicts(resolve_revisits(records_df))
    assert "; ".join(
        f"{header['name']}: {header['value']}" for header in row["headers"]
    ) == (
        'Content-Length: 10; Server: old; X-Hop: old; etag: "1"; LINK: c; Link: d; Expires: soon'
    )


def test_revisit_resolution_matches_brute_force_with_skewed_urls(strained):
    rng = random.Random(4)
    url_paths = [rng.choice(["busy", str(rng.randrange(60))]) for _ in range(700)]
    responses = [
        make_response(f"v{n}", url_path, rng.randrange(40))
        for n, url_path in enumerate(url_paths[:100])
    ]
    revisits = [
        make_revisit(f"r{n}", url_path, rng.choice([45, rng.randrange(50)]))
        for n, url_path in enumerate(url_paths[100:])
    ]

    def get_expected_payload(row: dict) -> bytes | None:
        earlier_responses = [
            r
            for r in responses
            if r["url"] == row["url"] and r["captured_at"] < row["captured_at"]
        ]
        return max(
            earlier_responses,
            key=lambda r: (r["captured_at"], r["record_id"]),
            default={},
        ).get("payload")

    result_df = resolve_revisits(
        make_df(strained, RECORD_SCHEMA, [*responses, *revisits])
    )
    assert collect_sorted(result_df, "record_id", "payload") == sorted(
        (row["record_id"], get_expected_payload(row)) for row in revisits
    )


def test_resolves_all_revisits_with_skewed_payloads(strained):
    bodies = [b"parked" if n % 3 == 0 else b"page %d" % n for n in range(300)]
    responses = [
        make_response(f"v{n}", str(n), 1, payload=body) for n, body in enumerate(bodies)
    ]
    revisits = [make_revisit(f"r{n}", str(n), 2) for n in range(len(bodies))]
    result_df = resolve_revisits(
        make_df(strained, RECORD_SCHEMA, [*responses, *revisits])
    )
    assert collect_sorted(result_df, "record_id", "payload") == sorted(
        (f"r{n}", body) for n, body in enumerate(bodies)
    )
    # Payloads must be deduplicated before salting, so only one row per digest is replicated for each salt.
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence") < plan.index("Aggregate [digest")


def test_empty_input_returns_no_rows(spark):
    assert (
        resolve_revisits(
            parse_archives(make_df(spark, "content binary", [(None,), (b"",)]))
        ).collect()
        == []
    )
    assert resolve_revisits(make_df(spark, RECORD_SCHEMA, [])).collect() == []


def test_resolves_revisit_across_warc_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.0\r\n"
    response = make_warc_bytes(
        "response", 1, b'HTTP/1.1 200 OK\r\nETag: "1"\r\nLink: a,\r\n b\r\n\r\n' + body
    )
    revisit = make_warc_bytes(
        "revisit",
        2,
        b'HTTP/1.1 304 Not Modified\nETag: "1"\n\n',
        f"WARC-Profile: {NOT_MODIFIED}\r\n",
    )
    (tmp_path / "first crawl.warc.gz").write_bytes(
        gzip.compress(make_warc_bytes("warcinfo", 0, b"x")) + gzip.compress(response)
    )
    (tmp_path / "second.warc").write_bytes(revisit)
    (row,) = collect_dicts(resolve_revisits(read_archives(spark, str(tmp_path))))
    assert (row["canonical_url"], row["payload"]) == ("example.org/é", body)
    assert row["headers"] == [
        {"name": "Link", "value": "a, b"},
        {"name": "ETag", "value": '"1"'},
    ]


@pytest.mark.parametrize("damage", ["stray bytes", "cut short", "cut compression"])
def test_recovers_readable_records_from_corrupt_archive(spark, damage):
    valid_record = make_warc_bytes(
        "response", 1, b"HTTP/1.1 200 OK\r\n\r\n" + b"page " * 10
    )
    # The archives are corrupted on purpose.
    content, expected = {
        "stray bytes": (
            b"\x00junk\n" + valid_record + b"more\n" + valid_record,
            [(None,), (None,)],
        ),
        "cut short": (valid_record + valid_record[:-20], [(None,), ("unspecified",)]),
        "cut compression": (
            gzip.compress(valid_record) + gzip.compress(valid_record)[:40],
            [(None,)],
        ),
    }[damage]
    assert (
        collect_sorted(
            parse_archives(make_df(spark, "content binary", [(content,)])), "truncated"
        )
        == expected
    )
