"""Resolve "304 Not Modified" revisit records to their original responses.

When a page has not changed, a crawler stores only the 304 response. The payload comes from the latest earlier full
response for the URL, provided the validators match. Its headers are then updated as in an HTTP cache (RFC 9111, 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from starmart.operators.joins import salt_join_inputs
from starmart.operators.reshape import union_by_name
from starmart.operators.timeline import Timeline
from starmart.session import materialize_as_table

# Headers that a 304 must not update, because they are hop-by-hop or describe the stored payload.
PROTECTED_HEADERS = """
    connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection te
    trailer transfer-encoding upgrade content-digest content-encoding content-length content-md5 content-range
    content-type
""".split()

_URL = r"(?is)^<?\s*https?://(?:[^/?#]*@)?(?:www\.)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
_TRACKING_PARAMETER = "(?i)^(utm_[a-z]*|gclid|fbclid)(=|$)"
_IS_FULL_RESPONSE = "(record_type = 'response' AND status = 200 AND truncated IS NULL AND payload IS NOT NULL) IS TRUE"
_IS_REVISIT = "record_type = 'revisit' AND profile LIKE '%/server-not-modified'"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its host, path and sorted query. Return null for anything but an HTTP or HTTPS URL.

    Strips the scheme, user info, `www.`, default port, trailing slash, tracking parameters and fragment.
    """
    host, path, query = (regexp_extract(trim(url), _URL, group) for group in (1, 2, 3))
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    host_and_path = concat(
        regexp_replace(lower(host), r"\.?(:(80|443)?)?$", ""), rtrim(path, lit("/"))
    )
    normalized_url = concat(
        host_and_path, lit("?"), array_join(sort_array(query_params), "&")
    )
    return regexp_substr(normalized_url, lit("(?s)^.*[^?]"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must follow `warc.RECORD_SCHEMA`.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `captured_at`, the `original_id` and
    `original_captured_at` of the latest strictly earlier complete 200 response, and the first matching `outcome`:

    - `invalid`: the revisit has no usable URL or timestamp;
    - `no_response`: there is no such response;
    - `mismatch`: the revisit refers to another record, or its ETag (weak or strong) differs, falling back to
      Last-Modified if it has no ETag;
    - `unverified`: the revisit has no reference and no validator, but the response has a validator;
    - `resolved`: `headers` holds the merged headers and `payload` the response's payload, even if empty or very large.

    `headers` and `payload` are null for the other outcomes. Timestamp ties between responses go to the highest id.
    Duplicate responses count once, while duplicate revisits each produce a row. Other columns are ignored, and
    empty input returns no rows. `records` is scanned twice: only headers are sorted, and each distinct payload is
    shuffled once, or twice if any payload has so many revisits that the join must be salted.
    """
    events = materialize_as_table(_build_capture_events(records))
    timeline = Timeline(
        ["canonical_url"], "captured_at", ties=["is_full", "tie"], unique=False
    )
    revisits = timeline.with_columns(
        events, original=timeline.latest("response")
    ).filter("NOT is_full")
    classified = materialize_as_table(
        revisits.withColumn("outcome", _resolution_outcome()).select(
            *(
                "revisit.record_id",
                "revisit.url",
                "canonical_url",
                "captured_at",
                "outcome",
            ),
            F.col("original.record_id").alias("original_id"),
            F.col("original.captured_at").alias("original_captured_at"),
            when(F.col("outcome") == "resolved", _merged_headers()).alias("headers"),
            "original.digest",
        )
    )
    # Deduplicate before salting: a hot payload is replicated once per salt, and may also have many duplicates.
    payloads = (
        records.filter(_IS_FULL_RESPONSE)
        .select(_payload_digest(), "payload")
        .dropDuplicates(["digest"])
    )
    resolved, payloads, join_keys = salt_join_inputs(
        classified.filter("outcome = 'resolved'"), payloads, ["digest"]
    )
    with_payload = resolved.join(payloads, join_keys).drop(*join_keys)
    return union_by_name(
        [with_payload, classified.filter("outcome != 'resolved'").drop("digest")]
    )


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256)).alias("digest")


def _build_capture_events(records: DataFrame) -> DataFrame:
    """Return response and revisit events without payloads. For revisits, `tie` only mitigates skew from duplicates."""
    is_full = expr(_IS_FULL_RESPONSE)
    headers = coalesce("headers", array()).alias("headers")
    events = records.filter(f"{_IS_FULL_RESPONSE} OR {_IS_REVISIT}").select(
        canonical_url(F.col("url")).alias("canonical_url"),
        "captured_at",
        is_full.alias("is_full"),
        when(
            is_full, struct("record_id", "captured_at", headers, _payload_digest())
        ).alias("response"),
        when(~is_full, struct("record_id", "url", "refers_to", headers)).alias(
            "revisit"
        ),
    )
    tiebreaker = "struct(response.record_id, if(is_full, xxhash64(response), spark_partition_id()) AS draw)"
    filtered_events = events.filter(
        "NOT is_full OR captured_at IS NOT NULL"
    ).withColumn("tie", expr(tiebreaker))
    return filtered_events.filter("NOT is_full OR canonical_url IS NOT NULL")


def _get_header(struct_col: str, name: str) -> Column:
    return get(
        F.filter(f"{struct_col}.headers", lambda header: lower(header["name"]) == name),
        0,
    )["value"]


def _resolution_outcome() -> Column:
    struct_cols = ("revisit", "original")
    etag, stored_etag = (
        regexp_replace(_get_header(col, "etag"), "^W/", "") for col in struct_cols
    )
    last_modified, stored_last_modified = (
        _get_header(col, "last-modified") for col in struct_cols
    )
    refers_to = F.col("revisit.refers_to")
    same_version = when(etag.isNotNull(), etag.eqNullSafe(stored_etag)).when(
        last_modified.isNotNull(), last_modified.eqNullSafe(stored_last_modified)
    )
    same_record = when(
        refers_to.isNotNull(), refers_to.eqNullSafe(F.col("original.record_id"))
    )
    is_unverifiable = coalesce(same_version, same_record).isNull()
    return (
        when(isnull("canonical_url") | isnull("captured_at"), "invalid")
        .when(isnull("original"), "no_response")
        .when(~same_version | ~same_record, "mismatch")
        .when(
            is_unverifiable & coalesce(stored_etag, stored_last_modified).isNotNull(),
            "unverified",
        )
        .otherwise("resolved")
    )


def _merged_headers() -> Column:
    """Merge the revisit's updatable headers into the stored headers, replacing all values of each updated name."""
    hop_by_hop_names = split(
        lower(coalesce(_get_header("revisit", "connection"), lit(""))), r"\s*,\s*"
    )
    revisit_names = transform("revisit.headers", lambda header: lower(header["name"]))
    updatable_names = array_except(
        F.filter(revisit_names, lambda name: ~name.isin(PROTECTED_HEADERS)),
        hop_by_hop_names,
    )

    def merge(names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return array_contains(names, lower(header["name"]))

        unchanged_headers = F.filter(
            "original.headers", lambda header: ~is_updated(header)
        )
        return concat(unchanged_headers, F.filter("revisit.headers", is_updated))

    # Pass the names as a lambda argument so they are evaluated once per row instead of once per header.
    return transform(array(updatable_names), merge)[0]
