"""Resolve not-modified revisit records in a web archive to their original responses.

When a server returns 304, a crawler stores a record without a body (ISO 28500, "server-not-modified"). Its
content is that of the latest earlier full response for the same URL, provided that the validators match, and
some of its headers replace those of the original response (RFC 9111, section 4.3.4).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.evaluation import evaluate_once, let
from feedtide.llm.kernels.warc_files import split_files
from feedtide.llm.spans import coalesce_array
from feedtide.operators.ordered import with_preceding_max, with_range_blocks
from feedtide.operators.skew import lookup_join
from feedtide.storage.scratch import MaterializedFrame

# Headers a 304 may update (RFC 9110, section 15.4.5). Excludes headers that describe the stored bytes.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_BLANK_LINE = "\r\n\r\n"
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*+://)(?:[^/?#@]*+@)?+([^/?#]*+)([^?#]*+)\??+([^#]*+)"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*?)\.?(?::80)?$|^(https://.*?)\.?(?::443)?$"
_TRACKING_PARAMETER_PATTERN = r"^(?:utm_[a-z]++|gclid|fbclid)=|^$"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one binary ``record`` per row. Tasks stream the files, so large files are supported."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("path"))
    )
    return files.mapInArrow(split_files, "record binary")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not absolute.

    Lowercases the scheme and host, strips credentials, default ports, the fragment and tracking
    parameters, sorts the remaining query parameters, and replaces an empty path with ``/``.
    """

    def canonicalize(trimmed_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(trimmed_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        origin = F.regexp_replace(
            F.lower(F.concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
        )
        parameters = F.sort_array(
            F.filter(
                F.split(query, "&"),
                lambda pair: ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
            )
        )
        sorted_query = F.regexp_replace(
            F.array_join(parameters, "&"), r"(?s)\A(?=.)", "?"
        )
        return F.when(
            trimmed_url.rlike(_URL_PATTERN),
            F.concat(origin, F.regexp_replace(path, r"\A\z", "/"), sorted_query),
        )

    return let(F.btrim(url, F.lit(" <>")), canonicalize)


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null."""
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _parse_message(data: Column) -> Column:
    """Parse message bytes into ``first_line``, ``headers`` and ``body``, splitting at the first blank line."""

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(F.lower(F.trim(name)).alias("name"), value.alias("value"))

    def build_message(head: Column) -> Column:
        unfolded = F.regexp_replace(F.make_valid_utf8(head), r"\r\n[ \t]++", " ")
        lines = F.filter(
            F.split(unfolded, "\r\n"),
            lambda line, index: (index > 0) & line.contains(":"),
        )
        return F.struct(
            F.substring_index(F.make_valid_utf8(head), "\r\n", 1).alias("first_line"),
            F.transform(lines, parse_header).alias("headers"),
            F.substr(data, F.octet_length(head) + len(_BLANK_LINE) + 1).alias("body"),
        )

    # The cast does not decode and the search is bytewise, so the body is preserved regardless of its encoding.
    return let(F.substring_index(data.cast("string"), _BLANK_LINE, 1), build_message)


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into a typed row.

    The output has ``record_id``, ``warc_type``, ``target_uri``, ``captured_at``, ``profile``, ``refers_to``,
    ``payload_digest``, ``is_whole``, and the HTTP ``status``, ``headers`` and ``payload``. The payload is not
    decoded. Fields missing from a corrupt or null record are null.
    """
    warc_headers = F.col("warc.headers")
    content_length = get_header(warc_headers, "content-length").try_cast("int")
    is_complete = (F.octet_length("warc.body") >= content_length) & get_header(
        warc_headers, "warc-truncated"
    ).isNull()
    return (
        raw_records.select(evaluate_once(_parse_message(F.col("record"))).alias("warc"))
        .withColumn(
            "http",
            evaluate_once(
                let(F.substr("warc.body", F.lit(1), content_length), _parse_message)
            ),
        )
        .select(
            get_header(warc_headers, "warc-record-id").alias("record_id"),
            F.lower(get_header(warc_headers, "warc-type")).alias("warc_type"),
            get_header(warc_headers, "warc-target-uri").alias("target_uri"),
            get_header(warc_headers, "warc-date")
            .try_cast("timestamp")
            .alias("captured_at"),
            get_header(warc_headers, "warc-profile").alias("profile"),
            get_header(warc_headers, "warc-refers-to").alias("refers_to"),
            get_header(warc_headers, "warc-payload-digest").alias("payload_digest"),
            F.coalesce(is_complete, F.lit(False)).alias("is_whole"),
            F.regexp_extract("http.first_line", r"^HTTP/\S+ +([0-9]{3})", 1)
            .try_cast("int")
            .alias("status"),
            "http.headers",
            F.col("http.body").alias("payload"),
        )
    )


def resolve_revisits(
    records: DataFrame, permitted_headers: Collection[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit or stored 304 response in the output of ``parse_records``.

    Each row has ``record_id``, the canonical ``url``, ``captured_at``, ``outcome``, and the ``original_id`` and
    ``original_at`` of the latest complete 200 response that is strictly earlier. The merged ``headers`` and the
    ``payload`` are populated only when the outcome is ``resolved``. The other outcomes are:

    - ``malformed``: the revisit has no valid URL or timestamp;
    - ``no_original``: no such response exists;
    - ``digest_mismatch``, ``etag_mismatch``, ``date_mismatch``: the response is for a different version;
    - ``unverified``: the response has validators, but the revisit neither repeats one nor references the response.

    Timestamp ties between responses are broken by the highest record id. Responses are deduplicated, but duplicate
    revisits each produce a row. Other records and columns are ignored, and empty input yields empty output. The
    as-of join shuffles no payloads and runs in range blocks, so a URL may have any number of captures.
    """
    is_response = F.col("warc_type") == "response"
    is_full_response = is_response & (F.col("status") == 200) & F.col("is_whole")
    is_revisit = (is_response & (F.col("status") == 304)) | (
        (F.col("warc_type") == "revisit")
        & F.col("profile").contains("/server-not-modified")
    )
    metadata_columns = [
        "record_id",
        "captured_at",
        "payload_digest",
        coalesce_array(F.col("headers")).alias("headers"),
    ]
    response_key = F.concat_ws(
        " ", "record_id", F.xxhash64("target_uri", "captured_at", "headers", "payload")
    )

    sort_columns = ["captured_at", "response_key", "origin"]
    with MaterializedFrame(
        records.filter(is_full_response | is_revisit).select(
            canonicalize_url(F.col("target_uri")).alias("url"),
            "captured_at",
            F.when(is_full_response, response_key).alias("response_key"),
            F.when(is_revisit, F.struct(*metadata_columns, "refers_to")).alias(
                "revisit"
            ),
            F.spark_partition_id().alias("origin"),
        )
    ) as captures:
        blocks = with_range_blocks(captures.rows, ["url", *sort_columns])
    has_url_and_time = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(
        has_url_and_time & F.col("response_key").isNotNull(),
        F.struct("captured_at", "response_key"),
    )
    revisits = MaterializedFrame(
        with_preceding_max(blocks, "latest", response, sort_columns, ["url"])
        .filter(F.col("revisit").isNotNull())
        .select("url", "revisit", "latest.response_key")
    )
    originals = (
        records.filter(is_full_response)
        .select(
            response_key.alias("response_key"),
            F.struct(*metadata_columns, "payload").alias("original"),
        )
        .dropDuplicates(["response_key"])
    )
    # Revisits without an original bypass the join to avoid skew on the null join key.
    has_original = F.col("response_key").isNotNull()
    matched = lookup_join(
        revisits.rows.filter(has_original),
        originals,
        ["response_key"],
        "left",
        revisits.count,
    )
    joined = matched.unionByName(
        revisits.rows.filter(~has_original), allowMissingColumns=True
    )

    is_resolved = F.col("outcome") == "resolved"
    merged_headers = _merge_headers(
        F.col("original.headers"), F.col("revisit.headers"), permitted_headers
    )
    return joined.withColumn(
        "outcome", _classify_revisit(F.col("revisit"), F.col("original"))
    ).select(
        "revisit.record_id",
        "url",
        "revisit.captured_at",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_at"),
        F.when(is_resolved, merged_headers).alias("headers"),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )


def _classify_revisit(revisit: Column, original: Column) -> Column:
    etag, stored_etag = (
        get_header(record["headers"], "etag") for record in (revisit, original)
    )
    modified, stored_modified = (
        get_header(record["headers"], "last-modified") for record in (revisit, original)
    )
    digest, stored_digest = (
        F.lower(record["payload_digest"]) for record in (revisit, original)
    )
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    # A weak ETag also matches the strong ETag with the same value. A strong ETag requires an exact match.
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    references_original = (revisit["refers_to"] == original["record_id"]) | (
        digest == stored_digest
    )
    return (
        F.when(F.col("url").isNull() | revisit["captured_at"].isNull(), "malformed")
        .when(original.isNull(), "no_original")
        .when(same_algorithm & (digest != stored_digest), "digest_mismatch")
        .when(
            etag.isNotNull(),
            F.when(etag_matches, "resolved").otherwise("etag_mismatch"),
        )
        .when(
            modified.isNotNull(),
            F.when(modified == stored_modified, "resolved").otherwise("date_mismatch"),
        )
        .when(
            references_original | (stored_etag.isNull() & stored_modified.isNull()),
            "resolved",
        )
        .otherwise("unverified")
    )


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, permitted_headers: Collection[str]
) -> Column:
    """Upsert the revisit's permitted headers into the stored headers by name."""

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            F.filter(
                stored_headers,
                lambda header: ~F.array_contains(updates["name"], header["name"]),
            ),
            updates,
        )

    return let(
        F.filter(
            revisit_headers,
            lambda header: header["name"].isin(
                [name.lower() for name in permitted_headers]
            ),
        ),
        apply_updates,
    )
