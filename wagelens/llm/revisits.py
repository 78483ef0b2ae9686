"""Resolve the "not modified" revisit records of a web archive to the content they refer to.

These records contain only the server's 304 response. An as-of join finds the latest earlier full response for the same
canonical URL. If their validators match, the stored headers are updated following HTTP caching rules (RFC 9111).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.frames import evaluate_once
from wagelens.llm.warc_records import canonical_url
from wagelens.operators.joins import broadcast_by_row_count, hint_shuffle_join
from wagelens.operators.running import add_running_max
from wagelens.sources.scratch import materialize

# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored payload.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_RESPONSE_JOIN_KEY = ["canonical_url", "response_date"]


def resolve_revisits(records: DataFrame, revisits_per_task: int = 200) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the schema of ``parse_records``.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``date``; the ``response_id`` and
    ``response_date`` of the latest strictly earlier response with status 200; and a ``resolution``:

    - ``resolved``: ``headers`` holds the merged headers and ``payload`` the response payload. Otherwise both are null.
    - ``validator_mismatch``: payload digests, ETags or Last-Modified dates differ. No older response is tried.
    - ``no_validator``: the revisit has validators, but the response has none of the same type.
    - ``no_earlier_response``: includes revisits with no URL or date. Responses missing either are never matched.

    Timestamp ties between responses go to the greatest record id. Duplicate revisits produce duplicate rows, while
    duplicate responses have no effect. Other columns are not read. The result is empty if there are no revisits.

    Each payload is shuffled once, plus once for every additional ``revisits_per_task`` revisits that refer to it.
    """
    keyed = records.withColumn("canonical_url", canonical_url(F.col("url")))
    is_response = (F.col("record_type") == "response") & (F.col("status") == 200)
    not_modified = F.coalesce(
        F.col("profile").endswith("/server-not-modified"), F.col("status") == 304
    )
    revisit = F.when(
        (F.col("record_type") == "revisit") & not_modified,
        F.struct("record_id", "url", _validator_fields()),
    )
    events = keyed.filter(is_response | revisit.isNotNull()).select(
        "canonical_url", "date", revisit.alias("revisit")
    )
    revisits = _with_response_dates(
        materialize(
            events.withColumn("row", F.monotonically_increasing_id()), "captures"
        )
    )

    response = F.struct("record_id", _validator_fields(), "payload").alias("response")
    responses = keyed.filter(is_response).select(
        "canonical_url", F.col("date").alias("response_date"), response
    )
    joined = _salted_join_responses(revisits, responses, revisits_per_task)
    new = F.col("revisit.message")
    stored = F.col("response.message")
    is_resolved = F.col("resolution") == "resolved"
    return joined.withColumn("resolution", _match_validators(new, stored)).select(
        "revisit.record_id",
        "revisit.url",
        "canonical_url",
        "date",
        F.col("response.record_id").alias("response_id"),
        "response_date",
        "resolution",
        F.when(is_resolved, _merge_headers(new.headers, stored.headers)).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("response.payload")).alias("payload"),
    )


def _validator_fields() -> Column:
    """Return a struct of the record fields that contain its validators."""
    return F.struct(
        "payload_digest", F.coalesce("headers", F.array()).alias("headers")
    ).alias("message")


def _with_response_dates(events: DataFrame) -> DataFrame:
    """As-of join revisits to response dates using a running maximum per URL. Revisits sort first on timestamp ties."""
    is_response = F.isnull("revisit")
    response_date = F.when(is_response & F.isnotnull("canonical_url"), F.col("date"))
    with_dates = add_running_max(
        events,
        "response_date",
        response_date,
        ["canonical_url"],
        ["date", is_response, "row"],
    )
    return materialize(with_dates.filter(~is_response), "revisits")


def _salted_join_responses(
    revisits: DataFrame, responses: DataFrame, revisits_per_task: int
) -> DataFrame:
    """Left-join revisits to responses, salting hot keys in proportion to their revisit count to limit skew."""
    salt_counts = revisits.groupBy(*_RESPONSE_JOIN_KEY).agg(
        F.ceil(F.count("*") / revisits_per_task).alias("salts")
    )
    hot_keys = broadcast_by_row_count(
        materialize(salt_counts.filter("salts > 1"), "hot-responses")
    )
    num_salts = F.coalesce("salts", F.lit(1))
    row_hash = F.xxhash64("row")
    # Revisits without a response match nothing, so they can be spread across all partitions.
    salt = F.when(F.isnull("response_date"), row_hash).otherwise(
        F.pmod(row_hash, num_salts)
    )
    replicas = responses.join(hot_keys, _RESPONSE_JOIN_KEY, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    replicas = replicas.groupBy(*_RESPONSE_JOIN_KEY, "salt").agg(
        F.max("response").alias("response")
    )
    salted_revisits = revisits.join(hot_keys, _RESPONSE_JOIN_KEY, "left").withColumn(
        "salt", salt
    )
    return salted_revisits.join(
        hint_shuffle_join(replicas), [*_RESPONSE_JOIN_KEY, "salt"], "left"
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.get(
        F.filter(headers, lambda header: F.lower(header["name"]) == name), 0
    ).value


def _match_validators(new: Column, stored: Column) -> Column:
    """Compare the validators of a revisit and its stored response, and return the resolution.

    A strong ETag matches only itself; a weak one also matches its strong form. ETags override Last-Modified dates.
    """
    new_etag = _get_header(new.headers, "etag")
    stored_etag = _get_header(stored.headers, "etag")
    same_etag = (new_etag == stored_etag) | (
        new_etag == F.concat(F.lit("W/"), stored_etag)
    )
    new_last_modified = _get_header(new.headers, "last-modified")
    same_version = F.coalesce(
        same_etag, new_last_modified == _get_header(stored.headers, "last-modified")
    )
    validators_match = F.least(
        same_version, F.lower(new.payload_digest) == F.lower(stored.payload_digest)
    )
    return (
        F.when(stored.isNull(), "no_earlier_response")
        .when(
            validators_match
            | F.coalesce(new_etag, new_last_modified, new.payload_digest).isNull(),
            "resolved",
        )
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(new: Column, stored: Column) -> Column:
    """Return the stored headers that the revisit does not replace, followed by the revisit's updatable headers."""

    def filter_updatable(excluded: Column) -> Column:
        return F.filter(
            new, lambda header: ~F.array_contains(excluded, F.lower(header["name"]))
        )

    def upsert(updates: Column) -> Column:
        def is_retained(header: Column) -> Column:
            return ~F.exists(
                updates,
                lambda update: F.lower(update["name"]) == F.lower(header["name"]),
            )

        return F.concat(F.filter(stored, is_retained), updates)

    hop_by_hop = F.split(
        F.lower(F.coalesce(_get_header(new, "connection"), F.lit(""))), r"\s*,\s*"
    )
    return evaluate_once(
        evaluate_once(
            F.concat(F.lit(list(_NON_UPDATABLE_HEADERS)), hop_by_hop), filter_updatable
        ),
        upsert,
    )
