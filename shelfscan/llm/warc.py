"""Gives "not modified" captures of a web archive the content they refer to.

A crawler that asks for a page it has seen gets status 304 and no content if nothing changed, and
archives that as a revisit. The content is that of the latest earlier full response for the same
URL, provided the validators agree; the headers are that response's, updated by the new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.operators.sweep import carry_forward

_URL = (r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::([0-9]*))?"
        r"([^?#]*)(\?[^#]*)?.*$")

# Headers that describe one connection or the content's encoding and length. A 304 does not
# change them in the stored response.
NOT_UPDATED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no user, default port or fragment, sorted query parameters.

    What is not a URL with a host stays as it is.
    """
    scheme, host, port, path, query = (F.regexp_extract(url, _URL, i) for i in range(1, 6))
    scheme = F.lower(scheme)
    default = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    parameters = F.array_join(F.array_sort(F.split(F.substring(query, 2, 1 << 30), "&")), "&")
    canonical = F.concat(
        scheme, F.lit("://"), F.lower(host), F.when(default, "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path == "", "/").otherwise(path),
        F.when(F.length(query) <= 1, "").otherwise(F.concat(F.lit("?"), parameters)))
    return F.when(url.rlike(_URL), canonical).otherwise(url)


def header(headers: str, name: str) -> Column:
    """The first value of a header, NULL if it is absent."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def merged_headers(stored: str, new: str) -> Column:
    """Stored headers without those that the 304 replaces, then the ones it may replace."""
    hop = F.transform(F.split(F.lower(F.coalesce(header(new, "connection"), F.lit(""))), ","), F.trim)
    allowed = F.filter(F.coalesce(new, F.array().cast("array<struct<name:string,value:string>>")),
                       lambda h: ~F.lower(h["name"]).isin(*NOT_UPDATED)
                       & ~F.array_contains(hop, F.lower(h["name"])))
    replaced = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(replaced, F.lower(h["name"]))), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per not-modified revisit, with the content and headers it stands for.

    `records` has `record_id` (unique), `warc_type`, `target_uri`, `warc_date`, `http_status`,
    `http_headers` (array of name and value) and `payload`. Returns `record_id`, `target_uri`,
    `warc_date`, `resolution`, `refers_to`, `http_headers` and `payload`. `resolution` is
    `resolved`; `no earlier response`, also for revisits without URL or date; or `validators
    differ`, when the content had changed in between and is lost. Only resolved rows have content,
    and the others keep their own headers.

    Entity tags are compared if both sides have one, else the times of the last change. If just
    one side has a validator, they differ. A response of the same moment is not an earlier one.
    """
    full = (F.col("warc_type") == "response") & (F.col("http_status") == 200)
    revisit = (F.col("warc_type") == "revisit") & (F.col("http_status") == 304)
    tag = F.regexp_replace(F.trim(header("http_headers", "etag")), "^W/", "")
    validators = F.struct(F.col("record_id").alias("id"), tag.alias("tag"),
                          F.trim(header("http_headers", "last-modified")).alias("changed"))
    # Only what the search for the latest response needs goes through the ordered pass.
    events = (records.where(full | revisit).where("target_uri IS NOT NULL AND warc_date IS NOT NULL")
              .select(canonical_url(F.col("target_uri")).alias("url"), "warc_date",
                      full.cast("int").alias("is_full"), "record_id", validators.alias("own"),
                      F.when(full, validators).alias("latest")))
    latest = carry_forward(events, "url", ["warc_date", "is_full", "record_id"], ["latest"])
    own, found = F.col("own"), F.col("latest")
    tags = own["tag"].isNotNull() & found["tag"].isNotNull()
    times = own["changed"].isNotNull() & found["changed"].isNotNull()
    none = F.coalesce(own["tag"], found["tag"], own["changed"], found["changed"]).isNull()
    agree = F.when(tags, own["tag"] == found["tag"]).when(
        times, own["changed"] == found["changed"]).otherwise(none)
    matched = (latest.where("is_full = 0").where(found.isNotNull())
               .select(F.col("record_id").alias("_id"), found["id"].alias("refers_to"),
                       agree.alias("_agree")))
    stored = records.where(full).select(
        F.col("record_id").alias("_stored_id"), F.col("http_headers").alias("_stored_headers"),
        F.col("payload").alias("_payload"))
    resolved = F.col("_agree") & F.col("_stored_id").isNotNull()
    return (records.where(revisit)
            .select("record_id", "target_uri", "warc_date", "http_headers")
            .join(matched, F.col("record_id") == F.col("_id"), "left")
            .join(stored, F.col("_agree") & (F.col("refers_to") == F.col("_stored_id")), "left")
            .select("record_id", "target_uri", "warc_date",
                    F.when(resolved, "resolved").when(F.col("refers_to").isNull(), "no earlier response")
                    .otherwise("validators differ").alias("resolution"), "refers_to",
                    F.when(resolved, merged_headers("_stored_headers", "http_headers"))
                    .otherwise(F.col("http_headers")).alias("http_headers"),
                    F.when(resolved, F.col("_payload")).alias("payload")))
