"""Resolving "not modified" records of web archives.

A crawler that asks for a page again may get status 304 without a body. Its
record then only makes sense with the full response that it refers to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.state import checkpoint_root

# Headers that a 304 answer may update on the stored response (RFC 9110, 15.4.5,
# and Last-Modified, which servers send in place of an ETag).
UPDATED_BY_304 = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str | Column) -> Column:
    """The address without scheme, "www.", default port, fragment and trailing
    slash, its host in lower case; path and query stay as they are."""
    url = F.col(url) if isinstance(url, str) else url
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.", ""),
                            r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", ""))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def _key(record_id: str) -> Column:
    """A record id as text that is never null."""
    return F.coalesce(F.concat(F.lit("id "), F.col(record_id).cast("string")), F.lit("")).alias("response_key")


def _lower_names(headers: str) -> Column:
    """A header map with names in lower case; of a repeated one the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(
        n.alias("key"), F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), 1)["value"].alias("value"))))


def resolve_revisits(records: DataFrame, hours: int = 24) -> DataFrame:
    """Give each revisit the body and headers of the latest earlier full response.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` ("response"
    or "revisit"), ``headers`` (a map; names in any case) and ``body``. A full
    response has a body. The partner is the last one strictly earlier with the
    same canonical URL. It must have the ETag that the revisit names (weak and
    strong ones compare alike) or, where the revisit names none, its
    Last-Modified date; a revisit without either trusts the partner.

    Returns a row per revisit: ``record_id``, ``url``, ``captured_at``,
    ``response_id``, ``outcome`` ("resolved", "changed" if a validator differs,
    "no response" if none is earlier), and for resolved ones ``headers`` (the
    response's, updated by what a 304 may change) and ``body``. A null URL or
    time has no earlier response. Revisits that share an id are resolved each for
    itself; of responses that share id, address and time one counts.

    Bodies stay out of the search. A URL's captures are cut into spans of
    ``hours``; the last response of every span is carried to later ones, so a URL
    with very many captures is spread over tasks.
    """
    folder = f"{checkpoint_root(records.sparkSession)}/revisits/{uuid.uuid4().hex}"
    r = records.select("record_id", "url", "captured_at", "kind", "body", _lower_names("headers").alias("headers"),
                       canonical_url("url").alias("address"))
    full, revisit = (F.col("kind") == "response") & F.col("body").isNotNull(), F.col("kind") == "revisit"
    placed = F.col("captured_at").isNotNull() & F.col("address").isNotNull()
    slim = (r.where(placed & (full | revisit))
            .select("record_id", "address", "captured_at", full.alias("full"),
                    F.floor(F.unix_seconds("captured_at") / (3600 * hours)).alias("span"),
                    F.regexp_replace(_header(F.col("headers"), "etag"), r"^\s*W/", "").alias("etag"),
                    _header(F.col("headers"), "last-modified").alias("modified"),
                    F.when(revisit, F.struct("url", "headers")).alias("visit")))
    slim.write.parquet(f"{folder}/slim")
    slim = records.sparkSession.read.parquet(f"{folder}/slim")
    response = F.when(F.col("full"), F.struct("captured_at", "record_id", "etag", "modified"))
    spans = slim.groupBy("address", "span").agg(F.max(response).alias("last"))
    before = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("address", "span", F.last("last", ignorenulls=True).over(before).alias("carried"))
    # At equal times revisits come first, so a response is strictly earlier.
    own = (Window.partitionBy("address", "span").orderBy("captured_at", "full", "record_id")
           .rowsBetween(Window.unboundedPreceding, -1))
    found = (slim.withColumn("within", F.last(response, ignorenulls=True).over(own)).where(~F.col("full"))
             .join(spans, ["address", "span"])
             .withColumn("hit", F.coalesce("within", "carried")))
    same = (F.when(F.col("etag").isNotNull(), F.coalesce(F.col("etag") == F.col("hit.etag"), F.lit(False)))
            .when(F.col("modified").isNotNull(), F.coalesce(F.col("modified") == F.col("hit.modified"), F.lit(False)))
            .otherwise(True))
    outcome = F.when(F.col("hit").isNull(), "no response").when(same, "resolved").otherwise("changed")
    found.select("record_id", "visit.url", "captured_at", "visit.headers", "address", F.col("hit.record_id").alias("response_id"),
                 F.col("hit.captured_at").alias("stored_at"), outcome.alias("outcome")).write.parquet(f"{folder}/found")
    found = records.sparkSession.read.parquet(f"{folder}/found")
    # Deduplicated and joined on the same columns, so that bodies are shuffled once.
    key = ["response_key", "address", "stored_at"]
    stored = (r.where(full & placed).select(_key("record_id"), "address", F.col("captured_at").alias("stored_at"),
                                            F.col("headers").alias("stored"), "body").dropDuplicates(key))
    updates = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_BY_304))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(updates, k))
    resolved = found.where("outcome = 'resolved'").select("*", _key("response_id")).join(stored, key)
    lost = r.where(revisit & ~placed).withColumn("response_id", F.lit(None).cast(r.schema["record_id"].dataType)) \
        .withColumn("outcome", F.lit("no response"))
    shown = ["record_id", "url", "captured_at", "response_id", "outcome"]
    rest = found.where("outcome != 'resolved'").select(*shown).unionByName(lost.select(*shown))
    return (resolved.select("record_id", "url", "captured_at", "response_id", "outcome",
                            F.map_concat(kept, updates).alias("headers"), "body")
            .unionByName(rest.select(*shown, F.lit(None).cast("map<string,string>").alias("headers"),
                                     F.lit(None).cast(records.schema["body"].dataType).alias("body"))))
