"""Revisit resolution: the content behind "not modified" records of web crawls.

A crawl stores a page that has not changed as a revisit record without content. Each revisit
is joined as of its time to the latest earlier full response of the same canonical URL, across
all crawls. Its validators must agree with that response, and the header fields that a
"not modified" answer may update are merged into the stored ones.

A URL may hold a large share of all records. Records are therefore ordered within slices of
time, and only the last response of each slice is carried to the next ones. Contents are not
moved: a resolved revisit names the record that holds them.

Defined results for odd rows: a revisit without URL or time stays unresolved. Of responses
at one time, the one with the highest id counts; a response at the revisit's own time is not
earlier. Repeated revisits are resolved one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields that describe the transfer or the stored body; a revisit never changes them.
KEPT_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
                "transfer-encoding", "upgrade", "content-encoding", "content-length", "content-range", "content-type")
TRACKING = "utm_[a-z]+|fbclid|gclid|ref"
SLICE_SECONDS = 3600


def canonical_url(url: str | Column) -> Column:
    """``url`` without scheme, ``www.``, default port, fragment, tracking parameters and last slash.

    The host is in lower case; the path keeps its case.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://(www\\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, "^[^/?]*", 0), ":(80|443)$", ""))
    path = F.regexp_replace(F.regexp_replace(rest, "^[^/?]*", ""), f"(?<=[?&])({TRACKING})=[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(path, "/?[?&]*$", ""))


def _agree(field: str) -> Column:
    """Whether a validator of the revisit equals the response's; NULL unless both have it."""
    # A weak entity tag stands for the same content as the strong one.
    own, stored = (F.regexp_replace(F.element_at(x, field), "^W/", "") for x in ("headers", "full.headers"))
    return own == stored


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each revisit with the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured`` (timestamp), ``kind`` (``response`` or
    ``revisit``), ``status``, ``headers`` (map, names in lower case), ``digest`` and ``length``
    of the content. ``state`` is ``resolved``, ``changed`` (a validator differs), ``unchecked``
    (no common validator) or ``missing`` (no earlier response). Only ``resolved`` revisits
    get a content record and merged headers.
    """
    page = canonical_url("url")
    full = F.when((F.col("kind") == "response") & (F.col("status") == 200) & page.isNotNull() & F.col("captured").isNotNull(),
                  F.struct("record_id", "headers", "digest", "length"))
    rows = records.select(
        "record_id", "url", page.alias("page"), "captured", "headers", "digest", (F.col("kind") == "revisit").alias("revisit"),
        F.floor(F.unix_timestamp("captured") / slice_seconds).alias("slice"), full.alias("full")
    ).where("revisit or full is not null")

    # A revisit comes before responses of its own time, which are not earlier.
    order = ("captured", F.col("revisit").cast("int").desc(), "record_id")
    so_far = Window.partitionBy("page", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = rows.where("full is not null").groupBy("page", "slice").agg(
        F.max_by("full", F.struct("captured", "record_id")).alias("end"))
    # Every slice with records gets the last response of the slices before it.
    slices = rows.select("page", "slice").distinct().join(ends, ["page", "slice"], "left")
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("end", ignorenulls=True).over(before).alias("carried")).where(
        "carried is not null")
    found = (rows.withColumn("full", F.last("full", ignorenulls=True).over(so_far)).where("revisit")
             .join(carried, ["page", "slice"], "left").withColumn("full", F.coalesce("full", "carried")))

    # The strongest validator that both records have decides.
    same = F.coalesce(_agree("etag"), F.col("digest") == F.col("full.digest"), _agree("last-modified"))
    state = (F.when(F.col("full").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked"))
    new = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: ~k.isin(*KEPT_HEADERS))
    stored = F.map_filter("full.headers", lambda k, v: ~F.array_contains(F.map_keys(new), k))
    resolved = F.col("state") == "resolved"
    return found.withColumn("state", state).select(
        "record_id", "url", "page", "captured", "state",
        F.when(resolved, F.col("full.record_id")).alias("content_id"),
        F.when(resolved, F.map_concat(stored, new)).alias("headers"),
        F.when(resolved, F.col("full.digest")).alias("digest"), F.when(resolved, F.col("full.length")).alias("length"))
