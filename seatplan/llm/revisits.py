"""Give "not modified" captures of a web archive the content they stand for.

A crawler that revisits a page and is told that nothing changed (status 304)
stores a record without content.  The content is that of the latest earlier
full response for the same page, if the validators agree; the revisit's own
headers then update the stored ones, as far as HTTP permits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that never replace stored ones: they describe the connection or the missing content.
NOT_MERGED = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "set-cookie", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, user, default port or fragment; host in lower case; query parts in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"^([^/?]*)", 1), r"^[^@]*@|:(80|443)?$", ""))
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def latest_before(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For each (``page``, ``at``) of ``asked``, the ``record`` of the latest row of ``known`` with an earlier ``at``.

    Rows that share a page and a time are one row first, which partial
    aggregation does before any shuffle.  A window then holds the distinct
    times of one page in one day; what was latest on the days before comes
    from a table with one row per page and day.  So a page with a large share
    of all captures is spread over its days.
    """
    day = F.to_date("at").alias("day")
    known = known.groupBy("page", "at").agg(F.max("record").alias("record")).select("*", day, F.lit(True).alias("full"))
    asked = asked.distinct().select("page", "at", F.lit(None).cast(known.schema["record"].dataType).alias("record"), day, F.lit(False).alias("full"))
    ends = known.groupBy("page", "day").agg(F.max_by("record", "at").alias("record"))
    days = asked.select("page", "day").distinct().join(ends, ["page", "day"], "full")
    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page", "day", F.last("record", True).over(earlier_days).alias("carried"))
    same_day = Window.partitionBy("page", "day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    found = known.unionByName(asked).withColumn("found", F.last("record", True).over(same_day)).where(~F.col("full"))
    return found.join(carried, ["page", "day"]).select("page", "at", F.coalesce("found", "carried").alias("record"))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the first counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.get(F.filter(pairs, lambda p: p["name"] == n), F.lit(0))["value"]))


def _tag(headers: Column) -> Column:
    """An entity tag without its mark for weak comparison."""
    return F.regexp_replace(headers["etag"], r"^\s*W/", "")


def resolve(captures: DataFrame) -> DataFrame:
    """Resolve all captures with status 304.

    ``captures`` has ``record_id``, ``url string``, ``captured_at timestamp``,
    ``status int``, ``headers map<string, string>`` and ``body string``;
    other columns are left out.  Returns one row per such capture:
    ``record_id``, ``url``, ``captured_at``, ``outcome``, ``source_id`` (the
    response it stands for), ``headers`` (merged, names in lower case) and
    ``body``.

    ``outcome`` is ``resolved``; ``no earlier response``; or ``validators
    differ``, if the entity tags differ or, where either lacks one, the dates
    of last modification do.  A missing validator contradicts nothing.
    Unresolved rows keep their own headers and have a null source and body.
    Full responses are those with status 200 and a record id; the greatest id
    counts among several of one page and time.  Captures without a url or time
    have no earlier response.  Responses that repeat a record id are copies.
    """
    lowered = _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    rows = captures.select("record_id", "url", "captured_at", "status", lowered.alias("headers"), "body", canonical_url(F.col("url")).alias("page"))
    revisits = rows.where(F.col("status") == 304).drop("status", "body")
    full = rows.where((F.col("status") == 200) & F.col("record_id").isNotNull())
    key = lambda df: df.select("page", F.col("captured_at").alias("at"), F.col("record_id").alias("record")).dropna(subset=["page", "at"])
    match = latest_before(key(revisits).drop("record"), key(full)).where(F.col("record").isNotNull())
    sources = full.select(F.col("record_id").alias("record"), F.col("headers").alias("stored"), F.col("body").alias("content"))
    sources = sources.dropDuplicates(["record"])
    paired = revisits.join(match.withColumnRenamed("at", "captured_at"), ["page", "captured_at"], "left").join(sources, "record", "left")
    tags, dates = (_tag(F.col("headers")), _tag(F.col("stored"))), (F.col("headers")["last-modified"], F.col("stored")["last-modified"])
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("record").isNull(), "no earlier response").when(agree, "resolved").otherwise("validators differ")
    new = F.map_filter("headers", lambda k, _: ~k.isin(*NOT_MERGED))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.map_contains_key(new, k)), new)
    good = F.col("outcome") == "resolved"
    return paired.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        F.when(good, F.col("record")).alias("source_id"),
        F.when(good, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(good, F.col("content")).alias("body"),
    )
