"""URL filters whose lists change over time.

List entries carry the date on which a host or path was put on a list or
taken off it.  They become validity intervals, and every capture of a page is
judged by the entries that were valid when it was fetched.

An entry for a host also covers its subdomains; one with a path covers all
that lies below.  Scheme, port, user, query and fragment do not count, nor
does the case of the host.  Entries without a list, key or date are left out;
captures without a URL or time, or with a URL that names no host, match none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame) -> DataFrame:
    """``(list, key, valid_from, valid_to)`` from ``(list, key, listed, at)``.

    Repeated entries of one kind extend the interval; of entries at the same
    time, one that takes the key off the list counts.  ``valid_to`` is null
    while the key is still listed.
    """
    key = F.regexp_replace(F.regexp_replace(F.trim("key"), "^[a-zA-Z][a-zA-Z0-9+.-]*://", ""), "[/.]+$", "")
    host = F.lower(F.substring_index(key, "/", 1))
    rows = entries.select("list", F.concat(host, F.substr(key, F.length(host) + 1)).alias("key"), "listed", "at")
    rows = rows.where("list is not null and key <> '' and listed is not null and at is not null")
    rows = rows.groupBy("list", "key", "at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list", "key").orderBy("at")
    rows = rows.withColumn("before", F.lag("listed").over(order)).where("listed <> coalesce(before, false)")
    rows = rows.withColumn("valid_to", F.lead("at").over(order)).where("listed")
    return rows.select("list", "key", F.col("at").alias("valid_from"), "valid_to")


def url_keys(url: Column) -> Column:
    """All hosts and paths whose entries cover the URL."""
    place = F.regexp_extract(F.trim(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)", 1)
    path = F.regexp_extract(F.trim(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)", 2)
    labels = F.split(F.lower(F.regexp_replace(place, r"\.+$", "")), r"\.")
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    below = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(below, lambda p: F.when(p == "", h).otherwise(F.concat(h, F.lit("/"), p)))))
    return F.when(place != "", F.array_distinct(keys))


def judge(captures: DataFrame, entries: DataFrame, id_col: str, url_col: str, time_col: str) -> DataFrame:
    """Append ``blocked``, and ``lists``: the lists that named the capture
    when it was fetched, with the entry's key and date."""
    asked = captures.select(F.col(id_col).alias("_id"), F.col(time_col).alias("_at"), F.explode(url_keys(F.col(url_col))).alias("key"))
    valid = (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    hits = asked.join(intervals(entries), "key").where(valid)
    hits = hits.groupBy("_id", "_at").agg(F.array_sort(F.collect_set(F.struct("list", "key", F.col("valid_from").alias("since")))).alias("lists"))
    same = (captures[id_col] == hits["_id"]) & (captures[time_col] == hits["_at"])
    out = captures.drop("blocked", "lists").join(hits, same, "left").drop("_id", "_at")
    return out.withColumn("blocked", F.col("lists").isNotNull())
