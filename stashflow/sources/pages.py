"""Market pages: parsing, flattening into listings, quarantine, archive and cursor chain.

A page is ``{"next_change_id", "stashes": [{id, accountName, stash, items: [...]}]}``
kept as JSON text with the cursor it was requested with and its fetch time.
Bodies are parsed once into VARIANT: the declared fields are read with their
JSON types checked, and item fields nobody reads pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stashflow.functions import jsonvals as jv
from stashflow.session import checkpoint_root
from stashflow.functions.messages import message_key

PAGE_COLUMNS = ["cursor", "fetched_at", "body"]
FLAT_COLUMNS = ["cursor", "fetched_at", "stash_pos", "item_pos", "next_change_id", "accountName",
                "stashID", "stashName", "id", "name", "typeLine", "note", "league", "x", "y", "icon"]


def read_page_files(spark, folder: str, stream: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Pages landed as one JSON file per fetch, named ``<cursor>.json``: (cursor, fetched_at, body).

    The cursor is the file name without its extension and the fetch time the
    file's modification time, both read from the file metadata column; the
    body is the whole file as text. With ``stream`` the folder is read as a
    file stream (optionally ``files_per_batch`` files per micro-batch).
    """
    if stream:
        reader = spark.readStream.format("text").option("wholetext", "true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        raw = reader.load(folder)
    else:
        raw = spark.read.format("text").option("wholetext", "true").load(folder)
    name = F.col("_metadata.file_name")
    return raw.select(F.regexp_replace(name, r"\.json$", "").alias("cursor"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``_v`` (parsed body), ``_stashes`` (array of stash variants) and ``readable``."""
    out = jv.with_parsed(pages, "body", "_v").withColumn("_stashes", jv.as_array(F.col("_v"), "$.stashes"))
    return out.withColumn("readable", F.col("_stashes").isNotNull())


def quarantine(pages: DataFrame) -> DataFrame:
    """Fetched pages whose body is not a JSON object with a stashes array."""
    return parse_pages(pages).where(~F.col("readable")).select(*PAGE_COLUMNS)


def stashes(pages: DataFrame) -> DataFrame:
    """One row per stash of every readable page, with its position and raw variant."""
    p = parse_pages(pages).where("readable")
    s = p.select("cursor", "fetched_at", jv.text(F.col("_v"), "$.next_change_id").alias("next_change_id"),
                 F.posexplode("_stashes").alias("stash_pos", "_s"))
    s = s.withColumn("stash_pos", F.col("stash_pos").cast("int"))
    return s.withColumns({
        "accountName": jv.text(F.col("_s"), "$.accountName"),
        "stashID": jv.text(F.col("_s"), "$.id"),
        "stashName": jv.text(F.col("_s"), "$.stash"),
    })


def items(pages: DataFrame) -> DataFrame:
    """One row per item element, with the stash's fields and the item as a variant ``_i``."""
    s = stashes(pages)
    i = s.select("*", F.posexplode(jv.as_array(F.col("_s"), "$.items")).alias("item_pos", "_i"))
    return i.withColumn("item_pos", F.col("item_pos").cast("int"))


def flatten(pages: DataFrame) -> DataFrame:
    """Typed listing rows, one per item; absent, null or mistyped fields read as null."""
    i = items(pages)
    v = F.col("_i")
    return i.select(
        "cursor", "fetched_at", "stash_pos", "item_pos", "next_change_id", "accountName", "stashID",
        "stashName", jv.text(v, "$.id").alias("id"), jv.text(v, "$.name").alias("name"),
        jv.text(v, "$.typeLine").alias("typeLine"), jv.text(v, "$.note").alias("note"),
        jv.text(v, "$.league").alias("league"), jv.integer(v, "$.x").alias("x"),
        jv.integer(v, "$.y").alias("y"), jv.text(v, "$.icon").alias("icon"))


def to_messages(pages: DataFrame) -> DataFrame:
    """One topic message per item: key = fetch time + next cursor, value = item JSON with stash fields."""
    i = items(pages)
    s = F.col("_s")

    def raw(path: str):
        return F.coalesce(jv.field(s, path), jv.json_null())

    value = jv.object_json(jv.as_map(F.col("_i")), {
        "accountName": raw("$.accountName"), "stashID": raw("$.id"), "stashName": raw("$.stash")})
    return i.select("cursor", "fetched_at", "stash_pos", "item_pos",
                    message_key("fetched_at", "next_change_id").alias("key"), value.alias("value"))


def latest_fetch_per_cursor(pages: DataFrame) -> DataFrame:
    """The archive: the latest fetch of every cursor, verbatim, with the number of fetches."""
    return (pages.groupBy("cursor")
            .agg(F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at")).alias("_p"),
                 F.count(F.lit(1)).alias("fetch_count"))
            .select("cursor", "_p.fetched_at", "_p.body", "fetch_count"))


def pointers(pages: DataFrame) -> DataFrame:
    """(cursor, fetched_at, next_change_id) of every row whose body is an object with a text pointer."""
    parsed = jv.with_parsed(pages.select("cursor", "fetched_at", "body"), "body", "_v")
    return parsed.select("cursor", "fetched_at", jv.text(F.col("_v"), "$.next_change_id").alias("next_change_id")) \
                 .where(F.col("next_change_id").isNotNull())


def chain_gaps(pages: DataFrame) -> DataFrame:
    """Change ids pointed to but never fetched, and fetched cursors nobody points to."""
    pointed = pointers(pages).select(F.col("next_change_id").alias("change_id")).distinct()
    fetched = pages.select(F.col("cursor").alias("change_id")).distinct()
    unfetched = pointed.join(fetched, "change_id", "left_anti").withColumn("kind", F.lit("unfetched"))
    unreferenced = fetched.join(pointed, "change_id", "left_anti").withColumn("kind", F.lit("unreferenced"))
    return unfetched.unionByName(unreferenced)


def _cut(df: DataFrame) -> DataFrame:
    """Materialise to the shared checkpoint folder, so that joins of a round's result don't repeat it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def follow_chain(pages: DataFrame, start: str, max_pages: int) -> DataFrame:
    """Pages of the cursor chain from ``start``: (cursor, fetched_at, hop) for hops 1..max_pages.

    Page 1 is the latest fetch of ``start``; page k+1 the latest fetch of page
    k's next_change_id. The chain ends at a cursor never fetched or after an
    unreadable page. Jumps of 1, 2, 4, ... pages are composed by self-joins
    (pointer doubling), so the chain is found in log2(max_pages) rounds of
    distributed joins instead of one lookup per page.
    """
    latest = latest_fetch_per_cursor(pages).select("cursor", "fetched_at", "body")
    parsed = parse_pages(latest).select(
        "cursor", "fetched_at", "readable", jv.text(F.col("_v"), "$.next_change_id").alias("nxt"))
    nodes = parsed.select("cursor", "fetched_at")
    step = (parsed.where("readable").select("cursor", F.col("nxt").alias("to"))
            .join(nodes.select(F.col("cursor").alias("to")), "to", "left_semi"))
    reach = nodes.where(F.col("cursor") == F.lit(start)).select("cursor", F.lit(1).alias("hop"))
    span = 1
    while span < max_pages:
        ahead = (reach.join(step, "cursor", "inner")
                 .select(F.col("to").alias("cursor"), (F.col("hop") + span).alias("hop"))
                 .where(F.col("hop") <= max_pages))
        reach = _cut(reach.unionByName(ahead).groupBy("cursor").agg(F.min("hop").alias("hop")))
        if span * 2 < max_pages:
            s2 = step.alias("a").join(step.alias("b"), F.col("a.to") == F.col("b.cursor"), "inner")
            step = _cut(s2.select(F.col("a.cursor").alias("cursor"), F.col("b.to").alias("to")))
        span *= 2
    return reach.join(nodes, "cursor", "inner").select("cursor", "fetched_at", F.col("hop").cast("int").alias("hop"))


def chain_end(pages: DataFrame, chain: DataFrame) -> DataFrame:
    """The cursor to resume from: the last page's next_change_id, or its own cursor if it was unreadable."""
    last = chain.agg(F.max_by(F.struct("cursor", "fetched_at"), F.col("hop")).alias("_l")).select("_l.*")
    read = parse_pages(pages.join(last, ["cursor", "fetched_at"], "left_semi"))
    following = jv.text(F.col("_v"), "$.next_change_id")
    resume = F.when(F.coalesce("readable", F.lit(False)), following).otherwise(F.col("cursor"))
    return read.select(resume.alias("resume_cursor")).where("resume_cursor is not null").distinct()
