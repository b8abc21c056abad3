"""Market pages and the listing topic: flattening, quarantine, messages, chain and round trip."""

import json
import os

from stashflow.sources import pages as pg

from tests.helpers import at

PAGE = ('{"next_change_id":"1","stashes":[{"id":"s1","accountName":"ann","stash":"shop","items":[{"id":"i1",'
        '"name":"<<set:MS>><<set:M>><<set:S>>Storm","typeLine":"Long Bow","note":"~b/o 2 exa","league":"Standard",'
        '"x":11,"y":8,"icon":"bow.png","sockets":[{"group":0}]}]},{"id":"s2","accountName":null,"stash":null,'
        '"items":[]},{"id":"s3","accountName":"bo","stash":"misc"}]}')


def _pages(spark, bodies):
    rows = [(f"c{i}", at(1, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "cursor string, fetched_at timestamp, body string")


def test_minimal_page_flattens_to_one_listing(spark):
    flat = pg.flatten(_pages(spark, [PAGE])).collect()
    assert len(flat) == 1
    r = flat[0]
    assert (r.accountName, r.stashID, r.stashName, r.id, r.x, r.y, r.next_change_id) == ("ann", "s1", "shop", "i1", 11, 8, "1")
    msg = pg.to_messages(_pages(spark, [PAGE])).first()
    value = json.loads(msg.value)
    assert value["sockets"] == [{"group": 0}] and value["stashID"] == "s1" and value["stashName"] == "shop"
    assert msg.key == "02/03/26 01:00:001"


def test_quarantine_splits_pages(spark):
    # Made-up bodies for the test: truncated JSON, a non-object, an object without stashes and an empty page.
    bodies = [PAGE, '{"next_change_id": "2", "stash', "[1]", '{"next_change_id": "3"}', '{"stashes": []}']
    p = _pages(spark, bodies)
    bad = sorted(r.cursor for r in pg.quarantine(p).collect())
    assert bad == ["c1", "c2", "c3"]
    assert pg.flatten(p).count() == 1


def test_mistyped_item_fields_read_as_null(spark):
    body = '{"next_change_id":"9","stashes":[{"id":"s","accountName":5,"stash":"t","items":[{"id":"i","typeLine":"T","x":"q","y":2.5,"name":7}]}]}'
    r = pg.flatten(_pages(spark, [body])).first()
    assert r.accountName is None and r.x is None and r.y is None and r.name is None and r.id == "i"


def test_follow_chain_matches_walk(spark):
    # A chain c0 -> c1 -> ... -> c9, with c4 fetched twice (the later fetch points on) and a dead end.
    rows = []
    for i in range(10):
        rows.append((f"c{i}", at(2, i), json.dumps({"next_change_id": f"c{i + 1}", "stashes": []})))
    rows.append(("c4", at(1, 0), json.dumps({"next_change_id": "zz", "stashes": []})))
    pages = spark.createDataFrame(rows, "cursor string, fetched_at timestamp, body string")
    chain = {r.cursor: r.hop for r in pg.follow_chain(pages, "c2", 5).collect()}
    assert chain == {"c2": 1, "c3": 2, "c4": 3, "c5": 4, "c6": 5}
    full = {r.cursor: r.hop for r in pg.follow_chain(pages, "c0", 50).collect()}
    assert full == {f"c{i}": i + 1 for i in range(10)}
    gaps = {(r.change_id, r.kind) for r in pg.chain_gaps(pages).collect()}
    assert gaps == {("c10", "unfetched"), ("zz", "unfetched"), ("c0", "unreferenced")}
    ends = [r.resume_cursor for r in pg.chain_end(pages, pg.follow_chain(pages, "c2", 5)).collect()]
    assert ends == ["c7"]


def test_page_files_read_as_pages(spark, scratch_dir):
    # Two made-up fetched pages, one file per fetch named by its request cursor.
    pages = {
        "100-1": {"next_change_id": "100-2", "stashes": [
            {"id": "s1", "accountName": "ann", "stash": "shop",
             "items": [{"id": "i1", "name": "", "typeLine": "Ring", "note": "~b/o 3 chaos", "league": "Standard",
                        "x": 1, "y": 2, "icon": "r.png", "ilvl": 70}]}]},
        "100-2": {"next_change_id": "100-3", "stashes": []},
    }
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    for cursor, body in pages.items():
        with open(os.path.join(folder, f"{cursor}.json"), "w", encoding="utf-8") as f:
            json.dump(body, f)
    got = pg.read_page_files(spark, folder)
    assert sorted(r.cursor for r in got.collect()) == ["100-1", "100-2"]
    flat = pg.flatten(got).collect()
    assert [(r.cursor, r.id, r.accountName, r.note, r.x) for r in flat] == [("100-1", "i1", "ann", "~b/o 3 chaos", 1)]
    out, ck = os.path.join(scratch_dir, "msgs"), os.path.join(scratch_dir, "ck")
    q = (pg.to_messages(pg.read_page_files(spark, folder, stream=True, files_per_batch=1))
         .writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    msgs = spark.read.parquet(out).collect()
    assert len(msgs) == 1 and json.loads(msgs[0].value)["ilvl"] == 70
