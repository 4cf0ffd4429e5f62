"""Sharding, mixing, packing, archives, URL filters and vector search on small and odd rows."""

import datetime as dt
import zlib

import numpy as np
import pytest
from castellan.llm import jobs, mixing, packing, sharding, url_filters, vector_search, warc
from castellan.session import job_folder
from pyspark.sql import functions as F


def test_shards_are_even_and_gapless(spark, sf001):
    rows = jobs.shard_plan(spark, sf001).collect()
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, sf001, "documents").collect()}
    sizes, places = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 1, zlib.crc32(body))
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(p) == list(range(len(p))) for p in places)


def test_rebalancing_moves_little_and_keeps_versions(spark):
    sizes = spark.range(500).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 7 + 100).alias("bytes"))
    folder = job_folder(spark, "test-map")
    sharding.store_map(sharding.edited_map(sizes, 4), folder)
    sharding.store_map(sharding.edited_map(sizes, 5, sharding.stored_map(spark, folder)), folder)
    old, new = ({r["virtual_slot"]: r["shards"][0] for r in sharding.stored_map(spark, folder, v).collect()} for v in (1, 2))
    moved = [slot for slot in old if old[slot] != new[slot]]
    # The new shard's fifth of the slots moves, and at most a slot per old shard to even out the rest.
    assert len(moved) <= 105 and sum(new[slot] != 4 for slot in moved) <= 4


def test_a_text_heavier_than_a_shard_is_spread(spark):
    copies = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").alias("text"))
    records = copies.select("doc_id", F.lit(5).cast("long").alias("size"), sharding.virtual_slot(F.col("text")).alias("virtual_slot"))
    dealt = sharding.deal(records, sharding.edited_map(sharding.slot_sizes(records), 4), "doc_id")
    assert max(r["count"] for r in dealt.groupBy("shard").count().collect()) < 300


def test_only_the_text_that_outweighs_a_shard_is_torn(spark):
    heavy = "same"
    slot = sharding.virtual_slot(F.col("text"))
    names = spark.range(60_000).select(F.concat(F.lit("t"), "id").alias("text"))
    neighbours = [r["text"] for r in names.where(slot == sharding.virtual_slot(F.lit(heavy))).limit(5).collect()]
    texts = [(i, heavy) for i in range(3000)] + [(3000 + i, neighbours[i % 5]) for i in range(15)] + [(4000 + i, f"other {i // 2}") for i in range(2000)]
    table = spark.createDataFrame(texts, "doc_id long, text string").select("*", F.lit(None).cast("string").alias("size"))
    folder = job_folder(spark, "test-shards")
    table.write.parquet(f"{folder}/documents.parquet")
    dealt = jobs.shard_plan(spark, folder).join(table.select("doc_id", "text"), "doc_id")
    torn = dealt.groupBy("text").agg(F.countDistinct("shard").alias("shards")).where("shards > 1").collect()
    loads = [r["bytes"] for r in dealt.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert neighbours and [r["text"] for r in torn] == [heavy] and max(loads) < 1.15 * min(loads)


def test_mix_fills_targets(spark):
    rows = [(i, source, size) for i, (source, size) in enumerate(
        [("a", 10)] * 300 + [("b", 10)] * 10 + [("c", 7)] * 100 + [(None, 10)] * 50 + [("z", 0)] * 3)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = {r["source"]: r for r in mixing.mixing_plan(sizes, "doc_id").collect()}
    total = sum(size for *_, size in rows)
    assert sum(r["target"] for r in plan.values()) == pytest.approx(total)
    assert plan["b"]["target"] == 300 and plan["z"]["target"] == 0
    free = {"a": 5, "c": 1}
    levels = {s: plan[s]["target"] / w for s, w in free.items() if plan[s]["target"] < 3 * plan[s]["source_size"]}
    assert max(levels.values()) == pytest.approx(min(levels.values()))
    mixed = mixing.copies_in_mix(sizes, mixing.mixing_plan(sizes, "doc_id"), "doc_id")
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - plan[r["source"]]["target"]) <= 5 and r["most"] <= 3
    assert mixing.repeat_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mixing_plan(sizes.limit(0), "doc_id").count() == 0


def test_packing_is_complete_and_near_its_bound(spark, sf0001):
    from tokenizers import Tokenizer

    rows = jobs.packed_sequences(spark, sf0001).collect()
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for document in jobs.table(spark, sf0001, "documents").collect():
        ids = np.array([*tokenizer.encode(document["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        for r in pieces.pop(document["doc_id"]):
            assert r["start"] == 2048 * r["piece"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= packing.fewest_bins(np.array([r["length"] for r in rows]), 2048) + 1


def test_packing_in_several_groups_and_of_odd_rows(spark):
    lengths = spark.range(600).select("id", (F.lit(300) + F.col("id") % 500).alias("length"))
    packed = packing.pack(lengths, capacity=1000, group_size=100)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert packed.count() == 600 and fill.agg(F.max("n")).first()[0] <= 1000
    assert packing.pack(lengths.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "<|endoftext|> x, y. Z")], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(odd, jobs.word_tokenizer())).agg(F.min("length"), F.count("*")).first() == (1, 4)


def test_packing_goes_on_while_it_saves_sequences(spark):
    lengths = [200 + i * 104729 % 301 for i in range(600)]
    pieces = spark.range(0, 600, 1, 1).select((200 + F.col("id") * 104729 % 301).alias("length"))
    sequences = packing.pack(pieces, capacity=1000, group_size=30).select("sequence_id").distinct().count()
    in_one_group = packing.best_fit_decreasing(np.array(lengths), 1000)[0].max() + 1
    assert sequences <= in_one_group + 2


def test_dual_feasible_bound_beats_the_sum():
    assert packing.fewest_bins(np.array([60] * 10), 100) == 10
    assert packing.fewest_bins(np.array([34] * 10), 100) == 5


#: Made-up pages: equal contents, short and missing ones, and odd addresses.
PAGES = [(1, "http://a.example/x", "<p>" + "long " * 40), (2, "http://b.example/y#z", "<p>" + "long " * 40), (3, None, None),
         (4, "not a url\r\nX: y", "short"), (5, "http://a.example/x", "short"), (6, "HTTP://u@A.Example", "ü" * 60)]


def test_archived_pages_read_back(spark):
    pages = spark.createDataFrame(PAGES * 1, "page_id long, url string, html string")
    folder = job_folder(spark, "test-archive")
    index = warc.write_index(warc.write_archives(warc.with_first_copies(pages), folder), folder)
    found = {r["page_id"]: r for r in warc.read_captures(warc.find_captures(pages, index)).collect()}
    assert len(found) == 6 and (found[2]["record_type"], found[2]["refers_to"]) == ("revisit", 1)
    for name, _, html in PAGES:
        body = (html or "").encode()
        assert found[name]["payload_bytes"] == len(body)
        assert name == 2 or bytes(found[name]["payload"]) == body
    one = spark.createDataFrame([("https://a.example/x",)], "url string")
    assert sorted(r["page_id"] for r in warc.find_captures(one, index).collect()) == [1, 5]
    empty = warc.write_index(warc.write_archives(warc.with_first_copies(pages.limit(0)), folder), folder)
    assert warc.read_captures(warc.find_captures(pages, empty)).count() == 0


def test_url_lists_hold_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame(
        [("ads", "Bad.example/", "ADD", day(5)), ("ads", "bad.example", "REMOVE", day(10)), ("spam", "ok.example/blog", "add", day(1)),
         ("spam", "tie.example", "ADD", day(2)), ("spam", "tie.example", "REMOVE", day(2)), (None, "x.example", "ADD", day(1))],
        "list string, pattern string, action string, changed_at timestamp")
    captures = spark.createDataFrame(
        [(1, "http://www.bad.example/a", day(4)), (2, "http://www.bad.example/a", day(5)), (3, "http://bad.example", day(10)),
         (4, "http://ok.example/blog/post?x", day(3)), (5, "http://ok.example/blogger", day(3)), (6, None, day(3)),
         (7, "http://tie.example", day(3)), (8, "http://notbad.example", day(6)), (9, "http://bad.example", None)],
        "page_id long, url string, fetched_at timestamp")
    found = url_filters.active_matches(captures, url_filters.validity_intervals(entries), "page_id")
    assert {r["page_id"]: r["lists"] for r in found.collect() if r["blocked"]} == {2: ["ads"], 4: ["spam"]}
    assert found.count() == 9


def test_nearest_vectors(spark):
    points = np.random.default_rng(5).normal(size=(2000, 16)) + np.repeat(np.arange(20), 100)[:, None]
    points[300:340] = points[300]  # equal vectors: ties go to the smaller id
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0]), (5400, [None] * 16)]
    found = vector_search.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), every=100).collect()
    hits = 0
    for query in range(0, 2000, 100):
        distances = np.sqrt(((points - points[query]) ** 2).sum(1))
        distances[query] = np.inf
        best = np.lexsort((np.arange(2000), distances))[:10].tolist()
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in mine] == list(range(1, 11)) and all(s == pytest.approx(distances[v], abs=1e-12) for _, v, s in mine)
        hits += len(set(best) & {r[1] for r in mine})
    assert hits >= 180 and {r["query_id"] for r in found} == set(range(0, 2000, 100))
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 300] == list(range(301, 311))


def test_neighbours_do_not_depend_on_blocks_and_batches(spark):
    points = np.random.default_rng(6).normal(size=(1500, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    usual = sorted(vector_search.nearest(vectors, every=10).collect())
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "60")
    try:
        assert sorted(vector_search.nearest(vectors, every=10, block_rows=20, query_rows=3).collect()) == usual
    finally:
        spark.conf.set(setting, before)
    assert vector_search.nearest(vectors.limit(0), every=10).isEmpty()
