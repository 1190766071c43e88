"""WARC archives and shards."""

import base64
import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revcast.io import new_run_dir, read_table
from revcast.llm import queries, sharding, warc


def test_archives_hold_every_page(spark, small_folder):
    odd = [(900, None, None), (901, "http://a b\r\n", ""), (902, "u", "<p>same</p>"), (903, "u", "<p>same</p>"), (904, "é", "x" * 300_000), (904, "é", "y")]
    pages = read_table(spark, small_folder, "pages").unionByName(spark.createDataFrame(odd, "page_id bigint, url string, html string"))
    given = [(row["page_id"], (row["html"] or "").encode()) for row in pages.collect()]
    first = {}
    for page_id, payload in sorted(given):
        first.setdefault(payload, page_id)
    expected = sorted(
        (page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if first[payload] == page_id else "revisit", first[payload])
        for page_id, payload in given
    )
    found = warc.archive_pages(pages).collect()
    assert expected == sorted(
        (row["page_id"], row["payload_bytes"], row["payload_digest"], row["record_type"], row["page_id"] if row["refers_to"] is None else row["refers_to"]) for row in found
    )
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_small_payloads_never_refer(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id bigint, url string, html string")
    assert {row["page_id"]: row["refers_to"] for row in warc.refer_copies(pages, min_bytes=3).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_dictionary_leads_the_archive_and_damage_shows(tmp_path):
    records = [warc.build_record(i, "http://x", b"<html><body>%d common words of all pages %d</body></html>" % (i, i * i) * 40, None, "2024-01-01T00:00:00Z") for i in range(2000)]
    path = tmp_path / "x.warc.zst"
    writer = warc.ArchiveWriter(pa.OSFile(str(path), "wb"))
    for record in records:
        writer.add(record)
    assert writer.close() == 2000
    data = path.read_bytes()
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    assert list(warc.read_archive(pa.BufferReader(data))) == records
    with pytest.raises(ValueError):
        list(warc.read_archive(pa.BufferReader(data[:-5])))
    with pytest.raises(ValueError):
        warc.parse_record(records[0].replace(b"<body>0", b"<body>1", 1))
    with pytest.raises(ValueError):
        warc.parse_record(records[0][:-1])


def test_shards_get_even_and_stable_shares():
    names = [f"shard-{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    counts = [table.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.2 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad, 1009)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_every_row_lands_on_the_shard_of_its_key(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, None, "z"), (None, "c", None)], "doc_id bigint, text string, shard string")
    names = ["p", "q", "r"]
    folder = new_run_dir(spark, "shards")
    rows = sharding.write_shards(sharding.place_on_shards(docs, names, 101), folder, file_bytes=1).collect()
    table = sharding.lookup_table(names, 101)
    assert sorted((row["text"] or "") for row in rows) == ["", "a", "b", "c"]
    assert all(row["shard"] == names[table[row["slot"]]] for row in rows)
    assert len({row["shard"] for row in rows if row["doc_id"] == 1}) == 1


def test_all_documents_are_found_on_their_shards_and_large_shards_have_several_files(spark, small_folder):
    docs = read_table(spark, small_folder, "documents")
    names = [f"shard-{i:05d}" for i in range(sharding.SHARDS)]
    table = sharding.lookup_table(names)
    found = queries.sharded_documents(spark, small_folder).collect()
    slots = {row["doc_id"]: row["slot"] for row in docs.selectExpr("doc_id", f"pmod(xxhash64(doc_id), {sharding.TABLE_SLOTS}) as slot").collect()}
    assert sorted(tuple(row) for row in found) == sorted((doc_id, slot, names[table[slot]]) for doc_id, slot in slots.items())
    hot = docs.withColumn("doc_id", F.lit(7))
    one = sharding.write_shards(sharding.place_on_shards(hot, names), new_run_dir(spark, "shards"), file_bytes=50_000)
    assert one.count() == docs.count() and one.select("shard").distinct().count() == 1 and len(one.inputFiles()) > 3
