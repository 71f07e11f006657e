import base64
import gzip
import hashlib
import os

from adscope.llm.warc import archived_pages, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, digest int"


def expected(pages, least=0):
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    return sorted((i, len(x := (h or "").encode()), base64.b32encode(hashlib.sha1(x).digest()).decode(), *(
        ("response", None) if first[h or ""] == i or len(x) < least else ("revisit", first[h or ""]))) for i, _, h in pages)


def listed(rows):
    return sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)


def test_archives_the_pages_table(spark, small_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    assert listed(archived_pages(spark, small_dir).collect()) == expected(pages)


def test_round_trip_of_odd_pages_in_small_files(spark, scratch):
    pages = [(i, f"http://x.example/{i}?a=é b%20\r\nX: 1", f"page {i % 7} é\r\n\r\n" * (i % 7)) for i in range(60)] + [(100, None, None), (101, "", ""), (102, "u", "x" * 3_000_000), (103, "v", "WARC/1.1\r\n")]
    rows = spark.createDataFrame([(*p, 0) for p in pages], SCHEMA)
    for name in "ab":
        files = write_warc(rows.repartition(3 if name == "a" else 5), f"file://{scratch}/{name}", least=20, limit=2000).collect()
        found = read_warc(spark, f"file://{scratch}/{name}").collect()
        assert listed(found) == expected(pages, 20)
        assert {r.page_id: r.html for r in found if r.record_type == "response"} == {i: h or "" for i, _, h in pages if expected(pages, 20)[[p[0] for p in pages].index(i)][3] == "response"}
        assert len(files) > 3 and sum(f.records for f in files) == len(pages)
        assert sorted(f.file for f in files) == sorted(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".gz"))
        assert all(f.bytes == os.path.getsize(f"{scratch}/{name}/{f.file}") and (f.bytes <= 2000 or f.records == 1) for f in files)
    every = [b"".join(gzip.open(f"{scratch}/{n}/{f}").read() for f in sorted(os.listdir(f"{scratch}/{n}")) if f.endswith(".gz")) for n in "ab"]
    assert every[0] == every[1]


def test_missing_ids_repeated_rows_and_no_pages(spark, scratch):
    rows = spark.createDataFrame([(None, None, "a", 1), (1, None, "a", 1), (1, None, "a", 1), (2, None, "a", 1)], SCHEMA)
    write_warc(rows, f"file://{scratch}/some")
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in read_warc(spark, f"file://{scratch}/some").collect()) == [
        (0, "response", None), (1, "response", None), (1, "response", None), (2, "revisit", 1)]
    write_warc(spark.createDataFrame([], SCHEMA), f"file://{scratch}/none")
    assert read_warc(spark, f"file://{scratch}/none").collect() == []


def test_repeated_rows_keep_their_records_in_small_files(spark, scratch):
    # The body is noise from a hash, so that records are large enough to fill files of two.
    noise = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(60))
    rows = spark.createDataFrame([(1, "u", noise, 0)] * 3 + [(2, "u", noise + "x", 0)], SCHEMA)
    files = write_warc(rows, f"file://{scratch}/again", limit=6000).collect()
    assert len(files) > 1 and len({f.file for f in files}) == len(files)
    assert sorted(r.page_id for r in read_warc(spark, f"file://{scratch}/again").collect()) == [1, 1, 1, 2]
