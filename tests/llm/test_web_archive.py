import glob
import random

import zstandard

from carespark.llm import web_archive

PAGES = "page_id long, url string, html string, payload string"


def test_pages_come_back_from_the_archives(spark, scratch):
    long = "<p>" + "text é " * 50_000
    pages = [(i, f"http://a.example/{i}", f"<p>page {i}</p>\r\n\r\n", "clash") for i in range(300)]
    pages += [(1000 + i, "http://b.example/ü b\n", "<p>copy</p>", "") for i in range(50)]
    pages += [(2000, None, None, None), (2001, "", "", ""), (2002, "x", long, ""), (2002, "x", long, ""), (None, "n", "<p>copy</p>", "")]
    web_archive.write_archives(spark.createDataFrame(pages, PAGES), scratch + "/warc")
    rows = web_archive.read_archives(spark, scratch + "/warc").collect()
    assert len(rows) == len(pages)
    last = {}
    for page_id, _, html, _ in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    html_of = {p[0]: p[2] or "" for p in pages}
    for r in rows:
        html = html_of[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), web_archive.digest(html.encode()))
        if last[html] == r.page_id:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, html.encode())
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", last[html], None)
    assert web_archive.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_each_record_is_a_frame_of_its_own(spark, scratch):
    pages = spark.createDataFrame([(i, None, f"<p>{i}", "") for i in range(20)], PAGES)
    web_archive.write_archives(pages.coalesce(1), scratch + "/warc")
    found = 0
    for name in glob.glob(scratch + "/warc/part-*"):
        data = open(name, "rb").read()
        end = 8 + int.from_bytes(data[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:end]))
        data = data[end:]
        while data[:4] != web_archive.LINE_FEED_FRAME[:4]:
            frame = reader.decompressobj()
            assert frame.decompress(data).startswith(b"WARC/1.1\r\n")
            data, found = frame.unused_data, found + 1
    assert found == 20


def test_every_archive_of_a_large_partition_can_be_read_alone(spark, scratch):
    made_up = [(i, None, random.Random(i).randbytes(300_000).hex(), "") for i in range(24)]
    web_archive.write_archives(spark.createDataFrame(made_up, PAGES).coalesce(1), scratch + "/warc", archive_rows=2)
    assert len(glob.glob(scratch + "/warc/part-*")) > 3
    rows = web_archive.read_archives(spark, scratch + "/warc").collect()
    assert {(r.page_id, r.payload.decode()) for r in rows} == {(p[0], p[2]) for p in made_up}


def test_small_payloads_and_no_pages(spark, scratch):
    pages = spark.createDataFrame([(1, "", "same", ""), (2, "", "same", "")], PAGES)
    web_archive.write_archives(pages, scratch + "/small", smallest=5)
    assert {r.record_type for r in web_archive.read_archives(spark, scratch + "/small").collect()} == {"response"}
    web_archive.write_archives(pages.limit(0), scratch + "/none")
    assert web_archive.read_archives(spark, scratch + "/none").collect() == []
