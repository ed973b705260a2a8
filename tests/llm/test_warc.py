import base64
import hashlib
import random

from pyspark.sql import functions as F

from brushwork.llm import warc

PAGES = {
    1: ("http://www.b.example/x?q=1#top", "<p>same é</p>"),
    2: ("https://a.example/Y", "<p>same é</p>"),
    3: (None, None),
    4: ("http://b.example:80/x", ""),
    5: ("http://c.example/", f"one{warc.SEPARATOR}two{warc.SEPARATOR}"),
    6: ("http://c.example/", f"{warc.SEPARATOR}"),
    7: ("http://d.example/ sp\r\nace", "\r\n\r\nWARC/1.0 \r\n\r\n\n\r"),
    8: ("", "long " * 100_000),
    10: ("http://e.example/WARC/1.0", "a page whose address ends like a record begins"),
    9: ("http://c.example/", f"one{warc.SEPARATOR}two{warc.SEPARATOR}"),
}


def _archive(spark, pages, **options):
    df = spark.createDataFrame([(k, u, h, "x", 1) for k, (u, h) in pages.items()], "page_id long, url string, html string, digest string, first int")
    return warc.read_archives(spark, warc.write_archives(df, "2026-01-01T00:00:00Z", **options))


def test_records_read_back_as_written(spark):
    out = {r.page_id: r for r in _archive(spark, PAGES).collect()}
    assert set(out) == set(PAGES)
    for k, (_, html) in PAGES.items():
        payload = (html or "").encode()
        first = min(i for i, (_, h) in PAGES.items() if (h or "") == (html or ""))
        assert out[k].payload_bytes == len(payload)
        assert out[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (out[k].record_type, out[k].refers_to) == (("response", None) if k == first else ("revisit", first))
        assert out[k].html == ((html or "") if k == first else None)


def test_pages_that_form_separators_with_their_surroundings(spark):
    whole = warc.SEPARATOR
    parts = [whole[k:] for k in range(len(whole))] + [whole[:k] for k in range(1, len(whole))] + ["WARC/1.0"]
    # Made-up pages: parts of a separator at either end, alone, and beside a whole one, where chunks begin and end.
    texts = [t for p in parts for t in (p, p + "x", "x" + p, p + whole + p, whole + p + "x" + p + whole)]
    pages = {k: ("http://a.example/", t) for k, t in enumerate(dict.fromkeys(texts))}
    assert {r.page_id: r.html for r in _archive(spark, pages).collect()} == {k: t for k, (_, t) in pages.items()}


def test_many_records_that_end_in_line_breaks(spark):
    """Revisits have no payload, so that their records end in several line breaks."""
    pages = spark.range(600_000, numPartitions=2).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.when(F.col("id") % 2 == 0, "same").otherwise(F.concat("id", F.lit("\r\n\r\n"))).alias("html"))
    records = warc.read_archives(spark, warc.write_archives(pages, "2026-01-01T00:00:00Z"))
    assert records.agg(F.count("*"), F.count_distinct("page_id"), F.count("refers_to")).first()[:] == (600_000, 600_000, 299_999)


def test_small_payloads_are_stored_whole_on_request(spark):
    out = {r.page_id: r.record_type for r in _archive(spark, PAGES, min_revisit_bytes=20).collect()}
    assert [k for k, kind in out.items() if kind == "revisit"] == [9]


def test_index_is_ordered_over_all_archives(spark):
    draw = random.Random(4)
    pages = {k: (f"http://{draw.choice('abcdef')}.example/{draw.randrange(50)}", str(k)) for k in range(2000)}
    rows = warc.capture_index(_archive(spark, pages)).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys) and sorted(r.page_id for r in rows) == sorted(pages)
    assert keys[0][0].startswith("example,a)/")


def test_merge_of_runs():
    draw = random.Random(5)
    for k in range(12):
        runs = [sorted(draw.randrange(100) for _ in range(draw.randrange(30))) for _ in range(k)]
        assert [runs[r][i] for r, i in warc.merge_runs(runs)] == sorted(x for run in runs for x in run)


def test_no_pages(spark):
    assert warc.capture_index(_archive(spark, {})).collect() == []
