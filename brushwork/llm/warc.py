"""Web archives: writing pages as WARC records, reading them back, and one global capture index.

Archives are written and read by Spark's text source, whose line separator is
the version line that begins every record. A page that could hold that
line, or form one with what stands around it, is stored with chunked
transfer coding, which breaks it up.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brushwork.session import fresh_dir, stored

VERSION, BLANK = "WARC/1.0\r\n", "\r\n\r\n"
#: Its letters occur once each where a record begins, so a reader that meets part of it needs no look back.
SEPARATOR = VERSION
#: What every separator holds, in the two parts that chunks keep apart.
BROKEN = "WARC", "/1.0"
#: Pages of equal content are counted in so many parts before the parts meet.
PARTS = 256
BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "urn:page:"
INDEX = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url_key string, captured_at string"


def payload_digest(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text in UTF-8: five hex digits make four base32 digits."""
    code = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(code, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), BASE32_HEX, BASE32)


def url_key(url: Column) -> Column:
    """A URL's sort key: host labels from the top-level domain down, then the lower-cased path."""
    host = F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    labels = F.reverse(F.split(F.regexp_replace(F.lower(host), r"^www\d*\.", ""), r"\."))
    path = F.regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(labels, ","), F.lit(")"), F.lower(path)), F.lit(")"))


def _chunked(payload: Column) -> Column:
    """A payload in chunks that neither hold a separator nor form one at their borders."""
    before, after = BROKEN
    parts = F.split(payload, re.escape(before + after))

    def chunk(part: Column, k: Column) -> Column:
        data = F.concat(F.when(k > 0, after).otherwise(""), part, F.when(k < F.size(parts) - 1, before).otherwise(""))
        return F.concat(F.lower(F.hex(F.octet_length(data))), F.lit("\r\n"), data, F.lit("\r\n"))

    return F.concat(F.array_join(F.transform(parts, chunk), ""), F.lit("0\r\n\r\n"))


def write_archives(pages: DataFrame, captured_at: str, min_revisit_bytes: int = 0) -> str:
    """Write one WARC record per page (page_id, url, html) to a new shared folder; return the folder.

    Of pages with equal html of at least `min_revisit_bytes` bytes, the one
    with the smallest id is stored as a response and the others as revisits
    that refer to it. A null html counts as empty and a null url as "about:blank".
    """
    payload = F.coalesce("html", F.lit(""))
    part = F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).alias("part")
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("about:blank")).alias("url"), payload.alias("html"), payload_digest(payload).alias("digest"), part)
    firsts = pages.groupBy("digest", "part").agg(F.min("page_id").alias("first"))
    firsts = firsts.groupBy("digest").agg(F.min("first").alias("first"), F.collect_list("part").alias("parts")).select("digest", "first", F.explode("parts").alias("part"))
    rows = pages.join(firsts, ["digest", "part"])

    size = F.octet_length("html")
    revisit = F.coalesce((F.col("page_id") != F.col("first")) & (size >= min_revisit_bytes), F.lit(False))
    # Without this no separator arises, whatever stands before and after the page.
    chunks = F.col("html").contains("".join(BROKEN))
    coding = F.when(chunks, F.lit("Transfer-Encoding: chunked\r\n")).otherwise("")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), coding, F.lit("Content-Length: "), size.cast("string"), F.lit(BLANK))
    block = F.concat(http, F.when(revisit, "").when(chunks, _chunked(F.col("html"))).otherwise(F.col("html")))
    record = F.concat(
        F.lit(VERSION + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), r"WARC/1\.0$", "WARC/1%2E0"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: <{RECORD_ID}"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(BLANK),
        block,
    )
    folder = fresh_dir(pages.sparkSession, "archives")
    rows.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(folder)
    return folder


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(value: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """A record's header, its full payload's size, and the payload, which a revisit lacks."""
    head, _, rest = value.partition(BLANK.encode())
    fields = _fields(b"\r\n" + head)
    http, _, payload = rest[: int(fields["content-length"])].partition(BLANK.encode())
    answer = _fields(http)
    if fields["warc-type"] == "revisit":
        return fields, int(answer["content-length"]), None
    if answer.get("transfer-encoding") == "chunked":
        chunks = []
        while size := int(payload[: (line := payload.index(b"\r\n"))], 16):
            chunks.append(payload[line + 2 : line + 2 + size])
            payload = payload[line + 4 + size :]
        payload = b"".join(chunks)
    return fields, len(payload), payload


def _page_id(name: str | None) -> int | None:
    digits = (name or "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
    return int(digits) if digits else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all archives in a folder: one row each, with its url and html.

    The payload's size and digest are those of the bytes read; a revisit has
    the ones of its headers, and no html.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = []
                for value in batch.column(0)[k : k + 500].to_pylist():
                    fields, size, payload = parse_record(value)
                    digest = fields["warc-payload-digest"].removeprefix("sha1:") if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    html = None if payload is None else payload.decode("utf-8")
                    rows.append((_page_id(fields["warc-record-id"]), size, digest, fields["warc-type"], _page_id(fields.get("warc-refers-to")), fields["warc-target-uri"], fields["warc-date"], html))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "captured_at", "html"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    lines = spark.read.schema("value string").option("lineSep", SEPARATOR).text(folder)
    # Nothing stands before an archive's first record.
    lines = lines.where(F.col("value") != "")
    return lines.select(F.col("value").cast("binary")).mapInArrow(records, INDEX.replace("url_key", "url") + ", html string")


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Merge sorted lists with a loser tree; yields (run, position) in the order of the values.

    Each inner node holds the run that lost there, so the next smallest value
    is found by one comparison per level on its run's way to the root.
    """
    k = len(runs)
    at = [0] * k
    ahead = [(run[0], r) if run else None for r, run in enumerate(runs)]

    def wins(a: int, b: int) -> bool:
        return ahead[b] is None or (ahead[a] is not None and ahead[a] < ahead[b])

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and ahead[best] is not None:
        yield best, at[best]
        at[best] += 1
        ahead[best] = (runs[best][at[best]], best) if at[best] < len(runs[best]) else None
        node = (best + k) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs' rows of one key range."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not table:
        return
    table = table.take(pc.sort_indices(table["place"]))
    runs: dict[int, list] = {}
    begins: dict[int, int] = {}
    keys = zip(*(table[c].to_pylist() for c in ("place", "url_key", "captured_at", "page_id")))
    for i, (place, url, time, page) in enumerate(keys):
        begins.setdefault(place >> 33, i)
        runs.setdefault(place >> 33, []).append((url, time, page is None, page or 0))
    first = list(begins.values())
    order = pa.array([first[r] + i for r, i in merge_runs(list(runs.values()))], pa.int64())
    yield from table.drop_columns(["place"]).take(order).combine_chunks().to_batches(max_chunksize=10_000)


def capture_index(records: DataFrame) -> DataFrame:
    """One index of all archives in the order of URL key, capture time and page.

    Each task that reads archives writes their captures as a sorted run. The
    runs are then split at common key ranges, and one task per range merges
    its stretch of every run. Partitions and the rows in them are in order.
    """
    order = ["url_key", "captured_at", "page_id"]
    captures = records.withColumn("url_key", url_key(F.col("url"))).select(*(c.split()[0] for c in INDEX.split(", ")))
    # The id holds the run's number above bit 33 and the place in the run below.
    runs = stored(captures.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "capture-runs")
    return runs.repartitionByRange(*order).mapInArrow(_merge, INDEX)
