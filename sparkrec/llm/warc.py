"""Write web pages as WARC archives, read them back, and index every capture in global order.

A page whose payload was archived before becomes a revisit record that refers to the first
one. Reading an archive yields a run of index entries sorted by URL key and time. The runs
are written out, dealt by key range, and each range is merged from its runs by a loser tree,
so the index as a whole lists the captures of every URL in order.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ENTRY = (
    "url_key string, captured_at string, page_id long, record_type string, payload_bytes long,"
    " payload_digest string, refers_to long, archive string, offset long"
)
#: Pages in one archive file at most.
_RECORDS = 4_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def url_key(url: Column) -> Column:
    """Sortable key of a URL: host from the top-level domain down, then path and query, lower case."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.substring_index(rest, "/", 1), r"^www\.", "")
    path = F.regexp_replace(rest, r"^[^/]*/?", "/")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def write_archives(pages: DataFrame, folder: str, captured_at: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) as gzipped archives in ``folder``.

    Among equal payloads of at least ``least_bytes`` the smallest ``page_id`` is the response and
    the others revisit it; smaller payloads are all responses. Null html and urls are empty.
    ``folder`` must not exist. ``captured_at`` is the time of the crawl, such as
    ``2026-01-31T12:00:00Z``, for pages without a ``captured_at`` column of their own.
    """
    time = F.coalesce("captured_at", F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        time.alias("time"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("size"),
        payload_digest(html).alias("digest"),
    )
    # Only ids and digests meet here; checkpointed, so that Spark can split a very common payload.
    long_enough = rows.filter(F.col("size") >= least_bytes).select("page_id", "digest")
    first = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = first.filter("n > 1").select(F.col("digest").alias("_digest"), "first").checkpoint()
    revisits = (
        long_enough.join(first, F.col("digest") == F.col("_digest"))
        .filter("page_id > first")
        .select(F.col("page_id").alias("_page"), F.col("_digest"), "first")
        .distinct()
    )
    rows = rows.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")

    def line(*parts: str | Column) -> Column:
        return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts], F.lit("\r\n"))

    http = F.concat(
        line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"), line("Content-Length: ", F.col("size").cast("string")), F.lit("\r\n")
    )
    is_revisit = F.col("first").isNotNull()
    block = F.when(is_revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        line("WARC/1.0"),
        line("WARC-Type: ", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID: <urn:page:", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">"),
        line("WARC-Target-URI: ", F.col("url")),
        line("WARC-Date: ", F.col("time")),
        line("WARC-Payload-Digest: sha1:", F.col("digest")),
        F.when(is_revisit, F.concat(line("WARC-Refers-To: <urn:page:", F.col("first").cast("string"), ">"), line("WARC-Profile: ", _PROFILE))).otherwise(""),
        line("Content-Type: application/http; msgtype=response"),
        line("Content-Length: ", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    writer = rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
    writer.option("compression", "gzip").option("maxRecordsPerFile", _RECORDS).text(folder)


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an unpacked archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(h.split(": ", 1) for h in lines)
        size = int(headers["Content-Length"])
        yield at, headers, archive[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each entry given out."""
    k = len(runs)
    places = [0] * k

    def head(r: int) -> tuple:
        return (0, runs[r][places[r]], r) if places[r] < len(runs[r]) else (1, (), r)  # used up: last

    # Runs are the leaves k to 2k - 1; losers[n] lost the match at node n, losers[0] won them all.
    losers, winners = [0] * max(k, 1), [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if head(a) < head(b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and places[best] < len(runs[best]):
        yield runs[best][places[best]]
        places[best] += 1
        node = (best + k) // 2
        while node:
            if head(losers[node]) < head(best):
                losers[node], best = best, losers[node]
            node //= 2


def index_archives(spark: SparkSession, folder: str, runs_folder: str) -> DataFrame:
    """Read the archives in ``folder`` and return all captures, ordered by URL key, time and page.

    Columns: ``url_key, captured_at, page_id, record_type, payload_bytes, payload_digest,
    refers_to`` (the page a revisit repeats), ``archive`` and ``offset`` (in the unpacked file).
    Size and digest of a response come from its payload, those of a revisit from its headers.
    ``runs_folder``, which must not exist, receives one sorted run for each archive.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for offset, headers, block in read_records(gzip.decompress(content)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    response = headers["WARC-Type"] == "response"
                    rows.append((
                        headers["WARC-Target-URI"], headers["WARC-Date"], headers["WARC-Record-ID"], headers["WARC-Type"],
                        len(payload) if response else size, payload if response else None,
                        headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers.get("WARC-Refers-To"), path, offset,
                    ))
                yield pd.DataFrame(rows, columns=names)

    names = ["url", "captured_at", "id", "record_type", "payload_bytes", "payload", "digest", "refers", "archive", "offset"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    records = files.mapInPandas(
        parse,
        "url string, captured_at string, id string, record_type string, payload_bytes long, payload binary,"
        " digest string, refers string, archive string, offset long",
    )
    entries = records.select(
        url_key(F.col("url")).alias("url_key"),
        "captured_at",
        F.expr("try_cast(regexp_extract(id, '<urn:page:(-?[0-9]+)>', 1) as long)").alias("page_id"),
        "record_type",
        "payload_bytes",
        F.coalesce(payload_digest(F.col("payload")), "digest").alias("payload_digest"),
        F.expr("try_cast(regexp_extract(refers, '<urn:page:(-?[0-9]+)>', 1) as long)").alias("refers_to"),
        "archive",
        "offset",
    )
    order = ["url_key", "captured_at", "page_id", "offset"]
    entries.sortWithinPartitions("archive", *order).write.parquet(runs_folder)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if len(b)]
        if not got:
            return
        table = pa.Table.from_batches(got)
        urls, times, pages, places = (table[c].to_pylist() for c in order)
        keys = [(u, t, p is not None, p or 0, o, k) for k, (u, t, p, o) in enumerate(zip(urls, times, pages, places, strict=True))]
        # Rows of a run arrive in order, so each place where the order breaks begins another run.
        cuts = [0, *(k for k in range(1, len(keys)) if keys[k] < keys[k - 1]), len(keys)]
        merged = merge_runs([keys[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
        yield from table.take([key[-1] for key in merged]).to_batches()

    return spark.read.schema(_ENTRY).parquet(runs_folder).repartitionByRange(*order).mapInArrow(merge, _ENTRY)
