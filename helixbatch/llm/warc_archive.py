"""Web pages as WARC archives, and their records found again from any part of a file.

Each record is a gzip member of its own, as WARC readers expect.  To read a
large file in parallel, each task takes a stretch of it and tries every place
that looks like the start of a record; a place that unpacks to a WARC record
gives a link to the place behind it.  Page content may itself hold archives,
so such a place need not be a record of this file.  Only what a chain of links
from the file's first byte reaches is kept: every stretch is entered where the
chain leaves an earlier one, found by pointer jumping from stretch to stretch.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.shared_files import opened, spread, write_file
from helixbatch.llm.text_arrays import text_slices
from helixbatch.session import materialise, work_path

MEMBER = b"\x1f\x8b\x08"
#: A file is closed once it has so many bytes.
FILE_BYTES = 64 << 20
STRETCH_BYTES = 8 << 20
DATE = "2026-01-01T00:00:00Z"


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"WARC-Type: {kind}", f"WARC-Date: {DATE}", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    press = zlib.compressobj(4, zlib.DEFLATED, 31)
    return press.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n") + press.flush()


def page_record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None) -> bytes:
    """A response, or if it refers to another page, a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    headers = {
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": urllib.parse.quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return record("response", headers, http + html)
    return record("revisit", headers | {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, http)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages to archives; return one row per file: file, bytes.

    pages: page_id, url, html; a null html is an empty payload.  Of pages with
    equal payloads of at least `least_bytes`, the smallest page_id is written
    in full and the others refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html")).withColumn("digest", F.sha2("html", 256))
    firsts = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(firsts, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the attempt is part of the name, so a task that runs twice at once writes two files and only one is listed
        context = TaskContext.get()
        task, made, parts, held = f"{context.partitionId():06d}-{context.taskAttemptId()}", 0, [], 0

        def close() -> pa.RecordBatch:
            file = f"pages-{task}-{made:05d}.warc.gz"
            return pa.RecordBatch.from_pydict({"file": [file], "bytes": [write_file(folder, file, parts)]})

        for rows, _, _ in text_slices(batches, "html"):
            for page in rows.to_pylist():
                if not parts:
                    parts.append(record("warcinfo", {"WARC-Record-ID": f"<urn:file:{task}-{made}>", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                parts.append(page_record(page["page_id"], page["url"], page["html"], page["refers_to"]))
                held += len(parts[-1])
                if held >= file_bytes:
                    yield close()
                    made, parts, held = made + 1, [], 0
        if parts:
            yield close()

    return materialise(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "file string, bytes long"), "archives")


def parsed(content: bytes) -> dict | None:
    """The fields of an unpacked record, or None if it is none."""
    head, _, rest = content.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    length = fields.get("Content-Length", "")
    if not first.startswith("WARC/1.") or not re.fullmatch("[0-9]+", length) or len(rest) != int(length) + 4:
        return None
    page = re.fullmatch(r"<urn:page:([0-9-]*)>", fields.get("WARC-Record-ID", ""))
    out = {"record_type": fields.get("WARC-Type"), "page_id": int(page[1]) if page and page[1] else None, "payload_bytes": None, "payload_digest": None, "refers_to": None}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    if out["record_type"] == "response":
        out |= {"payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    elif out["record_type"] == "revisit":
        said = re.search(rb"Content-Length: ([0-9]+)", http)
        other = re.fullmatch(r"<urn:page:([0-9-]+)>", fields.get("WARC-Refers-To", ""))
        out |= {"payload_bytes": int(said[1]) if said else None, "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), "refers_to": int(other[1]) if other else None}
    return out


PIECE_BYTES = 1 << 14


def candidates(folder: str, file: str, start: int, end: int) -> list[dict]:
    """Every place from start to end that unpacks to a record, with the place behind it."""
    store, path = opened(folder)
    out = []
    with store.open_input_file(f"{path}/{file}") as f:
        size = f.size()
        data = f.read_at(min(end + len(MEMBER) - 1, size) - start, start)
        view, at = memoryview(data), data.find(MEMBER)
        while 0 <= at < end - start:
            unpack, parts, next_at = zlib.decompressobj(31), [], start + at
            try:
                # in small pieces, as the decompressor copies what is left of each
                while not unpack.eof and next_at < size:
                    inside = next_at - start
                    more = view[inside : inside + PIECE_BYTES] if inside < len(data) else f.read_at(1 << 20, next_at)
                    parts.append(unpack.decompress(more))
                    next_at += len(more)
                found = parsed(b"".join(parts)) if unpack.eof else None
            except zlib.error:
                found = None
            if found:
                out.append(found | {"at": start + at, "next": next_at - len(unpack.unused_data)})
            at = data.find(MEMBER, at + 1)
    return out


def read_archives(files: DataFrame, folder: str, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """The records of archive files: file, at, record_type, page_id, payload_bytes, payload_digest, refers_to.

    files: file, bytes.  A revisit has the length and digest of the payload it
    stands for.
    """
    fields = "record_type string, page_id long, payload_bytes long, payload_digest string, refers_to long"
    stretches = files.where("bytes > 0").select("file", "bytes", F.explode(F.sequence(F.lit(0), F.expr(f"(bytes - 1) div {stretch_bytes}"))).alias("stretch"))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                found = candidates(folder, s.file, s.stretch * stretch_bytes, min(s.bytes, (s.stretch + 1) * stretch_bytes))
                leaves: dict[int, int] = {}
                for r in reversed(found):  # where the chain from here leaves the stretch
                    leaves[r["at"]] = leaves.get(r["next"], r["next"])
                frame = pd.DataFrame(found, columns=["at", "next", *(c.split()[0] for c in fields.split(", "))]).assign(file=s.file, stretch=s.stretch)
                out = frame["at"].map(leaves).astype("Int64")
                yield frame.assign(leaves=out.where(out < s.bytes)).astype({c: "Int64" for c in ("at", "next", "leaves", "page_id", "payload_bytes", "refers_to")})

    found = materialise(spread(stretches, "file", "stretch").mapInPandas(look, f"file string, stretch long, at long, next long, leaves long, {fields}"), "archive-places")
    jumps = found.select("file", "at", F.col("leaves").alias("to")).where(F.col("to").isNotNull())
    entries = files.select("file", F.lit(0).cast("long").alias("at"))
    most = stretches.agg(F.max("stretch")).first()[0] or 0
    for _ in range(int(most).bit_length()):
        entries = materialise(entries.union(entries.join(jumps, ["file", "at"]).select("file", "to")).distinct(), "archive-entries")
        ahead = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = materialise(jumps.join(ahead, ["file", "to"], "left").select("file", "at", F.coalesce("further", "to").alias("to")), "archive-jumps")

    def reached(rows: pd.DataFrame) -> pd.DataFrame:
        after, kept = dict(zip(rows["at"], rows["next"], strict=True)), set()
        at = rows["entry"].iloc[0]
        while at in after:
            kept.add(at)
            at = after[at]
        return rows[rows["at"].isin(kept)][["file", "at"]]

    entries = entries.select("file", F.expr(f"at div {stretch_bytes}").alias("stretch"), F.col("at").alias("entry"))
    links = found.select("file", "stretch", "at", "next").join(entries, ["file", "stretch"])
    chain = links.groupBy("file", "stretch").applyInPandas(reached, "file string, at long")
    return found.join(chain, ["file", "at"]).select("file", "at", *(c.split()[0] for c in fields.split(", ")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and read every page's record back."""
    folder = work_path(spark, "warc")
    files = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    records = read_archives(files, folder).where(F.col("record_type").isin("response", "revisit"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


ship_by_value(__name__)
