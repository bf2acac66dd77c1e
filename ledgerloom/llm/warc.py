"""WARC archives: write pages, normalise whole-file gzip to one member per record, read by offset.

Many archives are gzipped as one stream, so a record can only be reached by
inflating everything before it. ``normalise`` inflates such a file once, writes
every record as a gzip member of its own and lists the members' offsets in a
sidecar index. Readers then fetch single records.

Archives are written by the tasks through Arrow's file systems, so the folder
may be any shared store. A task that runs again writes new files; only the files
named by the finished job's manifest are read, so half-written ones do no harm.

Defined cases: a null payload is an empty one; a null address is left out;
pages with equal payloads are stored once, under the smallest id, and the others
refer to it; rows that repeat the smallest id are stored again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import stored
from ledgerloom.llm.text import raw_text
from ledgerloom.session import run_dir

_CHUNK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit holds the response's header only."""
    revisit = refers_to is not None
    block = _HTTP % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{quote(key or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": f"<urn:page:{quote(refers_to, safe='')}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_head(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case."""
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def normalise(source: fs.FileSystem, path: str, target: str, index: str, level: int) -> int:
    """Rewrite a gzipped archive with one member per record and its sidecar index; returns the record count.

    Records pass through in chunks, so their size doesn't matter. An index line
    has a member's offset and length.
    """
    offset = count = 0
    with source.open_input_stream(path, compression=None) as raw, gzip.open(raw) as plain, source.open_output_stream(target, compression=None) as out, source.open_output_stream(index) as places:
        while first := plain.readline():
            if not first.strip():
                continue
            head = [first]
            while (line := plain.readline()).strip():
                head.append(line)
            left = int(parse_head(iter(head[1:]))["content-length"])
            member = zlib.compressobj(level, zlib.DEFLATED, 31)
            begin = offset
            offset += out.write(member.compress(b"".join(head) + b"\r\n"))
            while left:
                part = plain.read(min(left, _CHUNK))
                if not part:
                    raise EOFError(f"{path} ends within a record")
                left -= len(part)
                offset += out.write(member.compress(part))
            offset += out.write(member.compress(b"\r\n\r\n") + member.flush())
            places.write(b"%d\t%d\n" % (begin, offset - begin))
            count += 1
    return count


def read_record(member: bytes) -> dict:
    """Id, type, payload length and digest of a record; a stored payload is checked against its digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = parse_head(iter(head.split(b"\r\n")[1:]))
    http, _, body = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    size = int(parse_head(iter(http.split(b"\r\n")[1:]))["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(body) != size or base64.b32encode(hashlib.sha1(body).digest()).decode() != digest):
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
    page = lambda name: unquote(fields[name][len("<urn:page:") : -1]) or None if name in fields else None
    return {
        "page": page("warc-record-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
    }


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str, date: str, min_bytes: int) -> DataFrame:
    """Write one gzipped archive per task; returns the manifest (archive, records)."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), raw_text(payload_col).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    keys = rows.filter(F.octet_length("payload") >= min_bytes).select("id", "digest")
    shared = keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeats = keys.join(shared, "digest").filter(~F.col("id").eqNullSafe(F.col("first"))).select("id", "digest", "first").distinct().alias("r")
    same = F.col("p.id").eqNullSafe(F.col("r.id")) & (F.col("p.digest") == F.col("r.digest"))
    marked = rows.alias("p").join(repeats, same, "left").select(F.col("p.id").cast("string").alias("id"), "url", "payload", "p.digest", F.col("first").cast("string").alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(f"{folder}/raw-{uuid.uuid4().hex}.warc.gz")
        count = 0
        with store.open_output_stream(path, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as archive:
            for batch in batches:
                for key, url, payload, digest, first in batch.itertuples(index=False):
                    archive.write(record(key, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), first, date))
                    count += 1
        yield pd.DataFrame({"archive": [path], "records": [count]})

    return stored(spark, marked.mapInPandas(write, "archive string, records long"), f"{folder}/written")


def archive_pages(
    spark: SparkSession,
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 0,
    level: int = 6,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Archive the pages, normalise the archives, and read every record back through its index.

    Returns the id, payload_bytes, payload_digest, record_type, refers_to and the
    record's place: archive, offset, member_bytes.
    """
    folder = run_dir(spark, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    written = write_archives(spark, pages, folder, id_col, url_col, payload_col, date, min_bytes)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive, records in batch.itertuples(index=False):
                target = f"{archive.rpartition('/')[0]}/{uuid.uuid4().hex}.warc.gz"
                if normalise(store, archive, target, f"{target}.idx", level) != records:
                    raise ValueError(f"{archive} lost records")
                yield pd.DataFrame({"archive": [target]})

    spread = written.repartitionByRange(max(1, written.count()), "archive")
    ready = stored(spark, spread.mapInPandas(rewrite, "archive string"), f"{folder}/normalised")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive in batch["archive"]:
                with store.open_input_stream(f"{archive}.idx") as file:
                    places = [tuple(map(int, line.split())) for line in file.read().splitlines()]
                with store.open_input_file(archive) as file:
                    for at in range(0, len(places), 5000):
                        yield pd.DataFrame(
                            [
                                {**read_record(file.read_at(size, offset)), "archive": archive, "offset": offset, "member_bytes": size}
                                for offset, size in places[at : at + 5000]
                            ]
                        )

    fields = "page string, payload_bytes long, payload_digest string, record_type string, refers_to string, archive string, offset long, member_bytes long"
    records = ready.repartitionByRange(max(1, ready.count()), "archive").mapInPandas(read, fields)
    kind = pages.schema[id_col].dataType
    return records.select(
        F.col("page").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "archive", "offset", "member_bytes"
    )
