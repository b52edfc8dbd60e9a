"""Write pages as WARC archives with deterministic shards, and read archives back.

Pages are cut into shards by id, so that each holds about the same number of payload
bytes.  A task writes its shard's records in id order, every record a gzip member of its own,
and starts a new file when the compressed size reaches the limit.  Headers and digests are
made anew from the payloads.  Files appear under their names only when complete, and the
manifest, written last, says which belong to the archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.files import committed_file, open_store
from ledgerloom.llm.ordering import with_running_total
from ledgerloom.llm.storage import materialize
from ledgerloom.session import new_state_dir

SHARD_BYTES = 64 << 20
FILE_BYTES = 16 << 20
#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def build_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit of page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"") if first is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page_id}")
    fields = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Page-ID", "" if page_id is None else str(page_id)),
    ]
    if first is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(first, digest)), ("Refers-To-Page-ID", str(first))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a compressed archive."""
    unpack, data, plain = zlib.decompressobj(31), b"", []
    while data or (data := stream.read(1 << 20)):
        plain.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            head, _, block = b"".join(plain).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[: int(fields["Content-Length"])]
            unpack, plain = zlib.decompressobj(31), []


def _records(bounds: np.ndarray, date: str):
    """Compress each page as a response, and number its shard; notes of revisits pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                ids = batch["page_id"].to_pylist()
                shards = np.searchsorted(bounds, np.array([-1 << 63 if i is None else i for i in ids], np.int64), "right")
                records, sizes, digests = [], [], []
                for page_id, url, html, first, digest in zip(
                    ids, *(batch[c].to_pylist() for c in ("url", "html", "refers_to", "payload_digest")), strict=True
                ):
                    payload = (html or "").encode()
                    digest = digest or hashlib.sha256(payload).hexdigest()
                    records.append(build_record(page_id, url, payload, len(payload), digest, None, date) if first is None else None)
                    sizes.append(len(payload))
                    digests.append(digest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards.astype(np.int32)), batch["page_id"], batch["url"], batch["refers_to"], pa.array(digests, pa.string()),
                     pa.array(sizes, pa.int64()), pa.array(records, pa.binary())],
                    names=["shard", "page_id", "url", "refers_to", "payload_digest", "size", "record"],
                )

    return run


def _write(folder: str, file_bytes: int, date: str):
    """Write the shards of one task; one row per file."""
    columns = ("shard", "page_id", "url", "refers_to", "payload_digest", "size", "record")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns), strict=True))
        row, noted, notes, shard, roll = next(rows, None), None, {}, None, 0
        while row is not None:
            roll = roll + 1 if row[0] == shard else 0
            shard, written, count = row[0], 0, 0
            name = f"pages-{shard:06d}-{roll:04d}.warc.gz"
            with committed_file(store, f"{root}/{name}") as out:
                while row is not None and row[0] == shard and written < file_bytes:
                    _, page_id, url, first, digest, size, record = row
                    if first is not None:
                        if page_id != noted:
                            noted, notes = page_id, {}
                        notes[digest] = first
                    else:
                        if page_id == noted and digest in notes:
                            record = build_record(page_id, url, None, size, digest, notes[digest], date)
                        out.write(record)
                        written += len(record)
                        count += 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count], "bytes": [written]})

    return run


def write_archive(
    pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = DATE
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the manifest.

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal payloads of at
    least 100 bytes, the one with the smallest id is stored whole and the others refer to
    it.  Rows without an id are stored whole, in the first shard.  Rows that repeat an id
    get a record each.  The same pages give the same files whatever the cluster.  The
    manifest (``file``, ``records``, ``bytes``) also lies in ``folder``/manifest.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    facts = materialize(
        pages.select("page_id", F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("payload_digest")), "payloads"
    )
    shared = (
        facts.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    notes = facts.join(shared, "payload_digest").where("page_id <> refers_to").select("page_id", "refers_to", "payload_digest").distinct()
    placed = with_running_total(facts.where("page_id is not null"), [F.col("page_id"), F.col("size")], F.col("size"), "start")
    # One number per shard of ``shard_bytes``.
    starts = placed.groupBy(F.floor(F.col("start") / shard_bytes).alias("shard")).agg(F.min("page_id").alias("first")).collect()
    bounds = np.array(sorted(r["first"] for r in starts)[1:], np.int64)
    everything = pages.unionByName(notes, allowMissingColumns=True)
    records = everything.mapInArrow(
        _records(bounds, date),
        "shard int, page_id long, url string, refers_to long, payload_digest string, size long, record binary",
    )
    manifest = (
        records.repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last(), "payload_digest", "url")
        .mapInArrow(_write(folder, file_bytes, date), "file string, records long, bytes long")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            out = {c: [] for c in ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")}
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for fields, block in read_records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(re.search(rb"Content-Length: (\d+)", head)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    whole = fields["WARC-Type"] == "response"
                    if whole and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"{name}: damaged record {fields['WARC-Record-ID']}")
                    for column, value in zip(
                        out, (fields["Page-ID"], fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], fields.get("Refers-To-Page-ID")), strict=True
                    ):
                        out[column].append(value)
            for column in ("page_id", "refers_to"):
                out[column] = pa.array([int(x) if x else None for x in out[column]], pa.int64())
            yield pa.RecordBatch.from_pydict(out)

    return run


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """Read back every record of an archive and check payloads against their digests."""
    # As many partitions as files, or else Spark would merge these few small rows into one task.
    files = manifest.select("file").repartitionByRange(max(1, manifest.count()), "file")
    return files.mapInArrow(
        _read(folder),
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to a new archive and return what its records say."""
    folder = folder or new_state_dir(pages.sparkSession, "archive")
    return read_archive(write_archive(pages, folder), folder)
