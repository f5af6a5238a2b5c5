"""A sharded WARC archive of crawled pages, written and read by Spark tasks.

Pages are dealt to shards by ranges of their id and sorted within a shard. The
ranges are measured: their bounds come from a sample of the ids chosen by hash, so
shards are about equally large whatever the ids look like, and the same pages always
give the same files, byte for byte, whatever the cluster looks like. An id that many
rows share is spread over several shards. A shard rolls to a new file when the
compressed size passes a limit.
Headers, record ids and digests are made anew from the page. A page whose
payload equals that of a page with a smaller id becomes a revisit record, which
names that page and stores no payload.

Each file is written under a temporary name and renamed when complete, and its
line goes into a manifest that Spark commits last. A task that dies leaves a
temporary file nobody reads; its retry writes the same final file again. Readers
open only what the manifest lists.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.llm.text import cut_lineage

SHARD_BYTES = 64 << 20
MAX_SHARDS = 4096
SAMPLES_PER_SHARD = 64
FILE_BYTES = 256 << 20
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "manifest.parquet"
NO_ID = -(1 << 63)
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uuid(page_id: object, url: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}')}>"


def one_line(value: object) -> str:
    """A header value: no line may end inside it."""
    return " ".join(str(value).split())


def warc_record(page_id: object, url: str, payload: bytes, digest: str, n_bytes: int,
                refers_to: object | None, date: str) -> bytes:
    """One WARC record; a null ``refers_to`` makes it a response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {n_bytes}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", record_uuid(page_id, url, digest)), ("WARC-Date", date),
            ("WARC-Target-URI", one_line(url)), ("X-Page-ID", one_line(page_id)),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("X-Refers-To-Page-ID", one_line(refers_to))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n").encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """One gzip member without a time stamp."""
    z = zlib.compressobj(6, zlib.DEFLATED, 31)
    return z.compress(data) + z.flush()


def shard_bounds(prints: DataFrame, shard_bytes: int) -> list[int]:
    """Ids that cut ``prints`` (``id``, ``sha1``, and ``n`` bytes) into shards of about
    equally many rows: bounds of a sample of at most some hundred thousand ids."""
    total = prints.agg(F.count("*").alias("rows"), F.sum("n").alias("bytes")).first()
    shards = min(MAX_SHARDS, (total["bytes"] or 0) // shard_bytes + 1)
    one_in = total["rows"] // (shards * SAMPLES_PER_SHARD) + 1
    if shards == 1:
        return []
    sample = sorted(r[0] for r in prints.where(F.pmod(F.xxhash64("sha1", "id"), F.lit(one_in)) == 0)
                    .select(F.coalesce("id", F.lit(NO_ID))).collect())
    return [sample[len(sample) * i // shards] for i in range(1, shards)] if sample else []


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = 0,
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                  date: str = DATE) -> DataFrame:
    """Write one record per row of ``pages`` (integer ids) below ``path``, a new
    folder that all executors reach, and return the manifest: ``file``, ``records``, ``bytes``.

    A null payload is empty and a null url an empty one. Payloads of at least
    ``min_revisit_bytes`` bytes are stored once. Rows that repeat an id get a
    record each; those with a null id come first. A shard holds about ``shard_bytes``
    of payload, more where there would be over ``MAX_SHARDS``. Other columns are not
    written. An empty table gives an archive without files.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                        F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    # Which pages repeat an earlier one is settled on digests alone; payloads
    # are shuffled once, and meet the answer inside their shard.
    prints = cut_lineage(rows.select("id", "sha1", F.octet_length("payload").alias("n")))
    bounds = shard_bounds(prints, shard_bytes)
    prints = prints.where(F.col("n") >= min_revisit_bytes).drop("n")
    first = prints.groupBy("sha1").agg(F.min("id").alias("first_id"))
    notes = prints.join(first, "sha1").distinct().select(
        "id", F.lit("").alias("url"), F.lit(None).cast("binary").alias("payload"), "sha1",
        "first_id", F.lit(0).alias("kind"))
    both = notes.unionByName(rows.select("*", F.lit(None).cast("bigint").alias("first_id"), F.lit(1).alias("kind")))
    # An id between two bounds has one shard; one that is a bound may have several.
    known = F.coalesce("id", F.lit(NO_ID))
    below, upto = (F.size(F.filter(F.lit(bounds).cast("array<bigint>"), keep)) for keep in
                   (lambda b: b < known, lambda b: b <= known))
    both = (both.withColumn("shard", below + F.pmod(F.xxhash64("sha1"), upto - below + 1))
            .repartition("shard").sortWithinPartitions("shard", "id", "sha1", "kind", "url")
            # Ids travel as text: pandas would turn numbers beside nulls into fractions.
            .select("shard", "kind", F.col("id").cast("string"), "url", "payload", "sha1",
                    F.col("first_id").cast("string")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(path)
        shard, part, name, out, records, size = None, 0, "", None, 0, 0
        note, stored = None, set()

        def close() -> Iterator[pd.DataFrame]:
            nonlocal out
            if out is not None:
                out.close()
                store.move(f"{root}/{name}.{attempt}", f"{root}/{name}")
                out = None
                yield pd.DataFrame([(name, records, size)], columns=["file", "records", "bytes"])

        attempt = f"{uuid.uuid4().hex}.tmp"
        for batch in batches:
            for r in batch.itertuples(index=False):
                page = r.id
                if r.kind == 0:
                    note = (page, r.sha1, r.first_id)
                    continue
                if r.shard != shard or size >= file_bytes:
                    yield from close()
                    part = part + 1 if r.shard == shard else 0
                    shard, records, size = r.shard, 0, 0
                    name = f"pages-{shard:05d}-{part:05d}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}.{attempt}", compression=None)
                refers_to = None
                if note is not None and note[:2] == (page, r.sha1):
                    # Of several rows with the first id, the first one is stored.
                    if note[2] != page or note in stored:
                        refers_to = note[2]
                    stored = {note}
                digest = base64.b32encode(r.sha1).decode()
                member = gzip_member(warc_record("" if page is None else page, r.url, r.payload, digest,
                                                 len(r.payload), refers_to, date))
                out.write(member)
                records, size = records + 1, size + len(member)
        yield from close()

    spark = pages.sparkSession
    fs_, root_ = fs.FileSystem.from_uri(path)
    fs_.create_dir(root_, recursive=True)
    both.mapInPandas(write, "file string, records bigint, bytes bigint").write.parquet(f"{path}/{MANIFEST}")
    return spark.read.parquet(f"{path}/{MANIFEST}")


def read_records(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a .warc.gz stream."""
    z, data = zlib.decompressobj(31), bytearray()
    raw = stream.read(1 << 20)
    while raw:
        data += z.decompress(raw)
        if not z.eof:
            raw = stream.read(1 << 20)
            continue
        raw, z = z.unused_data or stream.read(1 << 20), zlib.decompressobj(31)
        head, _, rest = bytes(data).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        yield fields, rest[:int(fields["content-length"])]
        data.clear()


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload`` (null for
    revisits, or when not asked for). A response whose payload does not have its
    digest raises an error."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        number = lambda x: int(x) if x else None
        for file in (f for batch in batches for f in batch["file"].to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                for h, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    n_bytes = int(http.lower().split(b"content-length: ")[1].split(b"\r\n")[0])
                    digest = h["warc-payload-digest"].removeprefix("sha1:")
                    response = h["warc-type"] == "response"
                    if response and (len(payload) != n_bytes or base32_sha1(payload) != digest):
                        raise ValueError(f"{file}: damaged record {h['warc-record-id']}")
                    rows.append((number(h["x-page-id"]), h["warc-target-uri"], h["warc-type"],
                                 number(h.get("x-refers-to-page-id")), digest, n_bytes,
                                 payload if response and with_payload else None))
                    held += len(payload) * with_payload
                    if len(rows) >= 10_000 or held >= 64 << 20:
                        yield records(rows)
                        rows, held = [], 0
            yield records(rows)

    def records(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(RECORDS.names, row)) for row in rows], RECORDS)

    files = spark.read.parquet(f"{path}/{MANIFEST}").select("file")
    # A task for each file: Spark would join the few names into one partition.
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, "
              "payload_digest string, payload_bytes bigint, payload binary")
