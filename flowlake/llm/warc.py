"""Web archives in WARC format with Zstandard compression: writing and reading.

An archive starts with a skippable frame that holds a compression dictionary,
followed by one frame for each record. Spark's text writer puts the frames into
files, so archives can go to any storage Spark writes to, and a lost task is
written again. The writer's line separator is itself an empty skippable frame,
which Zstandard readers pass over.

Archives from elsewhere can be read too: with records of any type and id, without
digests, with a compressed dictionary or none, and of any size.
"""

from __future__ import annotations

import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.batches import slices
from flowlake.session import checkpoint_dir, run_id
from flowlake.sources import files
from flowlake.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 16384
SAMPLES = 400
COMPRESSED = b"\x28\xb5\x2f\xfd"
PIECE = 65536
LARGE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = re.compile(r"<urn:x-page:(-?\d+)?>")


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:x-page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:x-page:{name}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": f"application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if kind == "revisit":
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:x-page:{refers_to}>"}
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields.items()), b"\r\n", block, b"\r\n\r\n"])


def _dictionary(samples: list[bytes]):
    """A dictionary for one archive, or None if its records are too few to train one."""
    import zstandard

    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives under ``path``.

    Rows with equal payloads of at least ``min_revisit_bytes`` store it once, in
    the response with the largest page_id; the others are revisits of that
    page. A null html is an empty payload. A null page_id is written as a record
    without a number, and never referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    long = rows.where(F.octet_length("html") >= min_revisit_bytes)
    copies = long.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(copies.select("digest", "keeper"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to")
    )

    def run(batches):
        import zstandard

        compressor = None
        for batch in batches:
            for part in slices(batch, "html"):
                columns = [part.column(n).to_pylist() for n in ("page_id", "url", "html", "digest", "refers_to")]
                records = [_record(p, u, h.encode(), d, r, date) for p, u, h, d, r in zip(*columns)]
                frames = []
                if compressor is None:
                    trained = _dictionary(records[:SAMPLES])
                    if trained:
                        data = trained.as_bytes()
                        frames = [DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data]
                    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
                yield pa.record_batch([pa.array(frames + [compressor.compress(r) for r in records], pa.binary())], names=["frame"])

    frames = marked.mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_frames(archive: bytes | pa.NativeFile) -> Iterator[bytes]:
    """The content of every record frame of an archive, read in pieces and decoded one at a time."""
    import zstandard

    source = pa.BufferReader(archive) if isinstance(archive, bytes) else archive
    held, decoder = source.read(PIECE), None

    def more() -> bytes:
        piece = source.read(PIECE)
        if not piece:
            raise ValueError("archive ends inside a record")
        return piece

    while held or (held := source.read(PIECE)):
        while len(held) < 8:
            held += more()
        magic, size = int.from_bytes(held[:4], "little"), int.from_bytes(held[4:8], "little")
        if magic >> 4 == DICTIONARY_FRAME >> 4:
            parts, held = [], held[8:]
            while size > len(held):
                parts, size, held = [*parts, held], size - len(held), more()
            data, held = b"".join([*parts, held[:size]]), held[size:]
            if magic == DICTIONARY_FRAME and decoder is None:
                if data.startswith(COMPRESSED):
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            continue
        decoder = decoder or zstandard.ZstdDecompressor()
        frame = decoder.decompressobj()
        parts = [frame.decompress(held)]
        while not frame.eof:
            parts.append(frame.decompress(more()))
        held = frame.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line, and the named fields in lower case; a line that begins with a blank continues the one before."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _sha1(digest: str | None) -> str | None:
    """A labelled SHA-1 digest, in base 32 or hexadecimal, as lower-case hex; null for other kinds."""
    label, _, value = (digest or "").partition(":")
    if label.lower() != "sha1":
        return None
    return b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(record: bytes) -> dict:
    """Fields and payload of one WARC record; raises ValueError if a header, length or SHA-1 digest is wrong.

    The payload is the body of an HTTP message, and the whole block of other records. A revisit has none; its length
    is the one that its HTTP header names, and null without one. ``page_id`` and ``refers_to`` are set for the ids
    that :func:`write_archives` gives.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    missing = [n for n in ("warc-type", "warc-record-id", "content-length") if n not in fields]
    if missing:
        raise ValueError(f"record without {', '.join(missing)}: {head[:200]!r}")
    kind, name, size = fields["warc-type"], fields["warc-record-id"], int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{name}: content length {size} does not match the record")
    payload, length = rest[:size], None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _fields(http)[1].get("content-length", "")
        length = int(length) if length.isdecimal() else None
    digest = _sha1(fields.get("warc-payload-digest"))
    if kind == "revisit":
        payload = None
    else:
        own, length = sha1(payload).hexdigest(), len(payload)
        if digest not in (None, own) and "warc-truncated" not in fields:
            raise ValueError(f"{name}: the payload does not match its digest")
        digest = own
    page, refers = PAGE.fullmatch(name), PAGE.fullmatch(fields.get("warc-refers-to", ""))
    return {
        "page_id": int(page[1]) if page and page[1] else None, "url": fields.get("warc-target-uri"), "payload_bytes": length,
        "payload_digest": digest, "record_type": kind, "refers_to": int(refers[1]) if refers and refers[1] else None,
        "record_id": name, "refers_to_id": fields.get("warc-refers-to"), "payload": payload,
    }


RECORD = pa.schema(
    {
        "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "record_type": pa.string(), "refers_to": pa.int64(), "record_id": pa.string(), "refers_to_id": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_batches(archive: bytes | pa.NativeFile, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in read_frames(archive):
        rows.append(parse_record(record))
        size += len(record)
        if size > 8 << 20:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for every record in the archives under ``path``, checked; ``payload`` is null for revisits.

    ``payloads=False`` leaves that column out after the checks. Archives over a gigabyte, which do not fit a column,
    are read in pieces from storage (see :func:`flowlake.sources.files.task_client` for what the tasks can open).
    """
    schema = RECORD if payloads else RECORD.remove(RECORD.get_field_index("payload"))
    ddl = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    ddl += ", record_id string, refers_to_id string" + (", payload binary" if payloads else "")

    def whole(batches):
        for batch in batches:
            for archive in batch.column("content"):
                yield from _record_batches(archive.as_buffer().to_pybytes(), schema)

    def in_pieces(batches):
        for batch in batches:
            for name in batch.column("path").to_pylist():
                client, place = files.task_client(name)
                with client.open_input_stream(place, compression=None) as archive:
                    yield from _record_batches(archive, schema)

    archives = spark.read.format("binaryFile").load(path)
    small = archives.where(F.col("length") <= LARGE_BYTES).select("content").mapInArrow(whole, ddl)
    return small.unionByName(archives.where(F.col("length") > LARGE_BYTES).select("path").mapInArrow(in_pieces, ddl))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``<folder>/pages.parquet`` to archives in the shared checkpoint folder, and list the records read back."""
    path = f"{checkpoint_dir(spark)}/archives-{run_id()}"
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).drop("url", "record_id", "refers_to_id")
