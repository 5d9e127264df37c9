"""Dictionary-compressed web archives.

Each archive file begins with a Zstandard dictionary in a skippable frame, and
each record after it is a frame of its own, so records can be read singly and
small ones still compress well. Spark's text writer stores the frames: what it
puts between them as a line separator is itself an empty-purpose skippable frame
that every Zstandard reader passes over. So archives are written with Spark's
commit protocol to any file system it knows, and are split by it when read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import materialize

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the leading frame that holds the dictionary
SEPARATOR_FRAME = b"P*M\x18"  # magic number 0x184D2A50 of the frames between records
DICTIONARY_BYTES = 65_536
FRAGMENT_BYTES = 512  # longer stretches between tags are prose, not a site's frame
LEVEL = 3


def shared_fragments(pages: DataFrame, body_col: str) -> list[bytes]:
    """What most pages have in common: stretches of markup that end in a tag,
    counted over all pages, those that would save most first, as many as a
    dictionary can be built from."""
    fragment = F.explode(F.split(F.col(body_col), "(?<=>)"))
    counted = (pages.select(fragment.alias("fragment")).where(F.length("fragment").between(8, FRAGMENT_BYTES))
               .groupBy("fragment").agg(F.count("*").alias("n")).where("n > 1"))
    best = [F.desc("saved"), "fragment"]
    top = counted.select("fragment", (F.col("n") * F.length("fragment")).alias("saved")).orderBy(*best).limit(4_000)
    # Stored before it is collected, as a collected limit sends the driver that many rows of every partition.
    return [row["fragment"].encode() for row in materialize(top, "shared-fragments").orderBy(*best).collect()]


def build_dictionary(fragments: list[bytes]) -> bytes:
    """A Zstandard dictionary; empty if there is too little to build one from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, fragments).as_bytes() if len(fragments) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def compression_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else quote(str(page_id))}>"


def warc_record(page_id, url: str | None, payload: bytes, original, written: str) -> bytes:
    """A response record, or a revisit without payload if ``original`` is the id
    of another page with the same one."""
    revisit = page_id != original
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", written)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(original))]
    fields += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def record_frames(dictionary: bytes, written: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's archive: the dictionary's frame, then one frame per record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=compression_dictionary(dictionary))
        begun = not dictionary
        for batch in batches:
            frames = [] if begun else [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
            begun = True
            columns = [batch.column(i) for i in range(4)]
            for page_id, url, body, original in zip(*(c.to_pylist() for c in columns)):
                frames.append(compressor.compress(warc_record(page_id, url, (body or "").encode(), original, written)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", body_col: str = "html") -> str:
    """Archives ``pages`` under ``path`` (one file per task) and returns the
    separator that ``read_archives`` needs.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest id becomes a response and the others revisits of it; rows that
    repeat that id are responses too, and so are pages without an id if the group
    has no other. A null body is an empty payload; a null address is left out.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(body_col).alias("body"),
                        F.unhex(F.sha1(body)).alias("digest"), F.octet_length(body).alias("n_bytes"))
    repeated = materialize(
        rows.where(F.col("n_bytes") >= min_revisit_bytes).groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1"), "equal-payloads")
    dictionary = build_dictionary(shared_fragments(pages, body_col))
    # The separator's random content keeps it from occurring inside a record.
    content = uuid.uuid4().hex.encode()
    separator = (SEPARATOR_FRAME + struct.pack("<I", len(content)) + content).decode()
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = (rows.join(repeated, F.col("digest") == F.col("same"), "left")
               .select("page_id", "url", "body", F.when(F.col("n").isNull(), F.col("page_id")).otherwise(F.col("first")).alias("original")))
    (records.mapInArrow(record_frames(dictionary, written), "frame binary")
     .select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", separator).text(path))
    return separator


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's fields, its HTTP fields (names in lower case) and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, {k.lower(): v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}, payload


def unpack(dictionary: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def page(urn: str | None) -> str | None:
        return urn.removeprefix("<urn:page:").removesuffix(">") or None if urn else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=compression_dictionary(dictionary))
        for batch in batches:
            rows = []
            for frame in batch.column(0).to_pylist():
                if not frame or frame[:4] == struct.pack("<I", DICTIONARY_FRAME):
                    continue
                fields, http, payload = parse_record(reader.decompress(frame))
                rows.append({"id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                             "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
                             "payload_bytes": int(http["content-length"]),
                             "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             "payload": payload if fields["WARC-Type"] == "response" else None})
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
    return run


SCHEMA = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """The records that one ``write_archives`` call stored: ``id`` (text), ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` of the
    full payload, and ``payload`` (null for revisits)."""
    frames = spark.read.option("lineSep", separator).text(path).select(F.col("value").cast("binary").alias("frame"))
    # All files of one call begin with the same dictionary.
    first = frames.where(F.substring("frame", 1, 4) == F.lit(struct.pack("<I", DICTIONARY_FRAME))).first()
    dictionary = bytes(first["frame"][8:]) if first else b""
    return frames.mapInArrow(unpack(dictionary), "id string, url string, record_type string, refers_to string, "
                                                 "payload_bytes long, payload_digest string, payload binary")
