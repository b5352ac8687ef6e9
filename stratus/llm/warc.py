"""Web archives (WARC): a writer that stores equal payloads once, and a splittable reader.

An archive is a row of gzip members, one per record. The reader's tasks each
take a range of bytes, look for the gzip magic, and own the records that start
inside their range. The magic may also occur by chance inside compressed data,
so a candidate counts only if it decodes to a WARC header; otherwise it
belongs to the member before it.

Reading and writing go through Spark's own text source with a byte separator,
so archives may lie in any store that Spark reaches. Spark unpacks files named
``.gz`` as a whole, so those are read under other names, as links of a view.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.staging import stage, with_lookup

MAGIC = b"\x1f\x8b\x08"
LEAST_REVISIT_BYTES = 1000
#: About 30 MB of digests and ids.
MOST_BROADCAST_DIGESTS = 300_000
RECORD_COLUMNS = ("record_id string, record_type string, target_uri string, payload_digest string, "
                  "payload_bytes long, refers_to string, payload binary")


def mark_revisits(captures: DataFrame) -> DataFrame:
    """Captures with digest and length of their ``payload`` and, if another record holds it, ``refers_to``.

    ``captures`` has ``capture_id`` and ``payload`` (binary, NULL: empty). Of
    equal payloads of at least 1000 bytes the capture with the largest id
    keeps the payload, the others refer to it. Rows that repeat a ``capture_id`` all keep theirs if it is that id.

    Only digests and ids are shuffled to find equal payloads. The payloads stay where
    they are while the table of repeated digests is short enough to broadcast.
    """
    payload = F.coalesce("payload", F.lit(b""))
    known = captures.withColumns({"payload": payload, "payload_digest": F.sha1(payload),
                                  "payload_bytes": F.octet_length(payload).cast("long")})
    large = known.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    holders = large.groupBy(F.col("payload_digest").alias("_digest")).agg(
        F.max("capture_id").alias("_holder"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    joined = with_lookup(known, stage(holders, "warc-holders"), {"payload_digest": "_digest"}, max_rows=MOST_BROADCAST_DIGESTS)
    refers = F.when(~F.col("capture_id").eqNullSafe(F.col("_holder")), F.col("_holder"))
    return joined.withColumn("refers_to", refers).drop("_holder")


def _urn(capture_id) -> str:
    return f"<urn:capture:{capture_id}>"


def warc_member(capture_id, url: str | None, fetched_at: str, payload: bytes, digest: str, length: int, refers_to) -> bytes:
    """One gzip member with a response record, or a revisit record without payload if ``refers_to`` is given."""
    revisit = not pd.isna(refers_to)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(capture_id)}",
             f"WARC-Target-URI: {uri}", f"WARC-Date: {fetched_at}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    member = gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)
    # A member ends in its length, whose highest byte is 0 below 16 MB. For larger ones an empty member adds that 0.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_warc(captures: DataFrame, folder: str) -> None:
    """Write ``captures`` (``capture_id``, ``url``, ``fetched_at``, ``payload``) as archives into a new folder."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, refers = batch["capture_id"].astype("object"), batch["refers_to"].astype("object")
            yield pd.DataFrame({"member": [warc_member(i, *row, r)[:-1] for i, r, row in zip(ids, refers, zip(
                batch["url"], batch["date"], batch["payload"], batch["payload_digest"], batch["payload_bytes"]))]})

    rows = mark_revisits(captures).select(
        F.col("capture_id").cast("string"), "url", F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "payload_digest", "payload_bytes",
        F.col("refers_to").cast("string"))
    # Spark ends each row with the separator: here the members' own last byte.
    rows.mapInPandas(run, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD_COLUMNS`` from an unpacked record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.partition(": ")[::2] for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    block = block[:int(fields.get("content-length", len(block)))]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = {k.lower(): v for k, v in (x.partition(": ")[::2] for x in lines.decode("latin-1").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    length = int(http.get("content-length", 0)) if kind == "revisit" else len(payload)
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
            length, fields.get("warc-refers-to"), None if kind == "revisit" else payload)


def unpack(data: bytes) -> tuple[str, bytes]:
    """What ``data`` is: a whole ``record`` (with its content), the ``start`` of one, too ``short`` to tell, or ``other``."""
    stream = zlib.decompressobj(31)
    try:
        content = stream.decompress(data)
    except zlib.error:
        return "other", data
    if len(content) < 5 and not stream.eof:
        return "short", data
    if not content.startswith(b"WARC/"):
        return "other", data
    return ("record", content) if stream.eof else ("start", data)


def join_pieces(pieces: Iterator[bytes], file_start: bool) -> Iterator[tuple[str, bytes]]:
    """Records of a byte range from the pieces between its magics; at its ends, parts of records that reach beyond.

    What comes before the first record is the rest (``lead``) of one of the
    range before, and a record without an end is a ``tail``. Damaged members
    are skipped.
    """
    if file_start:
        next(pieces, None)  # nothing, or what stands before the first magic of a file
    held, begun = b"", file_start
    for piece in pieces:
        kind, data = unpack(held + MAGIC + piece)
        if kind == "other" and held:
            if not begun:
                yield "lead", held
            kind, data = unpack(MAGIC + piece)
        if kind == "other" and not begun:
            yield "lead", data
        if kind == "record":
            yield kind, data
        held = data if kind in ("start", "short") else b""
        begun = begun or kind in ("start", "record")
    if held:
        yield ("tail" if begun else "lead"), held


def _packed_files(spark: SparkSession, path: str) -> DataFrame:
    """The text source over the files of ``path`` as they are stored, also those named ``.gz``."""
    reader = spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1"))
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    if not any(f.lower().endswith(".gz") for f in files):
        return reader.text(path)
    view = f"archives-{uuid.uuid4().hex}"
    for i, file in enumerate(files):
        reader = reader.option(f"fs.viewfs.mounttable.{view}.link./{i}.warc", file)
    return reader.text([f"viewfs://{view}/{i}.warc" for i in range(len(files))])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, see ``RECORD_COLUMNS``; revisit records have no payload."""
    pieces = _packed_files(spark, path).select(
        F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"))
    schema = f"kind string, file string, start long, nth int, part binary, {RECORD_COLUMNS}"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from itertools import groupby

        rows = (row for batch in batches for row in zip(batch["file"], batch["start"], batch["piece"]))
        out = []
        for (file, start), own in groupby(rows, key=lambda row: row[:2]):
            for nth, (kind, data) in enumerate(join_pieces((row[2] for row in own), start == 0)):
                out.append((kind, file, start, nth, None, *parse_record(data)) if kind == "record"
                           else (kind, file, start, nth, data, *[None] * 7))
                if len(out) == 500:
                    yield pd.DataFrame(out, columns=names)
                    out = []
        yield pd.DataFrame(out, columns=names)

    found = stage(pieces.mapInPandas(run, schema), "warc-records")

    def stitch(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values(["start", "nth"])
        held, out = b"", []
        for kind, part in zip(parts["kind"], parts["part"]):
            held = part if kind == "tail" else held + part
            while held and unpack(held)[0] == "record":
                stream = zlib.decompressobj(31)
                out.append(parse_record(stream.decompress(held)))
                held = stream.unused_data  # a start that looked like the rest of the record before
        return pd.DataFrame(out, columns=names[5:])

    # Records cut where a chance magic met the edge of a range: very few, joined per file.
    cut = found.where("kind != 'record'").groupBy("file").applyInPandas(stitch, RECORD_COLUMNS)
    return found.where("kind = 'record'").select(*names[5:]).unionByName(cut)


def capture_id(urn: Column) -> Column:
    """The id inside a record's URN."""
    return F.nullif(F.regexp_extract(urn, r"^<urn:capture:(.*)>$", 1), F.lit(""))
