"""Convert ARC archives, the forerunner of WARC, to WARC files.

An ARC file opens with a `filedesc:` record whose second line names the version.
That sets the fields of every later header line: five in version 1 (URL, IP address,
date, content type, length), ten in version 2. The declared length tells where a
record ends. Each document becomes a WARC record with an identifier, a timestamp, a
type and digests made from what the ARC record says. Copies of a payload become
`revisit` records that refer to the one response.

Spark writes and reads both kinds of file, so they can lie in any store it reaches,
gzipped or not. A file is held in memory whole: written ones hold at most
`FILE_RECORDS` records, and a record over `LARGE` bytes has a file of its own.

Null payloads are empty. Records that are equal in every respect have one identifier,
and are responses or revisits together."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.graph import saved

ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
FILE_RECORDS, LARGE = 1_000, 1 << 18
#: Bytes of records that a task sends on at a time.
BATCH_BYTES = 4 << 20
RECORD = "url string, ip string, date string, type string, head binary, payload binary"


def arc_records(data: bytes) -> Iterator[dict]:
    """The documents of one ARC file, by its version's header lines. A header line
    that doesn't fit the version, or a length past the end of the file, is an error."""
    at, fields = 0, ARC_FIELDS[1]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        values = data[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        if values == [""]:
            at = end + 1
            continue
        head = dict(zip(fields if at else ARC_FIELDS[len(values) == 10 and 2 or 1], values))
        if not head.get("length", "").isdigit() or (at and len(values) != len(fields)):
            raise ValueError(f"no ARC header line at byte {at}")
        body = data[end + 1 : end + 1 + int(head["length"])]
        if len(body) != int(head["length"]):
            raise ValueError(f"the ARC record at byte {at} ends early")
        at = end + 1 + len(body)
        if head["url"].startswith("filedesc:"):
            fields = ARC_FIELDS[int(body.split(b" ", 1)[0])]
            continue
        http = body.startswith(b"HTTP/")
        cut = body.find(b"\r\n\r\n") + 4 if http and b"\r\n\r\n" in body else 0
        yield {k: head[k] for k in ("url", "ip", "date", "type")} | {"head": body[:cut], "payload": body[cut:]}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the ARC files under `path`: their header fields, the HTTP head
    and the payload."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in _contents(batches):
            yield from _batched(arc_records(content), pa.schema([(n, pa.binary() if t == "binary" else pa.string()) for n, t in map(str.split, RECORD.split(", "))]))

    return _files(spark, path).mapInArrow(parse, RECORD)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0").select("content")


def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """The bytes of each file; gzipped ones, in one or many members, are unpacked."""
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        yield gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content


def _batched(records: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"] or b"") if "payload" in record else 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(url: str, date: str, digest: str) -> str:
    """The same identifier on every run for the same capture."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest}')}>"


def warc_record(kind: str, name: str, url: str, ip: str, date: str, media: str, head: bytes, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC/1.1 record without the two line ends that close it. A revisit keeps
    the HTTP head alone; its length and digest are those of the payload it stands for."""
    block = head if kind == "revisit" else head + payload
    when = datetime.strptime(date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {when}",
        f"WARC-Target-URI: {url}",
        f"WARC-IP-Address: {ip}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        f"WARC-Source-Payload-Length: {len(payload)}",
        f"Content-Type: {'application/http; msgtype=response' if head else media}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines += [f"WARC-Refers-To: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def write_warc(records: DataFrame, path: str, order: str = "url") -> None:
    """Write `records` (the columns of `read_arc`) as WARC files under `path`.

    Of records with equal payloads the one that is last by `order`, an SQL expression
    over the columns, is the response and the others revisit it."""

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [payload_digest(p or b"") for p in batch["payload"].to_pylist()]
            blocks = [payload_digest(h + (p or b"")) for h, p in zip(batch["head"].to_pylist(), batch["payload"].to_pylist())]
            names = [record_id(u, d, b) for u, d, b in zip(batch["url"].to_pylist(), batch["date"].to_pylist(), blocks)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string()), pa.array(names, pa.string())], [*batch.schema.names, "digest", "name"])

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for r in batch.to_pylist():
                first = r["response"] is None or r["response"] == r["name"]
                made.append(warc_record("response" if first else "revisit", r["name"], r["url"], r["ip"], r["date"], r["type"], r["head"], r["payload"] or b"", r["digest"], None if first else r["response"]))
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    ranked = records.withColumn("_order", F.expr(order))
    kind = dict(ranked.dtypes)["_order"]
    named = ranked.mapInArrow(identify, f"{RECORD}, _order {kind}, digest string, name string")
    found = saved(named.select("digest", "name", "_order", F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size")), "digests")
    # Only payloads that occur again need a response to refer to.
    responses = found.groupBy("digest").agg(F.max_by("name", F.struct("_order", "name")).alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    whole = named.join(saved(responses, "responses"), "digest", "left")
    columns = [c.split()[0] for c in RECORD.split(", ")]
    size = F.coalesce(F.octet_length("payload"), F.lit(0))
    large = found.where(F.col("size") > LARGE).limit(1).count()
    for name, some, records_in_file in (("small", size <= LARGE, FILE_RECORDS), ("large", size > LARGE, 1)):
        if name == "small" or large:
            made = whole.where(some).select(*columns, "digest", "name", "response").mapInArrow(render, "record binary")
            text = made.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\r\n\r\n")
            text.option("maxRecordsPerFile", records_in_file).option("compression", "gzip").text(f"{path}/{name}")


def warc_records(data: bytes) -> Iterator[dict]:
    """The records of one WARC file: named header fields and the block."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        start = end + 4
        stop = start + int(fields["content-length"])
        if data[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the WARC record at byte {at} doesn't end where it says")
        yield {"fields": fields, "block": data[start:stop]}
        at = stop + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """`(record_type, record_id, refers_to, url, date, head, payload_bytes,
    payload_digest)` of the records under `path`. Digests of responses are computed
    from the payload that was read; a payload that doesn't fit its header is an error."""
    names = ("record_type", "record_id", "refers_to", "url", "date", "head", "payload_digest")

    def rows(content: bytes) -> Iterator[dict]:
        for record in warc_records(content):
            fields, block = record["fields"], record["block"]
            cut = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            length = int(fields["warc-source-payload-length"])
            if fields["warc-type"] == "response" and (payload_digest(block[cut:]) != digest or len(block) - cut != length):
                raise ValueError(f"the payload of {fields['warc-record-id']} has changed")
            values = (fields["warc-type"], fields["warc-record-id"], fields.get("warc-refers-to"), fields["warc-target-uri"], fields["warc-date"], block[:cut].decode("utf-8", "replace"), digest)
            yield dict(zip(names, values)) | {"payload_bytes": length}

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((n, pa.string()) for n in names), ("payload_bytes", pa.int64())])
        for content in _contents(batches):
            yield from _batched(rows(content), schema)

    return _files(spark, path).mapInArrow(parse, ", ".join(f"{n} string" for n in names) + ", payload_bytes long")


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: str = "url") -> DataFrame:
    """Convert the ARC files under `arc_path` and return what the WARC files hold."""
    write_warc(read_arc(spark, arc_path), warc_path, order)
    return read_warc(spark, warc_path)


def captures(records: DataFrame, key: str) -> DataFrame:
    """`(key, payload_bytes, payload_digest, record_type, refers_to)` of the rows of
    `read_warc`, with records named by `key`, an SQL expression over their columns:
    `refers_to` is the key of the response that a revisit stands for."""
    keyed = records.withColumn("key", F.expr(key))
    responses = keyed.where("record_type = 'response'").groupBy("record_id").agg(F.max("key").alias("response"))
    known = keyed.join(responses.withColumnRenamed("record_id", "refers_to"), "refers_to", "left")
    return known.select("key", "payload_bytes", "payload_digest", "record_type", F.col("response").alias("refers_to"))
