"""Archives written, packed, converted and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

from centroidal.llm import archives

PAGE = "cast(substring_index(url, '/', -1) as long)"


def test_gzipped_archives_with_repeated_and_large_records(spark, tmp_path, scratch, monkeypatch):
    monkeypatch.setattr(archives, "LARGE", 500)
    payloads = {1: b"same", 2: b"", 3: b"same", 4: b"x" * 2000, 5: b"", 6: "Größe\r\n\r\n".encode(), 7: b"same"}
    pages = [*payloads.items(), (3, b"same"), (7, b"same"), (6, payloads[6])]  # rows that repeat
    packed = b""
    for page, payload in pages:
        body = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        packed += gzip.compress(f"http://a/{page} 192.0.2.1 20010203040506 text/html {len(body)}\n".encode() + body + b"\n")
    (tmp_path / "old.arc.gz").write_bytes(packed)
    got = archives.captures(archives.convert_archives(spark, str(tmp_path), f"{scratch}/warc", PAGE), PAGE).collect()
    response = {p: max(q for q, other in payloads.items() if other == payload) for p, payload in payloads.items()}
    want = []
    for page, payload in pages:
        first = response[page] == page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, len(payload), digest, "response" if first else "revisit", None if first else response[page]))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/warc").select("content").collect()
    assert sum(len(list(archives.warc_records(gzip.decompress(r.content)))) for r in files) == len(pages)


def test_no_records(spark, scratch):
    archives.write_warc(spark.createDataFrame([], archives.RECORD), f"{scratch}/warc")
    assert archives.read_warc(spark, f"{scratch}/warc").collect() == []
