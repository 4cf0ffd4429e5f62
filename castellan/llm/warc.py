"""Web archives of pages, with a two-level index to find captures by URL.

Pages are written as WARC records, each compressed on its own so that one can be
read without the rest. A page whose content was already archived becomes a
revisit record that names the first one.

The index holds a line per record, sorted by a key with the host reversed
(``com,example,blog)/path``), so that the pages of a site lie together. Lines are
compressed in blocks, and a sparse directory at the end of each index file holds
every block's first key. A lookup searches the directory, reads the one or few
blocks it names, searches these, and then reads only the wanted records' bytes.

Tasks write to and read from the given shared folder. Only files of tasks that
succeeded are listed in the index, so a lost executor's leftovers are never read.

Defined results for odd input: a null content is empty, a null URL is an empty
one; white space and control characters in URLs are escaped; rows with the same
id are captures of their own; an empty table gives an empty archive and index.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.session import materialize

BLOCK_LINES = 1000
#: Bytes at the end of an index file that hold the length of its directory.
TAIL = 8
#: Bytes of content after which a reading task hands on what it has.
BATCH_BYTES = 16_000_000


def url_key(url: str | None) -> str:
    """A URL with its host reversed and lower-cased, without scheme, user or fragment."""
    address = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", url or "").partition("#")[0]
    host, path = re.match(r"([^/?]*)(.*)", address, re.DOTALL).groups()
    host = host.rpartition("@")[2].lower()
    return escaped(",".join(reversed(host.split("."))) + ")" + (path or "/"))


def escaped(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url)


def with_first_copies(pages: DataFrame, key: str = "page_id", content: str = "html", min_bytes: int = 100) -> DataFrame:
    """Add digest and refers_to: of pages with equal contents of ``min_bytes`` or more, the smallest id."""
    body = F.encode(F.coalesce(content, F.lit("")), "UTF-8")
    pages = pages.withColumn("digest", F.sha2(body, 256))
    digests = materialize(pages.where(F.octet_length(content) >= min_bytes).select(F.col(key).alias("copy"), "digest"))
    firsts = materialize(
        digests.groupBy("digest").agg(F.min("copy").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    revisits = digests.join(firsts, "digest").where("copy != refers_to").select("copy", "refers_to").distinct()
    return pages.join(revisits, F.col(key) == F.col("copy"), "left").drop("copy")


def warc_record(name: int, url: str | None, content: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with the page's content, or a revisit that refers to an earlier response."""
    payload = (content or "").encode("utf-8", "surrogatepass")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": escaped(url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    else:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{field}: {value}\r\n" for field, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed_record(record: bytes) -> dict:
    """A record's type, ids, URL, digest, content length and (for responses) content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda field: int(fields[field].strip("<>").rpartition(":")[2]) if field in fields else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def opened(address: str, write: bool = False):
    """A file of the shared folder, whatever storage its address names."""
    storage, path = fs.FileSystem.from_uri(address)
    if write:
        storage.create_dir(path.rpartition("/")[0], recursive=True)
        return storage.open_output_stream(path, compression=None)
    return storage.open_input_file(path)


def range_of(file, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", content: str = "html",
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (with digest and refers_to) and return each one's url_key, id, file, offset and length."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        address, at = f"{folder}/archive/{uuid.uuid4().hex}.warc.gz", 0
        with opened(address, write=True) as file:
            for batch in batches:
                entries = []
                for name, link, html, digest, refers_to in batch.itertuples(index=False):
                    first = None if pd.isna(refers_to) else int(refers_to)
                    record = gzip.compress(warc_record(name, link, html, digest, first, date), 6)
                    file.write(record)
                    entries.append((url_key(link), name, address, at, len(record)))
                    at += len(record)
                yield pd.DataFrame(entries, columns=["url_key", "page_id", "file", "offset", "length"])

    # Ids of earlier copies travel as text, as pandas has no missing integers.
    columns = [F.col(key), F.col(url), F.col(content), F.col("digest"), F.col("refers_to").cast("string")]
    return materialize(pages.select(*columns).mapInPandas(write, "url_key string, page_id long, file string, offset long, length long"))


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Write the sorted, blocked index and return a row per index file: file, first_key, last_key."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        address, directory, lines, last = f"{folder}/index/{uuid.uuid4().hex}", [], [], None
        with opened(address, write=True) as file:

            def close_block() -> None:
                block = zlib.compress(json.dumps(lines).encode())
                directory.append((lines[0][0], file.tell(), len(block)))
                file.write(block)
                lines.clear()

            for batch in batches:
                for line in batch.itertuples(index=False):
                    lines.append(tuple(line))
                    last = line[0]
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
            tail = zlib.compress(json.dumps(directory).encode())
            file.write(tail + len(tail).to_bytes(TAIL, "big"))
        if directory:
            yield pd.DataFrame({"file": [address], "first_key": [directory[0][0]], "last_key": [last]})

    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = entries.repartitionByRange(parts, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return materialize(ordered.mapInPandas(write, "file string, first_key string, last_key string"))


@lru_cache(maxsize=2)
def index_directory(address: str) -> list[tuple[str, int, int]]:
    """The sparse directory of an index file: first key, offset and length of each block."""
    with opened(address) as file:
        size = file.size()
        length = int.from_bytes(range_of(file, size - TAIL, TAIL), "big")
        return json.loads(zlib.decompress(range_of(file, size - TAIL - length, length)))


@lru_cache(maxsize=4)
def index_block(address: str, offset: int, length: int) -> list[list]:
    with opened(address) as file:
        return json.loads(zlib.decompress(range_of(file, offset, length)))


def captures_in(address: str, wanted: str) -> Iterator[list]:
    """The index lines of one key in one index file, by binary search of its directory and blocks."""
    directory = index_directory(address)
    block = max(0, bisect_left(directory, wanted, key=lambda entry: entry[0]) - 1)
    while block < len(directory) and directory[block][0] <= wanted:
        lines = index_block(address, *directory[block][1:])
        start = bisect_left(lines, wanted, key=lambda line: line[0])
        yield from lines[start : bisect_right(lines, wanted, lo=start, key=lambda line: line[0])]
        block += 1


def find_captures(urls: DataFrame, index: DataFrame, url: str = "url") -> DataFrame:
    """Where the captures of each distinct URL lie: url_key, page_id, file, offset, length."""
    files = sorted((r["first_key"], r["last_key"], r["file"]) for r in index.collect())  # a row per index file
    shared = urls.sparkSession.sparkContext.broadcast(files)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lasts = [last for _, last, _ in shared.value]
        for batch in batches:
            found = []
            for key in {url_key(link) for link in batch["url"]}:
                for first, _, address in shared.value[bisect_left(lasts, key) :]:
                    if first > key:
                        break
                    found.append((key, address))
            yield pd.DataFrame(found, columns=["wanted", "index_file"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [line for key, address in batch.itertuples(index=False) for line in captures_in(address, key)]
            yield pd.DataFrame(lines, columns=["url_key", "page_id", "file", "offset", "length"])

    wanted = urls.select(F.col(url).alias("url")).distinct().mapInPandas(locate, "wanted string, index_file string").distinct()
    return wanted.repartition("index_file").sortWithinPartitions("index_file", "wanted").mapInPandas(
        search, "url_key string, page_id long, file string, offset long, length long"
    )


def read_captures(captures: DataFrame) -> DataFrame:
    """Read the records at the given places: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address, places in batch.groupby("file"):
                records, size = [], 0
                with opened(address) as file:
                    for offset, length in zip(places["offset"], places["length"]):
                        records.append(parsed_record(gzip.decompress(range_of(file, int(offset), int(length)))))
                        size += records[-1]["payload_bytes"]
                        if size > BATCH_BYTES:
                            yield pd.DataFrame(records).astype({"refers_to": "Int64"})
                            records, size = [], 0
                if records:
                    yield pd.DataFrame(records).astype({"refers_to": "Int64"})

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nearby = captures.select("file", "offset", "length").repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return nearby.mapInPandas(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )
