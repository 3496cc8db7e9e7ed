"""WARC archives: writing pages, making whole-file gzip streams seekable, reading back.

Archives compressed as one gzip stream can only be read from the start.
:func:`normalise` inflates such a file once, writes every record as a gzip
member of its own and lists the members' offsets in a file beside it
(``.idx``: offset, length, record id, tab-separated).  Any task can then read
any record.

Files go to a folder that all executors share, named as a URI or an absolute
path.  Each task attempt writes files under new names, and only those named in
the rows of tasks that ended well are used, so a lost executor leaves no half
file in the result.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import materialize, new_scratch_path

#: Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 64_000_000
_GZIP = 31
_READ = 1 << 20
_RECORD = "urn:x-page:"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode()


def make_record(page: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """A response record, or a revisit record (without the payload) of page ``refers_to``.

    Both hold the HTTP headers of the full payload.  A null page id is
    written as an empty name.
    """
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=UTF-8",
                                              "Content-Length": len(payload)}) + b"\r\n"
    block = http if refers_to is not None else http + payload
    # A line break in a URL would end the header.
    url = None if url is None else "".join(url.split())
    return b"WARC/1.1\r\n" + _headers({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD}{'' if page is None else page}>",
        "WARC-Target-URI": url,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<{_RECORD}{refers_to}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}) + b"\r\n" + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b": ") for line in head.split(b"\r\n")[1:])
    return {k.decode().lower(): v.decode() for k, _, v in pairs if k}


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record of an uncompressed stream."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (end := held.find(b"\r\n\r\n")) >= 0:
            headers = parse_headers(bytes(held[:end]))
            size = end + 4 + int(headers["content-length"]) + 4
            if len(held) < size:
                break
            yield headers, bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError(f"the archive ends inside a record, {len(held)} bytes after the last one")


def inflated(file) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces of bounded size."""
    unzip = zlib.decompressobj(_GZIP)
    while data := file.read(_READ):
        while data:
            yield unzip.decompress(data, _READ)
            data = unzip.unconsumed_tail
            if unzip.eof:
                data = unzip.unused_data
                unzip = zlib.decompressobj(_GZIP)
    yield unzip.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows ``page, url, payload, refers_to`` as archives of one gzip stream each.

    Returns their paths (``path``), once all are written.
    """

    def write(frames):
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, out, zipper, size = None, None, None, 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, zipper, size = system.open_output_stream(f"{root}/{name}",
                                                                  compression=None), \
                        zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0
                refers_to = None if pd.isna(row.refers_to) else row.refers_to
                record = make_record(None if pd.isna(row.page) else row.page, row.url,
                                     row.payload.encode(), refers_to)
                out.write(zipper.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(zipper.flush())
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.write(zipper.flush())
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    as_text = pages.select(F.col("page").cast("string"), "url", "payload",
                           F.col("refers_to").cast("string"))
    return materialize(as_text.mapInPandas(write, "path string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``path``) with one gzip member per record, each with its ``.idx`` file.

    Returns the offset index: ``path``, ``offset``, ``length`` and ``record``
    (id) of every record.
    """

    def rewrite(frames):
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        for frame in frames:
            for source in frame["path"]:
                name, rows, offset = f"{uuid.uuid4().hex}.warc.gz", [], 0
                own, path = _open(source)
                with own.open_input_stream(path, compression=None) as file, \
                        system.open_output_stream(f"{root}/{name}", compression=None) as out:
                    for headers, record in records(inflated(file)):
                        zipper = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = zipper.compress(record) + zipper.flush()
                        out.write(member)
                        rows.append((offset, len(member), headers["warc-record-id"]))
                        offset += len(member)
                with system.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
                    out.write("".join(f"{a}\t{b}\t{c}\n" for a, b, c in rows).encode())
                found = pd.DataFrame(rows, columns=["offset", "length", "record"])
                yield found.assign(path=f"{folder}/{name}")[["path", "offset", "length", "record"]]

    spread = archives.repartition(max(1, archives.count()), "path")
    return materialize(spread.mapInPandas(rewrite, "path string, offset long, length long, "
                                                   "record string"), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records named by an offset index, each by its own place in its file.

    Returns ``page``, ``url``, ``payload_bytes``, ``payload_digest`` (both of
    the full payload), ``record_type``, ``refers_to`` and ``payload`` (null
    for a revisit).  A payload that doesn't have its digest stops the job.
    """

    def page(name: str | None) -> str | None:
        return name[len(_RECORD) + 1:-1] or None if name else None

    def read(frames):
        for frame in frames:
            rows = []
            for path, members in frame.groupby("path"):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    for row in members.itertuples(index=False):
                        file.seek(row.offset)
                        record = zlib.decompress(file.read(row.length), _GZIP)
                        head, _, block = record.partition(b"\r\n\r\n")
                        headers = parse_headers(head)
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        whole = headers["warc-type"] == "response"
                        if whole and payload_digest(payload) != digest:
                            raise ValueError(f"{path} at {row.offset}: the payload is damaged")
                        rows.append((page(headers["warc-record-id"]),
                                     headers.get("warc-target-uri"),
                                     int(parse_headers(http)["content-length"]), digest,
                                     headers["warc-type"], page(headers.get("warc-refers-to")),
                                     payload.decode() if whole else None))
            yield pd.DataFrame(rows, columns=["page", "url", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to", "payload"])

    return index.mapInPandas(read, "page string, url string, payload_bytes long, "
                                   "payload_digest string, record_type string, refers_to string, "
                                   "payload string")


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Rows for :func:`write_archives`, in which equal payloads are stored once.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id is stored in full and the others refer to it.  Null payloads
    count as empty.  Rows that share the largest id are all stored in full, as
    are equal payloads without any id.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    copies = materialize(
        rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.max("page").alias("whole"))
        .where("n > 1").select("digest", "whole"), "equal-payloads")
    refers_to = F.when(~F.col("page").eqNullSafe(F.col("whole")), F.col("whole"))
    return rows.join(copies, "digest", "left").select("page", "url", "payload",
                                                      refers_to.alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write pages to archives, make those seekable and read every record back.

    ``folder`` defaults to a new one under the session's checkpoint folder.
    Returns :func:`read_records`' columns, with ids of the type of ``id_col``.
    An empty table gives no archive and an empty result.
    """
    folder = folder or new_scratch_path(pages.sparkSession, "warc")
    whole = write_archives(with_revisits(pages, id_col, url_col, payload_col, min_bytes),
                           f"{folder}/streams")
    kind = pages.schema[id_col].dataType
    return read_records(normalise(whole, f"{folder}/records")).withColumns(
        {"page": F.col("page").cast(kind), "refers_to": F.col("refers_to").cast(kind)})
