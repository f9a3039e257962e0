"""WARC archives: write pages, make every record its own gzip member, and read records by offset.

Archives that were compressed as one gzip stream can't be read from the middle. The normaliser
inflates such a stream once, writes each record as a member of its own and lists, in an index
beside the archive, where each begins.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.lineage import saved, shared_dir
from civicflow.sources.tables import read_table

_CHUNK = 1 << 20
#: Fast compression: archives are read often, but mostly for single records.
_LEVEL = 1
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32 (RFC 4648), five hexadecimal digits to four letters."""
    digits = F.sha1(payload)
    letters = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*letters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, id_col: str, url_col: str, payload_col: str, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per row as gzip-compressed WARC files in ``folder``, one stream per file.

    The payload is the text in UTF-8; null counts as empty. Of records with equal payloads of at
    least ``min_revisit_bytes``, the one with the least id is a response and the others revisit it,
    without payload. Shorter payloads are responses always. Rows that repeat the least id are all
    responses. Record ids are ``urn:page:<id>``; a null url leaves its header out.
    """
    body = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
        F.col(id_col).alias("order"),
        F.regexp_replace(url_col, r"[\r\n]+", "%0A").alias("url"),
        body.alias("body"),
        F.octet_length(body).cast("long").alias("size"),
        base32_sha1(body.cast("binary")).alias("digest"),
    )
    # The digest and the size stand for the payload, so that only narrow rows are grouped.
    firsts = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    repeated = firsts.where("n > 1 and first is not null").select("digest", "size", "first")
    placed = rows.join(repeated, ["digest", "size"], "left")
    revisit = F.coalesce(~F.col("order").eqNullSafe(F.col("first")), F.lit(False)) & F.col("first").isNotNull()
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "id", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))),
    )
    record = F.concat(header, F.lit("\r\n\r\n"), F.when(revisit, F.lit("")).otherwise(F.col("body")))
    # A record ends with two line breaks, which the text writer puts after every row.
    placed.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "zlib.compress.level", "BEST_SPEED"
    ).text(folder)


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip stream of one or more members, a piece at a time."""
    engine = zlib.decompressobj(31)
    while piece := source.read(_CHUNK):
        while piece:
            yield engine.decompress(piece)
            piece = engine.unused_data
            if engine.eof:
                engine = zlib.decompressobj(31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers (names in lower case), payload and the whole record, for each record of a stream."""
    held = bytearray()

    def fill(size: int) -> None:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("the archive ends within a record")
            held.extend(piece)

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            piece = next(pieces, None)
            if piece is None:
                if held.strip():
                    raise ValueError("the archive ends within a record's headers")
                return
            held += piece
        lines = held[:end].decode().split("\r\n")
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        start, size = end + 4, int(headers["content-length"])
        fill(start + size + 4)
        yield headers, bytes(held[start : start + size]), bytes(held[: start + size + 4])
        del held[: start + size + 4]


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a location, also of one written ``file:/path``."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _normalise(target: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = path.rsplit("/", 1)[1].split(".")[0]
                files, source = _open(path)
                _, folder = _open(target)
                # A task that runs twice writes under another name first; the last one to end counts.
                draft, archive = f"{folder}/.{name}-{uuid.uuid4().hex}", f"{folder}/{name}.warc.gz"
                index, offset = [], 0
                files.create_dir(folder, recursive=True)
                with files.open_input_stream(source, compression=None) as stream, files.open_output_stream(draft, compression=None) as out:
                    for headers, _, whole in records(inflated(stream)):
                        engine = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
                        member = engine.compress(whole) + engine.flush()
                        out.write(member)
                        index.append((f"{target}/{name}.warc.gz", offset, len(member), headers["warc-record-id"]))
                        offset += len(member)
                with files.open_output_stream(f"{draft}.idx", compression=None) as out:
                    out.write("".join(f"{a}\t{n}\t{r}\n" for _, a, n, r in index).encode())
                files.move(draft, archive)
                files.move(f"{draft}.idx", f"{archive}.idx")
                columns = list(zip(*index, strict=True)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())],
                    ["archive", "offset", "length", "record_id"],
                )

    return run


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite each gzip file of ``source`` so that every record is a member of its own.

    Each archive in ``target`` has an index beside it (``.idx``: offset, length, record id). Returns
    the same index as a table. A file is read as a stream, so only one record is in memory at a time.
    """
    # Only names are read here; each file is one task's work.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "length")
    spread = files.repartition(max(1, files.count()), "path").select("path")
    return saved(spread.mapInArrow(_normalise(target), _INDEX_SCHEMA))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, now, stream = [], None, None
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
            if archive != now:
                if stream:
                    stream.close()
                files, path = _open(archive)
                now, stream = archive, files.open_input_file(path)
            stream.seek(offset)
            headers, payload, _ = next(records(iter([zlib.decompress(stream.read(length), 31)])))
            kind = headers["warc-type"]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if kind == "revisit":
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
            elif f"sha1:{digest}" != headers["warc-payload-digest"]:
                raise ValueError(f"{archive}, offset {offset}: the payload doesn't match its digest")
            size = int(headers["x-payload-length"]) if kind == "revisit" else len(payload)
            out.append((headers["warc-record-id"], headers.get("warc-target-uri"), kind, size, digest, headers.get("warc-refers-to"), payload))
        if stream:
            stream.close()
        columns = list(zip(*out, strict=True)) or [[]] * 7
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        names = ["record_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_archives(index: DataFrame, payload: bool = True) -> DataFrame:
    """Read the records that an index lists, each by its offset.

    Returns ``record_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (for a
    revisit, those of the full payload), ``refers_to`` and, unless told otherwise, ``payload``.
    """
    schema = "record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    if payload:
        return index.mapInArrow(_read, schema)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.select(batch.schema.names[:-1]) for batch in _read(batches))

    return index.mapInArrow(narrow, schema.rpartition(",")[0])


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, normalise the archives, and read every record back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, "page_id", "url", "html", f"{folder}/streams")
    index = normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    number = r"^<urn:page:(.*)>$"
    return read_archives(index, payload=False).select(
        F.expr(f"try_cast(regexp_extract(record_id, '{number}', 1) as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, '{number}', 1) as bigint)").alias("refers_to"),
    )
