"""Web archives in Zstandard-compressed WARC files, written and read by Spark tasks.

An archive begins with a skippable frame that holds the compression dictionary;
then every record has a frame of its own. The reader finds where each frame ends
from its block headers, decodes it alone, and checks the record's headers and
lengths, so one damaged record costs only itself.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.llm.tables import read_table, shared_path

#: Marks of a dictionary's skippable frame, of a dictionary and of a compressed frame.
DICTIONARY_FRAME, DICTIONARY, FRAME = 0x184D2A5D, 0xEC30A437, 0xFD2FB528
#: An archive is closed once it holds so many compressed bytes.
ARCHIVE_BYTES = 16 << 20
#: The dictionary is trained on so many pages, and so many bytes of each.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 32_768, 65_536
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = {"archive": pa.string(), "offset": pa.int64(), "record_type": pa.string(), "record_id": pa.string(),
          "refers_to": pa.string(), "target_uri": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
          "payload": pa.binary(), "problem": pa.string()}


def record_id(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def record(kind: str, name: str, uri: str, payload: bytes, digest: str, refers_to: str = "") -> bytes:
    """One WARC record of an HTTP answer. A revisit keeps the answer's headers and leaves out the payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if kind == "revisit" else answer + payload
    extra = f"WARC-Refers-To: {refers_to}\r\nWARC-Profile: {REVISIT_PROFILE}\r\n" if kind == "revisit" else ""
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
            f"WARC-Target-URI: {''.join(c for c in uri if c > ' ')}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{extra}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The parts of one record; raises ``ValueError`` with what is wrong with it."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not lines[0].startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]:
        raise ValueError("missing " + ", ".join(missing))
    length = fields["content-length"]
    if not (length.isascii() and length.isdigit()) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the content length does not match the block")
    answer, _, payload = rest[:-4].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = next((int(v) for k, _, v in (x.partition(b":") for x in answer.split(b"\r\n")) if k.lower() == b"content-length" and v.strip().isdigit()), None)
    if fields["warc-type"] == "response":
        if size is not None and size != len(payload):
            raise ValueError("the answer's length does not match the payload")
        if digest and digest != payload_digest(payload):
            raise ValueError("the digest does not match the payload")
        size = len(payload)
    return {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"], "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest or None,
            "payload": payload if fields["warc-type"] == "response" else None}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that begins at ``at`` ends, from the sizes in its block headers."""
    checked = zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
    at += zstandard.frame_header_size(data[at:at + 18])
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("the frame is cut off")
        header = int.from_bytes(data[at:at + 3], "little")
        last, repeated = header & 1, (header >> 1 & 3) == 1
        at += 3 + (1 if repeated else header >> 3)
    if (at := at + 4 * checked) > len(data):
        raise ValueError("the frame is cut off")
    return at


def read_archive(content: bytes) -> Iterator[tuple[int, dict]]:
    """Offset and parts of each record. What cannot be read gives a ``problem``, and reading goes on at the next frame."""
    data, at, dictionary = memoryview(content), 0, None
    decoder = zstandard.ZstdDecompressor()
    while at < len(data):
        begin = at
        try:
            magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
            if magic & 0xFFFFFFF0 == 0x184D2A50:
                at += 8 + size
                if magic == DICTIONARY_FRAME and begin == 0:
                    held = bytes(data[8:at])
                    if held[:4] == struct.pack("<I", FRAME):
                        held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                    dictionary = zstandard.ZstdCompressionDict(held)
                    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
                continue
            if magic != FRAME:
                raise ValueError("not a frame")
            at = frame_end(data, at)
            yield begin, parse_record(decoder.decompressobj().decompress(data[begin:at]))
        except (ValueError, zstandard.ZstdError) as wrong:
            yield begin, {"problem": str(wrong) or type(wrong).__name__}
            if at == begin:
                following = content.find(struct.pack("<I", FRAME), begin + 1)
                at = following if following > 0 else len(data)


def train_dictionary(pages: DataFrame, payload: str) -> bytes:
    """A dictionary from a bounded sample of pages; empty if they are too few to train on."""
    some = [bytes(r[0]) for r in pages.select(F.substring(F.encode(F.col(payload), "UTF-8"), 1, SAMPLE_BYTES)).limit(SAMPLE_PAGES).collect() if r[0]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, some).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(records: DataFrame, folder: str, dictionary: bytes) -> None:
    """Write ``page_id, url, html, refers_to`` rows as archives in ``folder``, a path that all executors share.

    A row whose ``refers_to`` is not null becomes a revisit of that page's
    record. Tasks name their archives by partition and write them in order of
    page_id, so a repeated task replaces its files with equal ones.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        part, number, out, written = TaskContext.get().partitionId(), 0, None, 0
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        for frame in frames:
            for page, url, html, original in frame.itertuples(index=False, name=None):
                payload = html.encode("utf-8", "surrogatepass") if isinstance(html, str) else b""
                if out is None:
                    out = store.open_output_stream(f"{root}/part-{part:05d}-{number:05d}.warc.zst", compression=None)
                    written = out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary) if dictionary else 0
                revisit = isinstance(original, str)
                written += out.write(packer.compress(record(
                    "revisit" if revisit else "response", record_id(page), url if isinstance(url, str) else "about:blank",
                    payload, payload_digest(payload), record_id(original) if revisit else "")))
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out, number = None, number + 1
        if out is not None:
            out.close()
        yield pd.DataFrame({"archives": [number + 1]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = records.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")).sortWithinPartitions("page_id", "html", "url")
    ordered.mapInPandas(write, "archives long").agg(F.sum("archives")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the ``.warc.zst`` files in ``folder``, with ``problem`` set where one is damaged."""
    schema = pa.schema(RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for offset, parts in read_archive(content.as_py()):
                    rows.append({"archive": path.as_py(), "offset": offset, **parts})
                    held += len(parts.get("payload") or b"")
                    if held > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path", "content").mapInArrow(read, from_arrow_schema(schema))


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page_id of those with the same html, if it is another.

    Null html equals empty html.
    """
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    firsts = pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    return pages.join(firsts, digest == F.col("digest"), "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back from them, without the payload."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    archives = shared_path(spark, "page-archives")
    write_archives(with_originals(pages), archives, train_dictionary(pages, "html"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri", "problem")
