"""Conversion of legacy ARC archives into WARC archives, and reading WARC archives.

An ARC file begins with a version block that names the fields of its header lines; each record is
such a line, as many bytes as it declares, and a line feed. WARC records get the identifiers, times,
types and digests that ARC lacks, and payloads stored before become short revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from townsquare.sources import fs

#: Payloads with fewer bytes are always stored whole.
MIN_REVISIT_BYTES = 0
#: Records in one WARC file. A file is read by one task.
RECORDS_PER_FILE = 1000

END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_RECORD = (
    "id long, part int, target_uri string, ip string, date string, media_type string, http binary, payload binary, "
    "payload_bytes long, payload_digest string, check string"
)
WARC_RECORD = "id long, part int, record_type string, target_uri string, date string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def arc_ranges(content: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Splits an ARC file after its version block into ranges: start, end, header fields and block.

    A record counts if its header line has all fields, its date and length are numbers, and its
    block is followed by a line feed or the end of the file. The version block may count the line
    feed after it as its own. Where none begins, everything up to the next line that
    starts one is a damaged range, without fields. Without a version block the whole file is.
    """
    fields: list[str] = []

    def record(at: int) -> tuple[dict[str, str], int, int] | None:
        stop = content.find(b"\n", at)
        values = content[at : max(stop, at)].decode("utf-8", "replace").rstrip("\r").split(" ")
        extra = len(values) - len(fields)
        if extra < 0 or not values[-1].isdecimal():
            return None
        # Old crawlers left spaces in addresses; the other fields have none.
        found = dict(zip(fields, [" ".join(values[: extra + 1]), *values[extra + 1 :]], strict=False))
        end = stop + 1 + int(values[-1])
        whole = end <= len(content) and (not fields or content[end : end + 1] in (b"", b"\n", b"\r"))
        return (found, stop + 1, end) if whole and found.get("Archive-date", "0").isdecimal() else None

    def next_start(at: int) -> int:
        while content[at : at + 1] in (b"\n", b"\r"):
            at += 1
        return at

    version = record(0) if content.startswith(b"filedesc:") else None
    names = content[version[1] : version[2]].decode("utf-8", "replace").split("\n") if version else []
    if len(names) < 2 or not {"URL", "Archive-length"} <= set(names[1].split()):
        if content:
            yield 0, len(content), None, content
        return
    fields = names[1].split()
    at = damaged = next_start(version[2])
    while at < len(content):
        if found := record(at):
            if damaged < at:
                yield damaged, at, None, content[damaged:at]
            yield at, found[2], found[0], content[found[1] : found[2]]
            at = damaged = next_start(found[2])
        else:
            at = (content.find(b"\n", at) + 1) or len(content)
    if damaged < len(content):
        yield damaged, len(content), None, content[damaged:]


def damaged_ranges(archives: DataFrame) -> DataFrame:
    """The byte ranges (id, start, length) of ARC files, rows of (id, content), that hold no readable record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (number, start, end - start)
                for number, content in zip(batch["id"].to_pylist(), batch["content"], strict=True)
                for start, end, fields, _ in arc_ranges(content.as_py() or b"")
                if fields is None
            ]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["id", "start", "length"])

    return archives.select("id", "content").mapInArrow(run, "id long, start long, length long")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its empty line, if the block has one, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at + len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    return (block[: min(ends)], block[min(ends) :]) if ends else (block, b"")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as rows of (id, content), with WARC times and digests.

    `part` counts a file's records from 0. A null or unreadable file has no records; what is damaged
    in a file is passed over, and `damaged_ranges` lists it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, content in zip(batch["id"].to_pylist(), batch["content"], strict=True):
                readable = ((fields, block) for _, _, fields, block in arc_ranges(content.as_py() or b"") if fields is not None)
                for part, (fields, block) in enumerate(readable):
                    http, payload = split_http(block)
                    stamp = fields.get("Archive-date", "").ljust(14, "0")
                    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
                    digests = sha1_base32(payload), hashlib.md5(payload).hexdigest()
                    rows.append((number, part, fields["URL"], fields.get("IP-address"), date, fields.get("Content-type"), http, payload, len(payload), *digests))
            kinds = [pa.int64(), pa.int32(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.int64(), pa.string(), pa.string()]
            names = [field.split()[0] for field in ARC_RECORD.split(", ")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    return archives.select("id", "content").mapInArrow(run, ARC_RECORD)


def urn(number: str, part: str) -> Column:
    return F.concat(F.lit("<urn:arc:"), F.col(number), F.lit(":"), F.col(part), F.lit(">"))


def write(records: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes parsed records as gzipped WARC files.

    Of records with equal payloads the one with the largest id is a response, or a resource if it
    came without an HTTP header; the others refer to it. Payloads are equal if their length, SHA-1
    and MD5 are. Their groups are summed up from digests alone; only then are payloads joined.
    """
    same = ["payload_digest", "check", "payload_bytes"]
    first = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(*same).agg(F.max(F.struct("id", "part")).alias("first"))
    rows = records.join(first, same, "left").withColumns({"first_id": F.col("first.id"), "first_part": F.col("first.part")})
    revisit = F.col("first").isNotNull() & (F.struct("id", "part") != F.col("first"))
    has_http = F.octet_length("http") > 0
    kind = F.when(revisit, "revisit").when(has_http, "response").otherwise("resource")
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    header = F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", urn("id", "part")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("target_uri")),
        F.coalesce(field("WARC-IP-Address", F.col("ip")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(field("WARC-Refers-To", urn("first_id", "first_part")), field("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(F.lit("")),
        field("Content-Type", F.when(has_http, F.lit("application/http; msgtype=response")).otherwise(F.coalesce("media_type", F.lit("application/octet-stream")))),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
    )
    # A string column holds any bytes; the text writer puts them out as they are.
    rows.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.options(
        lineSep=END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC file, by declared lengths."""
    at = 0
    while (stop := content.find(END.encode(), at)) >= 0:
        lines = content[at:stop].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        start = stop + len(END)
        at = start + int(fields["Content-Length"])
        yield fields, content[start:at]
        at += len(END)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder of gzipped WARC files; a revisit has the digest and length of what it refers to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in WARC_RECORD.split(", ")]
        kinds = [pa.int64(), pa.int32(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.int64(), pa.binary()]
        number = lambda value: [int(x) for x in value.strip("<>").split(":")[2:]]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(zlib.decompress(content.as_py(), wbits=31)):
                    refers = fields.get("WARC-Refers-To")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    payload = None if refers else split_http(block)[1]
                    if payload is not None and sha1_base32(payload) != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append((
                        *number(fields["WARC-Record-ID"]), fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"],
                        int(fields["X-Payload-Length"]), digest, number(refers)[0] if refers else None, payload,
                    ))
                columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, WARC_RECORD)


def convert(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Converts ARC files, rows of (id, content), into WARC files in a new folder and reads them back."""
    folder = folder or fs.run_folder(archives.sparkSession, "warc")
    write(parse(archives), folder)
    return read(archives.sparkSession, folder)
