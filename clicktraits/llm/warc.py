"""Convert ARC archives to WARC 1.1, deduplicating payloads with revisit records, and read WARC archives.

Payloads are never shuffled. The first pass indexes the captures, and Spark uses that index to find the original
capture of each payload. The second pass converts each ARC file to a WARC file, given only that file's revisits.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktraits.functions.sql import listed
from clicktraits.llm.arc import (
    ArcRecord,
    CorruptArchiveError,
    read_in_chunks,
    read_records,
    split_http,
    open_decompressed,
)
from clicktraits.llm.task_files import (
    create_file,
    list_files,
    prepare_output_folder,
    open_file,
)
from clicktraits.operators.joins import lookup_join
from clicktraits.sources import files
from clicktraits.sources.scratch import materialize
from clicktraits.sources.tables import write_table

MANIFEST = "manifest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "file STRING, record_id STRING, record_type STRING, url STRING, date STRING, http_headers STRING, "
    "payload_digest STRING, payload_bytes BIGINT"
)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
_URL_UNSAFE_CHARS = re.compile(r"[\x00-\x20\x7f]")


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(path: str, offset: int) -> str:
    """Build a deterministic record id from the file path and offset, so it is stable across retries and reruns."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{path}#{offset}').urn}>"


def _record_type(record: ArcRecord, http_headers: bytes) -> str:
    if record.describes_file:
        return "metadata"
    return "response" if http_headers or record.url.startswith("dns:") else "resource"


def _escape_target_uri(url: str) -> str:
    return _URL_UNSAFE_CHARS.sub(lambda match: quote(match[0]), url)


def _serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in all_fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _convert_record(
    path: str, record: ArcRecord, original: dict | None
) -> Iterator[bytes]:
    """Convert an ARC record to serialized WARC. The ARC file header is kept, preceded by a new ``warcinfo`` record."""
    if record.describes_file:
        info_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(path, ~record.offset),
            "WARC-Date": record.date,
        }
        info_body = f"format: WARC File Format 1.1\r\ndescription: {path}, converted from ARC {record.version}\r\n"
        yield _serialize_record(
            {**info_fields, "Content-Type": "application/warc-fields"},
            info_body.encode(),
        )

    http_headers, payload = split_http(record.content)
    fields = {
        "WARC-Type": "revisit" if original else _record_type(record, http_headers),
        "WARC-Record-ID": _record_id(path, record.offset),
        "WARC-Date": record.date,
        "WARC-Target-URI": _escape_target_uri(record.url),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http; msgtype=response" if http_headers else record.mime
        ),
    }
    if record.ip not in ("0.0.0.0", "0", "-"):
        fields["WARC-IP-Address"] = record.ip
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    yield _serialize_record(fields, http_headers if original else record.content)


def _read_arc_records(uri: str, errors: list[str] | None) -> Iterator[ArcRecord]:
    """Yield a file's records, stopping at any corruption. Append the error to ``errors``, or raise if that is None."""
    try:
        with open_file(uri) as source:
            yield from read_records(source)
    except CorruptArchiveError as error:
        if errors is None:
            raise CorruptArchiveError(f"{uri} is damaged {error}") from error
        errors.append(str(error))


def _scan_files(
    files_df: DataFrame, read_rows: Callable[[str], Iterable[dict]], schema: str
) -> DataFrame:
    """Read each listed file with ``read_rows``, passing the rows to Spark in batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            for row in read_rows(uri):
                buffer.append(row)
                buffer_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files_df.mapInArrow(scan, schema)


def _index_captures(files_df: DataFrame, root: str, strict: bool) -> DataFrame:
    def read_captures(uri: str) -> Iterator[dict]:
        for record in _read_arc_records(uri, None if strict else []):
            http_headers, payload = split_http(record.content)
            yield {
                "file": uri,
                "offset": record.offset,
                "record_id": _record_id(_relative_path(root, uri), record.offset),
                "record_type": _record_type(record, http_headers),
                "url": _escape_target_uri(record.url),
                "date": record.date,
                "http_headers": http_headers.decode("latin-1"),
                "payload_digest": digest(payload),
                "payload_bytes": len(payload),
            }

    return _scan_files(files_df, read_captures, f"{_RECORD_SCHEMA}, offset BIGINT")


def _relative_path(root: str, uri: str) -> str:
    """Return ``uri`` relative to the folder ``root``. Their prefixes may differ only in the slashes after the scheme."""
    root_path, file_path = (
        location.partition(":")[2].strip("/") for location in (root, uri)
    )
    return file_path.removeprefix(root_path).lstrip("/")


def convert_arc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    original_by: Sequence[str] = ("date",),
    min_revisit_bytes: int = 0,
    strict: bool = True,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ``*.arc`` and ``*.arc.gz`` file to a gzipped WARC file in a new folder, and return the manifest.

    HTTP and DNS captures become ``response`` records, and other captures become ``resource`` records. Responses with
    the same payload of at least ``min_revisit_bytes`` (including empty payloads by default) are deduplicated: the
    first is kept and the rest, including exact duplicate records, become ``revisit`` records. They are ordered by the
    SQL expressions ``original_by`` over ``url``, ``date`` and ``http_headers``, nulls first, with ties broken by file
    and offset. A folder with no archives produces no WARC files.

    A corrupt file raises an error. If ``strict`` is false, it is instead converted up to the point of corruption, and
    the error is recorded in the manifest's ``damage`` column.
    """
    root = files.to_uri(spark, arc_folder)
    output_root = prepare_output_folder(spark, warc_folder)
    files_df = list_files(spark, arc_folder, "*.{arc,arc.gz}")
    is_eligible = f"record_type = 'response' AND payload_bytes >= {min_revisit_bytes}"
    responses_df = _index_captures(files_df, root, strict).where(is_eligible)
    capture_fields = f"struct({listed([*original_by, 'file', 'offset'])}) AS rank, record_id, url, date"
    captures_df = materialize(
        responses_df.selectExpr(
            "payload_digest", "file", "offset", f"struct({capture_fields}) AS capture"
        )
    )
    digests_df = captures_df.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    )
    originals_df = materialize(digests_df.where("copies > 1"))
    duplicates_df = lookup_join(
        captures_df, originals_df, ["payload_digest"], ["file", "offset"], how="inner"
    )
    revisits_df = (
        duplicates_df.where("capture != original")
        .select("file", "offset", "original.*")
        .drop("rank")
    )

    def convert_file(key: tuple, file_revisits: pa.Table) -> pa.Table:
        uri, errors, num_records = key[0].as_py(), [], 0
        originals_by_offset = {
            row["offset"]: row for row in file_revisits.drop_null().to_pylist()
        }
        source_path = _relative_path(root, uri)
        with create_file(files.join(output_root, f"{source_path}.warc.gz")) as stream:
            for record in _read_arc_records(uri, errors):
                for serialized in _convert_record(
                    source_path, record, originals_by_offset.get(record.offset)
                ):
                    compressor = zlib.compressobj(
                        compression_level, wbits=16 + zlib.MAX_WBITS
                    )
                    stream.write(compressor.compress(serialized) + compressor.flush())
                    num_records += 1
        stats = {
            "file": [f"{source_path}.warc.gz"],
            "records": [num_records],
            "revisits": [len(originals_by_offset)],
        }
        return pa.table({**stats, "damage": pa.array(errors or [None], pa.string())})

    # Each file has few rows but is expensive to convert, so set the partition count by file count, not data size.
    tasks_df = revisits_df.unionByName(files_df, allowMissingColumns=True).repartition(
        max(1, files_df.count()), "file"
    )
    stats_df = tasks_df.groupBy("file").applyInArrow(
        convert_file, "file STRING, records BIGINT, revisits BIGINT, damage STRING"
    )
    return write_table(stats_df, warc_folder, MANIFEST, overwrite=False)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line, keyed by lower-case name. Indented lines are continuations."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip():
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.lstrip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.lstrip()
    return fields


def _read_warc_rows(uri: str) -> Iterator[dict]:
    with open_file(uri) as source:
        stream = open_decompressed(source)
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(
                    f"{uri} holds something other than a WARC record"
                )
            fields = _read_header_fields(stream)
            if not (
                fields.keys() >= _MANDATORY_FIELDS
                and fields["content-length"].isdecimal()
            ):
                raise CorruptArchiveError(
                    f"{uri} has a record without an id, type, date or valid length"
                )
            block = read_in_chunks(stream, length := int(fields["content-length"]))
            if len(block) < length:
                raise CorruptArchiveError(f"{uri} ends within a record")
            is_http = fields.get("content-type", "").startswith("application/http")
            http_headers, payload = split_http(block) if is_http else (b"", block)
            yield {
                "file": uri,
                "record_id": fields["warc-record-id"],
                "record_type": (record_type := fields["warc-type"]),
                "url": fields.get("warc-target-uri"),
                "date": fields["warc-date"],
                "http_headers": http_headers.decode("latin-1"),
                "payload_digest": (
                    fields.get("warc-payload-digest")
                    if record_type == "revisit"
                    else digest(payload)
                ),
                "payload_bytes": len(payload),
                "refers_to": fields.get("warc-refers-to"),
                "payload": payload,
            }


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records from the ``*.warc`` and ``*.warc.gz`` files under ``folder``, optionally with their ``payload``.

    The digest is computed from the stored payload. Revisit records store no payload, so they use their declared
    digest, and ``refers_to`` holds the ``record_id`` of the record that contains the payload.
    """
    schema = f"{_RECORD_SCHEMA}, refers_to STRING" + (
        ", payload BINARY" if payloads else ""
    )
    return _scan_files(
        list_files(spark, folder, "*.{warc,warc.gz}"), _read_warc_rows, schema
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to, or null for other records."""
    materialized_df = materialize(records)
    originals_df = materialized_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    resolved_df = lookup_join(
        materialized_df.where("refers_to IS NOT NULL"),
        originals_df,
        ["refers_to"],
        ["record_id"],
    )
    return materialized_df.where("refers_to IS NULL").unionByName(
        resolved_df, allowMissingColumns=True
    )
