"""Derive metadata and plain-text records from WARC response records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from dwellscope.llm.web.payloads import ParsedPage, parse_payload
from dwellscope.llm.web.warc import (
    RECORD_END,
    Message,
    is_digest_mismatch,
    digest,
    format_record,
)

_RECORDS_PER_BATCH = 128


class DerivedRecord(NamedTuple):
    """An output row of ``derive_records``."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    block_digest: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def derive_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive a metadata and a conversion record for each response in the binary ``record`` column.

    Both reference the response in ``WARC-Refers-To`` and include its URI, date and digests. The
    metadata is JSON containing all the response's WARC and HTTP headers, its title, its links and
    the ID of the conversion record, which holds the full plain text. IDs are deterministic, so
    reruns and duplicate responses produce identical records.

    Other record types are skipped. Non-text payloads produce only metadata, and an empty page
    produces empty text. ``problem`` reports a ``digest mismatch`` or an ``unreadable payload``.
    A null or truncated record produces one row flagged ``malformed record`` that is otherwise null.
    Columns in ``keep`` are passed through unless their names collide with an output column.
    """
    keep = [name for name in keep if name.lower() not in DerivedRecord._fields]
    source = records.select(*keep, col("record").cast("binary"))
    derived_fields = [
        StructField(name, StringType()) for name in DerivedRecord._fields[:-1]
    ]
    schema = StructType(
        [*source.schema[:-1], *derived_fields, StructField("record", BinaryType())]
    )
    return source.mapInArrow(_derive_batches, schema)


def _derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            records = batch["record"].slice(start, _RECORDS_PER_BATCH).to_pylist()
            rows = [
                (i, *row)
                for i, record in enumerate(records, start)
                for row in derive_from_record(record)
            ]
            if rows:
                source_indices, *string_columns, derived_records = zip(
                    *rows, strict=True
                )
                passthrough = batch.drop_columns("record")
                columns = [
                    column.take(pa.array(source_indices))
                    for column in passthrough.columns
                ]
                columns += [pa.array(values, pa.string()) for values in string_columns]
                names = [*passthrough.column_names, *DerivedRecord._fields]
                yield pa.record_batch(
                    [*columns, pa.array(derived_records, pa.binary())], names
                )


def derive_from_record(record: bytes | None) -> list[DerivedRecord]:
    """Return the derived rows for a single WARC record."""
    warc = Message.parse(record or b"")
    warc_headers = warc.by_lower_name()
    length = warc_headers.get("content-length", "")
    has_valid_header = (
        warc.first_line.startswith("WARC/") and length.isdecimal() and len(length) < 20
    )
    if not has_valid_header or len(warc.body) not in (
        int(length),
        int(length) + len(RECORD_END),
    ):
        return [DerivedRecord(problem="malformed record")]
    if warc_headers.get("warc-type") != "response":
        return []

    block, problem = warc.body[: int(length)], None
    is_http = block.startswith(b"HTTP/")
    fallback_headers = {"Content-Type": warc_headers.get("content-type", "")}
    http = Message.parse(block) if is_http else Message("", fallback_headers, block)
    for name, data in (
        ("warc-block-digest", block),
        ("warc-payload-digest", http.body),
    ):
        problem = (
            "digest mismatch"
            if is_digest_mismatch(warc_headers.get(name), data)
            else problem
        )
        warc_headers[name] = warc_headers.get(name) or digest(data)
    try:
        page = parse_payload(http.body, http.by_lower_name())
    except ValueError:
        page, problem = None, "unreadable payload"

    texts = [page.text.encode(errors="replace")] if page else []
    conversions = [
        _build_derived_record("conversion", "text/plain", text, warc_headers, problem)
        for text in texts
    ]
    metadata_json = _build_metadata_json(warc, http, page, conversions)
    return [
        _build_derived_record(
            "metadata", "application/json", metadata_json, warc_headers, problem
        ),
        *conversions,
    ]


def _build_metadata_json(
    warc: Message,
    http: Message,
    page: ParsedPage | None,
    conversions: list[DerivedRecord],
) -> bytes:
    response = {"Status-Line": http.first_line, "Headers": http.fields}
    response["Entity-Length"] = len(http.body)
    if page:
        response["HTML-Metadata"] = {"Title": page.title, "Links": page.links}
    envelope = {
        "WARC-Header-Metadata": warc.fields,
        "Payload-Metadata": {"HTTP-Response-Metadata": response},
        "Conversions": [conversion.record_id for conversion in conversions],
    }
    return json.dumps({"Envelope": envelope}).encode()


def _build_derived_record(
    warc_type: str,
    media_type: str,
    block: bytes,
    warc_headers: dict[str, str],
    problem: str | None,
) -> DerivedRecord:
    """Build a record that references the source response described by ``warc_headers``."""
    refers_to = warc_headers.get("warc-record-id")
    date = warc_headers.get("warc-date")
    uri = warc_headers.get("warc-target-uri", "").strip("<>") or None
    record_key = (
        f"{warc_type} {refers_to} {uri} {date} {warc_headers['warc-block-digest']}"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Block-Digest": digest(block),
        "Source-Block-Digest": warc_headers["warc-block-digest"],
        "Source-Payload-Digest": warc_headers["warc-payload-digest"],
    }
    record = format_record(
        fields | {"Content-Type": f"{media_type}; charset=utf-8"}, block
    )
    return DerivedRecord(*fields.values(), problem, record)
