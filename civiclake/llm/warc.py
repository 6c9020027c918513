"""Derived WARC records: for each response one metadata and one plain-text conversion record.

Both refer to the response they were made from and keep its target, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<(?:!--|/?([a-z][a-z0-9]*)|[/!]?)", re.I)
_CLOSING = re.compile(r"</(script|style|noscript|template)\s*>", re.I)
_TITLE, _TITLE_END = re.compile(r"<title\b", re.I), re.compile(r"</title\s*>", re.I)
_BREAKS = set("p div br hr h1 h2 h3 h4 h5 h6 li ul ol tr table article section nav header footer main blockquote pre body".split())
_BLANKS, _LINES = re.compile(r"[^\S\n]+"), re.compile(r" ?\n[ \n]*")

RECORD = "record_id string, record_type string, refers_to string, target_uri string, block_digest string, source_digest string, content_length long, record string"


def plain_text(page: str) -> str:
    """A page's visible text, one line for each block; entities are resolved last, so they can't form tags.

    The page is read once from left to right. Markup that is never closed stays as text.
    """
    closings: dict[str, list[tuple[int, int]]] = {}
    for m in _CLOSING.finditer(page):
        closings.setdefault(m[1].lower(), []).append(m.span())
    for spans in closings.values():
        spans.reverse()  # the next one is last
    parts, head, at, comment_end = [], None, 0, page.find("-->")
    while m := _TAG.search(page, at):
        parts.append(page[at : m.start()])
        name, opening = (m[1] or "").lower(), page[m.start() + 1 : m.start() + 2] != "/"
        if m[0] == "<!--":
            if -1 < comment_end < m.end():
                comment_end = page.find("-->", m.end())
            if comment_end > -1:
                at = comment_end + 3
                continue
        spans = closings.get(name, []) if opening else []
        while spans and spans[-1][0] < m.end():
            spans.pop()
        if spans:
            at = spans[-1][1]
            continue
        end = page.find(">", m.end())
        if end < 0:
            at = m.start()
            break
        if not m[1] and m[0] != "<!" and m[0] != "<!--":  # a sign, not a tag
            parts.append(m[0])
            at = m.end()
            continue
        if name == "head":
            if opening and head is None:
                head = len(parts)
            elif not opening and head is not None:
                del parts[head:]
                head = None
        elif name in _BREAKS:
            parts.append("\n")
        at = end + 1
    text = "".join(parts) + page[at:]
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def page_title(page: str) -> str:
    """The text of the first title; none if it isn't closed."""
    start = _TITLE.search(page)
    begin = page.find(">", start.end()) if start else -1
    end = _TITLE_END.search(page, begin) if begin > -1 else None
    return html.unescape(page[begin + 1 : end.start()]) if end else ""


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _clean(value: str | None) -> str:
    """A header value on one line."""
    return " ".join((value or "").split())


def _record(kind: str, source: dict, source_digest: str, media: str, block: bytes) -> dict:
    known_by = source["record_id"] or " ".join(map(_clean, (source["target_uri"], source["date"], source_digest)))
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{known_by} {kind}')}>"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": own,
        "WARC-Refers-To": _clean(source["record_id"]),
        "WARC-Target-URI": _clean(source["target_uri"]),
        "WARC-Date": _clean(source["date"]),
        "WARC-Block-Digest": digest(block),
        "Content-Type": media,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return {
        "record_id": own,
        "record_type": kind,
        "refers_to": source["record_id"],
        "target_uri": source["target_uri"],
        "block_digest": headers["WARC-Block-Digest"],
        "source_digest": source_digest,
        "content_length": len(block),
        "record": f"WARC/1.1\r\n{head}\r\n{block.decode()}\r\n\r\n",
    }


def derive(response: dict) -> list[dict]:
    """The metadata record and the conversion record of one response."""
    page = response["payload"] or ""
    source_digest = response["payload_digest"] or digest(page.encode())
    text = _record("conversion", response, source_digest, "text/plain; charset=utf-8", plain_text(page).encode())
    fields = {f"source-{k.lower()}": v for k, v in sorted((response["headers"] or {}).items())} | {
        "source-payload-digest": source_digest,
        "title": page_title(page),
        "conversion": text["record_id"],
        "conversion-block-digest": text["block_digest"],
    }
    block = "".join(f"{_clean(k)}: {_clean(v)}\r\n" for k, v in fields.items() if _clean(v))
    return [_record("metadata", response, source_digest, "application/warc-fields", block.encode()), text]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows per response: its metadata and conversion records, whole and by their main headers.

    `responses` has record_id, target_uri, date, payload_digest, payload (text) and headers (a map
    of HTTP headers); any may be null. A null payload counts as empty and gives an empty text.
    Record ids follow from the response's, or from its target, date and digest if it has none, so a
    repeated run or row gives the same ids.
    """
    columns = ["record_id", "target_uri", "date", "payload_digest", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200).to_pylist()
                for row in rows:
                    row["headers"] = dict(row["headers"] or [])
                yield pa.RecordBatch.from_pylist([x for row in rows for x in derive(row)], pa_schema)

    pa_schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in RECORD.split(", ")])
    return responses.select(*(F.col(c).cast("string") for c in columns), F.col("headers").cast("map<string,string>")).mapInArrow(run, RECORD)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes the records as gzip-compressed WARC files, one for each partition."""
    body = F.expr("substring(record, 1, length(record) - 1)")  # the writer ends each row with a line feed
    records.select(body.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)
