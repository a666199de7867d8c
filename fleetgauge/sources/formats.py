"""Parse a single raw file into records within a Spark task.

This is the only ingestion step that Spark's built-in readers cannot handle. They keep only the
first object of `{..}{..}`, return partial data from a corrupt archive, bind CSV columns by position
rather than by each file's header, and require one format per directory. Values remain strings
here; type casting and all downstream processing are left to Spark.

Files are streamed, once per pass, so memory usage scales with the longest record or line rather
than with file size. Only JSON arrays of up to a few megabytes are parsed entirely in memory.
"""

import codecs
import csv
import gzip
import io
import json
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import chain, repeat
from typing import Any, BinaryIO, NamedTuple

_BLANK = " \t\r\n"
_BLANKS = re.compile(f"[{_BLANK}]*")
_ARRAY_START = re.compile(rf"[{_BLANK}]*\[[{_BLANK}]*\{{".encode())
_BAD_JSON = (ValueError, RecursionError)
_BAD_GZIP = (gzip.BadGzipFile, EOFError, zlib.error)

_CHUNK = 1 << 20
_SMALL_ARRAY_CHUNKS = 10
_LONGEST_CSV_CELL = (1 << 31) - 1

# A truncated token fails to parse, or appears to end, within this many characters of the buffer end.
_LONGEST_TOKEN = 16

# The csv module treats a carriage return without a line feed as a malformed row. Mask it with a
# surrogate, which cannot occur in valid UTF-8.
_LONE_RETURN = re.compile(r"\r(?!\n)")
_HIDDEN_RETURN = "\ud800"

Opener = Callable[[], BinaryIO]
"""A callable that opens a new binary stream at the start of the content."""

Entries = Iterator[dict[str, Any] | None]
"""A file's records in order, with None for each skipped line."""


class ParseResult(NamedTuple):
    """The result of parsing a file. `status` is `ok`, `empty`, `bad_gzip` or `no_records`."""

    status: str
    format: str | None = None
    entries: Entries = iter(())


class _RawJson(str):
    """A JSON fragment, such as a number, that is preserved verbatim."""

    __slots__ = ()


def json_text(value: Any) -> str:
    """Serialize a parsed value as single-line JSON.

    The output is built in reverse with an explicit stack, so nesting cannot hit the recursion limit.
    """
    fragments, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, _RawJson):
            fragments.append(item)
        elif item and isinstance(item, dict):
            fragments.append("}")
            for position, (name, member) in enumerate(item.items()):
                stack += (
                    _RawJson(("," if position else "{") + json.dumps(name) + ":"),
                    member,
                )
        elif item and isinstance(item, list):
            fragments.append("]")
            for position, member in enumerate(item):
                stack += _RawJson("," if position else "["), member
        else:
            fragments.append(json.dumps(item))
    return "".join(reversed(fragments))


def decompress_content(path: str, open_raw: Opener) -> Opener | None:
    """Return an opener for the decompressed content, or None if full gzip validation fails."""
    if not path.endswith(".gz"):
        return open_raw
    try:
        with open_raw() as archive, gzip.open(archive) as stream:
            first_chunk = stream.read(_CHUNK)
            if len(first_chunk) < _CHUNK:
                return partial(io.BytesIO, first_chunk)
            while stream.read(_CHUNK):
                pass
    except _BAD_GZIP:
        return None
    return lambda: gzip.open(open_raw())


def compute_text_stats(plain: Opener) -> dict[str, int | bool]:
    """Return the content's size (`plain_bytes`), `valid_utf8` flag and count of non-blank `lines`."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    size = 0
    is_valid = True
    line_count = 0
    partial_line = b""
    with plain() as stream:
        for chunk in chain(iter(partial(stream.read, _CHUNK), b""), [b""]):
            try:
                decoder.decode(chunk, final=not chunk)
            except UnicodeDecodeError:
                is_valid = False
            *lines, partial_line = (
                partial_line[:1] + chunk.translate(None, b" \t\r")
            ).split(b"\n")
            size, line_count = size + len(chunk), line_count + sum(map(bool, lines))
    return {
        "plain_bytes": size,
        "valid_utf8": is_valid,
        "lines": line_count + bool(partial_line),
    }


def parse_file(path: str, open_raw: Opener, formats: Sequence[str]) -> ParseResult:
    """Parse a file using the first of `formats` that yields a record."""
    with open_raw() as stream:
        if not stream.read(1):
            return ParseResult("empty")
    if not (plain := decompress_content(path, open_raw)):
        return ParseResult("bad_gzip")
    skipped = 0
    for name in formats:
        # Single-line content is ambiguous, so it is parsed as JSON Lines only on explicit request.
        if name == "jsonl" and len(formats) > 1 and not _has_multiple_lines(plain):
            continue
        entries, skipped = _READERS[name](plain), 0
        for entry in entries:
            if entry is not None:
                return ParseResult(
                    "ok", name, chain(repeat(None, skipped), [entry], entries)
                )
            skipped += 1
    return ParseResult("no_records", None, repeat(None, skipped))


def parse_json_object(line: str, decoder: json.JSONDecoder) -> dict[str, Any] | None:
    """Parse `line` as exactly one JSON object, ignoring whitespace. Return None on failure."""
    text = line.strip(_BLANK)
    try:
        value, end = decoder.raw_decode(text) if text.startswith("{") else (None, 0)
    except _BAD_JSON:
        return None
    return value if end == len(text) else None


def make_raw_number_decoder() -> json.JSONDecoder:
    """Create a decoder that preserves the original text of numbers."""
    return json.JSONDecoder(
        parse_float=_RawJson, parse_int=_RawJson, parse_constant=_RawJson
    )


class _JsonStream:
    """An incremental JSON reader whose buffer grows only when a value does not fit."""

    def __init__(self, stream: BinaryIO):
        self._source = io.TextIOWrapper(stream, "utf-8", "replace", newline="")
        self._decoder = make_raw_number_decoder()
        self._text = ""
        self._at = 0

    def peek(self) -> str:
        """Skip whitespace and return the next character, or an empty string at EOF."""
        while True:
            self._at = _BLANKS.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._widen():
                return self._text[self._at : self._at + 1]

    def take(self, delimiter: str) -> bool:
        """Consume `delimiter` if it is the next character, and return whether it matched."""
        matched = self.peek() == delimiter
        self._at += matched
        return matched

    def value(self) -> Any:
        """Read the next value, or raise one of `_BAD_JSON`."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                in_string = error.msg.startswith("Unterminated string")
                if not ((in_string or self._is_near_end(error.pos)) and self._widen()):
                    raise
            else:
                if not (self._is_near_end(end) and self._widen()):
                    self._at = end
                    return value

    def _is_near_end(self, position: int) -> bool:
        return len(self._text) - position <= _LONGEST_TOKEN

    def _widen(self) -> bool:
        if chunk := self._source.read(max(_CHUNK, len(self._text) - self._at)):
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)


def _has_multiple_lines(plain: Opener) -> bool:
    """Return whether the content has at least two non-blank lines."""
    buffer = b""
    with plain() as stream:
        while chunk := stream.read(_CHUNK):
            buffer = (
                buffer[:1] + buffer[-1:] + chunk.translate(None, b" \t\r")
            ).lstrip(b"\n")
            if b"\n" in buffer.rstrip(b"\n"):
                return True
    return False


def _read_concatenated_json(plain: Opener) -> Entries:
    """Yield the objects among concatenated JSON values, stopping at the first invalid value."""
    with plain() as stream, suppress(*_BAD_JSON):
        reader = _JsonStream(stream)
        while reader.peek():
            if isinstance(value := reader.value(), dict):
                yield value


def _read_json_array(plain: Opener) -> Entries:
    """Yield objects only if the entire array is valid. Large arrays need a validation pass first."""
    if (elements := _parse_small_array(plain)) is None:
        try:
            deque(_iter_array_elements(plain), maxlen=0)
        except _BAD_JSON:
            return
        elements = _iter_array_elements(plain)
    yield from (value for value in elements if isinstance(value, dict))


def _parse_small_array(plain: Opener) -> list[Any] | None:
    """Parse an array in memory. Return None unless it is small, valid and starts with an object."""
    max_bytes = _SMALL_ARRAY_CHUNKS * _CHUNK
    with plain() as stream:
        content = stream.read(_CHUNK)
        if not _ARRAY_START.match(content):
            return None
        content += stream.read(max_bytes + 1 - len(content))
    if len(content) > max_bytes:
        return None
    try:
        return make_raw_number_decoder().decode(content.decode(errors="replace"))
    except _BAD_JSON:
        return None


def _iter_array_elements(plain: Opener) -> Iterator[Any]:
    with plain() as stream:
        reader = _JsonStream(stream)
        if not (reader.take("[") and reader.peek() == "{"):
            raise ValueError("Not an array that starts with an object")
        yield reader.value()
        while reader.take(","):
            yield reader.value()
        if not reader.take("]") or reader.peek():
            raise ValueError("The array is not closed, or something follows it")


def _read_jsonl(plain: Opener) -> Entries:
    decoder = make_raw_number_decoder()
    with plain() as stream:
        for line in stream:
            if line.strip(_BLANK.encode()):
                yield parse_json_object(line.decode(errors="replace"), decoder)


def _read_csv(plain: Opener) -> Entries:
    """Yield records only if the entire CSV is valid, as checked by a first streaming pass."""
    try:
        max_columns = max(map(len, _iter_csv_rows(plain)), default=0)
    except (UnicodeDecodeError, csv.Error):
        return
    rows = _iter_csv_rows(plain)
    header = next(rows, [])
    if max_columns > len(header):
        return
    column_indexes = {}
    for index, name in enumerate(header):
        column_indexes.setdefault(name, index)
    for row in rows:
        row += [""] * (len(header) - len(row))
        yield {name: row[index] or None for name, index in column_indexes.items()}


def _iter_csv_rows(plain: Opener) -> Iterator[list[str]]:
    csv.field_size_limit(_LONGEST_CSV_CELL)
    with plain() as stream:
        lines = map(
            bytes.decode,
            chain([stream.readline().removeprefix(codecs.BOM_UTF8)], stream),
        )
        masked_lines = (_LONE_RETURN.sub(_HIDDEN_RETURN, line) for line in lines)
        for row in csv.reader(masked_lines, strict=True):
            row = [cell.replace(_HIDDEN_RETURN, "\r") for cell in row]
            if not _is_blank_line(row):
                yield row


def _is_blank_line(row: list[str]) -> bool:
    """Return whether a row is blank. A single empty cell must have been quoted, so it is data."""
    return not row or (len(row) == 1 and row[0] != "" and not row[0].strip(_BLANK))


# Listed in detection order. Arrays come first; otherwise an array with one object per line would
# be detected as JSON Lines and lose all but its last element.
_READERS = {
    "json_array": _read_json_array,
    "jsonl": _read_jsonl,
    "concatenated_json": _read_concatenated_json,
    "csv": _read_csv,
}
FORMATS = tuple(_READERS)
