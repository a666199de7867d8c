"""Tests for parsing files into records. Malformed inputs are synthetic and corrupted on purpose."""

import gzip
import io
import json
import tracemalloc
from collections import namedtuple
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.sources import formats
from fleetgauge.sources.formats import (
    FORMATS,
    json_text,
    compute_text_stats,
    parse_file,
    decompress_content,
)

A, B, C = (b'{"id": "%s"}' % letter for letter in (b"A", b"B", b"C"))

# Each case is (content, detected format, parsed ids, skipped line count).
FILE_FORMAT_CASES = [
    (A + b"\n" + B + b"\r\n" + C, "jsonl", "ABC", 0),
    (A + b"\n \nbroken\n7\n" + B + b",\n" + C, "jsonl", "AC", 3),
    (A + B + b"\n" + C, "jsonl", "C", 1),
    (A + b"\n", "concatenated_json", "A", 0),
    (A + B + b" " + C, "concatenated_json", "ABC", 0),
    (A + B + b"\n" + B + C, "concatenated_json", "ABBC", 0),
    (A + b'{"id": "}{"}', "concatenated_json", "A}{", 0),
    (A + b" 7 [] " + B + b'{"id": ', "concatenated_json", "AB", 0),
    (A + b" junk " + B, "concatenated_json", "A", 0),
    (b'{"id": "\xff"}', "concatenated_json", "�", 0),
    (b'{"id": "A", "id": "B"}', "concatenated_json", "B", 0),
    (b"[\n" + A + b",\n7,\n" + C + b"\n]", "json_array", "AC", 0),
    (b"n,id\n1,A\n\n \r\n2,B", "csv", "AB", 0),
    (b'\xef\xbb\xbf"id","n"\r\n"A,""\n",1\r\nB\\\r\n', "csv", 'A,"\nB\\', 0),
    (b"id,id\nA,B\n", "csv", "A", 0),
    (b"id\nA\rB\n", "csv", "A\rB", 0),
    (b"id\n" + b"A" * 200_000, "csv", "A" * 200_000, 0),
]

Outcome = namedtuple("Outcome", "status format records skipped")


@pytest.fixture(scope="module", params=[3, 1 << 14], autouse=True)
def chunk_size(request):
    """Also run every test with a chunk size small enough to split tokens across chunks."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(formats, "_CHUNK", request.param)
        yield


def read(path, content, format_names) -> Outcome:
    status, format_name, entries = parse_file(
        path, partial(io.BytesIO, content), format_names
    )
    entries = list(entries)
    return Outcome(
        status,
        format_name,
        [entry for entry in entries if entry is not None],
        entries.count(None),
    )


@pytest.mark.parametrize(
    ("content", "name", "ids", "skipped"),
    FILE_FORMAT_CASES,
    ids=range(len(FILE_FORMAT_CASES)),
)
def test_detects_file_format(content, name, ids, skipped):
    multi_member_gzip = gzip.compress(content[:5]) + gzip.compress(content[5:])
    for path, file_bytes in {"f.txt": content, "f.gz": multi_member_gzip}.items():
        parsed = read(path, file_bytes, FORMATS)
        assert (parsed.status, parsed.format, parsed.skipped) == ("ok", name, skipped)
        assert "".join(record["id"] for record in parsed.records) == ids


@pytest.mark.parametrize(
    ("path", "content", "status"),
    [
        ("empty.gz", b"", "empty"),
        ("plain.gz", A, "bad_gzip"),
        ("cut.gz", gzip.compress(A * 99)[:-4], "bad_gzip"),
        ("unmarked", gzip.compress(A), "no_records"),
        ("empty-array", b"[]", "no_records"),
        ("cut-array", b"[" + A + b"," + B, "no_records"),
        ("number-first", b"[7," + A + b"]", "no_records"),
        ("too-deep", b"[" * 200_000, "no_records"),
        ("too-deep-inside", b'[{"a":' * 200_000, "no_records"),
        ("header-only", b"id,n\n", "no_records"),
        ("long-row", b"id\nA\nB,1\n", "no_records"),
        ("open-quote", b'id\nA\n"B\n', "no_records"),
        ("invalid-csv", b"id\nA\n\xff\n", "no_records"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_empty_or_malformed_files_yield_no_records(path, content, status):
    assert read(path, content, FORMATS) == (status, None, [], 0)


@pytest.mark.parametrize(
    ("start", "between", "end"),
    [(b"", b"\n", b""), (b"", b"", b""), (b"[", b",", b"]"), (b"id\nx", b"\nx", b"")],
    ids=["jsonl", "concatenated_json", "json_array", "csv"],
)
def test_parses_large_file_in_bounded_memory(monkeypatch, start, between, end):
    monkeypatch.setattr(formats, "_CHUNK", 1 << 14)
    content = start + between.join([b'{"id": "%s"}' % (b"A" * 2_000)] * 5_000) + end
    open_archive = partial(io.BytesIO, gzip.compress(content))
    tracemalloc.start()
    try:
        record_count = sum(
            1 for _ in parse_file("large.gz", open_archive, FORMATS).entries
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 5_000
    assert peak_bytes < len(content) / 10


@pytest.mark.parametrize("chunk", [1, 2, 3, 100])
@pytest.mark.parametrize(
    ("content", "is_valid", "lines"),
    [
        (b"", True, 0),
        (b" \t\r\n\n ", True, 0),
        ("a b \r\n \n\v\n日本 🙂".encode(), True, 3),
        (b"a\xff\nb\n", False, 2),
        ("a\n日".encode()[:-1], False, 2),
    ],
)
def test_text_stats_are_independent_of_chunk_boundaries(
    monkeypatch, chunk, content, is_valid, lines
):
    monkeypatch.setattr(formats, "_CHUNK", chunk)
    expected = {"plain_bytes": len(content), "valid_utf8": is_valid, "lines": lines}
    assert compute_text_stats(partial(io.BytesIO, content)) == expected


def test_text_stats_use_bounded_memory_for_large_single_line_gzip(monkeypatch):
    monkeypatch.setattr(formats, "_CHUNK", 1 << 16)
    size = 100 << 20
    open_archive = partial(io.BytesIO, gzip.compress(b"x" * (size // 100)) * 100)
    tracemalloc.start()
    try:
        stats = compute_text_stats(decompress_content("large.gz", open_archive))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert stats == {"plain_bytes": size, "valid_utf8": True, "lines": 1}
    assert peak_bytes < size / 10


def test_small_array_is_parsed_with_one_decode_call(monkeypatch):
    calls = []
    raw_decode = json.JSONDecoder.raw_decode

    def spy_raw_decode(decoder, text, idx=0):
        calls.append(idx)
        return raw_decode(decoder, text, idx)

    monkeypatch.setattr(formats, "_CHUNK", 1 << 14)
    monkeypatch.setattr(json.JSONDecoder, "raw_decode", spy_raw_decode)
    parsed = read("f", b"[" + b",".join([A] * 5_000) + b"]", FORMATS)
    assert parsed == ("ok", "json_array", [{"id": "A"}] * 5_000, 0)
    assert len(calls) == 1


def test_explicit_format_disables_fallback():
    assert read("f", A, ["jsonl"]).records == [{"id": "A"}]
    assert read("f", A + B, ["jsonl"]).skipped == 1
    assert read("f", A, ["json_array"]).status == "no_records"


def test_deeply_nested_json_round_trips():
    text = '{"a":' + "[" * 900 + "{},[],1e3" + "]" * 900 + "}"
    (record,) = read("f", text.encode(), FORMATS).records
    assert json_text(record) == text


def test_csv_record_includes_all_header_columns():
    records = read("f", b'a,b\n1\n,2\n""\n', ["csv"]).records
    assert records == [
        {"a": "1", "b": None},
        {"a": None, "b": "2"},
        {"a": None, "b": None},
    ]


_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text()
)
_OBJECTS = st.dictionaries(
    st.text(), _SCALARS | st.lists(_SCALARS, max_size=2), max_size=4
)


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(_OBJECTS, min_size=1, max_size=4),
    st.sampled_from(["", " ", "\n", "\r\n", ","]),
)
def test_json_objects_round_trip_with_any_framing(objects, delimiter):
    text = delimiter.join(json.dumps(obj, ensure_ascii=False) for obj in objects)
    parsed = read("f", (f"[{text}]" if delimiter == "," else text).encode(), FORMATS)
    assert [json.loads(json_text(record)) for record in parsed.records] == objects
