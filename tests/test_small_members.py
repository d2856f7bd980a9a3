"""Tests for archives with many small members, where per-file overhead outweighs the cost of parsing rows."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.sources import unpack
from tests.archives import tarball


def read(payload):
    """Return the record count and rows of each archive member, or the error message if parsing fails."""
    try:
        members = unpack.describe(payload, re.compile("table"))["members"]
        member_batches = (
            unpack.records(member, ["b", "missing", "a"])
            for member in unpack.fetch_members(payload, 0, members)
        )
        member_rows = [
            [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
            for batches in member_batches
        ]
    except ValueError as error:
        return str(error)
    return [(member["records"], rows) for member, rows in zip(members, member_rows)]


def test_only_large_members_use_pyarrow_csv_reader(monkeypatch):
    calls, read_csv = [], unpack.pyarrow.csv.read_csv
    monkeypatch.setattr(
        unpack.pyarrow.csv, "read_csv", lambda *args: calls.append(1) or read_csv(*args)
    )
    small_members = {
        f"table{i}.csv.gz": f'A,b\n{i},"x\r\n""y"""\n\n,""\n' for i in range(50)
    }
    assert read(tarball(small_members)) == [
        (2, [('x\r\n"y"', None, str(i)), (None, None, None)]) for i in range(50)
    ]
    assert not calls
    assert read(tarball({"table.csv.gz": "a,b\n" + "1,2\n" * 50_000})) == [
        (50_000, [("2", None, "1")] * 50_000)
    ]
    assert len(calls) == 2


# The inputs are synthetic, and many of them are not valid CSV.
@given(
    st.sampled_from(["a", "a,b", "a,A", "b,c,a"]),
    st.lists(
        st.sampled_from(
            [
                "x",
                "ё",
                " ",
                ",",
                '"',
                '""',
                "\n",
                "\r",
                "\r\n",
                "\0",
                "\ufeff",
                "\x85",
                "\\",
                "1,2\n",
            ]
        )
    ),
)
@settings(deadline=None, database=None, max_examples=1000)
def test_small_and_large_member_parsers_return_same_rows_and_errors(header, tokens):
    payload = tarball({"table.csv.gz": f"{header}\n{''.join(tokens)}"})
    small_parser_result = read(payload)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(unpack, "SMALL_TEXT_BYTES", 0)
        assert small_parser_result == read(payload)
