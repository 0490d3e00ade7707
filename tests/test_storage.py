"""Storage helpers: local forms of a path, and schemes without a file system."""

from __future__ import annotations

import pytest

from panelspark.sinks.storage import open_input, open_output


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_round_trip(scratch, prefix):
    uri = f"{prefix}{scratch}/new/folder/x.bin"
    with open_output(uri) as out:
        out.write(b"abc")
    with open_input(uri) as source:
        source.seek(1)
        assert source.read() == b"bc"


def test_unknown_scheme_is_an_error():
    with pytest.raises(Exception, match="(?i)unrecognized|unknown"):
        open_output("nowhere://host/x.bin")
