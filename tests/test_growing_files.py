"""Reading files that grow between two runs of a stream."""

import pytest

from eventide.session import run_folder
from eventide.sources.growing import stream_growing_files
from eventide.streaming.runner import land_stream


def numbered(files: dict[str, bytes]) -> list[tuple]:
    """Every complete line with the position of its first byte."""
    out = []
    for path, data in files.items():
        position = 0
        for line in data.split(b"\n")[:-1]:
            out.append((path, position, line.decode("utf-8", "replace")))
            position += len(line) + 1
    return sorted(out)


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_each_line_comes_once_while_files_grow(spark, tmp_path, block):
    folder, state = tmp_path / "logs", run_folder(spark, "test_growing")
    folder.mkdir()
    a, b = folder / "a.log", folder / "b.log"
    (folder / "notes.txt").write_text("left out\n")
    # Made-up log text: a line cut in the middle of a letter, empty lines, a carriage return, bad bytes.
    parts = [
        {a: b"one\n\ntwo is longer than a block\nthr\xc3"},
        {a: b"\xa9e\r\n", b: b"first\n"},
        {},
        {a: b"\xff\n\n", b: b"no line break yet"},
    ]
    written = {}
    for part in parts:
        for path, data in part.items():
            with open(path, "ab") as file:
                file.write(data)
            written[str(path)] = written.get(str(path), b"") + data
        rows = land_stream(stream_growing_files(spark, str(folder), ".log", block), state)
        assert sorted(map(tuple, rows.collect())) == numbered(written)
