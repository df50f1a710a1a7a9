"""Tests that task output files are written atomically."""

import pytest

from clicktraits.llm.task_files import create_file


def test_retried_task_overwrites_its_file(tmp_path):
    for content in (b"first", b"second"):
        with create_file((tmp_path / "part").as_uri()) as stream:
            stream.write(content)
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "part": b"second"
    }


def test_failed_attempt_leaves_no_temp_file_and_preserves_committed_file(tmp_path):
    (tmp_path / "part").write_bytes(b"finished")
    with pytest.raises(RuntimeError, match="stopped"), create_file(
        (tmp_path / "part").as_uri()
    ) as stream:
        stream.write(b"half")
        raise RuntimeError("stopped")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "part": b"finished"
    }
