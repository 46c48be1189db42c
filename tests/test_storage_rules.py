"""Static guards: the library never overwrites or deletes stored data."""

import pathlib
import re

import reviewlens

SOURCE = pathlib.Path(reviewlens.__file__).parent


def _code_files():
    return sorted(SOURCE.rglob("*.py"))


def test_no_overwriting_writes():
    pattern = re.compile(r'mode\(\s*["\']overwrite["\']|\.overwrite\(\)|partitionOverwriteMode')
    offenders = [str(p) for p in _code_files() if pattern.search(p.read_text(encoding="utf-8"))]
    assert offenders == []


def test_no_file_removal():
    pattern = re.compile(r"\b(shutil\.rmtree|os\.remove|os\.unlink|os\.rmdir|\.unlink\(|\.rmdir\(|localCheckpoint)")
    offenders = [str(p) for p in _code_files() if pattern.search(p.read_text(encoding="utf-8"))]
    assert offenders == []
