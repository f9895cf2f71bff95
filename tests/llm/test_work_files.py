"""Work files go when nothing needs them, and nothing else goes."""

from pathlib import Path

import pytest

from quill.llm import exact, similar
from quill.llm.work_files import WorkFiles
from quill.session import work_root


def _folders(spark):
    root = Path(work_root(spark).removeprefix("file:")) / "quill"
    return {p for p in root.glob("*/*")}


def test_only_own_folders_are_removed(spark):
    one, two = WorkFiles(spark), WorkFiles(spark)
    kept, gone = one.save(spark.range(3), "numbers"), two.save(spark.range(4), "numbers")
    before = _folders(spark)
    two.remove("numbers")
    assert kept.count() == 3 and len(before - _folders(spark)) == 1
    with pytest.raises(KeyError):
        two.remove("numbers")
    assert gone.columns == ["id"]


def test_operators_leave_their_result_only(spark, odd_documents):
    for operator, name in ((exact.mark_copies, "copies"), (similar.similar_documents, "similar_documents")):
        before, tables = _folders(spark), len(spark.catalog.listTables())
        result = operator(odd_documents)
        assert {p.parent.name for p in _folders(spark) - before} == {name}
        assert len(spark.catalog.listTables()) == tables
        assert result.count() == odd_documents.count()
