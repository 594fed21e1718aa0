"""Tests for the CLI that runs a single corpus operator."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from planlake.llm.__main__ import main
from planlake.session import get_shared_dir
from tests.llm.corpus import collect_column_by_id, write_corpus


def test_cleans_up_temp_files_and_never_overwrites_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "a\nb\nc"), (2, "a\nb\nc\nd")])
    output_dir = str(tmp_path / "result")
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.glob("planlake/*"))
    main(["line_dedup", data_dir, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["quality_rules", data_dir, output_dir])
    assert collect_column_by_id(spark.read.parquet(output_dir), "text") == [
        "a\nb\nc",
        "d",
    ]
    assert set(shared_dir.glob("planlake/*")) == paths_before


def test_unknown_operator_error_lists_valid_operators(capsys):
    with pytest.raises(SystemExit):
        main(["spelling", "in", "out"])
    assert "license_scan" in capsys.readouterr().err
