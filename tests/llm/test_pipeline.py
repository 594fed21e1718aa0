"""Tests for the corpus pipeline, using synthetic documents."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from planlake.llm.encoding import decode
from planlake.llm.tables import read_corpus_table
from planlake.session import materialize
from tests.comparing import collect_sorted_rows
from tests.failing import SimulatedCrash, crash_on
from tests.llm.corpus import generate_text, write_corpus

PASSAGE = generate_text(100, 60, words_per_line=20)
ITEM = generate_text(101, 12)
LONG = generate_text(102, 30_000)
STAGES = dict(corpus_pipeline.STAGES)


def dataset(folder, rows: list[tuple]) -> str:
    documents = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return write_corpus(folder, documents=documents, benchmark=[(1, ITEM)])


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rows = [
        (1, f"{generate_text(1)}\n{PASSAGE}"),
        (2, "too short"),
        (3, f"{PASSAGE}\n{generate_text(3)}"),
        (4, PASSAGE),
        (5, LONG),
        (6, f"{LONG} more"),
        (7, f"{generate_text(7)} {ITEM}"),
    ]
    result = decode(corpus_pipeline.run(spark, dataset(tmp_path, rows)))
    expected = [rows[0], (3, generate_text(3)), rows[4]]
    assert collect_sorted_rows(result.select("doc_id", "decoded", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("near_dedup", [None, 1, 3]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("piece_encoding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, tmp_path, stage, kept_ids
):
    rows = [(None, LONG), (1, None), (2, ""), (3, PASSAGE), (3, PASSAGE), (4, PASSAGE)]
    data_dir = dataset(tmp_path, rows)
    extra_columns = ["kept", "removed_lines", "fingerprint", "document", "overlap"]
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumns(dict.fromkeys(extra_columns, lit(0)))
    result = STAGES[stage](spark, docs, data_dir)
    added_columns = (
        ["token_ids", "round_trip", "n_tokens"] if stage == "piece_encoding" else []
    )
    assert result.columns == docs.columns + added_columns
    assert collect_sorted_rows(result.select("doc_id", *extra_columns)) == [
        (n, 0, 0, 0, 0, 0) for n in kept_ids
    ]
    assert STAGES[stage](spark, materialize(docs.limit(0)), data_dir).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    rows = [
        (1, generate_text(1)),
        (2, "too short"),
        (3, generate_text(1)),
        (4, f"{generate_text(4)} {ITEM}"),
    ]
    data_dir = dataset(tmp_path, rows)
    work_dir = str(tmp_path / "work")
    with crash_on(corpus_pipeline.Folder, "write_text", call=4), pytest.raises(
        SimulatedCrash
    ):
        corpus_pipeline.run_resumably(spark, data_dir, work_dir)
    with crash_on(corpus_pipeline, "drop_near_duplicates"):
        results = corpus_pipeline.run_resumably(spark, data_dir, work_dir)
    assert [result.count() for result in results.values()] == [3, 3, 2, 1, 1]
    assert (
        collect_sorted_rows(
            decode(results["piece_encoding"]).select("doc_id", "decoded")
        )
        == rows[:1]
    )

    (tmp_path / "empty").mkdir()
    empty_results = corpus_pipeline.run_resumably(
        spark, dataset(tmp_path / "empty", []), work_dir
    )
    assert [result.count() for result in empty_results.values()] == [0] * 5


def test_fails_fast_if_output_folder_exists(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", "no such dataset", str(tmp_path)]
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert "exists already" in capsys.readouterr().err
