"""Tests for landing zone reads, writes and compaction. The malformed lines are synthetic."""

from collections import Counter
from unittest.mock import patch

import pytest

from planlake.maintenance.landing import compact, folder_sizes
from planlake.maintenance.queries import landing_compaction
from planlake.operators.decoding import (
    decode_responses,
    decode_messages,
    with_parsed_record,
)
from planlake.schema import RECORD_COLUMNS
from planlake.sources.landing import LandingZone, MissingHourError
from planlake.sources.storage import Folder
from tests.building import (
    at,
    make_df,
    write_landing_file,
    list_landing_files,
    get_local_path,
)
from tests.comparing import read_input_rows, collect_sorted_rows
from tests.failing import SimulatedCrash, crash_on

HOUR_PARTITION = "2024/05/01/10"


def count_records_by_non_null_fields(records_df) -> Counter:
    rows = records_df.select(*RECORD_COLUMNS).collect()
    return Counter(
        frozenset(item for item in row.asDict().items() if item[1] is not None)
        for row in rows
    )


@pytest.fixture(params=["files", "column"])
def read_lines(request, spark, landing):
    """Parse lines from landing files or from a string column; both must give the same records."""

    def parse_from_files(lines: list[str]):
        write_landing_file(landing, f"{HOUR_PARTITION}/a.json", *lines)
        return landing.read()

    def parse_from_column(lines: list[str]):
        return with_parsed_record(
            make_df(spark, "text string", [(line,) for line in lines]), "text"
        )

    return parse_from_files if request.param == "files" else parse_from_column


def test_parses_fields_with_declared_schema(read_lines):
    cases = {
        '{"id":1,"updatedAt":1665000000123,"extra":5}': {
            "id": 1,
            "updatedat": "1665000000123",
        },
        '{"id":"3","plan":"a"}': {"plan": "a"},
        '{"id":5.7,"plan":"b"}': {"plan": "b"},
        '{"id":9223372036854775808,"plan":"c"}': {"plan": "c"},
        '{"id":{"plan":"inner"},"plan":"d"}': {"plan": "d"},
        '{"address":{"x":[1]},"status":true}': {
            "address": '{"x":[1]}',
            "status": "true",
        },
        '{"state_uf":"no","PLAN":"no","state_UF":"SP"}': {"state_uf": "SP"},
        '{"user_name":"Jo\\u00e3o \\ud83d\\ude00"}': {"user_name": "João 😀"},
        '{"_damaged_text":"x","uid":""}': {"uid": ""},
        "not json": {},
        "null": {},
    }
    expected = Counter(frozenset(fields.items()) for fields in cases.values())
    assert count_records_by_non_null_fields(read_lines(list(cases))) == expected


def test_string_fields_preserve_raw_json_values_for_all_sources(spark, landing):
    values = [
        "12.50",
        "1e3",
        "0.12345678901234567890123",
        "1e999",
        "-0",
        "-7",
        "[]",
        "false",
    ]
    values.append('{ "a" : [1.0, "]},\\"\\u00e9"] }')
    template = '{"x":[1.0,{}], "id" : %d,"plan": %s ,"uid":":1.5"}'
    payloads = [template % id_and_value for id_and_value in enumerate(values)]
    responses = [(0, at(), 200, f"[\n{payload},{{}}]") for payload in payloads]
    write_landing_file(landing, f"{HOUR_PARTITION}/a.json", *payloads)
    source_dfs = [
        landing.read(),
        with_parsed_record(
            make_df(spark, "text string", [(payload,) for payload in payloads]), "text"
        ),
        decode_messages(
            make_df(
                spark, "topic_messages", [(0, 0, at(), p.encode()) for p in payloads]
            )
        ),
        decode_responses(make_df(spark, "api_responses", responses)),
    ]
    for records_df in source_dfs:
        actual = collect_sorted_rows(records_df.select("id", "plan", "uid"))
        assert actual == [(n, value, ":1.5") for n, value in enumerate(values)]


def test_truncated_line_yields_one_all_null_record(read_lines):
    line = '{"id": "3", "plan": "Gold", "address": {"x": [1, "a"]}, "status": true, "uid": 12}'
    truncated_lines = [line[:length] for length in range(1, len(line))]
    assert count_records_by_non_null_fields(read_lines(truncated_lines)) == {
        frozenset(): len(truncated_lines)
    }


def test_read_skips_blank_lines_hidden_files_and_other_partitions(landing):
    write_landing_file(
        landing, f"{HOUR_PARTITION}/a.json", {"id": 1}, "", " \t", {"id": 1}
    )
    write_landing_file(landing, f"{HOUR_PARTITION}/_half-written.json", {"id": 2})
    write_landing_file(landing, f"{HOUR_PARTITION}/_offset=7.json", {"id": 2})
    write_landing_file(landing, f"{HOUR_PARTITION}/.a.sum", {"id": 3})
    write_landing_file(landing, "2024/05/01/11/a.json", {"id": 4})
    assert (
        collect_sorted_rows(landing.read([HOUR_PARTITION]).select("id", "hour_folder"))
        == [(1, HOUR_PARTITION)] * 2
    )
    assert set(
        collect_sorted_rows(landing.read_lines([HOUR_PARTITION]).select("file_name"))
    ) == {("a.json",)}
    assert collect_sorted_rows(landing.describe_files().select("hour_folder")) == [
        (HOUR_PARTITION,),
        ("2024/05/01/11",),
    ]


def test_read_raises_on_missing_hour_partition(landing):
    with pytest.raises(MissingHourError, match=HOUR_PARTITION):
        landing.read([HOUR_PARTITION])


def test_root_path_supports_spaces_and_glob_characters(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "my [landing] zone*"))
    lines_df = make_df(
        spark, "hour_folder string, line_text string", [(HOUR_PARTITION, '{"id": 1}')]
    )
    landing.write_lines(lines_df, "feed")
    assert collect_sorted_rows(landing.read().select("id", "hour_folder")) == [
        (1, HOUR_PARTITION)
    ]


def test_retry_completes_interrupted_delivery_without_duplicates(spark, landing):
    rows = [(f"2024/05/01/{hour:02}", f"line {hour}") for hour in range(4)]
    lines_df = make_df(spark, "hour_folder string, line_text string", rows)
    with crash_on(Folder, "_rename", call=3), pytest.raises(SimulatedCrash):
        landing.write_lines(lines_df, delivery="first")
    assert 0 < len(list_landing_files(landing)) < 4
    for _ in range(2):
        landing.write_lines(lines_df, delivery="first")
        assert (
            collect_sorted_rows(landing.read_lines().select("hour_folder", "line_text"))
            == rows
        )


def test_new_partitions_are_renamed_whole_and_existing_ones_written_in_place(
    spark, landing
):
    rows = [(f"2024/05/01/1{n % 2}", f"\ufeffline {n % 5}") for n in range(40)]
    lines_df = make_df(spark, "hour_folder string, line_text string", rows).repartition(
        4
    )
    with patch.object(
        landing.folder, "_rename", wraps=landing.folder._rename
    ) as rename_spy:
        for delivery in ("first", "second", "second"):
            landing.write_lines(lines_df, delivery)
    assert rename_spy.call_count == 2 and len(list_landing_files(landing)) > 8
    assert collect_sorted_rows(landing.read_lines().select(lines_df.columns)) == sorted(
        rows * 2
    )


def test_compaction_preserves_leading_byte_order_mark(spark, landing):
    write_landing_file(landing, f"{HOUR_PARTITION}/a.json", "\ufeffabc", "abc")
    write_landing_file(landing, f"{HOUR_PARTITION}/b.json", "x\r", "y\r", "z\r")
    write_landing_file(landing, "2024/05/01/11/a.json", "\ufeff")
    target = LandingZone.scratch(spark)
    compact(landing, target)
    lines_per_file = [
        sorted(file.read_text("utf-8").splitlines())
        for file in list_landing_files(target)
    ]
    assert lines_per_file == [["abc", "x", "y", "z", "\ufeffabc"], ["\ufeff"]]
    assert collect_sorted_rows(folder_sizes(target).select("n_bytes")) == [(3,), (12,)]


def test_compaction_preserves_lines_splits_large_partition_and_leaves_source_unchanged(
    spark, landing
):
    for file_index in range(20):
        write_landing_file(
            landing,
            f"{HOUR_PARTITION}/{file_index}.json",
            *["same line"] * 10,
            f" ã {file_index}\t",
            "",
        )
    write_landing_file(landing, "2024/05/01/11/a.json", "junk")
    write_landing_file(landing, "2024/05/01/11/_b.json", "hidden")
    source_dir = get_local_path(landing.folder)
    original_contents = {file: file.read_bytes() for file in source_dir.rglob("*.json")}

    target = LandingZone.scratch(spark)
    compact(landing, target, file_bytes=600)

    columns = ["hour_folder", "line_text"]
    non_empty_df = landing.read_lines().filter("line_text != ''")
    assert collect_sorted_rows(
        target.read_lines().select(columns)
    ) == collect_sorted_rows(non_empty_df.select(columns))
    large_partition, small_partition = collect_sorted_rows(
        folder_sizes(target).select("hour_folder", "n_files")
    )
    assert 2 <= large_partition[1] <= 4 and small_partition[1] == 1
    assert {
        file: file.read_bytes() for file in source_dir.rglob("*.json")
    } == original_contents
    with pytest.raises(FileExistsError):
        compact(landing, target)


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_compaction_preserves_all_non_blank_lines_from_visible_files(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    n_lines, n_bytes = Counter(), Counter()
    for line in read_input_rows(data_dir, "landing_lines"):
        if line["line_text"].strip(" \t") and not line["file_name"].startswith(
            ("_", ".")
        ):
            n_lines[line["hour_folder"]] += 1
            n_bytes[line["hour_folder"]] += len(line["line_text"].encode())
    expected = [(hour, n_lines[hour], n_bytes[hour], 1) for hour in sorted(n_lines)]
    assert collect_sorted_rows(landing_compaction(spark, data_dir)) == expected
