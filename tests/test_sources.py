"""Tests for CSV reading and storage writes. The inline CSV data is synthetic, and some is intentionally malformed."""

import gzip
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from kibblefit.domain import NUMERIC_COLUMNS
from kibblefit.plans.cereals.preparation import cereal_feature_vectors
from kibblefit.plans.deliveries.loads import cereal_csv_inferred_load
from kibblefit.sources import delimited, storage
from kibblefit.sources.lines import read_lines
from kibblefit.sources.schemas import DOG_CSV_LAYOUT, TABLE_SCHEMAS, CsvLayout
from kibblefit.sources.tables import read_table, table_path
from kibblefit.sources.triage import write_triage
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_query_plan, settings
from tests.support.tables import read_rows, write_csv_files


def write_and_read_lines(spark, directory, **files):
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return read_lines(spark, f"{directory}/*.csv")


@pytest.mark.parametrize("name", TABLE_SCHEMAS)
def test_declared_schemas_match_parquet_schemas(spark, small_tables, name):
    assert (
        read_table(spark, small_tables, name).dtypes
        == spark.read.parquet(table_path(small_tables, name)).dtypes
    )


def test_read_by_header_matches_spark_csv_reader(spark, tmp_path):
    lines = [
        "K,R1,R2",
        "1,Pug,",
        '1,"",""',
        ",Pug ,",
        "",
        "  ",
        "4,x",
        "5,a,b,c",
        '6,"a, b","say ""hi"""',
        "#7, , ",
    ]
    parsed_df = delimited.read_by_header(
        write_and_read_lines(spark, tmp_path, dogs="\r\n".join(lines)), DOG_CSV_LAYOUT
    )
    expected = spark.read.csv(str(tmp_path), header=True, escape='"').collect()
    assert len(expected) == 7
    assert_same_rows(parsed_df.select("k", "r1", "r2").collect(), expected)


@pytest.mark.parametrize("wanted", [["halter_id"], ["rasse2", "rasse1"], ["bemerkung"]])
def test_select_cells_matches_full_parse(spark, awkward_tables, wanted):
    lines_df = read_lines(spark, table_path(awkward_tables, "dog_csv_lines"))
    columns, records_df = delimited.resolve_columns_and_records(
        lines_df, DOG_CSV_LAYOUT, wanted
    )
    selected_df = delimited.select_cells(records_df, columns, wanted)
    parsed_df = delimited.split_cells(records_df, columns)
    assert_same_rows(
        selected_df.collect(), parsed_df.select(selected_df.columns).collect()
    )


def test_owner_count_parses_only_first_cell_of_unquoted_lines(spark, small_tables):
    lines_df = read_lines(spark, table_path(small_tables, "dog_csv_lines"))
    columns, records_df = delimited.resolve_columns_and_records(
        lines_df, DOG_CSV_LAYOUT, ["halter_id"]
    )
    plan = get_query_plan(
        delimited.select_cells(records_df, columns, ["halter_id"])
        .groupBy("halter_id")
        .count()
    )
    assert re.search(
        r"Contains\(line_text#\d+, \"\) THEN .*from_csv.* ELSE split\(line_text#\d+, ,, 2\)",
        plan,
        re.S,
    )


def test_inferred_load_matches_spark_schema_inference(spark, small_tables, tmp_path):
    files = write_csv_files(
        tmp_path / "in", read_rows(small_tables, "cereal_csv_lines")
    )
    expected_df = spark.read.csv(files, header=True, inferSchema=True)
    actual_df = cereal_csv_inferred_load(spark, small_tables).drop(
        "line_id", "file_name"
    )
    assert [column_type for _, column_type in actual_df.dtypes] == [
        column_type for _, column_type in expected_df.dtypes
    ]
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("declared", ["string", "int"])
def test_single_value_can_widen_inferred_type(spark, tmp_path, declared):
    expected = {
        "-2147483648": "int",
        "+007": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "1.": "double",
        "-.5E-3": "double",
        "NaN": "double",
        "NA": "string",
        "1 ": "string",
        "1d": "string",
        ".": "string",
        "71-80": "string",
        "1.2.3": "string",
        "-": "string",
        "1e3": "double",
        "Infinity": "string",
        "0x1p3": "string",
    }
    header = ",".join(f"c{i}" for i in range(len(expected) + 1))
    layout = CsvLayout(dict.fromkeys(header.split(","), declared))
    lines_df = write_and_read_lines(
        spark,
        tmp_path,
        a=f"{header}\n{'1,' * len(expected)}\n",
        b=f"{header}\n{','.join(expected)}\n",
    )
    inferred = (
        delimited.TypeInference(delimited.read_by_header(lines_df, layout), layout)
        .table()
        .collect()
    )
    assert [row.inferred_type for row in inferred] == [*expected.values(), "string"]
    assert [row.n_filled for row in inferred] == [2] * len(expected) + [0]


def test_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, large_scale_plans
):
    body = [f"{i},same" for i in range(500)]
    (tmp_path / "a.csv").write_text("\n".join(["K,V", *body]), encoding="utf-8-sig")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"K,V\nK,V\n"))
    expected = [("a.csv", True, "K,V"), *(("a.csv", False, text) for text in body)]
    expected += [("b.csv.gz", True, "K,V"), ("b.csv.gz", False, "K,V")]
    for split_size in ("700", "128m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            lines = sorted(read_lines(spark, str(tmp_path)).collect())
        assert lines == [
            (line_id, *line) for line_id, line in enumerate(expected, start=1)
        ]


def test_read_by_header_raises_on_mismatched_headers(spark, tmp_path):
    parsed_df = delimited.read_by_header(
        write_and_read_lines(spark, tmp_path, a="K,V\n", b="V,K\n"), DOG_CSV_LAYOUT
    )
    with pytest.raises(SparkRuntimeException, match="different headers: [ab].csv"):
        parsed_df.count()


@pytest.mark.parametrize(
    "files, complaint", [({"a": "K,k\n"}, "must differ"), ({"a": "V\n"}, "lacks k")]
)
def test_read_by_header_rejects_duplicate_or_missing_columns(
    spark, tmp_path, files, complaint
):
    with pytest.raises(ValueError, match=complaint):
        delimited.read_by_header(
            write_and_read_lines(spark, tmp_path, **files),
            DOG_CSV_LAYOUT,
            required=["k"],
        )


def test_read_strict_quarantines_malformed_lines_with_reasons(spark, tmp_path):
    layout = CsvLayout({"ID": "int", "Weight": "double"})
    lines_df = write_and_read_lines(
        spark, tmp_path, dogs='ID,Weight\n007,1.5\n"NA",\n1\n-1,heavy\n'
    )
    triage = write_triage(delimited.read_strict(lines_df, layout), f"{tmp_path}/table")
    assert_same_rows(
        triage.accepted.select("id", "weight").collect(), [(7, 1.5), (None, None)]
    )
    assert sorted(
        triage.quarantined.select("file_name", "line_text", "reason").collect()
    ) == [
        ("dogs.csv", "-1,heavy", "id is not 1 to 9 digits; weight is not a number"),
        ("dogs.csv", "1", "not 2 cells"),
    ]
    with pytest.raises(ValueError, match="expected the header"):
        delimited.read_strict(lines_df, DOG_CSV_LAYOUT)


def test_lines_are_parsed_once_when_filtering_on_multiple_columns(spark, small_tables):
    parsed_df = delimited.read_by_header(
        read_lines(spark, table_path(small_tables, "dog_csv_lines")), DOG_CSV_LAYOUT
    )
    assert get_query_plan(parsed_df.dropna()).count("from_csv") == 1


def test_incomplete_cereals_are_quarantined_with_invalid_columns_listed(
    spark, awkward_tables, tmp_path
):
    cereal_feature_vectors(spark, awkward_tables, quarantine=f"{tmp_path}/aside")
    reasons = {
        row.cereal_id: row.reason
        for row in spark.read.parquet(f"{tmp_path}/aside").collect()
    }
    for cereal in read_rows(awkward_tables, "cereals"):
        invalid_cols = ", ".join(
            name for name in NUMERIC_COLUMNS if not brute.is_finite(cereal, [name])
        )
        assert reasons.get(cereal["cereal_id"]) == (
            f"no finite number for {invalid_cols}" if invalid_cols else None
        )


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_json_atomically(spark, f"{tmp_path}/a.json", {"first": True})
    with pytest.raises(FileExistsError):
        storage.write_json_atomically(spark, f"{tmp_path}/a.json", {"first": False})
    assert storage.read_or_create_json(spark, f"{tmp_path}/a.json", pytest.fail) == {
        "first": True
    }
    assert storage.list_dir(spark, str(tmp_path)) == ["a.json"]


def make_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_scratch_path_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.new_scratch_path(session, "job").startswith(
        "hdfs:///shared/"
    ) and checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_is_required_except_in_local_mode():
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert [storage.ensure_checkpoint_dir(session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(make_stub_session("yarn", {})[0])
