"""Test input loading, CSV import and export, batch tables and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from dwellscope.plans.exchange import export_listings
from dwellscope.sources import batch_table
from dwellscope.sources.batch_table import BatchTable
from dwellscope.sources.csv_files import read_csv, write_csv
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.registers import load_registers
from dwellscope.sources.schemas import DOUBLE, LONG, TEXT, SchemaError, schema
from dwellscope.sources.tables import Tables, literal_table
from dwellscope.workspace import materialize, scratch_scope, shared_folder
from tests.comparison import assert_same_rows, read_csv_folder

KEY_TEXT_SCHEMA = schema(key=LONG, text=TEXT)


def test_schema_validation_reports_all_errors(spark, odd_tables, tmp_path):
    invalid_df = odd_tables["subzones"].selectExpr(
        "name", "string(area_size)", "planning_area"
    )
    invalid_df.write.parquet(f"{tmp_path}/subzones.parquet")
    with pytest.raises(
        SchemaError, match="area_size is string, not double; population is missing"
    ):
        Tables(spark, tmp_path)["subzones"]


def test_exported_listings_can_be_read_as_input(spark, odd_tables, tmp_path):
    exported_df = export_listings(odd_tables["listings"], OutputWriter(spark, tmp_path))
    assert_same_rows(
        Tables(spark, tmp_path)["listings"].toArrow(), exported_df.toArrow()
    )


def test_csv_input_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "hospitals.csv").write_text(
        ",lng,beds,name,lat\n0,2.5,90,NORTH,Not Found\n"
    )
    (tmp_path / "subzones.csv").write_text("population,name,area_size\n5,quay,1.5\n")
    assert Tables(spark, tmp_path)["hospitals"].collect() == [
        ("NORTH", "Not Found", "2.5")
    ]
    with pytest.raises(SchemaError, match="planning_area is missing"):
        Tables(spark, tmp_path)["subzones"]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        '"',
        '""',
        "\\",
        'a\\"',
        "#",
        "\0",
        "\ufeffz",
        "",
        None,
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    csv_schema = schema(text=TEXT, key=LONG, number=DOUBLE, last=TEXT)
    rows = [(text, 2**62 + i, numbers[i % 4], text) for i, text in enumerate(texts)]
    write_csv(literal_table(spark, rows, csv_schema).repartition(3), str(tmp_path))

    assert read_csv(spark, str(tmp_path), csv_schema).orderBy("key").collect() == rows
    assert {row["text"] for row in read_csv_folder(tmp_path)} == set(texts) - {None}


def test_csv_rerun_overwrites_output(spark, tmp_path):
    writer = OutputWriter(spark, tmp_path)
    writer.csv("pairs", literal_table(spark, [(1, "old"), (2, "old")], KEY_TEXT_SCHEMA))
    assert writer.csv(
        "pairs", literal_table(spark, [(3, "new")], KEY_TEXT_SCHEMA)
    ).collect() == [(3, "new")]


@pytest.mark.parametrize(
    "content", ["key,name\n1,a\n", "text,key\n1,2\n", "key,text\none,a\n"]
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "pairs.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="header does not conform|MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), KEY_TEXT_SCHEMA).collect()


def test_registers_are_unioned_by_column_name(spark, tmp_path):
    csv_by_kind = {
        "lrt": 'name,lat,lng\r\n"Quay, ""Old""",1.5,NaN\r\n Café ,,2\r\n',
        "mall": "name,lat,lng,subzone,planning_area\nTwin,1,2,,north\nTwin,1,2,,north\n",
        "primary_school": "name,lat,lng,subzone,planning_area\n",
    }
    for kind, content in csv_by_kind.items():
        (tmp_path / kind).write_bytes(content.encode("utf-8-sig"))
    registers_df = load_registers(
        spark, {kind: str(tmp_path / kind) for kind in csv_by_kind}
    )
    result_df = registers_df.select(
        "kind", "position", "name", "lng", "subzone", "planning_area", "code"
    )
    assert sorted(result_df.collect()) == [
        ("lrt", 0, 'Quay, "Old"', None, None, None, None),
        ("lrt", 1, " Café ", 2.0, None, None, None),
        ("mall", 0, "Twin", 2.0, None, "north", None),
        ("mall", 1, "Twin", 2.0, None, "north", None),
    ]


def test_register_rows_are_numbered_per_file_without_a_window(spark, tmp_path):
    row_counts = [2000, 0, 1, *range(20, 30)]
    for file_index, count in enumerate(row_counts):
        lines = ["name,lat,lng", *(f"stop,{file_index},{i}" for i in range(count))]
        (tmp_path / f"{file_index}.csv").write_text("\n".join(lines))
    registers_df = load_registers(spark, {"lrt": str(tmp_path)})
    expected = [
        (file_index, i, i)
        for file_index, count in enumerate(row_counts)
        for i in range(count)
    ]
    assert sorted(registers_df.select("lat", "lng", "position").collect()) == expected
    assert "Window" not in registers_df._jdf.queryExecution().executedPlan().toString()
    assert load_registers(spark, {}).collect() == []


def test_batches_upsert_and_replay_idempotently(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_TEXT_SCHEMA, ["key"])
    assert table.read().collect() == []
    table.write(literal_table(spark, [(1, "a"), (2, "a")], KEY_TEXT_SCHEMA))
    table.write(literal_table(spark, [(2, "b"), (3, "b")], KEY_TEXT_SCHEMA))
    for _ in range(2):
        table.write(literal_table(spark, [(3, None)], KEY_TEXT_SCHEMA), batch=2)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (3, None)]


def test_read_starts_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "SNAPSHOT_EVERY", 2)
    table = BatchTable(spark, str(tmp_path), KEY_TEXT_SCHEMA, ["key"])
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            literal_table(
                spark, [(batch_id, "own"), (9, str(batch_id))], KEY_TEXT_SCHEMA
            ),
            batch_id,
        )
    assert sorted(table.read().collect()) == [
        *((key, "own") for key in range(4)),
        (9, "3"),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_writer_deletes_only_its_own_batches_after_snapshot_is_final(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "SNAPSHOT_EVERY", 3)
    BatchTable(spark, str(tmp_path), KEY_TEXT_SCHEMA, ["key"]).write(
        literal_table(spark, [(0, "")], KEY_TEXT_SCHEMA)
    )
    table = BatchTable(spark, str(tmp_path), KEY_TEXT_SCHEMA, ["key"])
    retained_batches = []
    for key in range(1, 5):
        table.write(literal_table(spark, [(key, "")], KEY_TEXT_SCHEMA))
        retained_batches.append(table.batches())
    assert retained_batches[-2:] == [[0, 1, 2, 3], [0, 3, 4]]
    assert table.read().count() == 5


def test_uncommitted_batch_is_ignored_then_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_TEXT_SCHEMA)
    table.write(literal_table(spark, [(1, "done")], KEY_TEXT_SCHEMA))
    uncommitted_writer = literal_table(spark, [(2, "half")], KEY_TEXT_SCHEMA).write
    uncommitted_writer = uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{tmp_path}/batch=1")
    assert table.read().collect() == [(1, "done")]
    table.write(literal_table(spark, [(2, "whole")], KEY_TEXT_SCHEMA))
    assert sorted(table.read().collect()) == [(1, "done"), (2, "whole")]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(shared_folder(spark)).path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
