"""Test that each pipeline stage is applied and that clean documents pass through all stages."""

import pytest

import corpus_pipeline
from dwellscope.llm.queries import read_table
from dwellscope.workspace import write_and_reload
from tests.llm import brute_force
from tests.llm.conftest import collect_by_doc_id, documents


def run_stages(spark, docs, input_dir: str) -> list:
    tables = [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(write_and_reload(stage(spark, tables[-1], input_dir)))
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])
    return tables


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    *tables, packed = run_stages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    raw, filtered, deduped, trimmed, decontaminated = (
        dict(table["doc_id", "text"].collect()) for table in tables
    )

    quality_labels = dict(
        read_table(spark, data_dir, "labels")["doc_id", "quality"].collect()
    )
    assert filtered.items() < raw.items()
    assert sum(
        (n in filtered) == bool(label) for n, label in quality_labels.items()
    ) >= 0.97 * len(quality_labels)

    groups = brute_force.find_near_duplicates(filtered, 80)
    assert (
        deduped
        == {n: text for n, text in filtered.items() if groups[n][1] == n}
        != filtered
    )

    remainders = {
        n: remainder
        for n, (_, remainder) in brute_force.find_repeated_spans(deduped, 100).items()
        if remainder
    }
    assert (
        trimmed
        == {n: remainder.decode(errors="ignore") for n, remainder in remainders.items()}
        != deduped
    )
    assert tables[3].where("n_chars != length(text)").isEmpty()

    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    assert (
        decontaminated
        == {n: t for n, t in trimmed.items() if not any(item in t for item in items)}
        != trimmed
    )
    assert {row.doc_id for row in packed.collect()} == decontaminated.keys()
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        packed.collect()
    )


@pytest.mark.parametrize("rows", [100, 0])
def test_handles_edge_cases_and_empty_input(
    spark, odd_docs, odd_labels, tmp_path, rows
):
    odd_labels.where("quality IS DISTINCT FROM 0").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = documents(spark, {1: None}).toDF("item_id", "text")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    *_, decontaminated, packed = run_stages(
        spark, write_and_reload(odd_docs.limit(rows)), str(tmp_path)
    )
    actual = collect_by_doc_id(decontaminated)
    assert actual.keys() == {row.doc_id for row in packed.collect()}
    assert actual.keys() == ({-(2**62), 0, 1, 2, 4, 5, 6, 7, 2**62} if rows else set())
    assert not rows or (actual[0].text, actual[5].text, actual[5].spans) == (
        None,
        "x",
        "extra",
    )
