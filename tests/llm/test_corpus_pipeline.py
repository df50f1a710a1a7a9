"""Test that each corpus pipeline stage is applied, using both regular and edge-case documents."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clicktraits.session import ARROW_BATCH_OPTION, session_options
from tests.comparing import rows_of
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    Document,
    documents,
    generate_prose,
    expected_document_rows,
)

BENCHMARK_ITEM = generate_prose(77, 30)


def write_tables(
    output_dir: Path, rows: list[Document], labels: list[tuple[int, int, int]]
) -> str:
    def write_parquet(
        name: str, fields: dict[str, pa.DataType], records: list[tuple]
    ) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(fields, record)) for record in records], pa.schema(fields)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    write_parquet(
        "documents",
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", *CLASHING_COLUMNS], pa.string()),
        },
        rows,
    )
    write_parquet(
        "labels",
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        labels,
    )
    write_parquet(
        "benchmark",
        {"item_id": pa.int64(), "text": pa.string()},
        [(1, BENCHMARK_ITEM), (None, None)][: len(rows)],
    )
    return str(output_dir)


def generate_document(seed: int, good: bool, toxic: bool) -> str:
    """Generate synthetic text, corrupting it unless ``good`` and appending a placeholder insult if ``toxic``."""
    text = generate_prose(seed, 40 + seed % 50) + " Rotten turnip." * toxic
    return text if good else text.replace(" ", "### ")


def test_each_stage_filters_out_its_target_documents(spark, tmp_path):
    labels = [
        (seed, int(seed % 5 > 0), int(seed % 4 == 0)) for seed in range(1000, 1200)
    ]
    labelled_docs = [
        (seed, generate_document(seed, good, toxic)) for seed, good, toxic in labels
    ]
    docs_to_drop = [
        (2001, generate_document(1, good=False, toxic=False)),
        (2002, generate_document(2, good=True, toxic=True)),
        (2003, generate_prose(4, 40_000) + " Tail."),
        (2004, f"{generate_prose(5, 40)} {BENCHMARK_ITEM}"),
    ]
    data_dir = write_tables(
        tmp_path,
        [*labelled_docs, *docs_to_drop, *EDGE_CASE_DOCUMENTS],
        [*labels, (None, None, None)],
    )
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir)
        .where("start = 0")
        .select("doc_id")
        .collect()
    ]
    clean_ids = [seed for seed, good, toxic in labels if good and not toxic]
    assert (
        sorted(doc_id for doc_id in packed_ids if doc_id and 1000 <= doc_id < 3000)
        == clean_ids
    )
    assert [packed_ids.count(doc_id) for doc_id in (3, 7, None, 15, 12)] == [
        1,
        1,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_accept_empty_tables_and_filters_preserve_schema(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, [], [])
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.isEmpty() and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_each_filter_returns_nonempty_subset_of_edge_case_rows(spark, tiny_dir, name):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tiny_dir)
    assert filtered_df.dtypes == docs_df.dtypes and Counter() < Counter(
        rows_of(filtered_df)
    ) <= Counter(expected_document_rows(EDGE_CASE_DOCUMENTS))


@pytest.mark.parametrize("name", ["toxicity", "packing"])
def test_stage_limits_arrow_batch_size(spark, tmp_path, name):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    data_dir = write_tables(tmp_path, [], [])
    texts_df = spark.range(0, 2000, 1, 1).selectExpr("lpad(id, 10000, 'a')")
    with session_options(spark, {ARROW_BATCH_OPTION: "64m"}):
        dict(corpus_pipeline.STAGES)[name](
            spark, spark.read.parquet(str(tmp_path / "documents.parquet")), data_dir
        )
        assert (
            max(
                row.size
                for row in texts_df.mapInArrow(get_batch_sizes, "size BIGINT").collect()
            )
            < 5 << 20
        )


def test_run_restores_arrow_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    with session_options(spark, {ARROW_BATCH_OPTION: "64m"}):
        corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
        assert spark.conf.get(ARROW_BATCH_OPTION) == "64m"
