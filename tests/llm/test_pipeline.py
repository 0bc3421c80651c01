import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metric_windows.llm.tables import stored
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text, table

BOILERPLATE = generate_text(500, 60)
QUESTION = generate_text(501, 20)
ARTICLE = generate_text(502, 400)
CLEAN_ROWS = [
    (doc_id, f"{generate_text(doc_id, 50)}\n{generate_text(1000 + doc_id, 50)}")
    for doc_id in range(80)
]
# Synthetic data quality issues, one for each stage to catch.
DIRTY_ROWS = [
    (100, generate_text(100, 100).replace(" ", "### ")),
    (101, f"{generate_text(101, 50)}\n{BOILERPLATE}"),
    (102, f"{BOILERPLATE}\n{generate_text(102, 50)}"),
    (103, CLEAN_ROWS[0][1]),
    (104, ARTICLE),
    (105, ARTICLE.replace(" ", "  ", 3)),
    (106, f"{generate_text(106, 50)} {QUESTION} {generate_text(107, 50)}"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, 0) for doc_id in range(60)]
    stored(
        make_documents(spark, CLEAN_ROWS + DIRTY_ROWS), f"{data_dir}/documents.parquet"
    )
    stored(
        table(spark, labels, doc_id="int64", quality="int32", toxic="int32"),
        f"{data_dir}/labels.parquet",
    )
    stored(
        table(spark, [(1, QUESTION)], item_id="int64", text="string"),
        f"{data_dir}/benchmark.parquet",
    )
    return str(data_dir)


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_expected_documents_with_edge_case_input(spark, corpus):
    edge_case_rows = [
        row for row in make_edge_case_rows(generate_text(600, 80)) if row[0] != 9010
    ]
    docs_df = make_documents(spark, CLEAN_ROWS + DIRTY_ROWS + edge_case_rows)
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            collect_doc_ids(docs_df) - collect_doc_ids(output_df)
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [{100, 9001, 9002, 9003}, {103}, {105}, {106}]
    assert docs_df.filter("doc_id = 102").select("text", "n_chars").collect() == [
        (generate_text(102, 50), len(generate_text(102, 50)))
    ]
    assert collect_doc_ids(
        corpus_pipeline.pack(spark, docs_df, corpus)
    ) == collect_doc_ids(docs_df)


def test_line_deduplication_keeps_first_occurrence(spark, corpus):
    rows = [
        (doc_id, f"{text}\nSubscribe to our newsletter for more.")
        for doc_id, text in CLEAN_ROWS
    ]
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark, make_documents(spark, rows), corpus
    )
    assert (
        sorted(deduplicated_df.select("doc_id", "text").collect())
        == rows[:1] + CLEAN_ROWS[1:]
    )


def test_pipeline_packs_all_retained_documents(spark, corpus):
    pieces_df = corpus_pipeline.run(spark, corpus)
    assert collect_doc_ids(pieces_df) == {*range(80), 101, 102, 104}
    assert (
        pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("n"))
        .filter("n != doc_tokens")
        .isEmpty()
    )


def test_all_stages_handle_empty_input(spark, corpus):
    docs_df = make_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, corpus))
    assert docs_df.collect() == []
