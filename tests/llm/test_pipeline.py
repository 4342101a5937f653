from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import create_df

BENCHMARK_TEXT = random_text(-1, 30)
CLEAN_TEXTS = {n: random_text(100 + n, 80) for n in range(300)}
LOW_QUALITY_TEXTS = {
    n: random_text(100 + n, 80).replace(" ", " | ") for n in range(300, 340)
}
# The email address and the corrupted texts are synthetic test data.
INJECTED_BAD_DOCS = {
    400: "too short",
    401: "again and " * 60,
    402: CLEAN_TEXTS[0],
    403: CLEAN_TEXTS[1].title().replace(" ", "\n", 3),
    404: f"{random_text(-404, 40)} {BENCHMARK_TEXT} {random_text(-405, 40)}",
    405: f"{random_text(900, 60)} ann@mail.example",
    406: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in CLEAN_TEXTS)) for n in range(320)]
    tables = {
        "documents": make_documents_df(
            spark, list((CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_BAD_DOCS).items())
        ),
        "labels": create_df(spark, "doc_id bigint, quality bigint", labels),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_texts(
    spark, folder, tokenizer
):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert Counter((row.doc_id, tokenizer.decode(row.ids)) for row in rows) == Counter(
        [*CLEAN_TEXTS.items(), (405, f"{random_text(900, 60)} [EMAIL]")]
    )


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [*zip(dict(corpus_pipeline.STAGES).values(), [7, 9, 14, 14, 14])],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, stage, rows_left
):
    result_df = stage(spark, odd_docs, folder)
    assert len(result_df.collect()) == rows_left
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == odd_docs.dtypes
        assert collect_ids_and_texts(result_df) <= Counter(EDGE_CASE_ROWS)
    assert stage(spark, no_docs, folder).collect() == []
