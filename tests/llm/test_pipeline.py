"""Pipeline and report tests on a small corpus. The email address and token are synthetic."""

import os
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quadlake.llm import queries
from quadlake.llm.corpus import read_table
from quadlake.storage.scratch import stage
from tests.helpers import assert_same_rows
from tests.llm.texts import TextGenerator, table, with_clashing_columns

TEXT_GENERATOR = TextGenerator()
ITEM = TEXT_GENERATOR.text(25)
ORIGINAL = TEXT_GENERATOR.text(150)
CLEAN_TEXTS = {doc_id: TEXT_GENERATOR.text(60) for doc_id in range(10, 30)} | {
    None: TEXT_GENERATOR.text(30_000)
}
TEXTS = CLEAN_TEXTS | {
    1: ORIGINAL.upper().replace(" ", "!! "),
    2: ORIGINAL,
    3: f"{ORIGINAL} token=made-up",
    4: f"{TEXT_GENERATOR.text(40)} {ITEM}",
    5: f"ann@example.org {TEXT_GENERATOR.text(40)}",
    6: None,
    7: "",
}
REDACTED_TEXT = TEXTS[5].replace("ann@example.org", "<EMAIL>")


def digest(text):
    return sha256(text.encode()).hexdigest()


def write_corpus(spark, folder, rows):
    docs_df = table(spark, rows).selectExpr(
        "*", "string(NULL) lang", "bigint(length(text)) n_chars"
    )
    with_clashing_columns(docs_df, "kept", "leaks", "ids").write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = table(spark, [(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (10, TEXTS[10])]
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = raw_df = read_table(spark, folder, "documents")
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, apply_stage), extra_ids in zip(
        filters, ([2, 3, 4, 5, 10], [2, 4, 5], [2, 5], [2, 5])
    ):
        docs_df = stage(apply_stage(spark, docs_df, folder))
        assert docs_df.dtypes == raw_df.dtypes
        assert_same_rows(docs_df.select("doc_id"), zip([*CLEAN_TEXTS, *extra_ids]))
    expected_texts = CLEAN_TEXTS | {2: ORIGINAL, 5: REDACTED_TEXT}
    assert_same_rows(
        docs_df.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts.values()],
    )
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )
    assert_same_rows(
        tokenize(spark, docs_df, folder).drop("spans_hash"),
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text), ids)
            for (doc_id, text), ids in zip(
                expected_texts.items(), tokenizer.encode(list(expected_texts.values()))
            )
        ],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_reports_summarize_operator_results(spark, folder):
    original_size = len(ORIGINAL.encode())
    span = f"assign:{len(ORIGINAL) + 1}:{len(TEXTS[3])}"
    for report, expected in (
        (queries.benchmark_leaks, (4, True, 1, "0", 0)),
        (
            queries.repeated_bytes,
            (3, original_size + 14, original_size, 1, digest(" token=made-up")),
        ),
        (
            queries.repeated_passages,
            (3, original_size + 14, original_size, 1, digest(" token=made-up"), [2]),
        ),
        (queries.secret_spans, (3, 1, 0, 0, digest(span), span)),
        (
            queries.personal_data_spans,
            (5, 1, 0, 0, 0, digest("email:0:15"), "email:0:15"),
        ),
    ):
        assert_same_rows(
            report(spark, folder).filter(f"doc_id = {expected[0]}"), [expected]
        )


@pytest.mark.parametrize(
    "report, source, columns",
    [
        (
            queries.near_duplicate_classes,
            "documents",
            "class_id:bigint,class_size:bigint,kept:",
        ),
        (
            queries.embedding_components,
            "embeddings",
            "n_links:bigint,component_id:bigint,kept:",
        ),
        (queries.quality_scores, "documents", "quality_score:double,kept:boolean"),
        (
            queries.url_verdicts,
            "pages",
            "host:string,path:string,rule:string,verdict:string",
        ),
        (
            queries.token_digests,
            "documents",
            "n_tokens:bigint,ids_sha256:string,decoded_sha256:",
        ),
    ],
)
def test_reports_return_one_row_per_source_row(
    spark, sample_dir, report, source, columns
):
    result_df = report(spark, sample_dir)
    assert columns in result_df.schema.simpleString()
    source_ids_df = read_table(spark, sample_dir, source).select(result_df.columns[0])
    assert_same_rows([row[:1] for row in result_df.collect()], source_ids_df)
