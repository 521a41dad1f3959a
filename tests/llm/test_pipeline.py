import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from fixledger.llm.queries import load_tokenizer_model
from fixledger.llm.tokenizer import decode_ids
from tests.llm.corpus import generate_lines, prose, with_conflicting_columns
from tests.support import collect_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose(900, 25)
SIX_LINES = generate_lines(902, 6)
PASSAGE = generate_lines(901, 20)
# Deliberately corrupted, low-quality text.
JUNK = [(doc_id, prose(doc_id, 60).replace(" ", "### ")) for doc_id in range(40, 60)]
CLEAN = [(doc_id, generate_lines(doc_id, 2 + doc_id % 7)) for doc_id in range(40)]
CASES = [
    (100, f"{generate_lines(100, 4)}\n{PASSAGE}"),
    (101, f"{generate_lines(101, 9)}\n{PASSAGE}"),
    (102, CLEAN[5][1]),
    (103, CLEAN[6][1].replace("\n", " ")),
    (104, f"{prose(104, 30)} {ITEM} {prose(105, 30)}"),
    *[(105, generate_lines(105, 5))] * 2,
    (106, generate_lines(106, 5000)),
    # Line deduplication leaves two thirds of a quoted benchmark item and one unique line of a near-duplicate.
    (108, f"{generate_lines(108, 3)}\n{generate_lines(902, 2)}"),
    (109, f"{generate_lines(109, 3)}\n{SIX_LINES}"),
    (110, f"{generate_lines(106, 5000)}\n{prose(110, 9)}"),
    (None, generate_lines(107, 5)),
    (200, None),
    (201, ""),
]


def write_folder(spark, data_dir, rows) -> str:
    labels = [
        (doc_id, int((doc_id, text) in CLEAN))
        for doc_id, text in rows
        if (doc_id, text) in CLEAN + JUNK
    ]
    docs = [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows]
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels += [(200, 1), (201, 1), (None, 1), (3, None)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items = [(1, ITEM), (2, SIX_LINES), (None, None)]
    table(spark, "item_id long, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_folder(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN + JUNK + CASES
    )
    return corpus_pipeline.run(spark, data_dir).withColumn(
        "text", decode_ids(load_tokenizer_model())
    )


def test_drops_low_quality_duplicate_and_contaminated_documents(result):
    retained_ids = [doc_id for (doc_id,) in collect_rows(result, "doc_id")]
    assert retained_ids == [*range(40), 100, 101, 105, 106, 108, 200, None]


def test_keeps_one_accepted_null_or_empty_text_with_zero_tokens(result):
    assert collect_rows(result.filter("doc_id >= 200"), "doc_id", "n_tokens") == [
        (200, 0)
    ]


def test_removes_only_duplicate_lines(result):
    texts = dict(collect_rows(result, "doc_id", "text"))
    original_texts = dict(CLEAN + CASES)
    assert [
        doc_id
        for doc_id, text in texts.items()
        if text != (original_texts[doc_id] or "")
    ] == [101]
    assert texts[101].startswith(generate_lines(101, 9)) and texts[101].count("\n") < 19
    assert result.filter(
        (col("n_chars") != length("text")) | ~col("round_trip")
    ).isEmpty()


def test_partial_chunk_removal_updates_n_chars(spark):
    texts = ["a\nb\nc", "d\na\nb", "b\nc"]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)],
    )
    deduped_df = corpus_pipeline.dedup_lines(spark, docs, "")
    assert collect_rows(deduped_df, "doc_id", "text", "n_chars") == [
        (0, "a\nb\nc", 5),
        (1, "d", 1),
    ]


def test_extra_columns_pass_through(result):
    extra_columns = (
        "key",
        "_key",
        "score",
        "n_removed_chunks",
        "fingerprint",
        "item_id",
    )
    assert set(collect_rows(result, *extra_columns)) == {
        ("extra",) * len(extra_columns)
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).count() == 0
