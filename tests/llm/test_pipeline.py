from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_words,
    generate_text,
    stored,
    with_clashing_columns,
)
from tests.support.compare import rows


def test_applies_every_stage_and_leaves_clean_documents_unchanged(
    spark, tmp_path, output
):
    passage = generate_text("passage", 60)
    clean_texts = {i: generate_text(i, 200) for i in range(30)}
    # The low-quality text and the password are synthetic test data.
    dirty_texts = {
        40: generate_text(40, 200).upper().replace(" ", "$$$ "),
        41: None,
        42: "",
        43: f"{generate_text(43)}\n{passage}",
        44: f"{passage}\n{generate_text(44)}",
        45: clean_texts[1],
        46: replace_words(clean_texts[2], 1, 2),
        47: f"{generate_text(47)} password=made-up-word",
        None: generate_text(48),
    }
    docs_df = documents(
        spark, [*clean_texts.items(), *dirty_texts.items(), (3, clean_texts[3])]
    )
    docs_df = with_clashing_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("long"))
    )

    packed_df = corpus_pipeline.run(
        spark, stored(tmp_path, documents=docs_df.toArrow()), output
    )

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [df.count() for df in stage_dfs] == [37, 36, 34, 34]
    expected = {
        None: generate_text(48),
        **clean_texts,
        43: dirty_texts[43],
        44: generate_text(44),
    }
    expected[47] = f"{generate_text(47)} password=[SECRET]"
    assert [row[:3] for row in rows(stage_dfs[-1])] == [
        (i, t, len(t)) for i, t in expected.items()
    ]
    assert rows(packed_df.select("doc_id", "n_tokens")) == [
        (doc_id, len(text.split()) + 1) for doc_id, text in expected.items()
    ]


def test_empty_corpus(spark, tmp_path):
    input_dir = stored(tmp_path, documents=documents(spark, []).toArrow())
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
