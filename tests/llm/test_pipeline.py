"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from gavelcast.session import create_local_df
from tests.llm.corpus import documents, replace_words, generate_text, words_of

COLUMNS = "lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, labels) -> list[str]:
    docs = documents(
        spark,
        [
            (doc_id, text, None, source, text and len(text) or 0)
            for doc_id, text, source in rows
        ],
        COLUMNS,
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return docs.dtypes


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "blorp" is a placeholder for a toxic word.
    toxic = [(n, f"{generate_text(n, 80)} blorp", "web") for n in range(100, 121)]
    clean = [
        (n, generate_text(n, 200), "web" if n % 10 else None) for n in range(60)
    ] + [(60, generate_text(60, 30_000), "web")]
    with_quote = (
        70,
        f"{generate_text(70, 300)}\n{clean[2][1]}\n{generate_text(71, 300)}",
        "books",
    )
    concatenated = (71, f"{clean[3][1]}\n{clean[4][1]}", "web")
    edge_cases = [
        (80, None, "web"),
        (81, "", None),
        (None, generate_text(82, 90), "books"),
    ]
    rows = [
        *clean,
        *toxic,
        with_quote,
        concatenated,
        *edge_cases,
        clean[5],
        (72, replace_words(clean[1][1], [9], 0), "web"),
    ]
    input_dtypes = write_corpus(
        spark, tmp_path, rows, [(n, int(n >= 100)) for n, *_ in clean + toxic[1:]]
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    non_toxic, deduplicated, trimmed, mixed = (
        Counter(df.select("doc_id", "text", "source").collect()) for df in stage_dfs
    )
    assert non_toxic == Counter(rows) - Counter(toxic)
    assert deduplicated == Counter([*clean, with_quote, concatenated, *edge_cases])
    without_quote = (70, f"{generate_text(70, 300)}\n{generate_text(71, 300)}", "books")
    assert (
        trimmed == Counter([*clean, without_quote, *edge_cases])
        and stage_dfs[2].where("n_chars != length(text)").isEmpty()
    )
    assert mixed[without_quote] == mixed[edge_cases[2]] == 3
    assert set(mixed) < set(trimmed) and all(words_of(row[1]) for row in mixed)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row[0] for row in mixed.elements()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
