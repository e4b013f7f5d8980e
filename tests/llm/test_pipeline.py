"""Test that each corpus pipeline stage drops or modifies only the documents constructed to trigger it."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from heatledger.llm import tables
from heatledger.llm.frames import checkpoint_and_cleanup
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_words,
    read_table,
    collect_dicts,
    join_words,
    write_corpus,
)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    # Synthetic data: the word "zogblit" marks a text as toxic.
    texts = {
        n: join_words(generate_words(n, 80), ["zogblit"] * (n % 4 == 0)) + "\n"
        for n in range(200)
    }
    long_doc_words = generate_words(300, 3_000)
    passage = generate_words(301, 60)
    benchmark_item = generate_words(302, 30)
    texts |= {
        301: texts[1],
        302: join_words(long_doc_words),
        303: join_words(long_doc_words[:-1], ["changed"]),
        304: join_words(generate_words(304, 200), passage),
        305: join_words(passage, generate_words(305, 200)),
        306: join_words(passage),
        307: join_words(generate_words(307, 100), benchmark_item),
    }
    folder = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", f"source {n % 3}", len(text)) for n, text in texts.items()
        ],
        labels=[(n, 1, int(n % 4 == 0)) for n in range(150)],
        benchmark=[(1, join_words(benchmark_item))],
    )
    docs = tables.read_documents(spark, folder).withColumns(
        {name: lit(-1) for name in ("toxicity", "n_words", "row")}
    )
    current_rows, changes = collect_by_doc_id(docs), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_rows, input_dtypes = current_rows, docs.dtypes
        docs = checkpoint_and_cleanup(stage(spark, docs, folder))
        current_rows = collect_by_doc_id(docs)
        assert docs.dtypes == input_dtypes
        changes.append(
            (
                previous_rows.keys() - current_rows.keys(),
                {n for n in current_rows if current_rows[n] != previous_rows[n]},
            )
        )

    assert changes == [
        (set(range(0, 200, 4)), set()),
        ({301, 303}, set()),
        ({306}, {304, 305}),
        ({307}, set()),
    ]
    assert current_rows[304]["text"] == join_words(
        generate_words(304, 200)
    ) and current_rows[304]["n_chars"] == len(current_rows[304]["text"])

    mixed = collect_dicts(corpus_pipeline.mix_to_weights(spark, docs, folder))
    total_words = sum(len(row["text"].split()) for row in current_rows.values())
    assert sum(row["size"] for row in mixed) == pytest.approx(
        1.5 * total_words, rel=0.1
    )
    assert all(
        row["text"] == current_rows[row["doc_id"]]["text"] and row["copy"] in (0, 1)
        for row in mixed
    )


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_handles_edge_case_and_empty_corpora(spark, corpora, kind):
    actual = collect_dicts(corpus_pipeline.run(spark, corpora[kind]))
    docs = read_table(corpora[kind], "documents")
    assert bool(actual) == bool(docs)
    assert {row["doc_id"] for row in actual} <= {doc["doc_id"] for doc in docs}
