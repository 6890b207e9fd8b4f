import numpy as np

import corpus_pipeline
from seriesml.storage import write_table
from tests.llm.support import to_row_multiset, documents
from tests.llm.test_decontamination import reference_contamination, build_ngram_index
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import (
    reference_fingerprint,
    reachable,
    within_hamming_distance,
)
from tests.support import settings


def test_each_stage_transforms_previous_stage_output(spark, corpus, tmp_path):
    docs_df = input_df = spark.read.parquet(f"{corpus.folder}/documents.parquet")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = write_table(
            stage(spark, docs_df, corpus.folder), f"{tmp_path}/{name}"
        )
        outputs.append(to_row_multiset(docs_df, "doc_id", "text"))
    filtered, deduplicated, decontaminated, masked, mixed = outputs

    assert 0.8 * len(corpus.documents) < filtered.total() < len(corpus.documents)
    assert not any(reference_counts(text)[-1] for _, text in filtered)

    clusters = dict(
        zip(
            filtered,
            reachable(
                within_hamming_distance(
                    np.array(
                        [reference_fingerprint(text) for _, text in filtered], np.uint64
                    ),
                    4,
                )
            ),
        )
    )
    assert sorted(clusters[row] for row in deduplicated.elements()) == sorted(
        set(clusters.values())
    ) and len(deduplicated) < len(filtered)

    ngram_index = build_ngram_index(corpus.benchmark, 10)
    assert not any(
        reference_contamination(text, ngram_index)[1] for _, text in decontaminated
    )
    assert (
        {row for row in deduplicated if reference_contamination(row[1], ngram_index)[1]}
        == set(deduplicated - decontaminated)
        != set()
    )

    assert masked.total() == decontaminated.total() and not any(
        reference_spans(text) for _, text in masked
    )
    assert (
        {row for row in decontaminated if reference_spans(row[1])}
        == set(decontaminated - masked)
        != set()
    )

    assert set(mixed) < set(masked) and max(mixed.values()) > 1


def test_mask_preserves_session_batch_size_and_does_not_truncate_text(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    text = "word " * 2000
    # The email address is synthetic test data.
    docs_df = documents(spark, [(1, f"{text}nobody@example.com"), (2, None)])
    with settings(spark, {conf_key: "1024"}):
        assert to_row_multiset(
            corpus_pipeline.mask(spark, docs_df, ""), "doc_id", "text"
        ) == {(1, f"{text}[EMAIL]"): 1, (2, None): 1}
        assert spark.conf.get(conf_key) == "1024"


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(corpus_pipeline.run(spark, empty_corpus.folder))
