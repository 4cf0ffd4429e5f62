"""The corpus pipeline from raw documents to packed sequences, on made-up documents."""

import corpus_pipeline
from castellan.session import job_folder


def test_pipeline_keeps_one_of_each_clean_document(spark):
    shared = "A line that very many documents hold and that is long enough to go"
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(120))
    rows = [(i, f"{own(i)}\n{shared}") for i in range(8)]
    rows += [(20, own(0) + " changed"), (21, own(3)), (30, "### " * 200), (31, None), (32, ""), (33, "too short")]
    folder = job_folder(spark, "test-pipeline")
    documents = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    # Copies, junk and texts without content go; one source alone is taken whole, once.
    assert sorted(r["doc_id"] for r in packed) == list(range(8))
    lengths = {r["doc_id"]: r["length"] for r in packed}
    assert max(lengths, key=lengths.get) == 7  # the shared line stays in one document
