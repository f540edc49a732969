import corpus_pipeline
from cartlens.llm.text import staged
from cartlens.session import new_work_dir


def test_stages_hand_on_documents(spark, docs):
    folder = new_work_dir(spark, "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id < 120 as int) as quality", "0 as toxic").write.parquet(f"{folder}/labels.parquet")
    left, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = staged(stage(spark, left, folder), "stage")
        assert left.columns == docs.columns, name
        counts.append(left.count())
    assert counts[0] > counts[1] > 0 and counts[2] <= counts[1] and counts[3] <= counts[2]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in left.select("doc_id").collect()}
