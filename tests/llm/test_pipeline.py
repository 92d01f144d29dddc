import corpus_pipeline
from tessera.llm.storage import table


def test_stages(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, odd_dir).checkpoint()
        assert kept.columns == columns and 0 < kept.count() <= before.count()
        assert kept.join(before, "doc_id", "left_anti").filter("doc_id IS NOT NULL").count() == 0
        if name == "exact copies":
            texts = [(r.text or "").encode().lower() for r in kept.select("text").collect()]
            assert len(texts) == len(set(texts)) and len(texts) == len({(r.text or "").encode().lower() for r in before.collect()})
    mixed = corpus_pipeline.mix_sources(spark, kept, odd_dir).checkpoint()
    assert mixed.columns == columns and mixed.groupBy("doc_id").count().filter("count > 2").count() == 0
    assert corpus_pipeline.encode(spark, mixed, odd_dir).count() == mixed.count()


def test_no_documents(spark, odd_dir):
    none = table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd_dir).count() == 0
