"""The five stages from raw documents to packed sequences, over a small corpus."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_clean_documents_and_the_last_packs_them(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, kept = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == documents.columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1")
    # so small a corpus has only a handful of toxic texts to learn terms from
    assert docs.join(toxic, "doc_id", "left_semi").count() < toxic.count() / 2
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept[-1]
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n <> end OR n > 2048").isEmpty()
    assert corpus_pipeline.run(spark, folder).count() == packed.count()
