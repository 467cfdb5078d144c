from pyspark.sql import functions as F

import corpus_pipeline
from creditmesh.llm import byte_bpe


def test_encoded_documents_tell_whether_they_survive_decoding(spark, docs, out_dir, monkeypatch):
    got = corpus_pipeline.encode_documents(spark, docs, out_dir).collect()
    assert len(got) == docs.count() and all(r.intact for r in got)
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in got)

    def altered(text, path):
        # Decoded bytes made wrong for the test.
        return F.struct(byte_bpe.encode_column(text, path).alias("token_ids"), F.lit(b"other").alias("decoded"))

    monkeypatch.setattr(byte_bpe, "round_trip_column", altered)
    assert not any(r.intact for r in corpus_pipeline.encode_documents(spark, docs, out_dir).collect())
