import pyarrow as pa
from pyspark.sql import functions as F

from weblens.llm.piece_codec import encode_pieces
from weblens.llm.tables import BATCH_BYTES, map_batches

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"rows": [b.num_rows], "bytes": [b.nbytes]})

    spark.conf.unset(LIMIT)
    rows = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("text"), 2000).alias("text"))
    found = map_batches(rows, sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r.bytes for r in found) < 1.1 * BATCH_BYTES


def test_a_lower_limit_stays_and_encoding_sets_one(spark, tmp_path, monkeypatch):
    (tmp_path / "piece_bpe_32k.model").write_bytes(b"")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([("a",)], "text string")
    for before, after in (("64m", str(BATCH_BYTES)), ("1m", "1m")):
        spark.conf.set(LIMIT, before)
        encode_pieces(docs)
        assert spark.conf.get(LIMIT) == after
    spark.conf.unset(LIMIT)
