import os

import pytest
import sentencepiece

from weblens.llm.piece_codec import WordTable, encode_pieces

TEXTS = [None, "", " ", "  ", "a", "a ", "  a  b ", "a ▁b", "a▁ b", "▁", "a\n\nb \t c", "x\x00y z", "<s> </s> <0x0A> a", "ﬁ Ａ é",
         "日本 語  text", "a" * 3000, "🙂 🙂🙂 ", "　a ​ b", "foo" + " " * 40 + "bar", " " * 17, "a b " * 20_000, "a b"]


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(spark, library):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id int, text string, decoded string"))
    assert got.columns == ["doc_id", "text", "piece_ids", "decoded"]
    for r in got.collect():
        ids = library.encode(r.text or "")
        assert (r.piece_ids, r.decoded) == (ids, library.decode(ids)), repr(r.text)[:50]
    assert encode_pieces(got.limit(0)).count() == 0


def test_corpus_and_a_table_that_starts_anew(spark, library, data_dir):
    table = WordTable(library.serialized_model_proto())
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    for start in range(0, 200, 50):
        texts = [r.text for r in docs.orderBy("doc_id").collect()[start : start + 50]]
        ids, decoded = table.encode(texts)
        assert ids.to_pylist() == library.encode(texts) and decoded == library.decode(library.encode(texts))
        table.clear()
