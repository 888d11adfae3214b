"""The jobs over whole tables against plain Python."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from weblens.llm import queries
from tests.llm.test_near_duplicates import brute_force


@pytest.fixture
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_archived_pages(spark, tables):
    newest, expected = {}, {}
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in rows(tables, "pages")}
    for page, payload in sorted(payloads.items()):
        newest[payload] = page
    for page, payload in payloads.items():
        first = newest[payload]
        expected[page] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                          "response" if first == page else "revisit", None if first == page else first)
    got = {r[0]: tuple(r)[1:] for r in queries.archived_pages(spark, tables).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    assert got == expected


def test_document_components(spark, tables):
    expected = brute_force([(r["doc_id"], r["text"]) for r in rows(tables, "documents")], 3, 85)
    got = queries.document_components(spark, tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_document_pieces(spark, tables):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for r in rows(tables, "documents"):
        ids = model.encode(r["text"] or "")
        expected[r["doc_id"]] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                 hashlib.sha256(model.decode(ids).encode()).hexdigest())
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.document_pieces(spark, tables).collect()}
    assert got == expected


def test_top_vectors(spark, tables):
    table = pq.read_table(f"{tables}/embeddings.parquet")
    vectors = next(c for c in table.schema if c.name != "vec_id" and "list" in str(c.type)).name
    ids = table["vec_id"].to_numpy()
    whole = np.floor(256 * np.array(table[vectors].to_pylist(), np.float64)).astype(np.int64)
    expected = set()
    for k in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[k]
        best = [j for j in np.lexsort((ids, -scores)) if j != k][:5]
        expected |= {(int(ids[k]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    got = queries.top_vectors(spark, tables).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_held_out_labels(spark, tables):
    ids = {r["doc_id"] for r in rows(tables, "documents")}
    for job, parts, rest in ((queries.document_languages, 4, 2), (queries.toxic_documents, 5, 0)):
        got = job(spark, tables).collect()
        assert {r.doc_id: r.held_out for r in got} == {i: zlib.crc32(str(i).encode()) % parts == rest for i in ids}
        assert all(0 <= r.score <= 1 for r in got)
