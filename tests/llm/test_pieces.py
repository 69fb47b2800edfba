"""SentencePiece encoding by words against the library's encoding of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from reelhouse.llm import pieces, queries

ODD_TEXTS = [
    None, "", " ", "  ", "\n", "\n\n a", "a  b   c    ", "tab\there\r\n;\r\n )\r", "▁x▁ y ▁", "▁▁ ▁",
    "<s>hi</s> <unk> <0x41>", "\x00a\x1c b c　d​e", "é é ﬁ ① 😀 中文字 ไทย العربية", "a" * 5000, "ab " * 9000 + "é" * 3000,
]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def check(spark, texts, model):
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, decoded string")
    whole = SentencePieceProcessor(model_proto=model)
    rows = pieces.round_trip(docs.unionByName(docs.limit(3)), model).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        ids = whole.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["piece_ids"], dtype="<u4").tolist() == ids, row["text"]
        assert row["decoded"] == whole.decode(ids)


def test_ids_equal_those_of_whole_texts(spark, model):
    pick = random.Random(2)
    marks = [" ", "  ", "\n", "\t", "\r", "▁", ",", "the", "Zebra", "ß", "字", "=", "'s"]
    check(spark, ODD_TEXTS + ["".join(pick.choices(marks, k=pick.randrange(1, 40))) for _ in range(500)], model)


def test_models_with_other_rules_encode_whole_texts(spark, model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.remove_extra_whitespaces = True
    assert pieces.words_are_independent(model) and not pieces.words_are_independent(proto.SerializeToString())
    check(spark, ODD_TEXTS, proto.SerializeToString())


def test_a_full_table_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_WORDS", 2)
    table, plain = pieces._WordTable(pieces.without_prefix(model)), pieces.without_prefix(model)
    for word in [" a", " b", " c", " a", " " + "long" * 40, " b"]:
        assert np.frombuffer(table[word], dtype="<u4").tolist() == plain.encode(word)
        assert len(table) <= 2


def test_documents_come_back_from_their_ids(spark, sf0001):
    rows = queries.piece_round_trips(spark, sf0001)
    texts = queries.read_table(spark, sf0001, "documents").selectExpr("doc_id", "sha2(text, 256) AS given")
    assert rows.join(texts, "doc_id").where("given = decoded_sha256").count() == texts.count()


def test_round_trip_needs_one_python_step(spark, model):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    plan = pieces.round_trip(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
