"""Token alignment against both libraries' own tokens of whole texts and plain counting."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelhouse.llm import token_alignment
from reelhouse.llm.pieces import read_model

ODD_TEXTS = [
    None, "", " ", "\n\n", "it's  the\n\nend \t x\t\t y \r\n z;\r", "x▁ y", "<|endoftext|> <s> </s>", "ab\t ", "end  \n ",
    "é é 中文字符 😀😀 \x00\x1c a b   c　 d", "ha" * 3000, "-" * 2000 + " " * 500 + "=" * 777, "don't 'll 12 345",
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return [read_model(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(text, byte_tokenizer, processor):
    """Groups of the whole text's tokens, cut at the intersection of both sets of ends."""
    if not text:
        return []
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    first = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    second = processor.encode(text)
    sides = [
        [(i, bytes(letters[c] for c in byte_tokenizer.id_to_token(i))) for i in first.ids],
        [(i, bytes([int(p[1:-1], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()) for i in second for p in [processor.id_to_piece(i)]],
    ]
    if any(b"".join(token for _, token in side) != (" " + text).encode() for side in sides):
        return []
    ended = []
    for side in sides:
        at, ends = 0, []
        for i, token in side:
            at += len(token)
            ends.append((at, i))
        ended.append(ends)
    cuts = sorted({e for e, _ in ended[0]} & {e for e, _ in ended[1]})
    groups, before = [], 0
    for cut in cuts:
        groups.append(tuple([i for e, i in ends if before < e <= cut] for ends in ended))
        before = cut
    return groups


def check(spark, texts, models):
    byte_tokenizer = Tokenizer.from_str(models[0].decode())
    byte_tokenizer.encode_special_tokens = True
    processor = SentencePieceProcessor(model_proto=models[1])
    groups = [plain_groups(text, byte_tokenizer, processor) for text in texts]
    links = [Counter((a, b) for g in own for a in g[0] for b in g[1]) for own in groups]
    count = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(n, t, 7) for n, t in enumerate(texts)], "doc_id long, text string, n_a int")
    aligned = token_alignment.align_tokens(docs, *models)
    rows = {row["doc_id"]: row for row in token_alignment.add_support(aligned).collect()}
    assert len(rows) == len(texts)
    for n, own in enumerate(groups):
        row = rows[n]
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own), texts[n]
        sizes = [sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), sum(links[n].values())]
        assert [row[c] for c in ("n_a", "n_b", "n_groups", "n_links")] == sizes
        assert row["n_best"] == sum(times for pair, times in links[n].items() if count[pair] == highest[pair[0]])
        assert row["count_sum"] == sum(times * count[pair] for pair, times in links[n].items())


def test_alignment_equals_cutting_whole_texts(spark, models, monkeypatch):
    pick = random.Random(4)
    marks = [" ", "  ", "\n", "\t", "\r", ",", "the", "Zebra", "ß", "字", "==", "'s", "12", " ", "unbelievable"]
    texts = ODD_TEXTS + ["".join(pick.choices(marks, k=pick.randrange(1, 40))) for _ in range(300)]
    check(spark, texts, models)
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    check(spark, texts[:40], models)


def test_empty_table(spark, models):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.add_support(token_alignment.align_tokens(docs, *models)).count() == 0


def test_groups_of_random_token_ends():
    pick = random.Random(6)
    for _ in range(300):
        total = pick.randrange(1, 60)
        ends = [sorted({*pick.sample(range(1, total + 1), pick.randrange(total)), total}) for _ in range(2)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        assert token_alignment.shared_groups(*ends) == [tuple(side.index(end) + 1 for side in ends) for end in shared]
