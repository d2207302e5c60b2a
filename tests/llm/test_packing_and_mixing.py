"""Packing against exact optima and round trips; source mixing against its targets."""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shardex.llm import packing as P
from shardex.llm.mixing import capped_shares, mix_sources, repeat_documents


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


TEXTS = [
    "Plain words, and more. words...", "it's I'LL don't O'Neil's", "İstanbul ΑΣ ΣΑΣ. e\u0301tude É É,", "a\tb\r\nc\u00a0d\u2003e", "x² ½ 12,5 3.14 %%%, ###.",
    "<|endoftext|>.", "中文 字,", "", None, "word," * 50, "ʰa aʰ. ª,", "A" * 100 + ".",
]


def test_ids_by_word_equal_ids_of_whole_texts(tokenizer):
    ids = P.WordIds(tokenizer, limit=5)
    for text in TEXTS:
        want = ids.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids.of(text or ""), "<u4").tolist() == want, text


def test_best_fit_stays_between_the_bound_and_capacity():
    rng = random.Random(0)
    for _ in range(60):
        lengths = np.array([rng.randint(1, 20) for _ in range(rng.randint(1, 60))])
        sequence, offset, n = P.best_fit_decreasing(lengths, 20)
        assert P.sequences_needed(lengths, 20) <= n
        for s in range(n):
            own = sorted(zip(offset[sequence == s].tolist(), lengths[sequence == s].tolist(), strict=True))
            assert [o for o, _ in own] == np.r_[0, np.cumsum([k for _, k in own])[:-1]].tolist() and sum(k for _, k in own) <= 20


def test_bound_sees_what_the_sum_does_not():
    assert P.sequences_needed(np.array([11] * 6), 20) == 6
    assert P.sequences_needed(np.array([7] * 6), 20) == 3


def test_packed_pieces_rebuild_every_document(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(P, "PIECES_PER_GROUP", 20)
    rows = [(i % 90 or None, TEXTS[i % len(TEXTS)], i, 0) for i in range(120)]
    packed = P.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset long, _x int"), tokenizer, capacity=16).collect()
    model, sequences, want = P.WordIds(tokenizer), defaultdict(list), []
    for i, text, *_ in rows:
        ids = model.of(text or "") + bytes(4)
        want += [(i, k, k * 16, len(ids[at : at + 64]) // 4, zlib.crc32(ids[at : at + 64])) for k, at in enumerate(range(0, len(ids), 64))]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:5]) for r in packed)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1].tolist()] and ends[-1] <= 16
    assert len(sequences) <= sum(w[3] for w in want) / 16 * 1.1 + 1


def test_exchanges_go_on_while_they_save_sequences(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(P, "PIECES_PER_GROUP", 30)
    turns, pack = [], P._pack_groups

    def watched(pieces, groups, turn, capacity):
        packed = pack(pieces, groups, turn, capacity).checkpoint()
        before = pieces.filter("_first").count() if turn else None
        turns.append((before, packed.filter("_first").count(), packed.filter("_gap > 0 and not _full").select("_group").distinct().count()))
        return packed

    monkeypatch.setattr(P, "_pack_groups", watched)
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, "word " * rng.randint(24, 44)) for i in range(3000)], "doc_id long, text string")
    P.pack_documents(docs, tokenizer, capacity=100).count()
    before, after, with_gap = turns[-1]
    assert len(turns) > 4 and (after >= before or with_gap < 2)


def test_empty_table_packs_to_nothing(spark, tokenizer):
    assert P.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_shares_stop_at_the_cap():
    assert capped_shares([10, 10, 80], [5, 2, 1], 3) == pytest.approx([30, 30, 40])
    assert capped_shares([50, 50], [1, 1], 3) == pytest.approx([50, 50])
    assert capped_shares([0, 10], [5, 2], 3) == pytest.approx([0, 10])


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.expovariate(0.02)), rng.choice(["a", "b", "B", None])) for i in range(1500)] + [(7, None, "a"), (8, "w w", "b"), (8, "w w", "b"), (None, "w", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    got = mixed.collect()
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size * r.equal_rows
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(len((t or "").split()) for _, t, _ in rows))
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs.repartition(7)).collect()))
    assert repeat_documents(docs, mixed).count() == sum(r.copies * r.equal_rows for r in got)


def test_empty_table_mixes_to_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_tokenizer_definition_is_json(tokenizer):
    assert json.loads(tokenizer)["model"]["type"] == "BPE"


def test_other_tokenizers_encode_whole_texts():
    from tokenizers import Tokenizer

    from shardex.llm.queries import tokenizer_definition

    for name, by_word in (("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)):
        ids, library = P.WordIds(tokenizer_definition(name=name)), Tokenizer.from_str(tokenizer_definition(name=name))
        assert ids.by_word == by_word
        for text in ("Two words,  more.\n\nAnd 12 LAST", " x", ""):
            assert np.frombuffer(ids.of(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
