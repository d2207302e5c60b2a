"""Encoding, token alignment and whitening against the libraries themselves and brute force, over made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from shardex.llm.alignment import align_texts, with_link_counts
from shardex.llm.queries import tokenizer_definition
from shardex.llm.trie_bpe import decode_ids, encode_texts, token_bytes
from shardex.llm.whitening import Spectrum, whiten

RNG = random.Random(7)
TEXTS = [
    None, "", " ", "  two  spaces ", "a" * 700, "x", "x", "<|endoftext|>a<|startoftext|> b<|endoftext|>", "don't I'LL we're", "line\none\r\n\ttwo",
    "café café \U0001f44d\U0001f3fd 日本語 ΣΣ", "a▁b", "word " * 900, "3.14159 1,000,000", "\x00\x1c\x85",
    *["".join(RNG.choices("aeinorst  .,'\n\t12éß日\U0001f44d", k=RNG.randint(1, 60))) for _ in range(300)],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, _row int, links string").repartition(3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_equal_the_tokenizer(docs, name):
    from tokenizers import Tokenizer

    definition = tokenizer_definition(name=name)
    library = Tokenizer.from_str(definition)
    encoded = encode_texts(docs, definition)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    decoded = {r.doc_id: r.decoded for r in decode_ids(encoded, definition).collect()}
    assert decoded == {i: library.decode(ids[i], skip_special_tokens=False) for i in ids}


def brute_force_alignment(texts):
    """Groups and links from the decoded bytes of both tokenizers' tokens alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(tokenizer_definition(name="byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    result = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        sides = []
        for ids, spelled in (
            (a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: token_bytes(a.id_to_token(i))),
            (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
        ):
            words = [spelled(i) for i in ids]
            sides.append((b"".join(words), list(zip(np.cumsum([len(w) for w in words]).tolist(), ids))))
        groups, links, start = [], Counter(), 0
        if text and sides[0][0] == sides[1][0] == raw:
            for cut in sorted({e for e, _ in sides[0][1]} & {e for e, _ in sides[1][1]}):
                x, y = ([i for e, i in side if start < e <= cut] for _, side in sides)
                groups.append((x, y))
                links.update((p, q) for p in x for q in y)
                start = cut
        result.append((groups, links))
    return result


@pytest.mark.parametrize("common", [250_000, 20])
def test_alignment_equals_brute_force(docs, common):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        aligned = align_texts(docs, tokenizer_definition(name="byte_bpe_50k.json"), f.read())
    got = {r.doc_id: r for r in with_link_counts(aligned, common).collect()}
    want = brute_force_alignment(TEXTS)
    count = Counter(link for _, links in want for link in links)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    assert sorted(got) == list(range(len(TEXTS)))
    for i, (groups, links) in enumerate(want):
        assert got[i].groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))
        assert got[i].n_links == sum(links.values())
        assert got[i].count_sum == sum(n * count[link] for link, n in links.items())
        assert got[i].n_best == sum(n for link, n in links.items() if count[link] == best[link[0]])


def test_rank_one_updates_give_the_spectrum_of_all_vectors():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        n, size = rng.integers(1, 40), rng.integers(1, 20)
        x = np.floor(rng.normal(size=(n, size)) * 200)[rng.integers(0, n, size=rng.integers(1, 60))] + rng.choice([0, 100_000])
        joined = Spectrum(size)
        for part in np.array_split(x, rng.integers(1, 5)):
            own = Spectrum(size)
            if len(part):
                own.add_vectors(part)
            count, total, rows = own.row()
            joined.add(count, total, rows.reshape(size, size))
        centred = x - x.mean(axis=0)
        scatter = centred.T @ centred
        assert np.allclose(joined.vectors * joined.values @ joined.vectors.T, scatter, atol=1e-8 * max(1, np.abs(scatter).max()))
        assert np.allclose(joined.vectors.T @ joined.vectors, np.eye(size), atol=1e-9)


def test_whitening_equals_an_eigendecomposition_of_all_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(0.1, 0.6, 12)).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] + [0.5] * 11, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] + [0.0] * 11, "x"), (904, [], "x")]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, x string").repartition(20)).toPandas()
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    values, basis = values[::-1], basis[:, ::-1]
    assert got.groupby("vec_id").size().to_dict() == dict.fromkeys(range(400), 8)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ basis[:, :8] / np.sqrt(values[:8])
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum())
    assert got.identity_error.max() < 1e-9 and set(got.n) == {400}
    exact = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got.groupby("vec_id").deviation.first().astype(int).tolist() == exact.tolist()


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.1])], [(1, [0.5, 0.1]), (2, [0.5, 0.1])], [(1, None)]])
def test_vectors_without_variance_give_nothing(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_fewer_directions_than_components(spark):
    got = whiten(spark.createDataFrame([(1, [0.0, 0.0, 0.0]), (2, [1.0, 1.0, 0.0]), (2, [1.0, 1.0, 0.0])], "vec_id long, embedding array<double>")).collect()
    assert [(r.component, round(r.explained, 9)) for r in got] == [(1, 1.0)] * 3


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert encode_texts(none, tokenizer_definition()).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        assert with_link_counts(align_texts(none, tokenizer_definition(name="byte_bpe_50k.json"), f.read())).count() == 0
