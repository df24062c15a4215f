import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from workflux.llm import packing
from workflux.llm.texts import utf8


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_give_back_every_document(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 60_000)
    rng = random.Random(8)
    some = ["Word's", "don't,", "É.", "é", "###,", "3.5,", "a.b.", "<|endoftext|>", " ", "日本語。", "x" * 40, "It'S.", "\x85", "ΑΣ."]
    texts = [rng.choice([" ", "\n", "  "]).join(rng.choice(some if i % 3 else some[:7]) + str(rng.randrange(50)) * (i % 2) for _ in range(rng.randrange(1, 400))) for i in range(150)]
    texts += [None, "", "  ", "long " * 9000, "<|EndOfText|> <|startoftext|>x"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    pieces = packing.packed_sequences(docs, vocabulary, window=256).collect()
    model, ids, used = Tokenizer.from_file(vocabulary), defaultdict(list), defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert len(own) == r.length > 0 and r.start == len(ids[r.doc_id])
        ids[r.doc_id] += own
        assert r.doc_tokens == len(model.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) + 1
    assert all(ids[i] == [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts))
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) == 256 and sum(n < 256 for n in used.values()) <= len({s >> 32 for s in used})


def test_marks_after_words_are_words_of_their_own(vocabulary):
    words = packing.WordTokenizer(vocabulary)
    text = " ".join(f"{word}{marks}" for word in ("one", "two", "h2o", "it's") for marks in ("", ".", "###", ",***", "_%"))
    ids, size = words.encode(*utf8(pa.array([text, "three<|endoftext|> <|endoftext|>. #"])))
    assert ids[: size[0]].tolist() == words.model.encode(text, add_special_tokens=False).ids
    assert ids[size[0] :].tolist() == words.model.encode("three<|endoftext|> <|endoftext|>. #", add_special_tokens=False).ids
    assert len(words.slot) == 4 + 4 + 3


def test_neighbours_share_windows():
    rng = np.random.default_rng(1)
    topic = rng.permutation(np.repeat(np.arange(10), 20))
    docs = [np.concatenate([rng.integers(0, 50, 20), 100 + t * 10 + rng.integers(0, 10, 5)]) for t in topic]
    order = packing.retrieval_order(np.concatenate(docs), np.full(200, 25), 250)
    assert sorted(order) == list(range(200))
    assert np.mean(topic[order][1:] == topic[order][:-1]) > 0.6


def test_order_follows_plain_scores():
    """Each document is the best unused one by BM25 scores that are summed up document by document."""
    rng = np.random.default_rng(5)
    docs = [np.append(rng.zipf(1.3, rng.integers(3, 40)) % 200 + 1, 0) for _ in range(120)]
    size, window = np.array([len(d) for d in docs]), 150
    holds = defaultdict(int)
    for d in docs:
        for t in set(d.tolist()):
            holds[t] += 1

    def score(seed, other):
        total = 0.0
        for t in set(docs[seed].tolist()) & set(docs[other].tolist()):
            if holds[t] < len(docs):
                n = (docs[other] == t).sum()
                rarity = np.log(1 + (len(docs) - holds[t] + 0.5) / (holds[t] + 0.5))
                total += rarity * n * (packing.K1 + 1) / (n + packing.K1 * (1 - packing.B + packing.B * size[other] / size.mean()))
        return total

    order = packing.retrieval_order(np.concatenate(docs), size, window).tolist()
    seed, filled, left = None, 0, set(range(len(docs)))
    for d in order:
        best = 0.0 if seed is None else max(score(seed, x) for x in left)
        assert np.isclose(score(seed, d), best, rtol=1e-4) if best else d == min(left)
        left.remove(d)
        if not best or filled // window != (filled + size[d]) // window:
            seed = d
        filled += size[d]
    assert not left


def test_all_terms_of_a_seed_count():
    seed, friend = np.arange(80), np.arange(20, 80)
    others = [np.append(i, 1000 + 59 * i + np.arange(59)) for i in range(20)]  # each has one of the seed's rarest terms
    docs = [seed, *others, friend, friend[:30]]
    order = packing.retrieval_order(np.concatenate(docs), np.array([len(d) for d in docs]), 10_000)
    assert list(order[:2]) == [0, 21] and sorted(order) == list(range(23))


def test_new_seed_when_neighbours_run_out():
    docs = np.array([[1, 2], [3, 4], [5, 6], [3, 4], [1, 2], [5, 6]])
    assert list(packing.retrieval_order(docs.ravel(), np.full(6, 2), 100)) == [0, 4, 1, 3, 2, 5]


def test_no_rows(spark, vocabulary):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
