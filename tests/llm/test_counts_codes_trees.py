"""Token counts, vector codes and conversation trees against the tokenizer library and brute force."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import codes, transducer, trie


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        counter = transducer.TokenCounter(file.read())
    rng = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'", "'re", "'ll", "l", "é", "字", "1", "²", "!", "　", "\x85", "\x00",
             "the ", "<|endoftext|>", "<|endof", "'S", "'v", "ve", "😀", "́"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(5000)]
    texts += [" " * 300_000, "ab" * 100_000, "x" * 50_000 + " ", "word " * 300_000]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    got = [n for at in range(0, len(texts), 200) for n in counter.count(texts[at:at + 200])]
    assert got == want


def test_chunk_maps_compose_like_one_reading():
    rng = np.random.default_rng(3)
    maps = rng.integers(0, 5, (37, 5)).astype(np.uint8)
    want, at = [], np.arange(5)
    for step in maps:
        at = step[at]
        want.append(at)
    assert (transducer.compose(maps) == want).all()


def test_token_count_table(spark, vocabulary):
    rows = [(1, None, "x"), (2, "", "x"), (2, "two words", "x"), (None, "two words", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    got = transducer.count_tokens(docs, vocabulary)
    assert sorted(r.n_tokens for r in got.collect()) == [0, 0, 2, 2]
    assert transducer.count_tokens(docs.limit(0), vocabulary).count() == 0


def brute_codes(rows, parts, entries, rounds):
    vectors = np.array([[math.floor(256 * x) for x in v] for _, v in sorted(rows)]).reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((vectors[:, :, None] - books) ** 2).sum(-1)
        return distances.argmin(-1), distances.min(-1).sum(-1)

    for _ in range(rounds):
        chosen = nearest()[0]
        for p in range(parts):
            for e in set(chosen[:, p].tolist()):
                near = vectors[chosen[:, p] == e, p]
                books[p, e] = near.sum(0) // len(near)
    chosen, errors = nearest()
    return sorted((key, bytes(c.tolist()), e) for (key, _), c, e in zip(sorted(rows), chosen, errors.tolist()))


@pytest.mark.parametrize("n", [5, 400])
def test_vector_codes_equal_brute_force(spark, n):
    rng = random.Random(n)
    # coarse values give many equal distances, a few vectors lie far out
    rows = [(k, [rng.randrange(-6, 7) / 256 * (1 if k % 50 else 9000) for _ in range(12)]) for k in range(n)]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 11 + [None]), (-4, [math.nan] * 12), (-5, [math.inf] * 12)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "id bigint, v array<double>, code string")
    got, books = codes.compress(table.repartition(3), "id", "v", parts=4, entries=16)
    assert sorted((r.id, bytes(r.code), r.error) for r in got.collect()) == brute_codes(rows, 4, 16, 2)
    assert books.entries.shape == (4, min(n, 16), 3)


def test_vector_codes_of_odd_tables(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (None, [1.0, 2.0, 3.0]), (3, [1.0])],
                                  "id bigint, v array<float>")
    got, _ = codes.compress(table, "id", "v", parts=2)  # the last part is filled up with a zero
    assert sorted((r.id or 0, r.error) for r in got.collect()) == [(0, 0), (1, 0), (2, 0)]
    empty, books = codes.compress(table.limit(0), "id", "v")
    assert empty.count() == 0 and empty.columns == ["id", "code", "error"] and books is None


def brute_tree(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    ends = {p: ",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(p)))) for p, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def collected(tree):
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


@pytest.mark.parametrize("component", [3, 4096])
def test_conversation_tree_equals_brute_force(spark, component, monkeypatch):
    # made-up chat turns: shared beginnings, copies, snapshots, one long conversation, one without turns
    monkeypatch.setattr(trie, "BLOCK", 16)
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "a", "a b", " a\tb c "]))
    conversations = {c: [turn() for _ in range(rng.randrange(1, 6))] for c in range(60)}
    conversations |= {c: conversations[7] for c in range(60, 90)}
    long = [turn() for _ in range(150)]
    conversations |= {100 + k: long[:k * 30] for k in range(6)} | {200: long[:70] + conversations[3]}
    rows = [(c, n if n else None, r or None, t or None) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 0, "user", "lost")], "conv_id bigint, turn int, role string, text string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = trie.prefix_tree(trie.number_turns(table.repartition(3)).checkpoint(), everyone, component)
    assert collected(got) == brute_tree(conversations)


def test_conversation_tree_of_odd_tables(spark):
    # made-up chat turns: repeated rows are turns of their own
    table = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 0, "user", "a")],
                                  "conv_id bigint, turn int, role string, text string")
    numbered = trie.number_turns(table)
    assert sorted((r.place, r.words) for r in numbered.collect()) == [(1, 1), (2, 1), (3, 1)]
    ids = table.select("conv_id").distinct()
    assert collected(trie.prefix_tree(numbered, ids)) == brute_tree({1: [("user", "a"), ("user", "hi"), ("user", "hi")]})
    assert trie.prefix_tree(numbered.limit(0), ids.limit(0)).count() == 0
    silent = trie.prefix_tree(numbered.limit(0), ids).select("conv_id", "depth", "n_convs", "n_leaves", "saved_tokens")
    assert [tuple(r) for r in silent.collect()] == [(1, 0, 1, 1, 0)]


def test_roll_up_of_a_path():
    assert trie.roll_up([-1, 0, 1, 2], [9, 6, 3, 1], [1, 2, 3, 4]) == [10, 9, 7, 4]
