"""Corpus operators against brute force, exact round trips and held-out texts, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from strata.llm import attention, bpe, chat, exact, hosts, lines, packing, quality, secrets, simhash
from strata.session import checkpoint_dir

DOCS = "doc_id bigint, text string, source string, kept string, fingerprint string"
LONG = " ".join(f"w{i % 977}" for i in range(30000))
# made-up texts: missing, empty, blank, repeated and very long ones; `kept` and `fingerprint` clash with results
TEXTS = [None, "", " \t\n", "One two three", "one TWO three", "É one\nsame line\nÉ one", "a " * 30, LONG, LONG + " end",
         *[f"unique {i}\n  Shared line \nrest {i}" for i in range(12)]]
ROWS = [(i, t, "s1" if i % 3 else None, "x", "y") for i, t in enumerate(TEXTS)] + [
    (3, "One two three", "s1", "x", "y"), (None, "one two three", "s1", "x", "y"), (None, None, None, None, None)]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tree_encoding_equals_flat_encoding(ranks):
    table, _ = bpe.read_vocabulary(ranks)
    flat = tiktoken.Encoding("flat", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    tree, rng = bpe.TreeBpe(table, leaf=5), random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'", "re", "é", "字", "1", "!", "　", "\x1c", "the "]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        ids = tree.encode(text)
        assert ids.tolist() == flat.encode_ordinary(text) and tree.decode(ids) == text.encode()


def test_encoding_and_decoding_tables(docs, empty, ranks):
    out = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert Counter(bytes(r.decoded) for r in out) == Counter((r[1] or "").encode() for r in ROWS)
    assert all(r.n_tokens * 4 == len(r.ids) for r in out)
    assert bpe.encode_texts(empty, ranks).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(docs, empty, keep_first):
    got = lines.apply_bitmaps(docs, lines.drop_bitmaps(docs, keep_first=keep_first))
    key = lambda x: lower(x.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for r in ROWS for k in {key(x) for x in (r[1] or "").split("\n")})
    want, met = Counter(), set()
    for r in sorted(ROWS, key=lambda r: (r[0] is not None, r[0])):
        every, stays = (r[1] or "").split("\n"), []
        for x in every:
            if not key(x) or seen[key(x)] < 10 or keep_first and key(x) not in met:
                stays.append(x)
            met.add(key(x))
        want[(r[0], len(every), len(every) - len(stays), "\n".join(stays))] += 1
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got.collect()) == want
    assert lines.apply_bitmaps(empty, lines.drop_bitmaps(empty)).count() == 0


def test_shared_lines_split_every_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(n):
        read.add(1)
        return n, f"line {n}\nboth"

    docs = spark.createDataFrame(spark.sparkContext.parallelize(range(20), 2).map(seen), "doc_id long, text string")
    bitmaps = lines.drop_bitmaps(docs)
    assert read.value == 20
    assert bitmaps.count() == 20


def test_conversation_snapshots_collapse(spark):
    # made-up chat turns; 1 and 2 are snapshots of 3, 4 repeats 3, 5 has odd rows
    turns = [(0, "user", "hi"), (1, "assistant", "yes?"), (2, "user", "bye")]
    rows = [(c, *t) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in turns[:n]]
    rows += [(5, None, None, None), (5, 0, "user", "hi"), (5, 0, "user", "hi"), (None, 0, "user", "lost")]
    rows += [(6, i, "user", str(i)) for i in range(2500)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = defaultdict(str)
    for r in chat.format_conversations(table).orderBy("conv_id", "block", "part").collect():
        got[r.conv_id] += r.text
    assert set(got) == {None, 3, 5, 6}
    assert got[3] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nyes?\n<|end|>\n<|user|>\nbye\n<|end|>\n"
    assert got[5] == "<|unknown|>\n\n<|end|>\n<|user|>\nhi\n<|end|>\n"
    assert got[6] == "".join(f"<|user|>\n{i}\n<|end|>\n" for i in range(2500))
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_rows_without_turn_numbers_are_spread(spark):
    # made-up chat turns: one conversation without turn numbers, and a snapshot of another
    rows = [(1, None, "user", f"{i:05}") for i in range(5000)] + [(2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "user", "yes")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    assert chat._turns(table).groupBy("conv_id", "block", "slice").count().agg(F.max("count")).first()[0] < 2500
    got = chat.format_conversations(table).orderBy("conv_id", "block", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in got] == [*[(1, k, 1024) for k in range(4)], (1, 4, 904), (3, 0, 2)]
    assert "".join(r.text for r in got[:5]) == "".join(f"<|user|>\n{i:05}\n<|end|>\n" for i in range(5000))


def test_secrets():
    body = "abcdefghijABCDEFGHIJ0123456789"
    good = "ghp_" + body + secrets.checksum(body)
    # made-up credentials
    text = f"É PassWord = 'correcthorse1' toKen:short {good} {good[:-1]}~ AKIA{'Q' * 14} {'0a' * 8} deadbeef Key"
    found = secrets.find_secrets(text, secrets.keyword_automaton())
    assert [k for k, _, _ in found] == ["assign", "checked", "access", "hex"]
    assert secrets.redact(text, found).count("[secret]") == 4 and good not in secrets.redact(text, found)
    assert secrets.redact(None, secrets.find_secrets(None, secrets.keyword_automaton())) is None


def test_secret_scan_keeps_rows(docs, empty):
    assert Counter(r.text for r in secrets.scan_secrets(docs).collect()) == Counter(r[1] for r in ROWS)
    assert secrets.scan_secrets(empty).count() == 0


def test_language_model_scores(spark, ranks):
    rng = random.Random(0)
    texts = [" ".join(rng.choice(["red", "green", "blue", "Sky"]) for _ in range(60)) for _ in range(60)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in attention.score(rows, F.col("doc_id") % 5 == 2, ranks, group_rows=20).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 2 for w in [*words(lower(t)), ""])
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        own = [*words(lower(t)), ""]
        assert got[i].train_tokens == total and got[i].n_tokens == len(own) == got[i].n_known
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    odd = attention.score(spark.createDataFrame([(1, "new words")], "doc_id bigint, text string"), F.col("doc_id") > 0, ranks)
    held = [got[i].score for i in range(60) if i % 5 == 2]
    assert sum(held) / len(held) > -80 and odd.count() == 1  # the source has 36 digits a text, evenly likely ids 280


def fitted(texts, n, rng):
    """A model of ``n`` ids (the end is the last) with the counts of some texts."""
    counts = np.zeros((n, attention.TOPICS))
    for k, ids in enumerate(texts):
        np.add.at(counts[:, k % attention.TOPICS], np.append(ids, n - 1), 1)
    none = np.zeros(0, np.int64)
    runs = attention.Runs(none, none, counts.sum(1), texts)
    return attention.MixtureAttention(counts, rng.integers(0, 3, n)), runs


def test_attention_is_a_distribution_and_causal(ranks):
    rng = np.random.default_rng(0)
    n, start = 1029, [5, 9, 700]
    texts = [rng.integers(0, n - 1, 40) for _ in range(50)] + [np.array([*start, 8, 5, 9]), np.array([], int)]
    model, runs = fitted(texts, n, rng)
    after = [model.log10([np.array([*start, x])], runs)[0] for x in range(n - 1)]
    with_end = model.log10([np.array(start)], runs)[0]
    def chances(ids):
        whole, joint = model._forward(*model.windows([np.array(ids)], runs.chances([np.array(ids)]))[:3])[-2:]
        return joint / whole

    every = [chances([*start, x])[3] for x in range(n - 1)]
    assert sum(every) + 10 ** with_end / np.prod(chances([*start, 1])[:3]) == pytest.approx(1, rel=1e-3) and max(after) < 0
    first = [runs.chances([np.array([x])])[0] for x in range(n - 1)] + [runs.chances([np.array([], int)])[0]]
    assert np.sum(first, 0) == pytest.approx([1, 1])


def test_common_counts_go_before_those_of_a_group():
    texts = [np.array([1, 2, 3, 1, 2, 3]), np.array([], int)]
    keys = np.unique(np.concatenate(attention.run_keys(texts, 9)[2:]))
    packed = attention._numbers(attention._packed(np.diff(keys, prepend=0)))
    assert np.array_equal(np.cumsum(packed), keys) and len(attention._numbers(attention._packed(keys[:0]))) == 0
    runs = attention.Runs(keys[:2], np.array([70, 80]), np.ones(10), texts)
    own = attention.Runs(keys[:0], keys[:0], np.ones(10), texts)
    assert runs._count(keys, 0).tolist() == [70, 80, *own._count(keys[2:], 0)] and own._count(keys, 0).max() == 2


@pytest.mark.parametrize("end", [9, 2 ** 19])  # with the greater ids, keys and places do not fit one number
def test_chances_after_runs_against_brute_force(end):
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 9, n) * (end // 9) for n in (0, 1, 30, 0, 200, 2)]
    single = np.bincount(np.concatenate([np.append(t, end) for t in texts]), minlength=end + 1)
    runs = attention.Runs(np.zeros(0, np.int64), np.zeros(0, np.int64), single, texts)
    padded = [[end, end, *t.tolist(), end] for t in texts]
    count = lambda some, n: Counter(tuple(t[i - n + 1:i + 1]) for t in some for i in range(2, len(t)))
    for own in (True, False):
        expected = []
        for k, text in enumerate(padded):
            others = padded if own else padded[:k] + padded[k + 1:]
            one, two, three = (count(others, n) for n in (1, 2, 3))
            for i in range(2, len(text)):
                a, b, c = text[i - 2:i + 1]
                first = (two[b, c] + attention.TRUST[0] * runs.alone[c]) / (one[b,] + attention.TRUST[0])
                both = len(others) if i == 2 else two[a, b]
                expected.append((first, (three[a, b, c] + attention.TRUST[1] * first) / (both + attention.TRUST[1])))
        assert runs.chances(texts, own) == pytest.approx(np.array(expected))


def test_scores_know_what_follows_two_ids(spark, ranks):
    # made-up texts: each letter follows from the two before it, and from neither alone
    texts = []
    for a, b in [(i, j) for i in range(11) for j in range(11)] * 2:
        line = [a, b]
        while len(line) < 60:
            line.append((line[-1] + 3 * line[-2] + 1) % 11)
        texts.append(" ".join("abcdefghijk"[x] for x in line))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = attention.score(rows, F.col("doc_id") % 5 == 2, ranks, group_rows=40).where("held_out").agg(F.avg("score")).first()[0]
    assert got > -20  # by the last letter alone: about -60


def test_runs_are_counted_over_all_training_texts(spark):
    rng, end = np.random.default_rng(0), 30
    texts = [rng.integers(0, end, rng.integers(0, 40)).astype("u1") for _ in range(60)]
    rows = [(k % 4, k % 5 == 2, t.tobytes()) for k, t in enumerate(texts)]
    table = attention.count_keys(spark.createDataFrame(rows, "part bigint, held_out boolean, ids binary"),
                                 [b"%d " % i for i in range(end)], 4).where("kind = 'run'").toArrow()
    keys_of = lambda some: np.concatenate(attention.run_keys(some, end)[2:]).tolist()
    known = Counter(keys_of([t for k, t in enumerate(texts) if k % 5 != 2]))
    for part in range(4):
        own = table.filter(np.array(table["part"]) == part)
        learnt = [t for k, t in enumerate(texts) if k % 4 == part and k % 5 != 2]
        runs = attention.Runs(*attention._unpacked(own), np.ones(end + 1), learnt)
        asked = keys_of(texts[part::4])
        assert runs._count(np.array(asked), 0).tolist() == [known[key] for key in asked]


def test_words_are_parted_by_ascii_space_only(ranks):
    spelt = [b" ", b"a", b"\n\x0b\x0c\r\t", "\u00a0".encode(), b" b", b"\x1c"]
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, len(spelt), n % 9) for n in range(60)]
    place, owner, found = attention.split_words(texts, pa.array(spelt, pa.binary()))
    for k, text in enumerate(texts):
        assert sorted(found[p] for p in place[owner == k]) == sorted([b"", *b"".join(spelt[i] for i in text).split()])


def test_scores_leave_little_on_disk(spark, ranks, tmp_path):
    # made-up texts without a common word
    rows = spark.range(200).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[
        F.sha2((F.col("id") * 50 + k).cast("string"), 256) for k in range(50)]).alias("text"))
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    attention.score(rows, F.col("doc_id") % 5 == 2, ranks, group_rows=50)
    new = {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before}
    assert {"grouped-ids", "key-counts"} <= new and "text-ids" not in new
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_attention_learns_from_whole_texts():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 50, n) for n in (0, 15, 16, 5000)]
    model, runs = fitted(texts, 51, rng)
    assert model.learn(texts, runs) == sum(len(t) // attention.BLOCK + 1 for t in texts)


def test_topics_are_refined_by_all_texts(spark):
    # the start tells two vocabularies apart by one id each, which few texts hold
    rng = np.random.default_rng(0)
    texts = [rng.integers(1, 50, 30) + 50 * (k % 2) for k in range(200)]
    for k in range(20):
        texts[k][0] = 50 * (k % 2)
    start = np.zeros((101, attention.TOPICS), "f4")
    start[:, 2:], start[0, 0], start[50, 1] = -9, 1, 1
    table = spark.createDataFrame([(t.astype("u1").tobytes(),) for t in texts], "ids binary")
    counts = attention.refine_topics(table, start)
    assert counts.sum() == 200 * 31
    assert all(min(counts[:50, k].sum(), counts[50:100, k].sum()) == 0 for k in range(attention.TOPICS))


def test_cuckoo_index_against_a_dict():
    index, truth, rng = exact.CuckooIndex(rows=1), {}, random.Random(2)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for _ in range(12000):
        k = rng.choice(keys)
        if rng.random() < 0.3:
            assert index.delete(k) == (truth.pop(k, None) is not None)
        else:
            index.put(k, 7)
            truth[k] = 7
    assert dict(index.items()) == truth and all(index.get(k) == truth.get(k) for k in keys)


def test_exact_copies(docs, empty):
    got = exact.mark_copies(docs).collect()
    groups = defaultdict(list)
    for r in ROWS:
        groups[hashlib.sha256(lower(r[1]).encode()).digest()].append(r[0])
    assert Counter((r.doc_id, bytes(r.digest)) for r in got) == Counter((i, d) for d, ids in groups.items() for i in ids)
    assert all(r.group_size == len(groups[bytes(r.digest)]) and r.keep_id == max(
        (i for i in groups[bytes(r.digest)] if i is not None), default=None) for r in got)
    assert sum(r.kept for r in got) == len(groups) and exact.mark_copies(empty).count() == 0


def test_withdrawn_digests_are_new_again(docs):
    digests = exact.text_digests(docs)
    index = exact.update_index(digests)
    again = exact.update_index(digests, index, withdrawn=digests)
    assert Counter(map(str, again.collect())) == Counter(map(str, index.collect()))


def test_quality_separates_held_out_texts():
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choice(["house", "river", "walked", "green", "over"]) for _ in range(80)) + "."
    junk = lambda: " ".join(rng.choice(["BUY!!", "$$$", "now###", "%%"]) for _ in range(80))
    good = np.array([quality.features(plain()) for _ in range(300)])
    mixed = np.array([quality.features(plain() if rng.random() < 0.6 else junk()) for _ in range(600)])
    assert 0.4 < quality.estimate_prior(good, mixed) < 0.7
    model = quality.fit(good, mixed)
    test = quality.sigmoid(model.log_odds(np.array([quality.features(f()) for f in [plain] * 50 + [junk] * 50])))
    assert (test[:50] > 0.5).all() and (test[50:] < 0.3).all()


def test_quality_scores_odd_texts(docs, spark):
    model = quality.train(docs, spark.createDataFrame([(3,), (8,)], "doc_id bigint"))
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())


def test_near_groups(docs, empty):
    rows = simhash.near_groups(simhash.with_fingerprint(docs)).collect()
    prints = {}
    for _, text, *_ in ROWS:
        w = words(lower(text))
        grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        ones = [sum(xxhash.xxh64_intdigest(g.encode(), 42) >> b & 1 for g in grams) for b in range(64)]
        prints[text] = sum(1 << b for b in range(64) if 2 * ones[b] > len(grams))
    group = {p: p for p in prints.values()}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((r[0] for r in ROWS if group[prints[r[1]]] == g and r[0] is not None), default=None)
             for g in group.values()}
    assert Counter((r.doc_id, r.text, r.component_id, r.fingerprint % 2 ** 64) for r in rows) == Counter(
        (r[0], r[1], least[group[prints[r[1]]]], prints[r[1]]) for r in ROWS)
    kept = simhash.keep_first(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(least.values())
    assert simhash.keep_first(empty).count() == 0


def test_tiles_link_all_near_fingerprints():
    rng = np.random.default_rng(1)
    base = rng.integers(-2 ** 62, 2 ** 62, 40)
    prints = np.unique(np.concatenate([base ^ (1 << rng.integers(0, 62, 40)) ^ (1 << rng.integers(0, 62, 40))
                                       for _ in range(30)]))
    links = simhash.tile_links(np.zeros(len(prints), np.int64), prints)
    group = {p: p for p in prints.tolist()}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 3 and find(a) != find(b)  # a forest
        group[find(a)] = find(b)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    assert all(find(int(prints[i])) == find(int(prints[j])) for i, j in near)


def test_packing_is_lossless_and_gapless(docs, empty, ranks, scratch):
    vocabulary = os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json")
    got = packing.pack(docs, vocabulary, f"{scratch}/packed", windows=2).collect()
    table, special = bpe.read_vocabulary(vocabulary)
    tree = bpe.TreeBpe(table, special)
    by_sequence, texts = defaultdict(list), Counter()
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        ids = [*tree.encode(next(t for i, t, *_ in ROWS if i == r.doc_id) or "").tolist(), 1] if r.doc_id is not None else None
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert len(part) == r.length and (ids is None or ids[r.start:r.start + r.length] == part)
        texts["ids"] += r.length
    assert texts["ids"] == sum(len(tree.encode(r[1] or "")) + 1 for r in ROWS)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert packing.pack(empty, vocabulary, f"{scratch}/none").count() == 0


def test_host_rules(spark, docs, empty):
    got = hosts.judge(docs).collect()
    for r in got:
        w = words(r.text)
        grams = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = Counter(grams)
        again = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
    assert hosts.judge(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(i, text if i % 2 or i >= 200 else "short", "good" if i >= 200 else "mixed") for i in range(400)]
    rows += [(1000 + i, text if i < 5 else "short", "bad") for i in range(100)]
    judged = hosts.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.source for r in judged if r.kept} == {"good", "mixed"}
    assert all(r.kept for r in judged if r.source == "good")


def test_crc_of_ids_matches_python(spark):
    row = spark.sql("select crc32(cast('12' as binary)) as c").first()
    assert row.c == zlib.crc32(b"12")
