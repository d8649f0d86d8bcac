"""Every corpus job over a folder of tables, against brute force or the tokenizer library.

The folder's texts hold NULLs, repeated rows, and lines and passages that repeat.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, hosts, packing, queries

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def packed_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_ids(spark, odd, texts, library):
    want = Counter((i, len(e.ids), sha(packed_ids(e.ids)), sha(t))
                   for (i, t), e in zip(texts, library.encode_batch([t for _, t in texts], add_special_tokens=False)))
    assert Counter(map(tuple, queries.byte_bpe(spark, odd).collect())) == want


def test_token_counts(spark, odd, texts, library):
    sizes = [len(e.ids) for e in library.encode_batch([t for _, t in texts], add_special_tokens=False)]
    want = Counter((i, len(t.encode()), n, n > 512) for (i, t), n in zip(texts, sizes))
    assert Counter(map(tuple, queries.token_counts(spark, odd).collect())) == want


def test_packed_sequences(spark, odd, texts, library):
    ids = defaultdict(list)
    for (i, _), e in zip(texts, library.encode_batch([t for _, t in texts], add_special_tokens=False)):
        ids[i].append([*e.ids, 1])
    filled, covered = defaultdict(list), Counter()
    for r in queries.packed_sequences(spark, odd).collect():
        assert any(len(x) == r.doc_tokens and zlib.crc32(packed_ids(x[r.start:r.start + r.length])) == r.ids_crc32
                   for x in ids[r.doc_id])
        filled[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == Counter({i: sum(map(len, x)) for i, x in ids.items()})
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
    # little padding: at most one window in twenty stays empty
    assert sum(covered.values()) > 0.95 * packing.CAPACITY * len(filled)


def test_shared_lines(spark, odd, texts):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for _, t in texts for k in {key(x) for x in t.split("\n")})
    want = Counter()
    for i, t in texts:
        every = t.split("\n")
        stays = [x for x in every if not key(x) or seen[key(x)] < 10]
        want[i, len(every), len(every) - len(stays), sha("\n".join(stays))] += 1
    assert Counter(map(tuple, queries.shared_lines(spark, odd).collect())) == want


def test_exact_copies(spark, odd, texts):
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t)
    groups = defaultdict(list)
    for i, t in texts:
        groups[sha(lower(t))].append(i)
    got = queries.exact_copies(spark, odd).collect()
    assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in got) == Counter(
        (i, h, max(ids), len(ids)) for h, ids in groups.items() for i in ids)
    assert sum(r.kept for r in got) == len(groups)


def test_secret_spans(spark, odd, texts):
    patterns = {  # searched everywhere, without keywords
        "assign": (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    want = Counter()
    for i, t in texts:
        found = [(m.start(), k, m.end()) for k, (p, group, least) in enumerate(patterns.values())
                 for m in re.finditer(p, t) if len(m[group]) >= least]
        kinds = list(patterns)
        counts = [sum(k == n for _, k, _ in found) for n in range(3)]
        want[i, *counts, sha(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)))] += 1
    assert Counter(tuple(r)[:5] for r in queries.secret_spans(spark, odd).collect()) == want


def test_host_quality(spark, odd, texts):
    want = Counter()
    for i, t in texts:
        words = re.findall(WORD, t)
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        grams = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(grams)
        again = len({j for k, g in enumerate(grams) if often[g] > 1 for j in range(k, k + 8)})
        failed = len(words) < 20 or 100 * again > 30 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
             again, failed] += 1
    got = queries.host_quality(spark, odd).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_scores_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(got) > 50 and sum(r.predicted == r.quality for r in got) > 0.9 * len(got)


def test_quality_scores_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert queries.quality_scores(spark, scratch).count() == 0


def test_near_duplicates(spark, odd, texts):
    got = queries.near_duplicates(spark, odd).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in texts)
    groups = defaultdict(list)
    for r in got:
        groups[r.component_id].append(r)
    assert all(g == min(r.doc_id for r in rows) for g, rows in groups.items())
    prints = np.array(sorted({(int(r.fingerprint, 16), r.component_id) for r in got}), np.uint64)
    near = np.argwhere(np.bitwise_count(prints[:, None, 0] ^ prints[None, :, 0]) <= 3)
    assert (prints[near[:, 0], 1] == prints[near[:, 1], 1]).all()


def test_chat_texts(spark, odd):
    rows = {(r.conv_id, -1 if r.turn is None else r.turn, r.role, r.text)
            for r in spark.read.parquet(f"{odd}/conversations.parquet").collect()}
    by_conv = defaultdict(list)
    for conv_id, *turn in sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        by_conv[conv_id].append(tuple(turn))
    kept = {c for c, turns in by_conv.items() if not any(
        other[:len(turns)] == turns and (len(other) > len(turns) or d < c) for d, other in by_conv.items() if d != c)}
    want = {c: "".join(f"<|{role or 'unknown'}|>\n{text or ''}\n<|end|>\n" for _, role, text in by_conv[c]) for c in kept}
    assert {r.conv_id: r.text for r in queries.chat_texts(spark, odd).collect()} == want


def test_long_white_space(spark, library, scratch):
    texts = [" " * 2_000_000, "a" + "\n" * 50_000 + " b", " " * 20_000 + "<|endoftext|>", "x" * 9000 + "\t" * 10_000 + "é"]
    library.encode_special_tokens = False
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    tree = bpe.TreeBpe(*bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert [tree.encode(t).tolist() for t in texts] == want
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{scratch}/packed")
    assert pieces.agg(F.sum("length")).first()[0] == sum(len(x) + 1 for x in want)


def test_host_prior_recovers_the_spread_of_small_hosts(spark):
    # two documents a host; true failure rates follow a beta distribution of mean 1/2 and weight 4
    rng = np.random.default_rng(1)
    rates = rng.beta(2, 2, 40_000)
    rows = spark.createDataFrame([(k, bool(rng.random() < p)) for k, p in enumerate(rates.tolist()) for _ in range(2)],
                                 "source bigint, base_failed boolean")
    shrunk = {r.failures: r.rate for r in hosts.host_rates(rows).select("failures", "rate").distinct().collect()}
    assert [shrunk[k] for k in range(3)] == pytest.approx([2 / 6, 3 / 6, 4 / 6], abs=0.02)
