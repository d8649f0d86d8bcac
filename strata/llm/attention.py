"""Scores texts with a small causal self-attention language model on subword ids.

The next id is drawn from a mixture: what follows the last id, what follows the
last two, and one distribution per topic and kind of id (start of a word, inside
one, anything else), all taken from the counts of all training texts. Which part
of the mixture applies is decided by self-attention over the ids before it. So a
token costs a few dozen multiplications, not one per vocabulary entry, and the
probabilities still sum to one.

Runs of two and three ids are counted over all training texts, in a table that
grows with them and never travels whole: each group of texts receives the counts
of those of its runs that other groups hold too, and counts the others itself.

Texts are read in overlapping windows: every block of ids is scored once, seeing
itself and the block before it. The attention weights (under a thousand numbers)
are trained in numpy next to the data: each task starts from the common weights,
learns from all windows of its training texts, and the results are averaged.
Every training text takes part in one round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.bpe import TreeBpe, read_vocabulary
from strata.llm.text import add_columns
from strata.session import scratch_path, ship_package
from strata.sources import files

BLOCK = 16            # ids scored per window; the block before is context
TOPICS = 8
KINDS = 3
HEAD = 4
SEED_TEXTS = 2000     # texts that give the topics a start; all texts refine them
PASSES = 5            # times that all texts are dealt to topics and the topics counted anew
ROUNDS = 3
TRUST = (20, 4)       # occurrences of one id, and of two, from which their own successors weigh half
MAX_BUCKETS = 50_000  # Spark takes up to 100,000
AT_ONCE = 128         # windows worked on together: their numbers fit the processor's cache
TEXTS = 128           # texts whose runs are looked up together, a multiple of 32
_PARTS = TOPICS * KINDS + 2
PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"  # no look-ahead: twice as fast to split by
LEAF = 1 << 14        # characters encoded in one go: most texts have no seams to encode twice
_FOLDED = 2048        # ids are folded to this many columns to tell topics apart


def kinds_of(ranks: dict[bytes, int], end: int) -> np.ndarray:
    """Kind of every id up to ``end``: 0 starts a word, 1 continues one, 2 is anything else."""
    kinds = np.full(end + 1, 2)
    for token, rank in ranks.items():
        first = token.lstrip(b" ")[:1]
        if first.isalpha() or first >= b"\x80":
            kinds[rank] = 0 if token[:1] == b" " else 1
    return kinds


def run_keys(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, ...]:
    """Every id of the texts, their ends included, the id before it, and the keys of the runs of two and three up to it."""
    now = np.concatenate([np.zeros(0, np.int64), *[x for t in texts for x in (t, [end])]]).astype(np.int64)
    last = np.append(end, now)[:-1]
    before = np.where(last == end, end, np.append(end, last)[:-1])  # a text starts after two ends
    size = end + 2
    return now, last, ((end + 1) * size + last) * size + now, (before * size + last) * size + now


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys (none negative) in ascending order, equal ones as they come, and where each key's places start."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
    else:  # numbers that hold key and place sort several times as fast
        ranked = np.sort(keys << bits | np.arange(len(keys)))
        order = ranked & ((1 << bits) - 1)
        ranked >>= bits
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(keys)])


def _in_text(order: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """In the order of :func:`_in_order`: how often the key occurs in the same text."""
    text = text[order]
    new = np.append(True, text[1:] != text[:-1])[:len(text)]
    new[starts] = True
    sizes = np.diff(np.flatnonzero(new), append=len(text))
    return np.repeat(sizes, sizes)


def _back(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values in the given order, each at its place again."""
    out = np.empty_like(values)
    out[order] = values
    return out


class Runs:
    """How often the runs of ids in some texts occur in all training texts."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, single: np.ndarray, texts: list[np.ndarray]):
        """``keys`` as by ``run_keys``, each once; runs not among them occur in these training ``texts`` only.

        ``single`` counts every id, the end last.
        """
        own, own_n = np.unique(np.concatenate(run_keys(texts, len(single) - 1)[2:]), return_counts=True)
        keys, place = np.unique(np.append(keys, own), return_index=True)  # the first of equals: the common count
        self.keys, self.n, self.single = np.append(keys, np.iinfo(np.int64).max), np.append(np.append(n, own_n)[place], 0), single
        self.alone = (single + 0.1) / (single + 0.1).sum()

    def _count(self, keys: np.ndarray, own: np.ndarray | int) -> np.ndarray:
        """Count of every key without its ``own`` occurrences; fastest for ascending keys."""
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.n[at], 0) - own

    def chances(self, texts: list[np.ndarray], own: bool = True) -> np.ndarray:
        """Chance of every id and end after the last id, and after the last two.

        Without ``own``, each (training) text is judged by the counts of the others.
        """
        end = len(self.single) - 1
        now, last, two, three = run_keys(texts, end)
        starts, whole, n_last = last == end, self.single[end], self.single[last]
        text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])

        def count(keys, order, first):
            n = np.repeat(self._count(keys[order[first]], 0), np.diff(first, append=len(keys)))
            return _back(order, n if own else n - _in_text(order, first, text))

        order, first = _in_order(last * (end + 1) + now)
        n_two = count(two, order, first)
        place = _back(order, np.repeat(np.arange(len(first)), np.diff(first, append=len(now))))
        # a run of three is one of two and the next id; a text's first id follows two ends
        n_three = count(three, *_in_order(np.where(starts, len(first), np.append(0, place)[:-1]) * (end + 1) + now))
        if not own:
            order, first = _in_order(now)
            n_last = n_last - np.where(starts, 1, np.append(0, _back(order, _in_text(order, first, text)))[:-1])
            whole = whole - 1
        n_both = np.where(starts, whole, np.append(0, n_two)[:-1])
        after_one = (n_two + TRUST[0] * self.alone[now]) / (n_last + TRUST[0])
        return np.stack([after_one, (n_three + TRUST[1] * after_one) / (n_both + TRUST[1])], 1)


def _turned(windows: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed and laid out anew, which the product needs to be fast."""
    return np.ascontiguousarray(windows.transpose(0, 2, 1))


class MixtureAttention:
    """The model: fixed id statistics and trained attention weights."""

    def __init__(self, counts: np.ndarray, kinds: np.ndarray, flat: np.ndarray | None = None):
        """``counts`` of every id by topic; the last id marks the ends of texts. ``flat``: trained weights."""
        self.counts, self.kinds = counts, kinds
        self.end, pad = len(kinds) - 1, len(kinds)
        overall = counts.sum(1) + 0.1
        share = np.zeros((len(kinds), _PARTS))
        for kind in range(KINDS):
            own = kinds == kind
            whole = overall[own] / overall[own].sum()
            by_topic = counts[own] + 50 * whole[:, None]
            share[own, kind * TOPICS:(kind + 1) * TOPICS] = by_topic / by_topic.sum(0)
        self.share = np.vstack([share, np.zeros(_PARTS)]).astype("f4")
        topic = (counts + 0.1) / (counts.sum(0) + 1)
        facts = np.hstack([topic / topic.sum(1, keepdims=True), np.eye(KINDS)[kinds], np.ones((len(kinds), 1))])
        facts[self.end, :TOPICS] = 0
        self.facts = np.vstack([facts, np.zeros(facts.shape[1])]).astype("f4")  # what is known of an id
        self.pad, n = pad, facts.shape[1]
        rng = np.random.default_rng(0)
        self.shapes = {"direct": (n, _PARTS), "value": (n, _PARTS), "query": (n, HEAD), "key": (n, HEAD),
                       "distance": (2 * BLOCK,)}
        self.weights = {k: (rng.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).astype("f4")
                        for k, s in self.shapes.items()}
        self.weights["direct"][-1, -2:] += 2, 4  # few texts teach little: runs are the better start
        ahead = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)
        self.load(self.flat() if flat is None else flat)
        self._causal, self._ahead = (ahead >= 0).astype("f4"), np.maximum(ahead, 0)

    def __reduce__(self):
        return MixtureAttention, (self.counts, self.kinds, self.flat())  # tasks tabulate the rest again

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            self.weights[name] = np.asarray(flat[at:at + size], "f4").reshape(shape)
            at += size

    def windows(self, texts: list[np.ndarray], chances: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs (two blocks), targets (one block), their chances after runs, and text number of every window."""
        now, last, *_ = run_keys(texts, self.end)
        sizes = np.array([len(t) + 1 for t in texts])
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        at = np.arange(len(now)) + np.repeat(first * BLOCK - np.cumsum(sizes) + sizes, sizes)
        seen = np.full((blocks.sum(), 2, BLOCK), self.pad, np.int32)
        aims, known = np.full(blocks.sum() * BLOCK, self.pad, np.int32), np.zeros((blocks.sum() * BLOCK, 2), "f4")
        aims[at], known[at] = now, chances
        read = np.full_like(aims, self.pad)
        read[at] = last
        seen[:, 1] = read.reshape(-1, BLOCK)
        seen[1:, 0] = seen[:-1, 1]
        seen[first, 0] = self.pad
        return (seen.reshape(-1, 2 * BLOCK), aims.reshape(-1, BLOCK), known.reshape(-1, BLOCK, 2),
                np.repeat(np.arange(len(texts)), blocks))

    def _forward(self, seen: np.ndarray, aims: np.ndarray, after: np.ndarray):
        """Chance of every aim, and what the gradient needs.

        Attention averages the facts of the ids seen, and the average is then
        weighed: facts are fewer than the parts of the mixture. Their last one is
        1 for every id and 0 for padding, so its sum is what the average divides by.
        """
        facts = self.facts.take(seen, 0)
        now = facts[:, BLOCK:]
        query, key = now @ self.weights["query"], facts @ self.weights["key"]
        match = query @ _turned(key)
        match += self.weights["distance"][self._ahead]
        np.exp(np.clip(match, -30, 30, out=match), out=match)
        match *= self._causal
        mean = match @ facts
        total = mean[..., -1:] + 1e-20
        both = np.concatenate([now, mean / total], 2).reshape(-1, 2 * self.facts.shape[1])
        gate = both @ np.vstack([self.weights["direct"], self.weights["value"]])
        np.exp(np.clip(gate, -30, 30, out=gate), out=gate)
        share = self.share.take(aims.ravel(), 0)
        share[:, -2:] = after.reshape(-1, 2)
        whole, joint = gate @ np.ones(_PARTS, "f4"), np.einsum("ij,ij->i", gate, share)
        return facts, query, key, match, total, both, gate, share, whole, joint

    def log10(self, texts: list[np.ndarray], runs: Runs, at_once: int = AT_ONCE) -> np.ndarray:
        """Log10 probability of every text, its end included."""
        seen, aims, after, owner = self.windows(texts, runs.chances(texts))
        total = np.zeros(len(texts))
        for i in range(0, len(seen), at_once):
            part = aims[i:i + at_once]
            whole, joint = self._forward(seen[i:i + at_once], part, after[i:i + at_once])[-2:]
            chance = (joint / whole).reshape(part.shape)
            logs = np.log10(np.where(part == self.pad, 1, np.maximum(chance, 1e-30)))
            total += np.bincount(owner[i:i + at_once], logs.sum(1, dtype=float), len(texts))
        return total

    def slopes(self, seen: np.ndarray, aims: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss in all weights."""
        n = np.count_nonzero(aims != self.pad)
        return sum(self._slopes(*[x[i:i + AT_ONCE] for x in (seen, aims, after)], n) for i in range(0, len(seen), AT_ONCE))

    def _slopes(self, seen: np.ndarray, aims: np.ndarray, after: np.ndarray, of: int) -> np.ndarray:
        """What these windows add to the gradient of the mean loss over ``of`` ids."""
        facts, query, key, match, total, both, gate, share, whole, joint = self._forward(seen, aims, after)
        n, flat = facts.shape[2], facts.reshape(-1, facts.shape[2])
        weight = ((aims != self.pad).ravel() / of).astype("f4")
        share *= (-weight / np.maximum(joint, 1e-30))[:, None]
        share += (weight / whole)[:, None]
        d_gate = np.multiply(gate, share, out=gate)
        d_mean = d_gate @ self.weights["value"].T
        d_mean[:, -1] -= np.einsum("ij,ij->i", d_mean, both[:, n:])
        match *= (d_mean.reshape(len(seen), BLOCK, n) / total) @ _turned(facts)
        d_query, d_key = match @ key, match.transpose(0, 2, 1) @ query
        parts = [both.T @ d_gate, both[:, :n].T @ d_query.reshape(-1, HEAD), flat.T @ d_key.reshape(-1, HEAD),
                 np.bincount(self._ahead.ravel(), (match.sum(0) * self._causal).ravel(), 2 * BLOCK)]
        return np.concatenate([p.ravel() for p in parts])

    def learn(self, texts: list[np.ndarray], runs: Runs, rate: float = 0.02, at_once: int = 256) -> int:
        """Adam steps over all windows of the texts; returns how many windows there were."""
        flat, n, step = self.flat().astype(float), 0, 0
        m, v = np.zeros_like(flat), np.zeros_like(flat)
        for k in range(0, len(texts), 32):
            at = k % TEXTS
            if not at:
                some = texts[k:k + TEXTS]
                *windows, owner = self.windows(some, runs.chances(some, own=False))
            seen, aims, after = (x[slice(*np.searchsorted(owner, (at, at + 32)))] for x in windows)
            mixed = np.random.default_rng(k).permutation(len(seen))
            for part in np.array_split(mixed, -(-len(seen) // at_once)):
                g, step, n = self.slopes(seen[part], aims[part], after[part]), step + 1, n + len(part)
                m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                flat -= rate / (1 + step / 100) ** 0.5 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
                self.load(flat)
        return n


def seed_bags(texts: DataFrame, end: int) -> np.ndarray:
    """Counts of the folded ids of about ``SEED_TEXTS`` texts, chosen by hash; whole texts stay in the tasks."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [np.bincount(t % _FOLDED, minlength=_FOLDED).astype("<u4").tobytes() for t in _ids(batch["ids"], end)]
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(bags, pa.binary())], names=["place", "bag"])

    share = min(1, SEED_TEXTS / max(1, texts.count()))
    some = texts.select(F.xxhash64("ids").alias("place"), "ids").where(F.col("place") < F.lit(int((2 * share - 1) * (2 ** 63 - 1))))
    # the limit binds only where many rows hold the same text
    bags = some.mapInArrow(fold, "place bigint, bag binary").orderBy("place").limit(2 * SEED_TEXTS).toArrow()
    return np.array([np.frombuffer(x, "<u4") for x in bags["bag"].to_pylist()], float).reshape(-1, _FOLDED)


def choose_topics(bags: np.ndarray, steps: int = 20) -> np.ndarray:
    """Log-probabilities of folded ids by topic, from a mixture fitted to the counts of some texts."""
    rng = np.random.default_rng(0)
    belongs = rng.dirichlet(np.ones(TOPICS) * 0.1, len(bags))
    for _ in range(steps):
        logs = np.log(belongs.T @ bags + 0.1)
        logs -= np.log(np.exp(logs).sum(1, keepdims=True))
        fit = bags @ logs.T
        belongs = np.exp(fit - fit.max(1, keepdims=True))
        belongs /= belongs.sum(1, keepdims=True)
    return logs.T.astype("f4")


def _lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """64-bit hashes; the chance that any two of a billion distinct words share one is about 3 %."""
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), np.int64)


def split_words(texts: list[np.ndarray], tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """All words of the texts and their ends: the number of each, the text it is in, and the distinct words by number.

    Words are parted by ASCII white space. The end of a text is the empty word.
    """
    starts = np.cumsum([0, *map(len, texts)], dtype=np.int32)
    ids = pa.array(np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64))
    spelt = pc.binary_join(pa.ListArray.from_arrays(starts, tokens.take(ids)), b"").cast(pa.string())
    split = pc.ascii_split_whitespace(spelt)
    words, owner = split.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(words, "")  # white space at either end leaves an empty piece
    found = pa.concat_arrays([words.filter(real), pa.repeat("", len(texts))]).dictionary_encode()
    _, cuts, letters = found.dictionary.buffers()
    cuts, letters = np.frombuffer(cuts, np.int32)[:len(found.dictionary) + 1].tolist(), letters.to_pybytes() if letters else b""
    return (found.indices.to_numpy(), np.append(owner[real.to_numpy(zero_copy_only=False)], np.arange(len(texts))),
            [letters[a:b] for a, b in zip(cuts, cuts[1:])])


def _ids(column: pa.ChunkedArray | pa.Array, end: int) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.min_scalar_type(end)) for x in column]


def count_topics(texts: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Counts of every id by topic, over all texts; each text belongs to the topic that fits it best."""
    end = len(topics) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((end + 1, TOPICS), np.int64)
        for part in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            texts = [np.append(t, end) for t in _ids(part.column(0), end)]
            owner = np.array([topics.take(t, 0).sum(0).argmax() for t in texts])
            for topic in set(owner.tolist()):
                counts[:, topic] += np.bincount(np.concatenate([t for t, o in zip(texts, owner) if o == topic]),
                                                minlength=end + 1)
        a, b = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(counts[a, b])], names=["id", "topic", "n"])

    # at most one row per id and topic, whatever the size of the corpus
    found = (texts.select("ids").mapInArrow(count, "id bigint, topic bigint, n bigint").groupBy("id", "topic")
             .agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((end + 1, TOPICS), np.int64)
    a, b, n = (c.to_numpy() for c in found.columns)
    counts[a, b] = n
    return counts


def refine_topics(texts: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Counts of every id by topic, after dealing all texts to the topics of the counts before, a few times."""
    for _ in range(PASSES):
        counts = count_topics(texts, topics)
        topics = np.log((counts + 0.1) / (counts + 0.1).sum(0)).astype("f4")
    return counts


def train(texts: DataFrame, runs: DataFrame, kinds: np.ndarray) -> MixtureAttention:
    """Fit the model to the whole of all ``texts`` (part, ids), with the counts of each part's ``runs``."""
    end = len(kinds) - 1
    topics = choose_topics(seed_bags(texts, end))[np.arange(end + 1) % _FOLDED]
    counts = refine_topics(texts, topics)
    model, single = MixtureAttention(counts, kinds), counts.sum(1)

    def learn(texts: pa.Table, runs: pa.Table) -> pa.Table:
        model.load(common)  # a task may have learnt from another part before
        ids = _ids(texts["ids"], end)
        n = model.learn(ids, Runs(*_unpacked(runs), single, ids))
        flat = model.flat().astype(float)
        return pa.table({"place": np.arange(len(flat)), "total": flat * n, "n": np.full(len(flat), n)})

    for k in range(ROUNDS):
        turn, common = F.col("part") % ROUNDS == k, model.flat()
        mean = (texts.where(turn).groupBy("part").cogroup(runs.where(turn).groupBy("part"))
                .applyInArrow(learn, "place bigint, total double, n bigint").groupBy("place")
                .agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean")).toPandas().sort_values("place"))
        if len(mean) and mean["mean"].notna().all():
            model.load(mean["mean"].to_numpy())
    return model


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers with the first bytes of all of them first, and so on: bytes that are mostly 0 compress well."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _unpacked(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys, which are stored as differences, and their counts."""
    none = np.zeros(0, np.int64)
    return (np.concatenate([none, *[np.cumsum(_numbers(k)) for k in counts["keys"].to_pylist()]]),
            np.concatenate([none, *map(_numbers, counts["n"].to_pylist())]))


def _word_share(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Which of as many equal ranges of hashes each is in: in the order of the ranges, words are in that of their hashes."""
    return ((hashes >> 32) + 2 ** 31) * groups >> 32


def _run_share(keys: np.ndarray, groups: int) -> np.ndarray:
    """Neighbouring keys share a range of hashes, so that their differences stay small; no neighbourhood holds many."""
    mixed = ((keys >> 14) * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(32)
    return (mixed % np.uint64(groups)).astype(np.int64)


def count_keys(texts: DataFrame, tokens: list[bytes], groups: int) -> DataFrame:
    """How often the words and runs of ids of each part of ``texts`` occur in all training texts.

    Returns part, kind (``word`` or ``run``), keys and n (packed), and, to be
    summed up, the occurrences and distinct keys in training texts. Runs that
    no other part holds are left out: their part can count them itself. Of words,
    only the first key is returned: their part knows the others (:func:`word_counts`). The
    keys are dealt into as many ranges of hashes as there are parts, so that no
    task sees more of them as the corpus grows.
    """
    end, spelt = len(tokens), pa.array(tokens, pa.binary())

    def ask(table: pa.Table) -> pa.Table:
        texts, ids = _ids(table["ids"], end), ([], [])
        learnt = np.array([not out for out in table["held_out"].to_pylist()])
        for text, known in zip(texts, learnt):
            ids[0 if known else 1].append(text)
        place, owner, words = split_words(texts, spelt)
        runs, n = np.unique(np.concatenate(run_keys(ids[0], end)[2:]), return_counts=True)
        # with counts, which are not needed here, numpy finds distinct numbers ten times as fast
        asked, _ = np.unique(np.concatenate([runs, *run_keys(ids[1], end)[2:]]), return_counts=True)
        known = np.zeros(len(asked), np.int64)
        known[np.searchsorted(asked, runs)] = n
        rows = []
        for kind, share_of, keys, n in (("word", _word_share, _word_hashes(words), np.bincount(place[learnt[owner]], minlength=len(words))),
                                        ("run", _run_share, asked, known)):
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            share = share_of(keys, groups)
            order = np.argsort(share, kind="stable")
            cuts = np.searchsorted(share[order], np.arange(groups + 1))
            rows += [(kind, k, _packed(np.diff(keys[order[a:b]], prepend=0)), _packed(n[order[a:b]]))
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table([pa.repeat(table["part"][0], len(rows)), *map(pa.array, zip(*rows))],
                        names=["part", "kind", "share", "keys", "n"])

    def answer(table: pa.Table) -> pa.Table:
        keys, n = _unpacked(table)
        found, place = np.unique(keys, return_inverse=True)
        sums = np.bincount(place, n, len(found)).astype(np.int64)
        cuts = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])[:-1]
        parts, words = np.split(place, cuts), table["kind"][0].as_py() == "word"
        if not words:
            sent = (np.bincount(place) > 1) & (sums > 0)
            parts = [p[sent[p]] for p in parts]
        once = np.arange(table.num_rows) == 0
        return pa.table({"part": table["part"], "kind": table["kind"],
                         "keys": pa.array([_packed(np.diff(found[p[:1] if words else p], prepend=0)) for p in parts], pa.binary()),
                         "n": pa.array([_packed(sums[p]) for p in parts], pa.binary()),
                         "total": once * sums.sum(), "distinct": once * np.count_nonzero(sums)})

    return (texts.groupBy("part").applyInArrow(ask, "part bigint, kind string, share bigint, keys binary, n binary")
            .groupBy("kind", "share").applyInArrow(
                answer, "part bigint, kind string, keys binary, n binary, total bigint, distinct bigint"))


def word_counts(counts: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """How often each of a part's words, given by hash, occurs, from the part's rows of :func:`count_keys`."""
    rows = counts.filter(pc.equal(counts["kind"], "word"))
    first = np.concatenate([_numbers(k) for k in rows["keys"].to_pylist()])
    n = np.empty(len(hashes), np.int64)
    n[np.argsort(hashes)] = np.concatenate([_numbers(c) for c in rows.take(np.argsort(first))["n"].to_pylist()])
    return n


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go when the query that made them ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def by_part(table: DataFrame, name: str, groups: int) -> DataFrame:
    """``table`` written in buckets by ``part``: each later step on the groups reads them without a shuffle."""
    spark, buckets = table.sparkSession, min(groups, MAX_BUCKETS)
    path = scratch_path(spark, name)
    entry = "strata_" + path.rsplit("/", 1)[1].replace("-", "_")
    (table.repartition(buckets, "part").write.option("compression", "zstd").option("path", path)
     .bucketBy(buckets, "part").sortBy("part").saveAsTable(entry, format="parquet"))
    written = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")  # the catalog's entry only: the files stay, and ``written`` knows them
    return written


def score(docs: DataFrame, held_out: Column, vocabulary: str, group_rows: int = 2000,
          group_bytes: int = 6_000_000) -> DataFrame:
    """Model and word-count scores of every text, learnt from those not ``held_out``.

    Returns doc_id, held_out, n_tokens and n_known (words and the end of the
    text; how many occur in training texts), train_tokens, base_score (log10
    probability by smoothed word counts) and score (that of the model, on the
    A-Z lower-cased text). NULL reads as empty: only the end is scored.

    Neither word counts nor those of runs ever travel whole: documents are dealt
    into groups of about ``group_rows``, or of ``group_bytes`` of text where they
    are long; each group asks for the counts of its own
    distinct words and runs, and the answers meet the group's texts again. Texts
    are kept as ids, which stand for every byte of them. Rows are dealt by their
    place in the table, so repeated rows spread over the groups.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks, _ = read_vocabulary(vocabulary)
    end = max(ranks.values()) + 1
    tokens = [b""] * end
    for token, rank in ranks.items():
        tokens[rank] = token
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, rows // group_rows, size // group_bytes)
    docs = docs.select("doc_id", "text", held_out.alias("held_out"),
                       F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("part"))

    def start():
        bpe = TreeBpe(ranks, leaf=LEAF, pattern=PATTERN)
        return lambda texts: [[bpe.encode(_lowered(t).decode()).astype(np.min_scalar_type(end)).tobytes() for t in texts]]

    # written before the shuffle: a task that runs again must not deal its rows anew
    path = scratch_path(spark, "text-ids")
    with dropping_shuffles(spark):
        (add_columns(docs, "text", T.StructType([T.StructField("text", T.BinaryType())]), start)
         .withColumnRenamed("text", "ids").write.option("compression", "zstd").parquet(path))
        texts = by_part(spark.read.parquet(path), "grouped-ids", groups)
        files.remove_tree(spark, path)
        counted = by_part(count_keys(texts, tokens, groups), "key-counts", groups)
        total, distinct = counted.where("kind = 'word'").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct")]).first()
        model = train(texts.where(~F.col("held_out")).select("part", "ids"),
                      counted.where("kind = 'run'").select("part", "keys", "n"), kinds_of(ranks, end))
    single, spelt = model.counts.sum(1), pa.array(tokens, pa.binary())

    def scores(texts: pa.Table, counts: pa.Table) -> pa.Table:
        ids = _ids(texts["ids"], end)
        place, owner, words = split_words(ids, spelt)
        c = word_counts(counts, _word_hashes(words))
        logs = np.log10((c + 1) / (total + distinct + 1))
        n, known, base = np.bincount(owner), np.bincount(owner[c[place] > 0], minlength=len(ids)), np.bincount(owner, logs[place])
        learnt = [t for t, out in zip(ids, texts["held_out"].to_pylist()) if not out]
        runs = Runs(*_unpacked(counts.filter(pc.equal(counts["kind"], "run"))), single, learnt)
        own = np.concatenate([model.log10(ids[i:i + TEXTS], runs) for i in range(0, len(ids), TEXTS)])
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(n, pa.int64()),
                         "n_known": pa.array(known, pa.int64()), "train_tokens": pa.repeat(pa.scalar(total, pa.int64()), len(n)),
                         "base_score": pa.array(base, pa.float64()), "score": pa.array(own, pa.float64())})

    return texts.groupBy("part").cogroup(counted.select("part", "kind", "keys", "n").groupBy("part")).applyInArrow(
        scores, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double")
