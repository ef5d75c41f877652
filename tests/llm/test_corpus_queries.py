"""Each corpus job against a plain, slow version of itself over the whole small table."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from helpers import data_root
from pagepulse.llm import queries as Q
from pagepulse.llm.license_scan import license_notices
from pagepulse.llm.license_texts import LICENSE_TEXTS


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_packing(spark, corpus):
    rows = Q.run_packing(spark, data_root()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], Q.TOKENIZER_FILE))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == corpus.keys()
    for doc, text in corpus.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024)))
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 1024 for r in own[1:])
        for r in own:
            assert r["ids_crc32"] == crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / 1024 + 1


def test_secrets(spark, corpus):
    base = {
        "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 8),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    }
    got = by_id(Q.run_secret_scan(spark, data_root()))
    assert got.keys() == corpus.keys()
    for doc, text in corpus.items():
        spans = [(m.start(), n, m.end(), kind) for n, (kind, (p, test)) in enumerate(base.items()) for m in p.finditer(text) if test(m)]
        shown = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        counts = Counter(s[3] for s in spans)
        r = got[doc]
        assert (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) == (counts["assign"], counts["access"], counts["hex"], digest(shown))
        assert set(shown.split(",")) - {""} <= set(r["spans"].split(","))


def test_repeat_removal(spark, corpus):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text) for doc, text in corpus.items()}
    first = {}
    for doc in sorted(words):
        for n in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][n : n + 13]), doc)
    got = by_id(Q.run_repeat_removal(spark, data_root()))
    assert got.keys() == corpus.keys()
    removed = 0
    for doc, own in words.items():
        gone = {m for n in range(len(own) - 12) if first[tuple(own[n : n + 13])] < doc for m in range(n, n + 13)}
        kept = " ".join(w for n, w in enumerate(own) if n not in gone)
        assert tuple(got[doc])[1:] == (len(own), len(gone), digest(kept))
        removed += len(gone)
    assert removed


def test_decontamination(spark, corpus):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{data_root()}/benchmark.parquet").collect():
        item = split.findall((r["text"] or "").translate(lower))
        for n in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[n : n + 10])].add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    got = by_id(Q.run_decontamination(spark, data_root()))
    assert got.keys() == corpus.keys()
    for doc, text in corpus.items():
        own = split.findall(text.translate(lower))
        hit, items = set(), set()
        for size in sizes:
            for n in range(len(own) - size + 1):
                if found := windows.get(tuple(own[n : n + size])):
                    hit |= set(range(n, n + size))
                    items |= found
        expected = (len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
        assert tuple(got[doc])[1:6] == expected
    assert any(r["contaminated"] for r in got.values())


def test_balanced_shards(spark, corpus):
    rows = Q.run_balanced_shards(spark, data_root()).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(corpus)
    sums, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = corpus[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, crc32(data))
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        texts[data].add(r["shard"])
    assert set(sums) == set(range(8)) and max(sums.values()) - min(sums.values()) <= 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())


def test_near_duplicates(spark, corpus):
    prints = {}
    for doc, text in corpus.items():
        words = text.encode().lower().split()
        parts = [b" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(p, 42) for p in parts]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    parent = {doc: doc for doc in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(prints)
    values = np.array([prints[d] for d in ids], np.uint64)
    for n, doc in enumerate(ids):
        for m in np.flatnonzero(np.bitwise_count(values[n + 1 :] ^ values[n]) <= 3) + n + 1:
            a, b = sorted((root(doc), root(ids[m])))
            parent[b] = a
    got = by_id(Q.run_near_duplicates(spark, data_root()))
    assert {d: tuple(r)[1:] for d, r in got.items()} == {d: (f"{prints[d]:016x}", root(d)) for d in ids}


def test_license_scan(spark, corpus):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = by_id(Q.run_license_scan(spark, data_root()))
    for doc, text in corpus.items():
        own = split.findall(text.translate({c: c + 32 for c in range(65, 91)}))
        found = [(n, label) for p, label in phrases.items() for n in range(len(own)) if own[n : n + len(p.split())] == p.split()]
        at = [n for n, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        r = got[doc]
        assert tuple(r)[1:6] == (len(own), len(at), min(at, default=None), max(at, default=None), labels)
        assert set(labels.split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 and (not at or r["score"] == 1)
    assert any(r["n_base"] for r in got.values())


def test_whole_licence_texts(spark):
    """Licence texts with words put in, left out and replaced are found; texts that share their words are not."""
    draw = random.Random(8)
    rows, expected = [], {}
    for label, text in LICENSE_TEXTS.items():
        words = text.split()
        edited = words[:]
        for _ in range(5):
            edited[draw.randrange(len(words) // 2, len(words))] = draw.choice(["", "edited", "two words"])
        shuffled = draw.sample(words, len(words))
        for kind, body in (("whole", text), ("edited", "Copyright Ann 2020. " * 40 + " ".join(edited) + " and more"), ("shuffled", " ".join(shuffled)), ("half", " ".join(words[: len(words) // 3]))):
            expected[len(rows)] = (label, kind)
            rows.append((len(rows), body))
    rows += [(100, "merchantability sublicense " * 50_000)]
    got = by_id(license_notices(spark.createDataFrame(rows, "doc_id long, text string"), more={}))
    for doc, (label, kind) in expected.items():
        found = got[doc]["labels"].split(",")
        assert (label in found) == (kind in ("whole", "edited")) or (label == "apache-2" and got[doc]["n_base"]), (label, kind, found)
    assert got[100]["labels"] == ""


def test_fingerprints(spark, corpus):
    got = by_id(Q.run_fingerprints(spark, data_root()))
    order = sorted(corpus, reverse=True)
    same = {}
    for doc, after in zip(order, order[1:] + order[:1]):
        text, r = corpus[doc], got[doc]
        half = len(text) // 2
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), digest(text[: len(text) - half] + corpus[after][:half]))
        assert same.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        apart = (int(r["fingerprint"], 16) ^ int(got[after]["fingerprint"], 16)).bit_count()
        assert abs(r["near_next"] - (1 - apart / 128)) < 1e-9
    prints = {d: int(r["fingerprint"], 16) for d, r in got.items()}
    for doc in [d for d in order if d % 100 == 0]:
        assert got[doc]["n_near"] == sum((p ^ prints[doc]).bit_count() <= 3 for p in prints.values())
    assert np.mean([r["near_edited"] > r["near_next"] for r in got.values()]) > 0.97


def _auc(pairs):
    ranks = {s: np.mean([n for n, (x, _) in enumerate(pairs) if x == s]) for s in {x for x, _ in pairs}}
    pos = [ranks[s] for s, y in pairs if y]
    return (sum(pos) - len(pos) * (len(pos) - 1) / 2) / (len(pos) * (len(pairs) - len(pos)))


def test_toxicity_on_held_out_labels(spark):
    root = data_root("sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    got = by_id(Q.run_toxicity_scores(spark, root))
    assert all(r["held_out"] == (crc32(str(d).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for d, r in got.items())
    held = [d for d, r in got.items() if r["held_out"] and d in labels]
    assert _auc(sorted((got[d]["score"], labels[d]) for d in held)) > 0.95
    caught, clean = defaultdict(list), []
    for d in held:
        (caught[langs[d]] if labels[d] else clean).append(got[d]["predicted"])
    assert np.mean(sum(caught.values(), [])) >= 0.9 and np.mean(clean) <= 0.05
    assert len(caught) == 4 and all(np.mean(c) >= 0.8 for c in caught.values())


def test_quality_on_labels_that_the_sample_leaves_out(spark):
    from pagepulse.llm.quality import quality_grades

    root = data_root("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = {r["doc_id"]: r["quality"] for r in labels.where("doc_id % 4 = 0").collect()}
    got = by_id(quality_grades(spark, spark.read.parquet(f"{root}/documents.parquet"), labels.where("doc_id % 4 > 0")))
    assert np.mean([got[d]["kept"] == (q == 1) for d, q in held.items()]) > 0.93
    assert np.mean([got[d]["kept"] for d, q in held.items() if q]) > 0.96
