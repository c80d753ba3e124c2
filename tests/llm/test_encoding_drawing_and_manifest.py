"""Merge-vocabulary encoding, resampling and the manifest against plain versions, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from candela.llm import byte_pairs, manifest, resampling
from candela.llm.automaton import Lexicon

DOCS = "doc_id long, text string, source string, lang string, n_chars long, place string, hash string"


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


@pytest.fixture(scope="module")
def merges():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return byte_pairs.Merges.load()


def test_automaton_numbers_words_and_shares_endings():
    rng = random.Random(1)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 6))) + rng.choice(["", "ing", "ings"]) for _ in range(500)}
    entries = {w.encode(): list(range(i, i + i % 3)) for i, w in enumerate(sorted(words))}
    lexicon = Lexicon.build(entries)
    asked = [*entries, b"", b"abcx", b"zzz", b"ingsx", b"a" * 40]
    ends = np.cumsum([len(w) for w in asked])
    data = np.frombuffer(b"".join(asked), np.uint8)
    place = lexicon.find(data, ends - [len(w) for w in asked], ends)
    assert place[: len(entries)].tolist() == list(range(len(entries))) and set(place[len(entries) :]) == {-1}
    own = [lexicon.outputs[lexicon.at[p] : lexicon.at[p + 1]].tolist() for p in place[: len(entries)]]
    assert own == list(entries.values())
    # As a tree the words would need a state for each of their beginnings.
    assert lexicon.array[0] < len({w[:k] for w in entries for k in range(len(w) + 1)}) / 2
    assert Lexicon.build({}).find(data, ends - 1, ends).tolist() == [-1] * len(asked)


def test_ids_equal_those_of_the_tokenizer(spark, merges):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    parts = ["a", "'s", "'", "re", "'ll", " ", "  ", "\n", "\t", "12", "!?", "é", "日本", "　", "\xa0", "<|endoftext|>", "́", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [None, "", "x" * 5000, "ab " * 3000, " " * 700, "日" * 900, "the end<|endoftext|>"]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MODEL))
    want = [e.ids for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    few = byte_pairs.compile_lexicon(docs, merges, most=5)
    for lexicon in (None, few):
        out = byte_pairs.decode(byte_pairs.encode(docs, merges, lexicon), merges).collect()
        assert [r.ids for r in sorted(out)] == want
        assert [r.text for r in sorted(out)] == [t or "" for t in texts]
    # The first two ids are parts of characters.
    cut = spark.createDataFrame([(1, want[texts.index("日" * 900)][:1]), (2, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in byte_pairs.decode(cut, merges).collect()} == {1: model.decode(want[texts.index("日" * 900)][:1]), 2: ""}


def plain_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_drawn_documents_equal_a_plain_sort(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdéXYZ0", k=rng.randint(1, 9))) for _ in range(300)] + ["long" * 500]
    texts = ["-".join(rng.choices(words, k=rng.randint(1, 60))) + "." for _ in range(800)] + [None, "", " . ", "one"]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(7, texts[7], None, None, None)]
    target = [" ".join(rng.choices(words[:40], k=30)) for _ in range(9)] + [None]
    corpus, wanted = np.zeros(10_000, int), np.zeros(10_000, int)
    for texts_of, into in (([r[1] for r in rows], corpus), (target, wanted)):
        for t in texts_of:
            for run in plain_runs(t)[1]:
                into[zlib.crc32(run.encode()) % 10_000] += 1
    S, T, made, able = int(corpus.sum()), int(wanted.sum()), [], []
    for i, t, *_ in rows:
        own, runs = plain_runs(t)
        weight = 0
        for run in runs:
            b = zlib.crc32(run.encode()) % 10_000
            weight += math.floor(1000 * math.log((int(wanted[b]) + 1) * (S + 10_000) / ((int(corpus[b]) + 1) * (T + 10_000))))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        made.append((i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        if len(own) >= 20:
            able.append((-made[-1][3], i, len(made) - 1))
    rank = {row: k + 1 for k, (*_, row) in enumerate(sorted(able)[: 5 * len(able) // 100])}
    want = sorted((*m, rank.get(k, 0)) for k, m in enumerate(made))
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    out = resampling.resample(docs, benchmark).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0) for r in out) == want
    assert resampling.resample(docs.limit(0), benchmark).count() == 0
    assert {r["rank"] for r in resampling.resample(docs, benchmark, percent=0).collect()} == {None}


def test_the_kth_key_is_found_among_ties_and_nulls(spark):
    rng = random.Random(4)
    rows = [(rng.randint(-9, 9), rng.choice([None, *range(40)])) for _ in range(3000)]
    scores = spark.createDataFrame(rows, "score long, doc_id long")
    order = sorted((-s, -(2**63) if i is None else i) for s, i in rows)
    for k in (1, 2, 777, 1500, 2999, 3000):
        found = scores.limit(1).select(resampling.select_key(scores, k).alias("key")).first().key
        assert tuple(found) == order[k - 1]


def test_manifest_equals_a_plain_tree(spark):
    def H(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def tree(nodes):
        """The root and each node's siblings on the way to it."""
        ways, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for k, way in enumerate(ways):
                run = at[k] - at[k] % 3
                way.append((nodes[run : at[k]], nodes[at[k] + 1 : run + 3]))
            nodes, at = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
        return nodes[0], ways

    rng = random.Random(5)
    rows = [(i, f"text {i}\né", "large" if i % 3 else f"s{i % 90}", "en", i) for i in range(9000)]
    rows += [(9001, None, None, None, None), (9002, "", "", "", 0), (None, "no id", "é", None, 1), (9003, "a\n", "alone", None, 2)]
    rng.shuffle(rows)

    def leaf(i, text, source, lang, n):
        parts = [None if x is None else str(x) for x in (i, source, lang, n, text)]
        return H(*("-" if x is None else f"{len(x.encode())}:{x}" for x in parts))

    sources = {}
    for r in rows:
        sources.setdefault(r[2], []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    lower = {s: tree([leaf(*r) for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0]))]) for s in names}
    root, above = tree([lower[s][0] for s in names])
    want = {}
    for k, s in enumerate(names):
        for r, way in zip(sorted(sources[s], key=lambda r: (r[0] is not None, r[0])), lower[s][1]):
            want[r[0]] = leaf(*r), lower[s][0], root, "".join(x for b, a in way + above[k] for x in b + a)
    docs = documents(spark, rows)
    given = manifest.F.when(manifest.F.col("doc_id") % 2 == 0, manifest.F.upper("text")).otherwise(docs.text)
    out = manifest.document_manifest(docs, given).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.leaf, r.subroot, r.root, "".join(b + a for b, a in zip(r.before, r.after))) == want[r.doc_id]
        changed = r.doc_id is not None and r.doc_id % 2 == 0 and r.doc_id != 9002
        assert r.verified == (r.folded_root == root) == (not changed)
    one = manifest.document_manifest(docs.where("doc_id = 9003")).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.before == one.after == []
    assert manifest.document_manifest(docs.limit(0)).count() == 0


def test_texts_without_their_line_feeds_are_not_verified(spark, tmp_path):
    rows = [(i, f"line {i}" + "\n" * (i % 3), None, None, None) for i in range(40)] + [(40, None, None, None, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    out = manifest.tampered_manifest(spark, str(tmp_path)).collect()
    changed = {i for i, t, *_ in rows if t and "\n" in t and zlib.crc32(str(i).encode()) % 2 == 0}
    assert changed and {r.doc_id for r in out if not r.verified} == changed
