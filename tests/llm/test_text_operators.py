"""Text operators against plain or exhaustive versions, on small texts made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from candela.llm import (
    contamination,
    languages,
    likelihood,
    near_copies,
    quality,
    repeats,
    subwords,
    toxicity,
    transcripts,
    vectors,
)
from candela.llm.lattice import Vocabulary, solve
from candela.llm.words import word_hashes

ODD = [None, "", "  \n\t ", "one", "One", "a b c", "x" * 3000, "é ü 日本", "same words again and again " * 40]


def made_up(n, seed=1, words=80):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(20, words))) for _ in range(n)]


def documents(spark, texts):
    """Documents with a further column whose name operators might use themselves."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def plain_shingles(text):
    w = [x for x in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies_equal_exhaustive_comparison(spark):
    texts = made_up(60)
    rng = random.Random(2)
    for t in texts[:20]:
        for _ in range(4):
            words = t.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += ODD + ODD
    sets = [plain_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    out = {r.doc_id: r for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert [out[i].component_id for i in range(len(texts))] == root
    assert [out[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in out.values())


def test_many_edits_of_one_text_meet_it(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE", 40)
    rng = random.Random(12)
    first = [f"word{k}" for k in range(150)]
    texts = [" ".join(first)]
    for i in range(400):
        words = first.copy()
        for k in rng.sample(range(0, 150, 10), 4):
            words[k + rng.randrange(5)] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    texts = texts[1:201] + texts[:1] + texts[201:]
    sets = [plain_shingles(t) for t in texts]
    shares = [len(s & sets[200]) / len(s | sets[200]) for s in sets]
    assert min(shares) >= 0.75
    assert np.mean([len(s & sets[0]) / len(s | sets[0]) < 0.75 for s in sets]) > 0.9
    out = near_copies.near_copies(documents(spark, texts)).collect()
    assert {r.component_id for r in out} == {0}


def test_near_copies_within_a_large_set_of_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE", 40)
    form, texts = [f"word{k}" for k in range(150)], []
    for i in range(200):
        filled = form[:127] + [f"entry{i}x{k}" for k in range(23)]
        texts += [" ".join(filled), " ".join([*filled[:-1], "changed"])]
    sets = [plain_shingles(t) for t in texts[:3]]
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) >= 0.75 > len(sets[0] & sets[2]) / len(sets[0] | sets[2])
    out = near_copies.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i - i % 2 for i in range(400)}


def test_many_near_copies_beside_a_larger_similar_group(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE", 40)
    one = [f"word{k}" for k in range(150)]
    other, texts = one[:115] + [f"else{k}" for k in range(35)], []
    for i in range(260):
        words = (one if i < 200 else other).copy()
        words[-1] = f"edit{i}"
        texts.append(" ".join(words))
    sets = [plain_shingles(t) for t in (texts[0], texts[200], texts[201])]
    assert len(sets[1] & sets[2]) / len(sets[1] | sets[2]) >= 0.75 > len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    out = near_copies.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: 0 if i < 200 else 200 for i in range(260)}


@pytest.mark.parametrize("group", [4000, 3])
def test_repeated_passages_equal_plain_search(spark, group):
    rng = random.Random(4)
    base = ["".join(rng.choices("abé ", k=n)) for n in (30, 60, 200, 90)]
    texts = ["".join(rng.choice(base)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 5))) for _ in range(40)]
    texts += [None, "", "a" * 150, "ab" * 60]
    data, seen = [(t or "").encode() for t in texts], {}
    for d, t in enumerate(data):
        for i in range(len(t) - 39):
            seen.setdefault(t[i : i + 40], []).append((d, i))
    covered = [bytearray(len(t)) for t in data]
    for places in seen.values():
        for d, i in places if len(places) > 1 else []:
            covered[d][i : i + 40] = b"\1" * 40
    want = [hashlib.sha256(bytes(b for b, c in zip(t, x) if not c)).hexdigest() for t, x in zip(data, covered)]
    out = repeats.without_repeats(documents(spark, texts), 40, seed=12, group=group)
    out = sorted(out.collect())
    assert [hashlib.sha256(r.kept).hexdigest() for r in out] == want
    assert [r.n_removed for r in out] == [sum(x) for x in covered]


def test_rows_of_a_repeat_are_all_places_of_one_maximal_string(spark):
    rng = random.Random(8)
    base = ["".join(rng.choices("abc", k=n)) for n in (25, 40, 55, 70)]
    texts = ["".join(rng.choice(base)[rng.randint(0, 9) : rng.randint(20, 70)] for _ in range(rng.randint(1, 5))) for _ in range(40)]
    found = {}
    for r in repeats.repeat_occurrences(documents(spark, texts), 30, seed=8).collect():
        found.setdefault(r.repeat, set()).add((r.doc_id, r.start, r.end))
    strings = {}
    for name, places in found.items():
        own = {texts[d][i:j] for d, i, j in places}
        assert len(own) == 1
        strings[name] = own.pop()
        every = {(d, i) for d, t in enumerate(texts) for i in range(len(t)) if t.startswith(strings[name], i)}
        assert {(d, i) for d, i, _ in places} == every and len(every) > 1


def test_members_of_an_interval_that_differ_before_the_anchor_are_several_repeats():
    # Three texts share S and the five characters before it, and two of them five more.
    bodies = [b"0123456789" + b"S" * 30 + end for end in (b"a", b"b")] + [b"xxxxx56789" + b"S" * 30 + b"c"]
    found = {}
    for number, member, lo, hi in repeats.maximal_repeats(bodies, [10, 10, 10], 30):
        found.setdefault(number, {})[member] = bodies[member][lo:hi]
    want = [{0: b"0123456789" + b"S" * 30, 1: b"0123456789" + b"S" * 30}, dict.fromkeys(range(3), b"56789" + b"S" * 30)]
    assert sorted(found.values(), key=len) == want


def test_cutting_repeats_keeps_whole_characters(spark):
    passage = "é" * 150 + "".join(made_up(1, 9)) + "x" * 400
    docs = spark.createDataFrame([(1, "start " + passage, 5), (2, passage + " end", 5)], "doc_id long, text string, n_chars long")
    out = {r.doc_id: r for r in repeats.drop_repeats(spark, docs, "").collect()}
    assert out[1].text == "start " and out[2].text == " end"
    assert out[1].n_chars == 6


def test_benchmark_passages_with_replaced_words_are_found(spark):
    items = made_up(5, 7, 40)
    quote = items[2].split()
    quote[4] = quote[11] = "other"
    texts = made_up(10, 8) + ["before it " + " ".join(quote) + " after it", None, "", "one two"]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(9, None), (10, "")], "item_id long, text string")
    found = contamination.find_contamination(documents(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(10, 2)]
    assert contamination.find_contamination(documents(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", range(1, 14))
def test_benchmark_items_are_found_wherever_words_are_replaced(size):
    item = [f"word{k}" for k in range(size)]
    index = contamination.SeedIndex(np.array([7]), pa.array([" ".join(item)]))
    most, texts = size // 4, []
    for places in itertools.combinations(range(size), most):
        texts.append(" ".join(["before", *("other" if k in places else w for k, w in enumerate(item)), "after"]))
    found = list(index.overlaps(*word_hashes(pa.array(texts))))
    assert found == [(t, 0, size - most, size) for t in range(len(texts))]
    texts = [" ".join(["other"] * (most + 1) + item[most + 1 :])]
    assert not list(index.overlaps(*word_hashes(pa.array(texts))))


def test_quality_model_tells_shouting_from_prose(spark):
    texts = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(made_up(200, 3))] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.score_quality(documents(spark, texts), labels).collect()}
    held = [r for i, r in out.items() if r.held_out and i < 200]
    assert len(out) == len(texts) and np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in out.values())
    assert {r.score for r in quality.score_quality(documents(spark, texts), labels.limit(0)).collect()} == {0.5}


def test_toxic_words_are_learned_from_positive_and_unlabelled_texts(spark):
    texts = [t + (" nastyword" if i % 4 == 0 else "") for i, t in enumerate(made_up(400, 5))] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    out = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, texts), labels).collect()}
    assert len(out) == len(texts)
    assert np.mean([out[i].predicted == (i % 4 == 0) for i in range(400)]) > 0.97
    assert toxicity.score_toxicity(documents(spark, texts), labels.limit(0)).count() == len(texts)


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(6)
    make = {"aa": "etaoin", "bb": "qzxjkv"}
    rows = [(i, "".join(rng.choices(make[k] + " ", k=60)), k) for i, k in enumerate(["aa", "bb"] * 100)]
    training = spark.createDataFrame(rows + [(900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "ta neio tan"), (2, "zqx jkv xx"), (3, None), (4, "12 .. 3"), (5, "")], "doc_id long, text string")
    out = {r.doc_id: r.lang_pred for r in languages.identify_languages(asked, training).collect()}
    assert out == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_a_rare_language_is_learned_beside_a_common_one(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE", 200)
    rng = random.Random(13)
    make = {"aa": "etaoin", "bb": "qzxjkv", "cc": "дежзик"}
    kinds = ["aa", "bb"] * 5000 + ["cc"] * 10
    rows = [(i, "".join(rng.choices(make[k] + " ", k=60)), k) for i, k in enumerate(kinds)]
    training = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = [(i, "".join(rng.choices(make[k] + " ", k=60)), k) for i, k in enumerate(["aa", "bb", "cc"] * 20)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, lang string")
    out = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, training).collect()}
    assert out == {i: k for i, _, k in asked}


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return subwords.load_vocabulary()


def best_score(vocabulary, data):
    pieces, best = vocabulary.given[0], [0.0] + [-1e30] * len(data)
    for i in range(len(data)):
        best[i + 1] = max(best[i + 1], best[i] + float(vocabulary.byte_score[data[i]]))
        for j in range(i + 2, min(len(data), i + vocabulary.width) + 1):
            if data[i:j] in pieces:
                best[j] = max(best[j], best[i] + pieces[data[i:j]][1])
    return best[-1]


def test_subwords_are_best_spellings_and_decode_exactly(spark, vocabulary):
    texts = ODD + ["  two  spaces ", "abcthe" * 300, "line\n\nline\tend"]
    docs = documents(spark, texts)
    score = {i: s for i, s in vocabulary.given[0].values()}
    whole = {r.doc_id: r.ids for r in subwords.encode(docs, vocabulary).collect()}
    split = {r.doc_id: r.ids for r in subwords.encode(docs, vocabulary, chunk=64).collect()}
    for ids in (whole, split):
        for i, text in enumerate(texts):
            total = sum(score.get(k, float(vocabulary.byte_score.min())) for k in ids[i])
            assert total == pytest.approx(best_score(vocabulary, (" " + text).encode() if text else b""), abs=0.05)
    decoded = subwords.decode(subwords.encode(docs, vocabulary, chunk=64), vocabulary)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_documents_come_with_their_ids_and_decoded_texts(spark, vocabulary, tmp_path):
    docs = documents(spark, ODD + made_up(5))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {r.doc_id: r.ids for r in subwords.encode(docs, vocabulary).collect()}
    out = subwords.document_subwords(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.ids for r in out} == want
    assert {r.doc_id: r.text for r in out} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.n_ids == len(r.ids) for r in out)


def test_word_model_beside_the_lattice(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 50)
    texts = made_up(40, 11) + ODD
    docs = documents(spark, texts)
    training = docs.where("doc_id % 3 != 0")
    words = [[w for w in re.split("[ \t-\r]+", (t or "").lower()) if w] + ["\0"] for t in texts]
    count = {}
    for i, own in enumerate(words):
        for w in own if i % 3 else []:
            count[w] = count.get(w, 0) + 1
    size, kinds = sum(count.values()), len(count)
    out = {r.doc_id: r for r in likelihood.score_texts(docs, training, vocabulary).collect()}
    for i, own in enumerate(words):
        base = sum(np.log10((count.get(w, 0) + 1) / (size + kinds + 1)) for w in own)
        assert (out[i].n_tokens, out[i].train_tokens) == (len(own), size)
        assert out[i].n_known == sum(w in count for w in own)
        assert out[i].base_score == pytest.approx(base)
        assert out[i].score < 0


def test_long_words_count_all_their_spellings(spark):
    rng = random.Random(14)
    spelled = sorted({"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(60)} | {" a", " ab", " é"})
    pieces = {p.encode(): (i, -rng.uniform(2, 6)) for i, p in enumerate(spelled)}
    small = Vocabulary(pieces, np.arange(256) + len(pieces))
    texts = ["".join(rng.choices("abé", k=k)) for k in (3, 150, 199, 333, 900, 50_000)]
    docs = documents(spark, texts)
    learned, end = likelihood.learn_pieces(docs, small)
    seen = np.ones(len(small.size_of))
    seen[-1] += len(texts)
    for text in texts:
        data = np.frombuffer((" " + text).encode(), np.uint8)
        starts = np.flatnonzero(solve(small, data, np.array([0, len(data)]), total=False)[1])
        np.add.at(seen, small.ids(data, starts, np.diff(np.append(starts, len(data)))), 1)
    assert end == pytest.approx(np.log(seen[-1] / seen.sum()), abs=1e-3)
    out = {r.doc_id: r.score for r in likelihood.score_texts(docs, docs, small).collect()}
    for i, text in enumerate(texts):
        data = np.frombuffer((" " + text).encode(), np.uint8)
        total = solve(learned, data, np.array([0, len(data)]), total=True)[0][0]
        assert out[i] == pytest.approx((total + end) / np.log(10), rel=1e-6)


def test_near_vectors_equal_exhaustive_comparison(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8))
    x[150:] = x[:150] + rng.normal(size=(150, 8)) * 0.15
    rows = [(i, [float(v) for v in e], i % 2) for i, e in enumerate(x)]
    rows += [(300, None, 1), (301, [], 1), (302, [0.0] * 8, 1), (303, [float("nan")] * 8, 1), (304, rows[0][1], None)]
    rows += [(305, rows[1][1], 1), (306, [None, 1.0], 0)]
    out = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows if r[0] < 300 or r[0] == 305]
    unit = {i: np.float32(e).astype(float) / np.linalg.norm(np.float32(e).astype(float)) for i, e, _ in good}
    for i, _, label in good:
        links = [j for j, _, other in good if j != i and other == label and unit[i] @ unit[j] >= 0.98]
        assert out[i].n_links == len(links)
        assert all(out[j].component_id == out[i].component_id for j in links)
    assert all(out[i].n_links == 0 and out[i].kept for i in (300, 301, 302, 303, 304, 306))


def test_turns_are_recovered_without_some_markers(spark):
    # The conversation is made up.
    turns = [(c, t, ("user", "assistant")[t % 2], "Is it so?" if t % 2 == 0 else "It is.\nIndeed.") for c in range(20) for t in range(4)]
    model = transcripts.TurnModel.fit(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    raw = "Human: Is it so?\nAI: It is.\nIndeed.\nIs it so?\nAI: It is."
    rows = [(1, raw), (2, None), (3, " "), (4, "Ann: Is it so?\nBo: It is.\nAnn: Is it so?\nBo: It is.")]
    out = transcripts.parse_transcripts(spark.createDataFrame(rows, "conv_id long, text string"), model).collect()
    assert [(r.role, r.text) for r in out if r.conv_id == 1] == [
        ("user", "Is it so?"), ("assistant", "It is.\nIndeed."), ("user", "Is it so?"), ("assistant", "It is.")
    ]
    assert [r.role for r in out if r.conv_id == 4] == ["user", "assistant"] * 2
    assert {r.conv_id for r in out} == {1, 4}


def test_every_speaker_of_a_chat_is_recognised(spark):
    # The chats are made up.
    turns = [(c, t, ("user", "assistant")[t % 2], "Is it so?" if t % 2 == 0 else "It is.\nIndeed.") for c in range(20) for t in range(4)]
    model = transcripts.TurnModel.fit(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    said = ["Is it so?" if k % 2 == 0 else "It is." for k in range(5)] * 2
    chat = "\n".join(f"{name}: {text}" for name, text in zip(names * 2, said))
    assert [text for _, text in model.turns(chat)] == said
    assert [role for role, _ in model.turns(chat)][:2] == ["user", "assistant"]
    # Two persons who answer one after the other.
    chat = "\n".join(["Ann: Is it so?", "Bo: It is.", "Cy: It is."] * 2)
    assert [text for _, text in model.turns(chat)] == ["Is it so?", "It is.", "It is."] * 2


def test_best_path_equals_a_search_through_all_paths(spark):
    rng = np.random.default_rng(3)
    turns = [(1, t, ("system", "user", "assistant")[t % 3], "a?\nb") for t in range(9)]
    model = transcripts.TurnModel.fit(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for _ in range(5):
        chances = np.log(rng.random((5, 6)))

        def total(path):
            return model.start[path[0]] + sum(model.follow[a, b] for a, b in zip(path, path[1:])) + sum(c[s] for c, s in zip(chances, path))

        best = max(itertools.product(range(6), repeat=5), key=total)
        assert model.likeliest(chances) == (pytest.approx(total(best)), list(best))


def test_calibration_never_falls():
    # Shares of 0 of 1 and 1 of 100 at rising scores: a smoothed single row must not outrank a hundred.
    knots, chances = quality.isotonic(np.array([0.1, 0.2, 0.9]), np.array([0.0, 1.0, 9.0]), np.array([1.0, 100.0, 9.0]))
    assert len(knots) == 2 and (np.diff(chances) > 0).all()
    rng = np.random.default_rng(5)
    count = rng.integers(1, 50, 200).astype(float)
    knots, chances = quality.isotonic(np.arange(200.0), np.floor(count * rng.random(200)), count)
    assert (np.diff(chances) > 0).all() and (np.diff(knots) > 0).all()


def test_marks_that_are_numbers_are_no_letters(spark):
    training = spark.createDataFrame([(i, "words of a language " * 3, "aa") for i in range(60)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "½ ② Ⅷ 12"), (2, "½ a")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, training).collect()} == {1: "und", 2: "aa"}


def test_words_lose_all_marks_around_them():
    sets = [toxicity.word_sets(pa.array([t]))[0].tolist() for t in ("nasty", "((((nasty!!!!!!", "12-nasty", "-----")]
    assert sets[0] == sets[1] == sets[2] and len(sets[3]) == 1


def test_empty_tables(spark, vocabulary):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty = [
        near_copies.near_copies(docs),
        repeats.without_repeats(docs),
        quality.score_quality(docs, labels),
        toxicity.score_toxicity(docs, labels),
        subwords.encode(docs, vocabulary),
        likelihood.score_texts(docs, docs, vocabulary),
        languages.identify_languages(docs, docs.withColumn("lang", docs.text)),
        vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ]
    assert [df.count() for df in empty] == [0] * len(empty)
