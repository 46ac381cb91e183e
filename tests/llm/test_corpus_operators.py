"""The corpus operators against plain-Python statements of what they return.

All texts, ids and vectors below are made up for the tests.  Each table holds
null and empty texts, repeated rows, and columns that the operators don't know.
"""

import base64
import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from callboard.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    language_model,
    licenses,
    mixing,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from callboard.llm.fm_index import FMIndex
from callboard.llm.patricia import Copies, PatriciaTrie

SCHEMA = "text string, bits string, doc_id bigint, lang string, source string, row int"


def _table(spark, texts, langs=None):
    rows = [
        (text, "x", i, langs[i] if langs else "en", None if i % 7 == 6 else f"s{i % 3}", i) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _texts():
    """Random words with copies, near copies, shared passages and odd texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 150))) for _ in range(40)]
    passage = " ".join(rnd.choices(words, k=45))
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(6)]
    texts += [texts[3].replace(" ", "\t\n"), texts[3], " ".join(reversed(texts[4].split())), texts[5] + " end"]
    texts += [None, "", " ", " ", "12 34 !?", "ab " * 400, "A" * 5000, "A" * 5000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    return texts, _table(spark, texts).repartition(5).cache()


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def _components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            low = min(label[j] for j in range(n) if linked(i, j))
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_tokens_are_those_of_the_whole_text(spark, docs):
    path = bpe.default_rank_path()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = docs[0] + ["word's  1,000 " * 20_000, "a" + " " * 9000 + "b", " " * 5000, "x\n" + "　" * 6000 + "\n y"]
    got = _by_id(bpe.decode_tokens(bpe.encode_texts(_table(spark, texts), path), path))
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded == (text or "").encode()


def test_very_long_white_space_is_encoded(spark):
    assert len(bpe.encode("a" + " " * 2_000_000 + "b", bpe.default_rank_path())) > 2


def test_exact_copies(docs):
    texts, table = docs
    normal = [exact_dedup.single_spaced((t or "").encode()) for t in texts]
    got = _by_id(exact_dedup.exact_duplicates(table))
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        want = (i, same[0], len(same), i == same[0], hashlib.sha256(text).hexdigest())
        assert tuple(got[i]) == want
    kept = exact_dedup.without_exact_copies(table)
    assert kept.columns == table.columns and kept.count() == len(set(normal))


def test_trie_spills_and_still_groups_equal_strings():
    rnd = random.Random(2)
    texts = [bytes(rnd.choices(b"ab", k=rnd.randint(0, 9))) for _ in range(3000)]
    want = {}
    for i, text in enumerate(texts):
        want.setdefault(text, []).append(i)
    for memory in (20_000, None):
        trie = PatriciaTrie(memory)
        for i, text in enumerate(texts):
            trie.add(text, Copies(i, 1, text, [i]))
        groups = sorted((sorted(c.places), c.smallest, c.count, c.digest) for c in trie.groups())
        assert groups == sorted((ids, ids[0], len(ids), text) for text, ids in want.items())


def test_trie_counts_what_many_tiny_texts_take():
    texts = [b"%012d" % (i * 7919 % 10**12) for i in range(50_000)]
    tracemalloc.start()
    trie = PatriciaTrie()
    for i, text in enumerate(texts):
        trie.add(text, Copies(i, 1, hashlib.sha256(text).digest(), [i]))
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken <= trie.held <= 3 * taken


def _without_repeats(parts, length):
    seen, result = set(), []
    for part in parts:
        gone = [False] * len(part)
        for i in range(len(part) - length + 1):
            window = tuple(part[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        result.append(gone)
    return result


def test_repeated_bytes(docs):
    texts, table = docs
    data = [(t or "").encode() for t in texts]
    got = _by_id(suffix_dedup.without_repeated_bytes(table))
    for i, gone in enumerate(_without_repeats(data, suffix_dedup.MIN_BYTES)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        assert tuple(got[i]) == (i, len(data[i]), sum(gone), spans, kept)


def test_repeated_words(docs):
    texts, table = docs
    words = [(t or "").encode().split() for t in texts]
    got = _by_id(substring_dedup.without_repeated_words(table))
    for i, gone in enumerate(_without_repeats(words, substring_dedup.MIN_WORDS)):
        kept = b" ".join(w for w, g in zip(words[i], gone) if not g)
        assert tuple(got[i]) == (i, len(words[i]), sum(gone), kept)


def test_matching_statistics_equal_a_plain_search():
    rnd = random.Random(6)
    for _ in range(60):
        text = rnd.choices(range(rnd.randint(1, 4)), k=rnd.randint(12, 60))
        text = np.unique(text, return_inverse=True)[1]
        ends = np.arange(5, len(text) + 1)
        index = FMIndex(text)
        length, low, high = index.matching_statistics(text, ends, 5)
        places = lambda part: [i for i in range(len(text)) if text[i : i + len(part)].tolist() == part]
        for end, size, first, last in zip(ends.tolist(), length.tolist(), low, high):
            assert size == max(n for n in range(6) if n == 0 or len(places(text[end - n : end].tolist())) > 1)
            if size:
                assert sorted(index.order[first:last].tolist()) == places(text[end - size : end].tolist())


def test_suffix_order_equals_sorting():
    from callboard.llm.suffix_array import suffix_order

    rnd = random.Random(8)
    for _ in range(400):
        text = bytes(rnd.choices(b"abc"[: rnd.randint(1, 3)], k=rnd.randint(1, 40)))
        assert suffix_order(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_duplicates_link_within_four_bits(docs):
    texts, table = docs

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = [fingerprint(t) for t in texts]
    label = _components(len(bits), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    got = _by_id(simhash.near_duplicates(table))
    assert [tuple(got[i]) for i in range(len(bits))] == [(i, f"{b:016x}", c) for i, (b, c) in enumerate(zip(bits, label))]


def test_pigeonring_finds_every_near_pair():
    import pyarrow as pa

    rnd = random.Random(4)
    base = rnd.getrandbits(64)
    flip = lambda: sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4)))
    for _ in range(300):
        pair = np.array([base, base ^ flip()], np.uint64).view(np.int64)
        if pair[0] == pair[1]:
            continue
        rows = pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(pair)], names=["node", "bits"])
        found = pa.Table.from_batches(simhash._link_chains(simhash._chain_starts(iter([rows]))))
        assert found.to_pylist() == [{"a": 0, "b": 1}]


def test_embeddings_link_at_the_threshold(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((12, 24))
    vectors = [c + rnd.standard_normal(24) * s for c in centres for s in (0, 0.1, 0.2, 0.3, 0.35)]
    vectors += [vectors[0], vectors[0] * 3]
    rows = [(i, np.float32(v).tolist(), i) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] * 24, [math.inf] + [0.0] * 23]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)]
    unit = np.array([v for _, v, _ in rows[: len(vectors)]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = _components(len(unit), lambda i, j: i == j or near[i, j])
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, node int")
    got = {r.vec_id: tuple(r)[1:] for r in embedding_dedup.near_embeddings(table).collect()}
    for i in range(len(rows)):
        plain = (0, i, True)
        assert got[i] == ((int(near[i].sum()) - 1, label[i], label[i] == i) if i < len(unit) else plain)


def test_languages_of_held_out_and_mixed_texts(spark):
    rnd = random.Random(6)
    sounds = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "end", "ung", "ber"]}
    say = lambda lang, n: " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(n))
    langs = [rnd.choice(["xa", "xb"]) for _ in range(200)]
    texts = [say(lang, 20) for lang in langs] + [None, "", "12 !"]
    table = _table(spark, texts, langs + ["xa"] * 3)
    got = _by_id(language_id.identify_languages(table))
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, lang in enumerate(langs))
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in got)
    assert {(got[i].lang_pred, got[i].score) for i in (200, 201, 202)} == {("und", 0.0)}
    assert language_id.with_known_language(table).count() == 200
    shares = language_id.learn_languages(table).mixture(say("xa", 60) + " " + say("xb", 30))
    assert set(shares) == {"xa", "xb"} and shares["xa"] > shares["xb"] > 0.2


def test_trigrams_of_long_texts_are_all_counted():
    text = "Añb c" * 300_000
    data = f" {text.lower()} ".encode()
    want = Counter(zip(data, data[1:], data[2:]))
    got = language_id.trigram_counts(text)
    assert sorted(got[got > 0].tolist()) == sorted(want.values())


def test_language_shares_are_the_likeliest_ones():
    rnd = np.random.default_rng(4)
    counts = np.zeros((3, language_id.BUCKETS))
    sounds = ("abcd", "cdef", "xyz")
    say = lambda lang, n: " ".join("".join(rnd.choice(list(sounds[lang]), 3)) for _ in range(n))
    for lang in range(3):
        counts[lang] = language_id.trigram_counts(say(lang, 3000))
    model = language_id.LanguageModel(["a", "b", "c"], counts)
    chance = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    for words in ((60, 0), (40, 25), (20, 70), (150, 100)):
        text = say(0, words[0]) + " " + say(1, words[1])
        times = language_id.trigram_counts(text)
        fit = lambda share: (np.log(share * chance[0] + (1 - share) * chance[1]) * times).sum()
        likeliest = max(np.linspace(0, 1, 201), key=fit)
        got = model.mixture(text)
        assert set(got) == ({"a", "b"} if words[1] else {"a"})
        assert got["a"] == pytest.approx(likeliest, abs=0.03)


def test_licences_are_found_and_inherited(spark):
    mit = "Released under the MIT License."
    rows = [
        (1, "a/LICENSE", f"Words before.\n{mit}\nWords after."),
        (2, "a/b/c.txt", "no licence here"),
        (3, "a/b/d.txt", "Licensed under CC BY-NC 4.0."),
        (4, "e.txt", None),
        (5, None, ""),
        (6, "ab/c.txt", "the work of the version"),
    ]
    table = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    got = {r.doc_id: (r.own_licence, r.licence, r.licence_path) for r in licenses.license_scan(table).collect()}
    none = (None, None, None)
    assert got == {
        1: ("MIT", "MIT", "a/LICENSE"), 2: (None, "MIT", "a/LICENSE"),
        3: ("CC-BY-NC-4.0", "CC-BY-NC-4.0", "a/b/d.txt"), 4: none, 5: none, 6: none,
    }


def test_licence_texts_and_headers_are_found(spark):
    texts = licenses.LICENCE_TEXTS
    rows = [(path.stem, f"{path.stem}/LICENSE", path.read_text().replace("<year>", "2020")) for path in texts.glob("*.txt")]
    rows += [(None, f"{name}/src/a.py", "import os") for name, _, _ in rows]
    for path in (texts / "headers").glob("*.txt"):
        comment = "".join(f" * {line.strip()}\n" for line in path.read_text().splitlines())
        rows.append((path.stem, f"{path.stem}/b.c", f"/* b.c: adds numbers\n * Copyright (C) 2020 A. Person\n *\n{comment} */\n" + "int add(int a, int b);\n" * 50))
    table = spark.createDataFrame([(i, path, text) for i, (_, path, text) in enumerate(rows)], "doc_id bigint, path string, text string")
    got = {r.doc_id: r for r in licenses.license_scan(table).collect()}
    assert [got[i].own_licence for i in range(len(rows))] == [name for name, _, _ in rows]
    assert all(got[i].licence == path.split("/")[0] for i, (_, path, _) in enumerate(rows))


def test_common_words_hardly_weaken_a_notice(spark):
    notice = "Use of this source code is governed by a BSD-style license"
    rows = [(i, f"f{i}", "that can be found in the file") for i in range(200)]
    rows.append((200, "a.c", f"// {notice} that can be found in the LICENSE file."))
    table = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    found = licenses.license_scan(table).where("own_licence is not null").collect()
    assert [(r.doc_id, r.own_licence) for r in found] == [(200, "BSD-3-Clause")]


def test_word_baseline_and_trained_model(docs):
    texts, table = docs
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    count = Counter(w for words, out in zip(tokens, held_out) if not out for w in words)
    total, distinct = sum(count.values()), len(count)
    got = _by_id(language_model.score_texts(table))
    for i, words in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        known = sum(count[w] > 0 for w in words)
        assert tuple(got[i])[1:5] == (held_out[i], len(words), known, total)


def test_interpolated_probabilities_add_up_to_one():
    rnd = np.random.default_rng(1)
    text = np.append(rnd.integers(1, 9, 200), 0)  # 0 is the end; the word 9 is never seen
    before = np.roll(text, 1)
    words = np.bincount(text, minlength=10)
    pairs = np.zeros((10, 10), int)
    np.add.at(pairs, (before, text), 1)
    weights = language_model.learn_weights(np.array([3, 4]), np.array([[0.1, 0.1], [0.2, 0.0], [0.5, 0.0]]), np.array([50, 7]))
    for last in range(10):
        total = 0
        for word in range(10):
            part, bucket = language_model.estimates(words[[last, word]], pairs[[last, last], [last, word]], len(text), 9)
            total += (weights[bucket[1]] * part[:, 1]).sum()
        assert total == pytest.approx(1)


def test_word_order_counts_beyond_word_frequency(spark):
    rnd = random.Random(2)
    names = [f"w{i}" for i in range(60)]
    follow = {w: rnd.sample(names, 3) for w in names}
    texts = []
    for _ in range(300):
        words = [rnd.choice(names)]
        while len(words) < 60:
            words.append(rnd.choice(follow[words[-1]]))
        texts.append(" ".join(words))
    rows = language_model.score_texts(_table(spark, texts)).where("held_out").collect()
    assert len(rows) > 10
    assert all(r.score > 0.5 * r.base_score for r in rows)


def test_mix_reaches_the_targets(docs):
    texts, table = docs
    mix, taken = mixing.mix_sources(table)
    rows = taken.collect()
    size = {r.doc_id: len((texts[r.doc_id] or "").encode().split()) for r in rows}
    sources = {}
    for r in rows:
        assert r.size == size[r.doc_id] and r.taken <= 2 * r.size
        sources.setdefault(r.source, []).append(r)
    budget, open_sources = 1.5 * sum(size.values()), {}
    for weight, name in zip((3, 1, 2, 3), ["s0", "s1", "s2", None]):
        open_sources[name] = weight
    want = {}
    while True:  # share by weight; full sources leave
        level = budget / sum(open_sources.values())
        full = [n for n, w in open_sources.items() if level * w >= 2 * sum(r.size for r in sources[n])]
        if not full:
            break
        for name in full:
            want[name] = 2 * sum(r.size for r in sources[name])
            budget -= want[name]
            del open_sources[name]
    want |= {n: w * level for n, w in open_sources.items()}
    for name, group in sources.items():
        assert group[0].target == pytest.approx(want[name])
        assert sum(r.taken for r in group) == pytest.approx(want[name], abs=1)
    # A source's words come in the order of its slots: the pieces of a document lie in
    # neighbouring slots of its source, once for each pass over the source.
    places, pieces = {}, mix.collect()
    for name in sources:
        slots = sorted({p.slot for p in pieces if p.source == name})
        rank = {slot: i for i, slot in enumerate(slots)}
        assert max(b - a for a, b in zip(slots, slots[1:])) <= 4 * (slots[-1] - slots[0]) / (len(slots) - 1) + 1
        for p in pieces:
            if p.source == name:
                places.setdefault(p.doc_id, set()).add(rank[p.slot])
    for ranks in places.values():
        assert sum(r - 1 not in ranks for r in ranks) <= 2
    again = mixing.mix_sources(table.repartition(3))[1]
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in rows)


def test_embeddings_with_a_large_group_equal_brute_force(spark):
    rnd = np.random.default_rng(7)
    size = 32
    centre = rnd.standard_normal(size)
    group = centre + rnd.standard_normal((1500, size)) * rnd.uniform(0.05, 0.3, (1500, 1))
    pairs = np.repeat(rnd.standard_normal((900, size)), 2, axis=0) + rnd.standard_normal((1800, size)) * 0.2
    vectors = rnd.permutation(np.concatenate([group, pairs]).astype(np.float32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = np.array([(r.n_links, r.component_id) for r in embedding_dedup.near_embeddings(table).orderBy("vec_id").collect()])

    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= embedding_dedup.THRESHOLD
    links = linked.sum(axis=1) - 1
    # A pair just at the threshold may be missed, with a chance of MISSED.
    assert (got[:, 0] <= links).all() and got[:, 0].sum() >= links.sum() * (1 - embedding_dedup.MISSED)
    label = np.arange(len(unit))
    while True:
        lowest = np.where(linked, label, len(unit)).min(axis=1)
        if (lowest == label).all():
            break
        label = lowest
    assert (got[:, 1] == label).mean() > 0.999


def test_empty_tables_give_empty_results(spark):
    table = _table(spark, [])
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    results = [
        bpe.token_digests(table, path), exact_dedup.exact_duplicates(table), suffix_dedup.without_repeated_bytes(table),
        embedding_dedup.near_embeddings(vectors), language_id.identify_languages(table),
        substring_dedup.without_repeated_words(table), licenses.license_scan(table.withColumn("path", table.bits)),
        language_model.score_texts(table), mixing.mix_sources(table)[1], simhash.near_duplicates(table),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_repeated_rows_and_missing_ids(spark):
    row = ("one two three four five " * 30, "x", 4, "en", "s", 0)
    table = spark.createDataFrame([row, row, (row[0], "x", None, None, None, None), (None,) * 6], SCHEMA)
    assert exact_dedup.exact_duplicates(table).where("kept").count() == 3
    assert {r.component_id for r in simhash.near_duplicates(table).collect()} == {4, None}
    for df in (suffix_dedup.without_repeated_bytes(table), substring_dedup.without_repeated_words(table),
               language_model.score_texts(table), mixing.mix_sources(table)[1], language_id.identify_languages(table)):
        assert df.count() == 4


def test_documents_without_ids_are_kept(spark):
    rnd = random.Random(9)
    texts = [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6)]
    rows = [(text, "x", i if i < 3 else None, "en", "s", i) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    copies = table.union(table.where("doc_id is null")).union(table.withColumn("doc_id", F.lit(None).cast("bigint")))
    for kept in (exact_dedup.without_exact_copies(copies), simhash.without_near_duplicates(copies)):
        assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted((r[0], r[2]) for r in rows)
    assert {r.text for r in mixing.mixed_documents(table).collect() if r.doc_id is None} & set(texts[3:])


def test_documents_stay_if_no_language_was_learned(spark):
    table = _table(spark, ["some words", "é", "12 !", "", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language_id.with_known_language(table).collect()} == {0, 1}
