"""The text operators on small invented rows, against brute force, round trips and other libraries."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from changefold.llm.backoff_model import LEFT, chances, score_texts, train
from changefold.llm.benchmark_leaks import drop_leaks, find_leaks
from changefold.llm.byte_pairs import SPLIT_PATTERN, BytePairs, decode_ids, encode_texts
from changefold.llm.leaked_secrets import find_secrets
from changefold.llm.near_copies import BUCKETS, band_rows, drop_near_copies, near_copies
from changefold.llm.order_minhash import fingerprints, likeness, with_next
from changefold.llm.repeats import remove_repeats
from changefold.llm.surrogates import Surrogates, replace_entities
from changefold.llm.token_files import Block, compress, read_token_files, write_token_files
from changefold.llm.toxicity import Grammar, learn, score_toxicity

SCHEMA = "doc_id long, text string, source string, row_id string, toxicity string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + rng.choice(["la", "mo", "né", "日本", "x."]) * rng.randint(1, 4) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near-copies, a shared passage, odd rows: null, empty and blank texts, a null id, a repeated row."""
    base, passage = prose(1, 120), prose(2, 50)
    words = base.split()
    near = " ".join([*words[:60], "other", *words[61:]])
    nearer = " ".join([*words[:60], "other", *words[61:100], "again", *words[101:]])
    texts = [base, base, near, nearer, prose(3, 80) + "\n" + passage, passage + "\t" + prose(4, 30), prose(5, 2000), "two words", "Two  words", "a " * 90, None, "", " \n "]
    out = [(k, text, f"s{k % 3}", "x", None) for k, text in enumerate(texts)]
    return [*out, out[4], (None, prose(6, 40), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_repeats_against_brute_force(docs, rows, empty):
    seen = Counter(tuple(w[i : i + 35]) for _, text, *_ in rows for w in [WORD.findall(text or "")] for i in range(len(w) - 34))
    want = []
    for doc_id, text, *_ in rows:
        w = WORD.findall(text or "")
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        want.append((doc_id, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    assert Counter(map(tuple, remove_repeats(docs, 35).collect())) == Counter(want)
    assert remove_repeats(empty).count() == 0


def test_near_copies_against_brute_force(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.lower() for x in WORD.findall(text or "")]
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets if k is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies(docs).filter("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(k, len(sets[k]), g, g == k) for k, g in group.items()}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(k for k, g in group.items() if g == k)
    assert near_copies(empty).count() == 0


def test_pipeline_links_from_four_fifths(spark):
    words = prose(21, 104).split()
    # Of 100 shingles each, 90 are common: a similarity of 90 / 110.
    texts = [" ".join(words), " ".join([*words[:47], "one", *words[48:80], "two", *words[81:]]), prose(22, 104)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_copies(rows, 85).filter("kept").count() == 3
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, rows, "").collect()) == [0, 2]
    assert band_rows(85) == 8 and all((1 - (p / 100) ** band_rows(p)) ** (BUCKETS // band_rows(p)) <= 1e-4 for p in range(30, 100))


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer
    definition = tokenizer_file("word_bpe_49k.json").decode()
    write_token_files(docs, str(tmp_path / "tokens"), definition, end=1)
    found = read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_str(definition), 0
    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    write_token_files(empty, str(tmp_path / "none"), definition)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_compressed_tokens_are_read_from_any_position():
    ids = np.array([random.Random(7).choice([5, 6, 7, 7]) for _ in range(3000)] + [9] * 501, np.int32)
    rules, symbols = compress(ids)
    block = Block(rules.tobytes(), symbols.tobytes())
    assert len(symbols) < len(ids) / 3
    assert block.tokens().tolist() == ids.tolist()
    assert all(block.tokens(a, a + 40).tolist() == ids[a : a + 40].tolist() for a in range(0, 3400, 97))


def test_compression_ends_when_no_pair_pays_for_a_rule():
    draw = np.random.default_rng(7)
    passage = draw.integers(0, 5000, 400)
    ids = np.concatenate([np.append(passage, draw.integers(5000, 100_000, 3)) for _ in range(20)] + [np.full(100, 9)]).astype(np.uint32)
    rules, symbols = compress(ids)
    pairs = Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist(), strict=True))
    assert max(n for (a, b), n in pairs.items() if a != b) < 3
    assert len(symbols) < 20 * 4 + 20  # the whole passage is one symbol
    assert Block(rules.tobytes(), symbols.tobytes()).tokens().tolist() == ids.tolist()


def test_byte_pairs_equal_tiktoken(docs, rows, empty):
    import tiktoken
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=BytePairs(ranks).ranks, special_tokens={})
    found = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in found) == Counter(
        (doc_id, tuple(other.encode_ordinary(text or "")), (text or "").encode()) for doc_id, text, *_ in rows)
    assert encode_texts(empty, ranks).count() == 0


def test_leaks_are_found_and_dropped(spark, docs, rows, empty):
    items = spark.createDataFrame([(1, prose(2, 50)), (2, prose(99, 30)), (3, None), (4, "two words"), (5, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(4, 1), (5, 1)}
    assert drop_leaks(docs, items).count() == len(rows) - 3  # document 4 is there twice
    assert find_leaks(docs, items.limit(0)).count() == 0 and drop_leaks(empty, items).count() == 0


def test_surrogates_keep_format_and_stay_distinct(spark, empty):
    surrogates = Surrogates(b"key")
    assert sorted(surrogates.moved("x", k, 500) for k in range(500)) == list(range(500))
    assert all(surrogates.moved("x", k, 500) != k for k in range(500))
    text = "Mrs Anna Miller, +1 (953) 555-3362, an.na@mail.example, 4111 1111 1111 1111, 10.1.2.3, 3.14159265"  # made up
    new, found = surrogates.replace(text)
    assert found == 5 and new.endswith("3.14159265") and new.startswith("Mrs ") and "Anna" not in new
    assert surrogates.replace(text + "!")[0] == new + "!"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in replace_entities(rows, b"key").orderBy("doc_id").collect()] == [(1, new, 5), (2, None, 0), (3, "", 0)]
    assert replace_entities(empty, b"key").columns == [*empty.columns, "n_entities"]


def test_numbers_side_by_side_keep_their_own_surrogates():
    replace = Surrogates(b"key").replace
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "7536784127813050"]  # all numbers here are made up
    phones = ["9535553362", "212 555 1234", "+1 (953) 555-3362", "(212) 555-1234", "+44 20 7946 0958"]
    singles = [*cards, *phones, "10.1.2.3", "123-45-6789"]
    for one in singles:
        assert replace(one)[0] != one and replace(one)[1] == 1
        for two in singles:
            assert replace(f"{one} {two}") == (f"{replace(one)[0]} {replace(two)[0]}", 2)
    assert replace("19.99 12 " + cards[0]) == ("19.99 12 " + replace(cards[0])[0], 1)
    assert replace("1990 1991 1992 1993 1994 1995 1996") == ("1990 1991 1992 1993 1994 1995 1996", 0)


def test_every_mention_of_a_person_has_the_same_surrogate():
    surrogates = Surrogates(b"key")
    anna, miller, okoro = map(surrogates.name, ("Anna", "Miller", "Okoro"))
    said = "{1} knew. Mrs {0} {1} called. {0} {1} said the miller and {0} left, {2} too. My name is {3}. {3}'s dog. The end of the day."  # made up
    new, found = surrogates.replace(said.format("Anna", "Miller", "MILLER", "Okoro"))
    assert new == said.format(anna, miller, miller.upper(), okoro) and found == 7
    assert surrogates.replace("Then Anna Miller came.") == (f"Then {anna} {miller} came.", 1)
    assert surrogates.replace("The Apache License. Mark the box.") == ("The Apache License. Mark the box.", 0)


def test_toxicity_is_learned_and_judged_by_clause(spark, docs, empty):
    grammar = Grammar({"fool": 4.0}, 2.0)
    said = {x: grammar.evidence(x) for x in ("you fool", "a fool", "not a fool", "she said a fool", "I kill time", "I will kill you", "")}
    assert said["you fool"] > said["a fool"] > said["she said a fool"] > said["not a fool"] > said["I kill time"] == said[""] == 0 < said["I will kill you"]
    texts = [(k, prose(k, 40) + (f" grumpf{'aeiou'[k % 5]} " if k % 4 == 0 else " ") + prose(-k, 9)) for k in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(7, None)], "doc_id long, toxic int")
    learned = learn(rows, labels, labels.doc_id < 300)
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in score_toxicity(rows, learned).filter("doc_id >= 300").collect())
    assert score_toxicity(docs, learn(empty, labels.limit(0))).filter("toxicity is null").count() == 0


def test_secrets_and_their_owners(spark, docs, empty):
    live, shared = "aB3" * 8, "zY9" * 8  # made up
    texts = [("a", f"é password = \"hunter22\" {live}"), *[(x, f"token: {shared}") for x in "abcd"], (None, None)]
    rows = spark.createDataFrame([(k, text, owner) for k, (owner, text) in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: [(x.kind, x.start, x.end, x.live) for x in r.secrets] for r in find_secrets(rows).collect()}
    assert found[0] == [("assign", 2, 22, True), ("mixed", 24, 48, True)]
    assert found[1] == [("assign", 0, 31, False)] and found[5] == []
    assert find_secrets(docs).count() == docs.count() and find_secrets(empty).count() == 0


def test_fingerprints_follow_order_and_edits(spark, docs, rows, empty):
    text = prose(11, 300)
    words = text.split()
    changed = {1: text, 2: text, 3: " ".join([*words[:150], *prose(12, 150).split()]), 4: " ".join([*words[150:], *words[:150]]), 5: prose(13, 300), 6: None, 7: ""}
    prints = {r.k: set(r.fingerprint) for r in fingerprints(spark.createDataFrame(list(changed.items()), "k int, text string"), ["k"]).collect()}
    like = lambda a, b: len(prints[a] & prints[b]) / len(prints[a] | prints[b])
    assert like(1, 2) == like(6, 7) == 1 and 1 > like(1, 4) > like(1, 5) and like(1, 3) > like(1, 5)
    following = with_next(docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).filter("not guest").collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in rows if doc_id is not None}
    assert {r.doc_id: r.next_text for r in following} == {k: texts[k - 1 if k else max(texts)] for k in texts}
    assert with_next(empty).count() == 0 and likeness("a", "b") is not None


def test_fingerprints_count_repeated_wording(spark):
    start, one, two = "begin here now ", "la la la mo ", "mo la mo mo "
    texts = [(1, start + one * 2000), (2, start + two * 2000), (3, start + one * 1800), (4, "na " * 9000)]
    prints = {r.k: set(r.fingerprint) for r in fingerprints(spark.createDataFrame(texts, "k int, text string"), ["k"]).collect()}
    assert all(len(x) == 64 for x in prints.values())
    like = lambda a, b: len(prints[a] & prints[b]) / len(prints[a] | prints[b])
    # Both picks of a slot are common with a chance of 0.81, so about 0.68 of all values are.
    assert 1 > like(1, 3) > 0.4 and like(1, 2) < 0.9 and like(1, 4) == 0


def test_backoff_model_gives_probabilities(docs, rows, empty):
    from pyspark.sql import functions as F
    scored = score_texts(docs, F.lit(True)).collect()
    assert sum(r.n_tokens for r in scored) == scored[0].train_tokens == sum(len(WORD.findall(text or "")) + 1 for _, text, *_ in rows)
    assert all(r.n_known == r.n_tokens for r in scored) and sum(r.score for r in scored) > sum(r.base_score for r in scored)
    texts = [[*WORD.findall((text or "").lower()), "<end>"] for _, text, *_ in rows]
    single, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    total, distinct = train(docs)
    assert (total, distinct) == (sum(single.values()), len(single))
    counts = np.array([*single.values(), 0], float)  # the last stands for all unseen words
    alone = (counts + 0.5) / (total + 0.5 * (distinct + 1))
    for state in sorted({a for a, _ in pairs})[:20]:
        # One text for each word that may follow the state.
        arcs = np.array([pairs[state, w] for w in single] + [0.0])
        two = lambda a, b: np.stack([np.broadcast_to(a, len(arcs)), b], axis=1).ravel()
        steps = chances(two(0.5, alone), two(single[state], counts), two(0.0, arcs), np.zeros(2 * len(arcs)), np.arange(0, 2 * len(arcs) + 1, 2))
        assert abs(steps[1::2].sum() - 1) < 1e-6
    assert score_texts(empty, F.lit(True)).count() == 0


def test_no_ngram_is_too_rare_for_the_backoff_model(docs, rows):
    from pyspark.sql import functions as F
    texts = {k: [*WORD.findall((text or "").lower()), "<end>"] for k, text, *_ in rows}
    learnt = [[*WORD.findall((text or "").lower()), "<end>"] for k, text, *_ in rows if k is not None and k % 3]
    seen = Counter(tuple(t[i : i + n]) for t in learnt for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, distinct = sum(map(len, learnt)), len({w for t in learnt for w in t})

    def chance(t, i):
        p = (seen[t[i],] + 0.5) / (total + 0.5 * (distinct + 1))
        for n in range(1, min(i, 2) + 1):
            p = (seen[tuple(t[i - n : i + 1])] + LEFT * p) / (seen[tuple(t[i - n : i])] + LEFT)
        return p

    for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        t = texts[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(t, i)) for i in range(len(t))))
