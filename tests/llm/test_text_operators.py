"""Small tables made up for the tests, with nulls, empty texts, repeated rows and extra columns."""

import time
import weakref
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import language, tokens
from tidewater.llm.decontamination import drop_leaking, find_leaks
from tidewater.llm.language import identify_languages
from tidewater.llm.licenses import find_licenses
from tidewater.llm.packing import pack_documents, sum_of_squares
from tidewater.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups
from tidewater.llm.tokens import WordTokenizer, tokenizer_definition
from tidewater.llm.toxicity import drop_toxic, fit_toxicity

DOCS = "doc_id long, text string, cell string, words int"


def sentence(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


def test_fingerprint_counts_bits_of_shingles():
    words = "The quick brown fox  jumps\nover the quick brown fox".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint("The quick brown fox  jumps\nover the quick brown fox") == want
    assert fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_long_text_is_hashed_in_runs(monkeypatch):
    text = sentence(1, 3000)
    whole = fingerprint(text)
    monkeypatch.setattr("tidewater.llm.simhash.WORDS_AT_ONCE", 16)
    assert fingerprint(text) == whole


def test_fingerprint_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(-(1 << 63), 1 << 63, 40)]
    for v in values[:30]:
        for bits in (1, 3, 4, 5, 6):
            flip = sum(1 << int(b) for b in rng.choice(63, bits, replace=False))
            values.append(v ^ flip)
    values = sorted(set(values))
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    found = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(r) for r in found.collect()} == want


def test_fingerprint_links_are_not_collected_for_a_broadcast(spark):
    links = fingerprint_links(spark.range(100).select(F.xxhash64("id").alias("fingerprint")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_keep_the_smallest_id(spark):
    a, b = sentence(1, 400), sentence(2, 400)
    rows = [(5, a, "x", 1), (3, a, "x", 1), (3, a, "x", 1), (7, b, None, None), (None, b, "y", 2), (8, None, "z", 3), (9, "", "z", 3)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8]
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows) and {r["first"]["doc_id"] for r in groups} == {3, 7, 8}
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    named = docs.where("doc_id <> 3").withColumnsRenamed({"cell": "text_hash", "words": "leads"})
    unrepeated = drop_near_duplicates(named)
    assert unrepeated.columns == named.columns and sorted(r["doc_id"] for r in unrepeated.collect()) == [5, 7, 8]


def test_leak_is_found_despite_changed_words(spark):
    item = sentence(5, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = [(1, f"{sentence(6)} {' '.join(changed).upper()}, {sentence(7)}"), (2, sentence(8)), (None, " ".join(item)), (4, None), (5, "")]
    docs = [(i, t, "c", 0) for i, t in docs]
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(docs, DOCS)
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, bench).collect()}
    assert found == {(1, 1), (None, 1)}
    assert sorted(r["doc_id"] for r in drop_leaking(docs, bench).collect()) == [2, 4, 5]
    assert drop_leaking(docs, bench.limit(0)).count() == 5


def test_leak_from_the_middle_of_a_repetitive_item(spark):
    phrase = "one two three four five six seven eight nine ten"
    item = " ".join(f"start{i} next{i} {phrase} end{i}" for i in range(40))
    # only its first word tells which of the forty places was copied
    docs = spark.createDataFrame([(1, f"start20 changed {phrase} changed"), (2, f"other changed {phrase} changed")], "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["equal_words"]) for r in leaks.collect()] == [(1, 11)]


def test_word_cache_equals_whole_text():
    from tokenizers import Tokenizer

    texts = ["It's THE end, isn't it?!", "a.b ... x%%%, y!!", "Ärger İstanbul naïve éte\n\n12,5", "<|endoftext|> done", "", None]
    plain = Tokenizer.from_str(tokenizer_definition())
    want = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    cached = WordTokenizer(tokenizer_definition(), words=2)
    assert list(cached.encode(texts)) == want == list(cached.encode(texts))


def test_full_word_cache_keeps_frequent_words():
    tokenizer = WordTokenizer(tokenizer_definition(), words=4)
    learnt = []
    learn, tokenizer._learn = tokenizer._learn, lambda words: (learnt.append(set(words)), learn(words))
    for text in ("the cat", "the old dog sat here", "the cat ran"):
        list(tokenizer.encode([text]))
    assert learnt == [{"the", "cat"}, {"old", "dog", "sat", "here"}, {"ran"}]


def test_tokenizer_is_shared_by_tasks_and_let_go_when_idle(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.5)
    definition = tokenizer_definition()
    with tokens.word_tokenizer(definition) as first:
        pass
    with tokens.word_tokenizer(definition) as second:
        assert second is first
    held = weakref.ref(first)
    del first, second
    for _ in range(100):
        if held() is None:
            break
        time.sleep(0.1)
    assert held() is None


def test_sequences_are_gapless(spark):
    docs = [(i, sentence(i, 40 * i)) for i in range(12)] + [(12, None), (13, ""), (13, "")]
    rows = pack_documents(spark.createDataFrame([(i, t, "c", 0) for i, t in docs], DOCS), 256).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert {r["doc_id"] for r in rows} == set(range(14))
    assert [r["ids_crc32"] for r in rows if r["doc_id"] == 12] == [zlib.crc32(b"\0\0\0\0")]
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 256 + 1


def test_sum_of_squares_places_like_its_definition():
    capacity, bins = 12, []
    lengths = np.random.default_rng(1).integers(1, 13, 60)
    numbers, offsets = sum_of_squares(lengths, capacity)
    for size, number, offset in zip(lengths, numbers, offsets, strict=True):
        def total(state):
            gaps = [g for g in state if g]
            return sum(gaps.count(g) ** 2 for g in set(gaps))

        choices = [total(bins[:i] + [g - size] + bins[i + 1 :]) for i, g in enumerate(bins) if g >= size]
        choices.append(total([*bins, capacity - size]))
        if number == len(bins):
            bins.append(capacity)
        assert offset == capacity - bins[number]
        bins[number] -= size
        assert total(bins) == min(choices)


def test_code_lengths_are_a_distribution_and_follow_the_definition():
    text = b"\n\n\nthe cat sat on the mat and the dog sat on the log"
    grams, n = language._count_grams(np.frombuffer(text, np.uint8))
    tree = language.context_tree(grams, n)
    for context in (b"the", b"at ", b"xat", b"xxt", b"xxx", b"\n\n\n"):
        bits = tree.bits(np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint32))
        assert np.exp2(-bits).sum() == pytest.approx(1)
        want, left = np.zeros(256), np.ones(256, bool)
        for k in (3, 2, 1, 0):
            seen = np.bincount([text[i] for i in range(3, len(text)) if text[i - k : i] == context[3 - k :]], minlength=256) * left
            kinds = np.count_nonzero(seen)
            if kinds:
                want[seen > 0] -= np.log2(seen[seen > 0] / (seen.sum() + kinds))
                left &= seen == 0
                want[left] -= np.log2(kinds / (seen.sum() + kinds))
        want[left] += np.log2(left.sum())
        assert np.allclose(bits, want, atol=1e-4)


def test_rare_language_is_known_beside_a_dominant_one(spark):
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz012345"), 3_000_000)
    known = spark.createDataFrame([("".join(letters), "xx"), ("ένα δύο τρία τέσσερα", "el")], "text string, lang string")
    docs = spark.createDataFrame([(1, "δύο τρία"), (2, "abc def")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, known).collect()} == {1: "el", 2: "xx"}


def test_languages_of_odd_texts(spark):
    en, de = "the cat and the dog sat on the mat", "der Hund und die Katze saßen auf der Matte"
    known = spark.createDataFrame([(en, "en"), (de, "de"), (None, "en"), ("x", None)] * 5, "text string, lang string")
    docs = spark.createDataFrame([(1, "the dog sat", "c", 1), (2, "die Katze und der Hund", "c", 1), (3, None, "c", 1), (4, "12 !", "c", 1)], DOCS)
    found = {r["doc_id"]: r for r in identify_languages(docs, known).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert found[1]["words"] == 1 and 0.5 < found[1]["score"] <= 1
    assert {r["lang_pred"] for r in identify_languages(docs, known.limit(0)).collect()} == {"und"}


def test_toxic_texts_go_and_clean_ones_stay(spark):
    rows = [(i, f"{sentence(i)} {'vile blorp' if i % 4 == 0 else 'fine'} {sentence(i + 500)}", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "c", 0) for i, t, _ in rows] + [(None, None, None, None), (900, "", None, None)], DOCS)
    labelled = spark.createDataFrame([(t, y) for i, t, y in rows if i % 3] + [(None, 1), ("x", None)], "text string, toxic int")
    kept = {r["doc_id"] for r in drop_toxic(docs, labelled).collect()}
    assert kept == {i for i, _, y in rows if not y} | {None, 900}
    model, evidence = fit_toxicity(docs.limit(0), labelled.limit(0))
    assert evidence.select(model.of_evidence()("terms", "votes", "words")).count() == 0


def test_license_places_and_notices(spark):
    texts = ["See the MIT  License. mit-license!", "This is\nlicensed, under the Apache License; Version 2.0", "Mit licenses", None, "", "CC BY-NC: licensed under it"]
    docs = spark.createDataFrame([(i, t, "c", 0) for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: tuple(r)[1:] for r in find_licenses(docs).collect()}
    assert found[0] == (6, 2, 2, 4, "mit", "mit", 1.0)
    assert found[1] == (10, 1, 5, 5, "apache", "apache", 1.0)
    assert found[2] == (2, 0, None, None, "", "", 0.0)
    assert found[3] == found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][4:] == ("", "cc-by-nc", 1.0)


def test_license_notices_wrapped_over_lines(spark):
    texts = [
        " * Permission is hereby granted, free of charge, to any person obtaining a\n * copy of this software and associated documentation files",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "All\nrights\nreserved",
        "All " + "of the words that stand\n" * 9 + "between rights\n" + "and what is reserved\n" * 9,
    ]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    found = {r["doc_id"]: (r["base_labels"], r["labels"], r["score"]) for r in find_licenses(docs).collect()}
    assert found == {0: ("", "mit", 1.0), 1: ("", "bsd", 1.0), 2: ("", "reserved", 1.0), 3: ("", "", 0.0), 4: ("", "mit", 1.0)}


def test_code_lengths_do_not_depend_on_the_block_size(monkeypatch):
    data = np.frombuffer(language._bytes_of("the cat sat on the mat and the dog sat on the log"), np.uint8)
    grams, n = language._count_grams(data)
    trees = language.context_trees(pd.DataFrame({"lang": "en", "gram": grams.astype(np.int64), "n": n}))
    texts = ["the dog and the cat sat on a mat", "", None, "zebra é", "x"]
    whole = trees.code_lengths(texts)
    monkeypatch.setattr(language, "_BLOCK", 5)
    assert np.allclose(trees.code_lengths(texts), whole)
    assert whole[1, 0] == whole[2, 0] == 0 < whole[4, 0]


def test_leaks_equal_brute_force(spark):
    """Random items of 1 to 20 words, copied with changed words, between random words."""
    rng = np.random.default_rng(11)
    vocabulary = np.array([f"w{i}" for i in range(4000)])
    items = [list(rng.choice(vocabulary, n)) for n in [*range(1, 21)] * 4] + [["same"] * 60 + list(rng.choice(vocabulary, 5))]
    docs = []
    for n, item in enumerate(items):
        changed = item[:]
        for at in rng.choice(len(item), min(len(item), n % 4), replace=False):
            changed[at] = "changed"
        around = [list(rng.choice(vocabulary, n % 3 * 5)) for _ in range(2)]
        docs.append(around[0] + changed + around[1])
    docs += [["same"] * 300, ["x"], []]

    def leaks(doc, item):
        wide, least = min(13, len(item)), 1.0 if len(item) < 10 else 0.8
        if len(item) < 5 and len(item) != len(doc):
            return False
        for shift in range(1 - len(item), len(doc)):
            equal = [int(0 <= shift + i < len(doc) and doc[shift + i] == w) for i, w in enumerate(item)]
            if any(sum(equal[i : i + wide]) >= least * wide - 1e-9 for i in range(len(item) - wide + 1)):
                return True
        return False

    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if leaks(doc, item)}
    found = find_leaks(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) > 50
