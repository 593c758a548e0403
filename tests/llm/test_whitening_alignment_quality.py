"""Small tables made up for the tests, with nulls, empty texts, repeated rows and extra columns."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.alignment import Vocabularies, align_tokenizers, tokenizer_files
from tidewater.llm.line_quality import LineField, describe_lines, fit_quality, score_quality
from tidewater.llm.whitening import leading_components, whiten


def test_components_of_a_close_spectrum():
    rng = np.random.default_rng(4)
    q = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    values = np.sort(1 + 0.05 * rng.random(90))[::-1]
    found, vectors, residual = leading_components(lambda x: (q * values) @ (q.T @ x), 90, 16)
    assert np.allclose(found, values[:16], rtol=1e-12) and residual < 1e-12
    assert np.allclose(np.abs(np.sum(vectors * q[:, :16], 0)), 1, atol=1e-12)


def test_whitened_rows_equal_a_direct_solution(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((60, 20)) * np.linspace(3, 1, 20)).round(4)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(100 + i, data[0].tolist(), None) for i in range(40)]
    odd = [(200, None, "x"), (201, [1.0] * 19 + [None], "x"), (202, [float("nan")] * 20, "x"), (203, [], "x"), (None, data[1].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string")
    found = whiten(table).toPandas()
    assert len(found) == 101 * 16 and set(found["component"]) == set(range(1, 17))
    x = np.floor(64 * data) + 1_000_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 60)
    want = centred @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = found[found["vec_id"] < 60].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {60}
    deviation = found[found["component"] == 1].set_index("vec_id")["deviation"]
    assert deviation[3] == sum((60 * int(a) - int(s)) ** 2 for a, s in zip(x[3], x.sum(0), strict=True))
    assert deviation[100] == deviation[0]


def test_vectors_without_variance_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0])], "vec_id long, embedding array<float>")
    found = whiten(table).collect()
    assert [(r["vec_id"], r["component"], r["deviation"], r["whitened"]) for r in sorted(found)] == [
        (1, 1, 0, None), (1, 2, 0, None), (2, 1, 0, None), (2, 2, 0, None), (3, 1, 0, None)]
    assert whiten(table.limit(0)).count() == 0


TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "naïve  café\n\n  Straße 12,5 %%% ...", " leading and trailing ", "a", " ", "\n",
    "日本語のテキスト without spaces", "emoji 👩‍👩‍👧 and \t tabs", "<|endoftext|> is text, <s> too", "▁ is lost", "", None, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa aaa", "word " * 3000,
]


def brute_force(v, text):
    """Links and groups of one text, encoded whole, from the byte range of every token."""
    a, b = v.a.encode(" " + text, add_special_tokens=False).ids, v.b.encode(text)
    ranges = []
    for ids, table in ((a, v.bytes_a), (b, v.bytes_b)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return None
        ends = list(itertools.accumulate(len(table[i]) for i in ids))
        ranges.append(list(zip(ids, [0, *ends], ends)))
    links, first = [], 0
    for x, start, end in ranges[0]:
        while ranges[1][first][2] <= start:
            first += 1
        links += [(x, y) for y, s, _ in itertools.takewhile(lambda r, end=end: r[1] < end, ranges[1][first:])]
    groups, shared = [], sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]})
    by_end = [{e: i for i, (_, _, e) in enumerate(side)} for side in ranges]
    at = [0, 0]
    for end in shared:
        upto = [by_end[0][end] + 1, by_end[1][end] + 1]
        groups.append("|".join(",".join(str(r[0]) for r in side[i:j]) for side, i, j in zip(ranges, at, upto)))
        at = upto
    return len(a), len(b), groups, links


def test_alignment_equals_brute_force(spark):
    files = tokenizer_files()
    v = Vocabularies(*files)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk string").repartition(3)
    per_text = [brute_force(v, t) if t else None for t in TEXTS]
    texts = Counter(link for p in per_text if p for link in set(p[3]))
    most = {}
    for (a, _), n in texts.items():
        most[a] = max(most.get(a, 0), n)
    judged, pairs = align_tokenizers(docs, *files)
    assert {(r["a"], r["b"]): r["texts"] for r in pairs.collect()} == texts
    found = {r["doc_id"]: tuple(r)[1:] for r in judged.collect()}
    for i, p in enumerate(per_text):
        assert found[i] == ((0,) * 6 + ("",) if p is None else (
            p[0], p[1], len(p[2]), len(p[3]), sum(texts[k] == most[k[0]] for k in p[3]), sum(texts[k] for k in p[3]),
            hashlib.sha256(";".join(p[2]).encode()).hexdigest())), TEXTS[i]
    assert sum(p is None for p in per_text) == 3
    assert [t.count() for t in align_tokenizers(docs.limit(0), *files)] == [0, 0]


def test_marginals_equal_all_labellings():
    texts = ["One line.\nTWO !!! 22\nthree three three\nfour", "alone", "x\ny"]
    field = LineField()
    field.weights = np.random.default_rng(2).standard_normal(len(field.weights)) * 0.5
    steps, _, sizes = describe_lines(texts)
    chance, pairs, all_good = field.marginals(steps, sizes)
    width = (len(field.weights) - 5) // 3
    own, before, after = field.weights[:-5].reshape(3, width)
    moves, at = field.weights[-5:-1].reshape(2, 2), 0
    for text, n in enumerate(sizes):
        part = steps[at : at + n]
        score = own[part].sum(1) + field.weights[-1]
        score[1:] += before[part[:-1]].sum(1)
        score[:-1] += after[part[1:]].sum(1)
        total, good, both = 0.0, np.zeros(n), np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(score @ np.array(labels) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            both[1:] += weight * np.array([a and b for a, b in zip(labels, labels[1:])])
        assert np.allclose(chance[at : at + n], good / total)
        assert np.allclose(pairs[1, 1, at : at + n], both / total)
        assert all_good[text] == pytest.approx(np.log(weight / total))
        at += n


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(9)

    def prose(n):
        return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(n)) + "."

    def text(good):
        return "\n".join([prose(12), prose(15) if good else "BUY$$$ NOW%%% " * 20, prose(9)])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(240)] + [(500, None, 1), (501, "", 1), (502, prose(5), None), (503, prose(5), 7)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = fit_quality(labelled)
    new = [(i, text(i % 2), "a") for i in range(40)] + [(40, None, "a"), (41, "", "a"), (42, "line\n" * 20_000, "a"), (None, prose(9), "a")]
    scored = score_quality(spark.createDataFrame(new, "doc_id long, text string, steps string"), field).collect()
    assert len(scored) == len(new) and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.7) == r["doc_id"] % 2 for r in scored if r["doc_id"] is not None and r["doc_id"] < 40)
    assert score_quality(labelled.limit(0), field).count() == 0
    assert fit_quality(labelled.limit(0)).quality(["any text"])[0] == pytest.approx(0.5)
