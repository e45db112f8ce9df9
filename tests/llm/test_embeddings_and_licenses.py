"""Whitening, hard negatives and license scans against plain versions, on small tables made for these tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistar.llm import hard_negatives
from epistar.llm.hard_negatives import mine_hard_negatives
from epistar.llm.licenses import BASE_NAMES, NOTICES, scan_licenses
from epistar.llm.vectors import whole_vectors
from epistar.llm.whitening import fit_whitening, whiten

VECTORS = "id long, label int, vector array<float>, code string, whitened string, rank string"


def _vectors(seed: int, n: int, width: int = 6) -> list[tuple]:
    """Random rows, followed by repeated, constant and unusable ones."""
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(3)), [float(np.float32(x)) for x in rng.standard_normal(width) * (1 + np.arange(width))]) for i in range(n)]
    rows += [(n + i, i % 2, rows[0][2]) for i in range(20)]
    bad = [None, [], [None, *[0.0] * (width - 1)], [float("nan")] * width, [float("-inf")] * width]
    rows += [(n + 20 + i, 1, v) for i, v in enumerate(bad)]
    return [(*r, "c", "w", "r") for r in [*rows, (n + 30, None, [1.0] * width), (None, 1, [1.0] * width)]]


def _whole(rows: list[tuple], scale: int) -> list[tuple]:
    kept = [r for r in rows if r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    return [(r[0], r[1], np.floor(scale * np.array(r[2])).astype(np.int64)) for r in kept]


@pytest.mark.parametrize("scale", [64, 1 << 34])
def test_whitening_equals_direct_computation(spark, scale):
    rows = _vectors(1, 150)
    df = whole_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), "vector", scale, 1_000_000)
    fitted = fit_whitening(df, "vector", 4)
    kept = _whole(rows, scale)
    x = np.array([v + 1_000_000 for _, _, v in kept]).astype(object)
    distinct = np.array(sorted({tuple(v) for v in x}), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = np.array((n * distinct - sums) / n, float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = np.array((n * x - sums) / n, float) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert fitted.n == n and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    got = {r["id"]: r for r in whiten(df, "vector", fitted).collect()}
    assert len(got) == len(kept) and all(r["code"] == "c" for r in got.values())
    for (key, _, _), z, v in zip(kept, want, x, strict=True):
        assert np.allclose(np.abs(got[key]["whitened"]), np.abs(z), atol=1e-8)
        assert int(got[key]["deviation"]) == sum((n * a - s) ** 2 for a, s in zip(v, sums, strict=True))


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [3, 4]) for i in range(3)], "id long, vector array<long>")
    rows = whiten(same, "vector", fit_whitening(same, "vector")).collect()
    assert [(r["whitened"], int(r["deviation"])) for r in rows] == [([None, None], 0)] * 3
    none = same.limit(0)
    assert whiten(none, "vector", fit_whitening(none, "vector")).collect() == []
    with pytest.raises(Exception, match="differ in length"):
        fit_whitening(spark.createDataFrame([([1, 2],), ([1, 2, 3],)], "vector array<long>").coalesce(1), "vector")


def _hard_negatives(rows: list[tuple]) -> set[tuple]:
    """All anchors against all rows, by sorting."""
    kept = [r for r in rows if r[0] is not None and r[1] is not None]
    found = set()
    for anchor, label, vector in (r for r in kept if r[0] % 10 == 0):
        ranked = sorted((-int(v @ vector), i, own) for i, own, v in kept if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            within = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:10]
            found |= {(anchor, positive, k, r[1], -score, -r[0]) for k, r in enumerate(within, 1)}
    return found


@pytest.mark.parametrize("block", [64, 10_000])
def test_hard_negatives_equal_sorting(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 4)
    rows = _vectors(2, 300, 70)
    df = whole_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), "vector", 16)
    got = mine_hard_negatives(df, F.col("id") % 10 == 0).collect()
    want = _hard_negatives(_whole(rows, 16))
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want
    again = df.union(df.where("id < 50"))
    assert {tuple(r) for r in mine_hard_negatives(again, F.col("id") % 10 == 0).collect()} == want


def test_hard_negatives_of_nothing(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert mine_hard_negatives(none, F.col("id") % 10 == 0).collect() == []


def test_licenses(spark, odd_texts):
    mit = NOTICES["mit"].split()
    changed = " ".join([*mit[:30], "of", "this", "kind,", *mit[30:60], *mit[63:]])
    texts = [
        *odd_texts,
        "MIT License, mit  LICENSE\nand the mit-license",
        "general public general public license; apache; license",
        "Prose before. " + changed + " Prose after.",
        "Prose before. " + changed + " Prose after.",
        " ".join(mit[:15]),
        NOTICES["apache"].upper(),
        "Released under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame([(i, t, "k", 1.0, "w") for i, t in enumerate(texts)], "doc_id long, text string, key string, score double, words string")
    got = {r["doc_id"]: r for r in scan_licenses(docs.union(docs.limit(1))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for name, label in BASE_NAMES.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
        starts = [k for k, _ in places]
        row = got[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert 0 <= row["score"] <= 1 and set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
    labels = [got[i]["labels"] for i in range(len(odd_texts), len(texts))]
    assert labels == ["mit", "apache,gpl", "mit", "mit", "", "apache", "cc-by-nc"]
    assert got[len(odd_texts) + 2]["score"] > 0.8 and got[len(odd_texts) + 5]["score"] == 1
    assert scan_licenses(docs.limit(0)).collect() == []
