"""Repeated passages, near duplicates and quality rules against brute-force versions."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from epistar.llm import near_duplicates
from epistar.llm.near_duplicates import group_near_duplicates, keep_one_of_each
from epistar.llm.quality import clean_documents, measure_quality
from epistar.llm.substrings import TEXT_SLICE, SuffixArrays, anchored_blocks, remove_repeated_passages

from .conftest import made_up_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_passages_equal_brute_force(odd_docs, odd_texts, no_docs):
    texts = [(t or "").encode() for t in odd_texts]
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    want = {}
    for doc, text in enumerate(texts):
        repeated = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                repeated[i : i + 400] = True
        want[doc] = (len(text), int(repeated.sum()), bytes(np.frombuffer(text, np.uint8)[~repeated]))
    rows = remove_repeated_passages(odd_docs).collect()
    assert {r.doc_id: (r.n_bytes, sum(x["last"] - x["first"] for x in r.removed), bytes(r.kept)) for r in rows} == want
    assert remove_repeated_passages(no_docs).count() == 0


def test_suffix_arrays_find_matches_in_any_level():
    rng = np.random.default_rng(5)
    batches = [rng.integers(0, 3000, rng.integers(1, 200)).astype(np.uint64) for _ in range(60)]
    arrays = SuffixArrays()
    for batch in batches:
        arrays.add(batch)
    values, places, counts = np.unique(np.concatenate(batches), return_inverse=True, return_counts=True)
    assert (arrays.repeated == (counts[places] > 1)).all()
    assert len(arrays.levels) < 12


def _components(texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").encode().lower().decode())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_equal_brute_force(odd_docs, odd_texts, no_docs):
    rows = group_near_duplicates(odd_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _components(odd_texts)
    assert group_near_duplicates(no_docs).count() == 0


def test_one_of_each_group_stays(odd_docs, odd_texts):
    groups = _components(odd_texts)
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in groups.items() if i == g}


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    # Rows made up for this test.
    a, b, c, d = (made_up_text(i, 60) for i in range(30, 34))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (1, a + " more", "x"), (None, a, "x")]
    rows += [(None, b, "x"), (None, b, "x"), (None, b, "y"), (None, c, "x"), (2, d, "x"), (None, d, "x"), (1, d, "x")]
    rows += [(None, None, "x"), (2, "", "x")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)).collect()
    assert all(tuple(r) in rows for r in kept)
    found = sorted((r.doc_id or 0, (r.text or "").removesuffix(" more")) for r in kept)
    assert found == sorted([(1, a), (0, b), (0, c), (1, d), (0, ""), (2, "")])


def test_quality_measures_equal_brute_force(odd_docs, odd_texts, no_docs):
    for r in measure_quality(odd_docs).collect():
        text = odd_texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert measure_quality(no_docs).count() == 0


def test_rare_line_ends_belong_to_words_and_columns_stay(spark):
    # Texts made up for this test; their line ends are no white space to the word pattern.
    texts = ["a b\n\u2028", "\u0085", "c d\u2029\nc d\u2029\n \u0085\n"]
    docs = spark.createDataFrame([(i, t, "x", "y", "z", "w") for i, t in enumerate(texts)], "doc_id long, text string, _words string, runs string, Rows string, words string")
    for r in measure_quality(docs).collect():
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.n_dup_lines) == (len(WORD.findall(texts[r.doc_id])), len(lines) - len(set(lines)))
        assert (r._words, r.runs, r.Rows, r.words) == ("x", "y", "z", "w")


def test_failed_lines_go_and_prose_stays(spark):
    prose = "This line was written by a person, with care and with a full stop.\n" * 1 + "And here is another one that says something else entirely."
    menu = "Home | News | About | Help | Login"
    docs = spark.createDataFrame(
        [(0, f"{prose}\n{menu}\nAll rights reserved."), (1, prose), (2, "word### other%%% " + " ".join(f"w{i}&&&" for i in range(60))), (3, None)],
        "doc_id long, text string",
    )
    assert {r.doc_id: r.text for r in clean_documents(docs).collect()} == {0: prose, 1: prose}


def test_long_lines_may_mention_a_notice_or_hold_separators(spark):
    # Texts made up for this test.
    parts = [made_up_text(i, 60) for i in range(40, 46)]
    texts = [" The privacy policy says more. ".join(parts[:2]), " · ".join(parts), f"{parts[0]}\nRead our privacy policy or click here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in clean_documents(docs).collect()} == {0: texts[0], 1: texts[1], 2: parts[0]}


@pytest.mark.parametrize("limit", [4, near_duplicates.SMALL_LIST])
def test_large_families_of_near_copies_equal_brute_force(spark, monkeypatch, limit):
    """Many copies just above and below the limit, with common and own changes, and a passage that families share."""
    monkeypatch.setattr(near_duplicates, "SMALL_LIST", limit)
    rng = random.Random(9)
    passage, texts = made_up_text(20, 40).split(), []
    for family in range(3):
        base = made_up_text(21 + family, 90 + 20 * family).split() + passage
        changes = [(rng.randrange(len(base)), f"common{k}") for k in range(6)]
        for copy in range(130):
            words = list(base)
            for place, word in rng.sample(changes, rng.randrange(3)):
                words[place] = word
            for k in range(rng.randrange(7)):
                words[rng.randrange(len(words))] = f"own{family}x{copy}x{k}"
            if copy % 5 == 0:
                start = rng.randrange(len(words))
                del words[start : start + rng.randrange(12)]
            texts.append(" ".join(words))
    texts += [" ".join([*made_up_text(30 + i, 12).split(), *passage]) for i in range(60)]
    rows = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    want = _components(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert 20 < len({group for _, group in want.values()}) < 300


def test_hashes_of_a_slice_of_text_stay_small():
    text = random.Random(7).randbytes(TEXT_SLICE)
    tracemalloc.start()
    anchored_blocks([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000
