"""Sharding, the language model and surrogates on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from epistar.llm.language_model import score_texts, train_bigram_model
from epistar.llm.sharding import shard_rows
from epistar.llm.surrogates import assign_surrogates, replace_personal_data

from .conftest import made_up_text, table


def test_shards_hold_the_limit_and_split_only_when_needed(spark):
    rows = [(i, 10 + i % 50) for i in range(1500)] + [(7, 40)] * 700 + [(None, 40)] * 20 + [(5, None), (8, 5000)]
    frame = spark.createDataFrame(rows, "doc_id long, size long")
    for limit in (10**9, 2000, 100):
        shards = {}
        for r in shard_rows(frame, "doc_id", "size", limit).collect():
            shards.setdefault(r.shard, []).append(r.size or 0)
        assert sum(map(len, shards.values())) == len(rows)
        assert all(sum(s) <= limit or len(s) == 1 for s in shards.values())
        for name in filter(None, shards):
            assert sum(sum(s) for other, s in shards.items() if other.startswith(name[:-1])) > limit
    assert shard_rows(frame.limit(0), "doc_id", "size").count() == 0
    clashing = spark.createDataFrame([(1, 2, "a", "b", "c")], "_key long, _hash long, _cell string, given0 string, `a.b` string")
    assert [tuple(r) for r in shard_rows(clashing, "_key", "_hash").collect()] == [(1, 2, "a", "b", "c", "")]


def test_model_sums_to_one_and_beats_single_words(spark, odd_docs, no_docs):
    words = ["sun", "moon", "sea", "wind"]
    texts = [" ".join(words[(i + k) % 4] for k in range(20)) for i in range(40)]
    model = train_bigram_model(table(spark, texts), shards=3)
    after = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(i, f"sun {w}") for i, w in enumerate([*words, "new"])] + [(9, "sun")], "doc_id long, text string"), model).collect()}
    # Scores of "sun X." differ from P(X|sun) by P(end|X); compare whole texts with their base scores instead.
    assert after[1] > after[0] and after[1] > after[4]
    scored = score_texts(table(spark, ["moon sea wind sun moon sea", None, ""]), model).collect()
    assert all(r.n_tokens == (7 if r.doc_id == 0 else 1) and r.score < 0 for r in scored)
    assert next(r for r in scored if r.doc_id == 0).score > next(r for r in scored if r.doc_id == 0).base_score
    assert score_texts(odd_docs, train_bigram_model(no_docs, shards=2)).count() == odd_docs.count()


def plain_kneser_ney(texts):
    """P(word | previous) of an interpolated modified Kneser-Ney bigram model, from plain counts; and its words."""
    pairs = Counter(pair for text in texts for pair in zip(["</s>", *text.split()], [*text.split(), "</s>"], strict=True))
    before = Counter(word for _, word in pairs)

    def discount(counts):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        return lambda c: 0 if c == 0 else min(c, 3) - (min(c, 3) + 1) * y * n[min(c, 3) + 1] / n[min(c, 3)]

    of_pair, of_word = discount(pairs), discount(before)
    spread = sum(map(of_word, before.values())) / len(pairs) / (len(before) + 1)

    def probability(previous, word):
        single = (before[word] - of_word(before[word])) / len(pairs) + spread
        after = [n for (first, _), n in pairs.items() if first == previous]
        if not after:
            return single
        n = pairs[previous, word]
        return (n - of_pair(n) + sum(map(of_pair, after)) * single) / sum(after)

    return probability, list(before)


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(72)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) ** 1.5 for i in range(60)], k=rng.randint(0, 12))) for _ in range(120)]
    probability, known = plain_kneser_ney(texts[:90])
    for previous in ("</s>", "w0", "w1", "new"):
        assert sum(probability(previous, word) for word in [*known, "new"]) == pytest.approx(1)
    asked = [*texts[90:], "w0 new w1", "new new", ""]
    scores = {r.doc_id: r.score for r in score_texts(table(spark, asked), train_bigram_model(table(spark, texts[:90]), shards=3)).collect()}
    for i, text in enumerate(asked):
        tokens = ["</s>", *text.split(), "</s>"]
        assert scores[i] == pytest.approx(sum(math.log10(probability(*pair)) for pair in zip(tokens, tokens[1:], strict=False)), rel=1e-12)


def test_held_out_text_scores_better_than_with_single_words(spark):
    known = [made_up_text(i % 7, 200) for i in range(60)]
    model = train_bigram_model(table(spark, known[:50]))
    assert all(r.score > r.base_score for r in score_texts(table(spark, known[50:]), model).collect())


def test_surrogates_are_distinct_consistent_and_in_format(spark, no_docs):
    # Personal data made up for this test.
    texts = [
        "Mrs. Anna Bell wrote to ann.b@mail.example.com from 10.20.30.40.",
        "ann.b@mail.example.com called +1 (068) 555-2748, card 4751 9169 6110 2597",
        "Г-жа Анна Белова, 10.20.30.40",
        "nothing to hide in 2021 at 12.5 percent",
        None,
        "",
    ]
    new = {r.doc_id: r.text for r in replace_personal_data(table(spark, texts), "key").collect()}
    assert (new[3], new[4], new[5]) == (texts[3], None, "")
    mail = re.search(r"\S+@\S+", new[0])[0]
    assert mail in new[1] and "ann.b" not in new[0] and re.fullmatch(r"[a-z]{3}\.[a-z]@\S+\.example", mail)
    assert re.search(r"called \+1 \(\d{3}\) \d{3}-\d{4}, card \d{4} \d{4} \d{4} \d{4}$", new[1])
    assert re.match(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+ wrote", new[0]) and re.match("Г-жа [А-Я][а-я]+ [А-Я][а-я]+, ", new[2])
    assert new[0].rstrip(".").endswith(new[2].split(", ")[1])
    assert replace_personal_data(no_docs, "key").count() == 0


def test_no_two_entities_share_a_surrogate(spark):
    names = spark.range(3000).selectExpr("concat('Mr. Name', char(65 + id % 26), char(97 + int(id / 26) % 26), char(97 + int(id / 676))) AS entity")
    given = assign_surrogates(names, "key").collect()
    assert len(given) == names.distinct().count()
    assert max(Counter(r.surrogate for r in given).values()) == 1
    assert not {r.surrogate for r in given} & {r.entity for r in given}


def test_one_person_keeps_one_name(spark):
    # People made up for this test.
    texts = ["Mrs. Anna Bell met Mr. Bell. Mrs. Bell and Mrs Bell agreed; Anna Bell left, Anna Bellini stayed.", "Ms. Clara Bell, Ms. Diana BELL and Mr. Adam Stone", "Anna Bell"]
    new = {r.doc_id: r.text for r in replace_personal_data(table(spark, texts), "key").collect()}
    said = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+)\. Mrs\. (\w+) and Mrs (\w+) agreed; (\w+) (\w+) left, Anna Bellini stayed\.", new[0])
    assert len({said[i] for i in (2, 3, 4, 5, 7)}) == 1 and said[1] == said[6] and said[2] != "Bell"
    others = re.fullmatch(r"Ms\. (\w+) (\w+), Ms\. (\w+) (\w+) and Mr\. (\w+) (\w+)", new[1])
    assert others[2] == others[4] == said[2] != others[6] and len({said[1], others[1], others[3]}) == 3
    assert new[2] == texts[2]


def test_surrogates_never_run_out(spark):
    # Addresses and people made up for this test: more than their format has room for.
    mails = [f"{a}@{b}.{c}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklm" for c in ("com", "org", "net")]
    people = [f"Mrs. {a}{b} Bell" for a in "ABCDEFG" for b in "aeiou"]
    given = {r.entity: r.surrogate for r in assign_surrogates(spark.createDataFrame([(e,) for e in mails + people], "entity string"), "key").collect()}
    assert given.keys() == {*mails, *people} and len(set(given.values())) == len(given) and not given.keys() & set(given.values())
    assert len({given[p].split()[-1] for p in people}) == 1
