"""The text operators against brute force, exact round trips and held-out texts. All texts are made
up by the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from brewlens.llm import (byte_bpe, decontaminate, language_id, line_chunks, near_duplicates, rule_cascade,
                          toxicity)

SYLLABLES = {"a": "ka to mi ra ne so".split(), "b": "schu ber gen ich zet auf".split()}


def prose(rng, n, kind="a"):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")


def test_contamination_matches_brute_force(spark):
    rng = random.Random(1)
    items = [prose(rng, 30), prose(rng, 13), prose(rng, 4), "To  To, ka!"]
    texts = [prose(rng, 50) for _ in range(20)]
    texts += [prose(rng, 40) + " " + " ".join(items[0].upper().split()[5:22]) + "; " + prose(rng, 9),
              items[1], items[2] + " " + items[2], "to to ka", items[1][:-1], " ".join(items[0].split()[:12])]
    found = {r.doc_id: r for r in decontaminate.find_contamination(
        docs_of(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
        .collect()}
    words = [t.lower().replace(";", "").replace(",", "").replace("!", "").split() for t in texts]
    for i, own in enumerate(words, 1):
        hit, named = set(), set()
        for k, item in enumerate(items):
            item = item.lower().replace(",", "").replace("!", "").split()
            n = min(13, len(item))
            for a in range(len(item) - n + 1):
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == item[a:a + n]:
                        hit.update(range(b, b + n))
                        named.add(str(k))
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(own), len(hit), sorted(named))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    base = [prose(rng, 120) for _ in range(12)]
    texts = list(base)
    for text in base[:8]:
        for changes in (0, 1, 2, 9):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_class_of(docs_of(spark, texts)).collect()}
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.similarity(texts[i], texts[j]) >= near_duplicates.SIMILARITY:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert got == {i + 1: r + 1 for i, r in enumerate(root)}


def test_similar_pages_of_one_template_are_found(spark):
    rng = random.Random(8)
    template = prose(rng, 150)
    pages = [f"{template} {prose(rng, 22)}" for _ in range(500)]
    # Second versions that keep a part of the page's own words.
    texts = pages + [" ".join(page.split()[:160]) + " " + prose(rng, 12) for page in pages[:60]]
    alike = near_duplicates.similarity
    assert alike(texts[0], texts[1]) < near_duplicates.SIMILARITY <= min(map(alike, texts[:60], texts[500:]))
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_class_of(docs_of(spark, texts)).collect()}
    assert got == {i + 1: i - 499 if i >= 500 else i + 1 for i in range(560)}


def test_similar_pages_are_found_though_all_their_parts_are_common(spark):
    rng = random.Random(9)
    template = prose(rng, 90)
    first, second = ([prose(rng, 24) for _ in range(16)] for _ in range(2))
    pages = [f"{a} {template} {b} {template[-60:]}" for a in first for b in second]
    # Two versions of each page, which differ in their last words.
    texts = [f"{page} {prose(rng, 10)}" for page in pages for _ in range(2)]
    alike, limit = near_duplicates.similarity, near_duplicates.SIMILARITY
    assert min(map(alike, texts[::2], texts[1::2])) >= limit
    assert max(alike(texts[0], text) for text in texts[2:]) < limit
    docs = docs_of(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_class_of(docs).collect()}
    assert got == {i + 1: i // 2 * 2 + 1 for i in range(len(texts))}
    # Also without signatures, which link many of them before.
    rare = near_duplicates.rare_shingles(docs.select(F.col("doc_id").alias("node"), "text"))
    shared = near_duplicates.shared_shingles(rare, spark.createDataFrame([], "node long, root long"))
    assert {(i + 1, i + 2) for i in range(0, len(texts), 2)} <= {
        tuple(pair) for pair in near_duplicates.close_pairs(shared, rare).collect()}


def test_signatures_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(3)
    elements = rng.integers(1, 2**62, 90).astype(np.uint64)
    weights = rng.integers(1, 12, 90).astype(float)
    a, b = (elements[:80], weights[:80]), (elements[10:], weights[10:] + 0.5)
    full_a, full_b = np.append(weights[:80], np.zeros(10)), np.append(np.zeros(10), weights[10:] + 0.5)
    alike = np.minimum(full_a, full_b).sum() / np.maximum(full_a, full_b).sum()
    rows = near_duplicates.signatures([a, b], 4000)
    assert abs((rows[0] == rows[1]).mean() - alike) < 0.04


def test_shared_passage_stays_in_the_first_document(spark):
    rng = random.Random(4)
    passage = "\n".join([prose(rng, 30), prose(rng, 3), prose(rng, 25)])
    short = prose(rng, 12)
    texts = [f"{prose(rng, n)}\n{passage}\n{short}\n{prose(rng, 20)}" for n in (2, 9, 30)] + [short, prose(rng, 60)]
    got = {r.doc_id: r for r in line_chunks.without_repeats(docs_of(spark, texts)).collect()}
    assert got[1].text == texts[0] and got[4].text == texts[3] and got[5].text == texts[4]
    for i in (2, 3):
        lines = texts[i - 1].split("\n")
        assert got[i].text == "\n".join([lines[0], lines[-1]])
        assert got[i].removed_lines == 4


def test_shared_passages_of_short_lines_go_whole(spark):
    rng = random.Random(9)

    def lines(n, size):
        return [prose(rng, min(size, n - i)) for i in range(0, n, size)]

    passages = [lines(n, size) for n in (51, 56, 60) for size in range(1, 8) for _ in range(3)]
    # Made-up text without spaces: 110 characters are about 55 words.
    passages += [["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(22)) for _ in range(5)]]
    around = [[(lines(20, size), lines(20, size)) for size in (2, 20)] for _ in passages]
    texts = ["\n".join(around[i][k][0] + p + around[i][k][1]) for k in (0, 1) for i, p in enumerate(passages)]
    got = {r.doc_id: r.text for r in line_chunks.without_repeats(docs_of(spark, texts)).collect()}
    n = len(passages)
    assert [got[i + 1] for i in range(n)] == texts[:n]
    assert [got[n + i + 1] for i in range(n)] == ["\n".join(a[1][0] + a[1][1]) for a in around]


def common_lines(lines, earlier):
    """Places of the lines in stretches of 40 words or more that an earlier text has too."""
    found = set()
    for other in earlier:
        for i in range(len(lines)):
            for j in range(len(other)):
                if lines[i] == other[j] and not (i and j and lines[i - 1] == other[j - 1]):
                    n = 0
                    while i + n < len(lines) and j + n < len(other) and lines[i + n] == other[j + n]:
                        n += 1
                    if sum(len(x.split()) for x in lines[i:i + n]) >= line_chunks.MIN_REPEAT_WORDS:
                        found.update(range(i, i + n))
    return found


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(10)

    def lines(words):
        found = []
        while words > 0:
            # A number in each line keeps fresh lines from being equal by chance.
            found.append(prose(rng, min(words, rng.choice([1, 2, 3, 5, 7, 8, 12, 25]))) + str(rng.randrange(10**9)))
            words -= len(found[-1].split())
        return found

    passages = [lines(n) for n in [*range(51, 80), *range(5, 30)]]
    # Fresh lines stand between the passages, so that short ones don't add up.
    docs = [[x for _ in range(rng.randint(1, 5)) for x in lines(rng.randint(1, 60)) + rng.choice(passages)]
            for _ in range(150)]
    expected = ["\n".join(x for i, x in enumerate(own) if i not in common_lines(own, docs[:k]))
                for k, own in enumerate(docs)]
    table = docs_of(spark, ["\n".join(x) for x in docs])
    got = {r.doc_id: r.text for r in line_chunks.without_repeats(table).collect()}
    assert [got[i + 1] for i in range(len(docs))] == expected
    kept = {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(table).collect()}
    assert kept == {i + 1: text for i, text in enumerate(expected) if text}


def test_runs_are_searched_once_for_each_text(spark):
    kept = line_chunks.drop_repeated_lines(docs_of(spark, ["a\nb", "a\nb"]))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    filters = [x for x in plan.split("\n") if "Filter" in x]
    assert "aggregate(" in plan and filters and not any("lambda" in x for x in filters)


def test_tokens_of_pieces_are_those_of_the_whole(monkeypatch):
    ranks = byte_bpe.rank_file()
    text = "It's  a test,\n\n  of 12345 words\t\x1f and   spaces \u00a0 x\u2003y\n" * 20
    whole = byte_bpe.encoding(ranks).encode_ordinary(text)
    for size in (1, 7, 50):
        monkeypatch.setattr(byte_bpe, "PIECE_CHARS", size)
        assert "".join(byte_bpe.pieces(text)) == text
        assert byte_bpe.token_ids(text, ranks).tolist() == whole


def test_token_columns_round_trip(spark):
    ranks, texts = byte_bpe.rank_file(), ["", "naïve 漢字 🍺", "a\r\n b"]
    coded = docs_of(spark, texts).select("text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    back = coded.select("text", byte_bpe.decode(F.col("ids"), ranks).alias("back")).collect()
    assert all(bytes(r.back).decode() == r.text for r in back)


def test_languages_of_unseen_texts():
    rng = random.Random(5)
    model = language_id.train({k: [prose(rng, 200, k) for _ in range(5)] for k in "ab"})
    for kind in "ab":
        found = [language_id.identify(prose(rng, 8, kind), model) for _ in range(50)]
        assert sum(lang == kind and 0.5 < score <= 1 for lang, score in found) >= 49
    for text in ("12 !?", "\u00bd \u00b2 \u2167", "", None):
        assert language_id.identify(text, model) == ("und", 0.0)


def test_code_lengths_match_a_recursive_version():
    rng = random.Random(12)
    samples = {k: [prose(rng, 15, k), prose(rng, 4, k)] for k in "ab"}
    model = language_id.train(samples)

    def chance(data, context, symbol):
        """Of a byte after up to three others, by the counts after the context or, escaping, a shorter one."""
        after = [d[i] for d in data for i in range(3, len(d)) if d[i - len(context):i] == context]
        shorter = chance(data, context[1:], symbol) if context else 1 / 256
        if not after:
            return shorter
        total = len(after) + len(set(after))
        return after.count(symbol) / total if symbol in after else len(set(after)) / total * shorter

    text = "kato schuber zx"
    for k, lang in enumerate(model.languages):
        data = [language_id.START + t.encode() for t in samples[lang]]
        own = language_id.START + text.encode()
        bits = -sum(np.log2(chance(data, own[i - 3:i], own[i])) for i in range(3, len(own)))
        assert abs(bits - language_id.code_lengths(text, model)[k]) < 0.01 * bits


def test_code_lengths_are_probabilities():
    model = language_id.train({"a": ["kato katomi"], "b": ["ber gen"]})
    used = 2.0 ** -model.bits.reshape(-1, int(model.classes.max()) + 1, 2)[:, 1:]
    assert (used.sum(axis=1) <= 1 + 1e-5).all()


def test_toxic_words_are_learned():
    rng = random.Random(6)
    harsh = ["zukrabbel", "vonterflix", "qumbratz"]  # made-up insults

    def text(toxic):
        words = prose(rng, 60).split()
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(harsh)
        return " ".join(words)

    model = toxicity.train([text(1) for _ in range(60)], [text(0) for _ in range(200)])

    def score(value):
        return 1 / (1 + np.exp(-np.dot(toxicity.features(value, model.ordinary, model.toxic), model.weights)))

    assert np.mean([score(text(1)) >= toxicity.THRESHOLD for _ in range(50)]) >= 0.9
    assert np.mean([score(text(0)) >= toxicity.THRESHOLD for _ in range(50)]) <= 0.05
    assert 0 <= score(None) < toxicity.THRESHOLD


def test_rules_are_ordered_by_rejections_per_cost():
    now = [0.0]

    def rule(name, cost, rejects):
        def judge(text):
            now[0] += cost
            return text.data in rejects

        judge.__name__ = name
        return judge

    texts = [f"{x} one two three four five six seven eight nine" for x in "abc"]
    a, b, _ = (t.encode() for t in texts)
    rules = [rule("dear", 9, {a, b}), rule("idle", 1, set()), rule("good", 1, {a})]
    ordered = rule_cascade.by_rejections_per_cost([*texts, "too short"], rules, lambda: now[0])
    assert [r.__name__ for r in ordered] == ["good", "idle", "dear"]
    for order in (rules, ordered):
        kept = [rule_cascade.verdict(" ".join(prose(random.Random(7), 20).split()), order)[6]]
        assert kept == [True]


def test_rules_are_timed_with_their_counts_at_hand():
    now = [0.0]

    def repeats(text):
        now[0] += 1 if "n_repeat_words" in vars(text) else 100
        return text.data.startswith(b"a")

    def letters(text):
        now[0] += 5
        return text.data.startswith(b"a")

    def never_left(text):
        now[0] += 2
        return text.data.startswith(b"a")

    texts = [f"{x} one two three four five six seven eight nine" for x in "abcd"]
    order = rule_cascade.by_rejections_per_cost(texts, [letters, never_left, repeats], lambda: now[0])
    assert order == [repeats, never_left, letters]


def test_base_counts_match_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", "".join(rng.choices(["a", "b", "c", " ", "\n", "\t", "#", "é", "|", "\u00a0"], k=4000))]
    texts += ["".join(rng.choices(["ab ", "c ", "dd\n", "\n", "$ ", "é🍺 ", " \r"], k=rng.randint(1, 90))) for _ in range(200)]
    docs = docs_of(spark, texts)
    found = docs.select("doc_id", rule_cascade.judged(F.col("text"), []).alias("r")).select("doc_id", "r.*")
    for row in found.collect():
        text = texts[row.doc_id - 1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        passages = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, p in enumerate(passages) if passages.count(p) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert tuple(row)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(again), failed, not failed)


def test_base_counts():
    text = "a b c d e\nx a b c d e\n\na b c d e\n \n#1 $é |"
    t = rule_cascade.Text(text)
    assert (len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == (19, 21, 3, 1, 15)
