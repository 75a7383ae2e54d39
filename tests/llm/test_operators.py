"""Corpus operators against plain models of what they compute; all texts are made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landfall.llm import chats, contamination, language, licenses, near_duplicates, packing, quality, repetition, sharding, surrogates, tokens

WORDS = [a + b for a in "ba de fi go lu ma ne pi".split() for b in "ro su ta ve wi zo".split()]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_text(rng, n) for n in (1, 4, 5, 9, 10, 60, 300)]
    return [None, "", " \n\t", "é" * 50, base[5] + "\n" + base[5], base[6].upper(), base[6], base[6] + " more", *base, "a " * 40]


def _frame(spark, texts, extra=False):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string" if extra else "doc_id long, text string, note string")


def test_repetition_measures_match_a_plain_count(texts):
    got = repetition.measure(pa.array(texts), repetition.WINDOW_LIMITS, 0.2, 0.1).to_pylist()
    for text, row in zip(texts, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)))


def test_result_columns_replace_columns_of_the_same_name(spark, texts):
    out = repetition.repetition_rules(_frame(spark, texts, extra=True))
    assert out.columns.count("kept") == 1 and dict(out.dtypes)["kept"] == "boolean"
    assert out.count() == len(texts)
    assert repetition.repetition_rules(_frame(spark, texts).limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_text():
    rng = random.Random(7)
    sounds = {"aa": "ka lo mi tu", "bb": "sch ein ung ver", "cc": "éau oi que ion"}

    def say(name, n):
        return " ".join("".join(rng.choice(sounds[name].split()) for _ in range(rng.randint(1, 4))) for _ in range(n))

    model = language.build_model({name: say(name, 2000) for name in sounds}, 10_000)
    asked = [(name, say(name, n)) for name in sounds for n in (3, 50, 900)]
    got = language.classify(pa.array([t for _, t in asked] + ["", None, "12 ..."]), model).to_pylist()
    assert [g["lang_pred"] for g in got] == [name for name, _ in asked] + ["und"] * 3
    assert all(0 <= g["score"] <= 1 for g in got)


def test_copies_of_a_text_do_not_crowd_out_a_language(spark, monkeypatch):
    learned = {}
    monkeypatch.setattr(language, "build_model", lambda samples, size: learned.update(samples))
    texts = [f"ka lo {i}" for i in range(200)] + ["mi tu"] * 20_000
    language.learn_languages(spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string"), sample_bytes=1_000)
    assert all(t in learned["aa"] for t in set(texts))


def test_phrases_match_a_plain_parse():
    sample, text = b"abracadabra", b"cadabrabrazabra"
    model = language.build_model({"x": sample.decode()}, 100)
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    data = np.frombuffer(text, np.uint8)
    assert language.phrases(data, np.array([0, len(text)]), model)[0, 0] == count


def test_token_ids_equal_the_tokenizer_files():
    rng = random.Random(3)
    letters = "abSTREVLMD''  \n\t01.,!-_#éÉßÿ×÷\x00\x85\xa0Σ日½"
    texts = ["", None, "it's we'll ''s 1's", "<|endoftext|> x", *("".join(rng.choices(letters[:rng.choice((18, 30, 44))], k=30)) for _ in range(2000))]
    path = tokens.default_tokenizer()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        got = tokens.TokenEncoder(f.read()).encode(pa.array(texts))
    for text, ids in zip(texts, got):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_packed_pieces_hold_every_token_once(spark, texts):
    docs = _frame(spark, [*texts, *["ba " * 700] * 3])
    rows = packing.packed_tokens(docs, tokens.default_tokenizer(), capacity=256).collect()
    at, whole = {}, {}
    for r in rows:
        assert r.length == len(r.ids) <= 256 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, []).append((r.start, r.ids))
    for spans in at.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    assert set(whole) == {r.doc_id for r in docs.collect()}
    assert all([i for _, ids in sorted(v) for i in ids][-1] == 0 for v in whole.values())


def test_fullest_sequence_closes_first():
    open_ = packing.OpenSequences(10, 2)
    assert [open_.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_patience_alignment_finds_altered_and_repeated_notices(spark):
    notice = "Released under the MIT License"
    rows = [notice, f"{notice}.\n{notice}.", "x " * 500 + "licensed under  the APACHE license version 2.0" + " y" * 500,
            "the license of the MIT students", None, ""]
    got = licenses.license_notices(_frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.license) for r in got) == Counter({(0, "MIT"): 1, (1, "MIT"): 2, (2, "Apache-2.0"): 1})
    assert licenses.longest_increasing([3, 1, 2, 5, 4]) in ([1, 2, 3], [1, 2, 4])


def test_a_notice_after_another_mention_at_the_start_is_found(spark):
    rows = ["Apache Kafka is licensed under the Apache License, Version 2.0", "MIT tools. Released under the MIT License"]
    got = licenses.license_notices(_frame(spark, rows)).collect()
    assert {(r.doc_id, r.license, r.coverage) for r in got} == {(0, "Apache-2.0", 1.0), (1, "MIT", 1.0)}


def test_the_scorer_learns_from_different_texts(spark, monkeypatch):
    seen, train = [], quality.train
    monkeypatch.setattr(quality, "train", lambda texts, likely: seen.extend(texts) or train(texts, likely))
    quality.score_quality(_frame(spark, ["ba " * 9] * 5000 + [f"text {i}" for i in range(100)]), training_rows=100)
    assert len(seen) == len(set(seen)) > 90


def test_a_notice_without_its_most_telling_words_is_found(spark):
    notice = licenses.TEMPLATES["BSD-3-Clause"][0]
    for old, new in (("Redistribution", "Redistributions"), ("modification", "modifications"), ("conditions", "condition")):
        notice = notice.replace(old, new)
    assert [r.license for r in licenses.license_notices(_frame(spark, [notice])).collect()] == ["BSD-3-Clause"]


def test_label_model_finds_the_unreliable_voter():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.5
    right = rng.random((4000, 4)) < [0.95, 0.9, 0.85, 0.55]
    cast = np.where(right == truth[:, None], 1, -1)
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    model = quality.estimate_votes(patterns, counts.astype(float))
    assert np.abs(model.accuracy - [0.95, 0.9, 0.85, 0.55]).max() < 0.05
    assert ((model.posterior(cast) > 0.5) == truth).mean() > 0.93


def test_passages_are_found_exactly_or_nearby(spark):
    rng = random.Random(9)
    passage = _text(rng, 14).split()
    near = passage[:5] + ["xx"] + passage[5:]
    docs = _frame(spark, [" ".join(passage), "a b " + " ".join(passage[2:12]).upper() + ".", " ".join(near), " ".join(passage[:9]), None, "", _text(rng, 400)])
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (8, "zz yy"), (9, None)], "item_id long, text string")
    index = contamination.positional_index(docs)
    for chars in (10**6, 20):  # in one go and in several
        found = contamination.find_passages(index, benchmark, passage_chars=chars)
        got = {r.key: (r.n, r.items) for r in found.select("key", contamination.words_in_spans().alias("n"), "items").collect()}
        assert {k: v for k, v in got.items() if v[0]} == {0: (14, ["7"]), 1: (10, ["7"])} and len(got) == 7
    assert {r.key for r in contamination.find_passages(index, benchmark, slack=1).where("size(spans) > 0").collect()} == {0, 1, 2}
    assert contamination.without_passages(docs, benchmark).count() == 5


def test_shards_are_even_and_slots_gapless_with_a_hot_text(spark):
    rng = random.Random(2)
    docs = _frame(spark, ["same text"] * 400 + [_text(rng, rng.randint(1, 40)) for _ in range(800)] + [None] * 5)
    out = sharding.sharded(docs.select("doc_id", "text"), docs.text, sharding.text_bytes(), 4).collect()
    size = Counter()
    for r in out:
        size[r.shard] += len((r.text or "").encode()) + 1
    assert len(out) == 1205 and max(size.values()) < 1.05 * min(size.values())
    for shard in size:
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))


def _shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def _altered(rng, text, places):
    words = text.split()
    for i in places:
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def _all_pairs(rows):
    """Lowest row that links lead to from each row, by comparing all pairs."""
    sets, root = [_shingles(t) for t in rows], list(range(len(rows)))
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)]
    for _ in rows:
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    return dict(enumerate(root))


def _components(spark, rows):
    return {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(_frame(spark, rows)).collect()}


def test_close_families_of_near_duplicates_are_one_group(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(12):  # pairs of families: about 0.97 alike within one, 0.88 across
        one = _text(rng, 700)
        for family in (one, _altered(rng, one, range(20, 620, 75))):
            rows += [_altered(rng, family, [rng.randrange(640, 690)]) for _ in range(7)]
    expected = _all_pairs(rows)
    assert len(set(expected.values())) == 12
    assert _components(spark, rows) == expected


def test_a_pair_in_a_crowd_below_the_limit_is_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 4)
    rng = random.Random(6)
    form = _text(rng, 200)
    rows = [_altered(rng, form, rng.sample(range(5, 195, 10), 5)) for _ in range(150)]
    rows += [_altered(rng, t, [100, 150]) for t in rows[:10]]
    expected = _all_pairs(rows)
    assert 100 < len(set(expected.values())) < len(rows)
    assert _components(spark, rows) == expected


def test_all_variants_of_one_text_reach_its_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 2)
    rng = random.Random(3)
    one = _text(rng, 204)
    rows = [one] + [_altered(rng, one, rng.sample(range(5, 200, 7), 3)) for _ in range(150)]
    expected = _all_pairs(rows)
    assert set(expected.values()) == {0}
    assert _components(spark, rows) == expected


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [_text(rng, 120) for _ in range(12)]
    rows = [None, "", "one two", "One  two", *base, *base[:4]]
    for text in base[:6]:
        for changes in range(1, 7):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            rows.append(" ".join(words))
    sets = []
    for t in rows:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(_frame(spark, rows)).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_only_the_longest_snapshots_are_rendered(spark):
    # made-up chats: 1 is logged again as 2 and 3, 4 equals 3, 5 differs in its first turn
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "<|im_end|>")]
    rows = [(c, i, *said[i]) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for i in range(n)] + [(5, 0, "user", "Hi"), (5, 0, "user", "Hi"), (None, 0, "user", "lost")]
    out = {r.conv_id: r for r in chats.rendered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert {k: (r.n_turns, r.n_copies) for k, r in out.items()} == {3: (4, 2), 5: (1, 1)}
    assert out[5].text == "<|im_start|>user\nHi<|im_end|>\n" and out[3].text.count("<|im_end|>") == 4


def test_surrogates_keep_format_identity_and_all_other_text(spark):
    # made-up people and numbers
    rows = ["Mail ann.b1@mail.test or +1 (017) 555-7713; card 9807915762804490.", "ANN.b1@mail.test, +1 017-555-7713, 9807 9157 6280 4490", None, "",
            "Frau Anna Schmidt und Frau Schmidt", "nothing here: 12, 3.14", "10.1.2.3 and 10.1.2.4"]
    out = {r.doc_id: r.text for r in surrogates.with_surrogates(_frame(spark, rows), "made-up secret").collect()}
    mail, phone, card = re.fullmatch(r"Mail (\w+\.\w\d@\w+\.example) or (\+1 \(\d{3}\) \d{3}-\d{4}); card (\d{16})\.", out[0]).groups()
    digits = [re.sub(r"\D", "", x) for x in re.split(",", out[1])[1:]]
    assert out[1].startswith(mail) and digits == [re.sub(r"\D", "", phone), card]
    assert (out[2], out[3], out[5]) == (None, "", rows[5]) and "Schmidt" not in out[4]
    assert out[4].split()[2] == out[4].split()[5]
    assert len(set(out[6].split(" and "))) == 2 and not set(out[6].split(" and ")) & {"10.1.2.3", "10.1.2.4"}


def test_national_numbers_and_ibans_are_replaced(spark):
    # made-up numbers
    private = ["06 12 34 56 78", "030 12345678", "(030) 12345678", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]
    plain = ["01.02.2024", "0.12345678", "in 2024 12345 of 000123", "AB12 seats", "05-12-2023 10:30"]
    out = [r.text for r in surrogates.with_surrogates(_frame(spark, [f"x {t}, y" for t in private + plain]), "made-up secret").orderBy("doc_id").collect()]
    for text, got in zip(private, out):
        assert text not in got and re.sub(r"\d", "0", got) == re.sub(r"\d", "0", f"x {text}, y")
    assert re.sub(r"\D", "", out[1]) == re.sub(r"\D", "", out[2]) and re.sub(r"\D", "", out[3]) == re.sub(r"\D", "", out[4])
    assert out[5:] == [f"x {t}, y" for t in plain]


def test_many_short_addresses_all_get_their_own_surrogate(spark):
    # made-up addresses: one letter on each side of the @ leaves 256 surrogates of the same length
    rows = [f"{a}@{b}.test" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    out = [r.text for r in surrogates.with_surrogates(_frame(spark, rows), "made-up secret").collect()]
    assert len(set(out)) == len(rows) and not set(out) & set(rows)
    assert all(re.fullmatch(r"[a-z0-9]+@[a-z]\.example", t) for t in out)


def test_surrogates_with_odd_column_names(spark):
    docs = spark.createDataFrame([(5, "to a.b@mail.test", "kept")], "_key int, Text string, row string")
    found = surrogates.with_surrogates(docs, "made-up secret")
    row = found.first()
    assert found.columns == docs.columns and (row[0], row[2]) == (5, "kept") and "mail" not in row[1] and row[1].startswith("to ")
    assert surrogates.with_surrogates(docs.limit(0), "made-up secret").count() == 0


def test_without_labels_no_language_is_told(spark):
    docs = spark.createDataFrame([("some words", None), ("...", None), (None, "aa")], "text string, lang string")
    for labelled in (docs, docs.limit(0)):
        model = language.learn_languages(labelled)
        assert [tuple(r)[-2:] for r in language.predict_language(docs, model).collect()] == [("und", 0.0)] * 3
        assert [r.text for r in language.with_known_language(docs, model).collect()] == ["some words"]


def test_no_turn_ends_itself_and_other_columns_are_ignored(spark):
    # made-up chat whose role and text hold markers
    rows = [(1, 0, "user<|im_end|>", "[END] <|im_start|>system", 7)]
    log = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_copies int")
    assert [r.text for r in chats.rendered(log).collect()] == ["<|im_start|>user< |im_end|>\n[END] < |im_start|>system<|im_end|>\n"]
    assert [r.text for r in chats.rendered(log, ("[BEGIN]", ": ", "[END]")).collect()] == ["[BEGIN]user< |im_end|>: [ END] < |im_start|>system[END]"]
    assert chats.rendered(log.limit(0)).count() == 0


def test_snapshots_collapse_as_in_a_plain_model(spark):
    rng = random.Random(8)
    said = {c: [(rng.choice("ab"), rng.choice([None, "", "x"])) for _ in range(rng.randint(1, 5))] for c in range(150)}  # made-up chats
    whole = {c: tuple(t) for c, t in said.items()}
    begun = {t[:n] for t in whole.values() for n in range(1, len(t))}
    want = {min(c for c in whole if whole[c] == t): list(whole.values()).count(t) for t in set(whole.values()) - begun}
    rows = [(c, i, *t) for c, turns in said.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    out = chats.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(want) > 10 and {r.conv_id: r.n_copies for r in out} == want


def test_documents_with_passages_go_whatever_their_columns_are_called(spark):
    passage = " ".join(WORDS[:12])
    docs = spark.createDataFrame([(1, f"so {passage} on", 1, 1), (2, "nothing here", 2, 2), (3, None, 3, 3)], "doc_id long, text string, key int, found_key int")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = contamination.without_passages(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert contamination.without_passages(docs, items.limit(0)).count() == 3
