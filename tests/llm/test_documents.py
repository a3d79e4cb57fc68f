"""Operators on document texts against plain versions of the same work."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import pytest

from tracksmith.llm import (decontamination, licenses, near_duplicates, personal_data, quality_ranking, quality_rules,
                            sentence_pieces, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Null, empty and blank texts, a repeated row, a null id and a very long text.
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (903, "one"), (None, "one"), (904, "word " * 30_000)]


def lorem(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall((text or "").lower())
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i: i + width]) for i in range(len(words) - width + 1))


def plain_components(rows, width: int) -> dict[int, int]:
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, shingles(t, width)) for i, t in rows]
    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: find(i) for i, _ in rows}


def test_near_duplicates_equal_all_pairs(documents):
    rng = random.Random(5)
    rows, key = [], 0
    for _ in range(12):
        source = lorem(rng, 80)
        for _ in range(rng.choice([1, 2, 8])):
            copy = [w if rng.random() > 0.05 else lorem(rng, 1)[0] for w in source]
            rows.append((key, " ".join(copy)))
            key += 1
    rows += [(500, rows[0][1]), (501, rows[0][1].upper()), *[r for r in ODD if r[0] not in (None, 903)], (903, "one"), (905, "one")]
    expected = plain_components(rows, 2)
    found = near_duplicates.near_duplicates(documents(rows), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, 2)) for i, t in rows}


def test_near_duplicates_of_odd_rows(documents):
    found = near_duplicates.near_duplicates(documents(ODD)).collect()
    assert len(found) == len(ODD)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(903, False)]
    assert near_duplicates.near_duplicates(documents([])).count() == 0


# Made-up addresses and numbers for the test.
PERSONAL = [
    (1, "write to ann.lee@mail.example.com, é from 10.0.0.255 or 10.0.0.256"),
    (2, "card 4539 1488 0343 6467 and 4539 1488 0343 6468, call +1 (212) 555-0100!"),
    (3, 'token = "3e3a2fc1175ddce81e12b0dbe88ca7be964edc16" and a@b.c_d@e.f'),
]


def test_personal_data_spans(documents):
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(PERSONAL + ODD)).collect() if r.doc_id}
    assert rows[1].spans == "email:9:33,ip:42:52"
    assert rows[2].spans == "card:5:24,phone:55:72"
    assert rows[2].base_sha256 == hashlib.sha256(rows[2].spans.encode()).hexdigest()
    assert rows[3].spans == "secret:9:49,email:55:60,email:60:66"
    assert rows[900].spans == "" and rows[904].n_card == 0
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(PERSONAL + ODD)).collect()}
    assert masked[1] == "write to <email>, é from <ip> or 10.0.0.256"
    assert masked[3] == 'token = "<secret>" and <email><email>'
    assert masked[900] is None


def test_short_passwords_are_masked(documents):
    # Made-up passwords for the test.
    rows = [(11, "password: Summer2024! is set"), (12, "use pwd=hunter2, then go"), (13, "the password is long: see page 2")]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(rows + PERSONAL + ODD)).collect()}
    assert masked[11] == "password: <secret> is set"
    assert masked[12] == "use pwd=<secret>, then go"
    assert masked[13] == rows[2][1]


def test_quality_rule_counts_and_bound(documents, spark):
    text = "a b c x a b c\nsame line\nsame line\n # $x"
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents([(1, text), *ODD]), labels).collect()}
    r = rows[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 26, 2, 1, 6)
    assert rows[904].n_repeat_words == 30_000 and rows[904].base_failed and rows[900].n_words == 0
    assert abs(quality_rules.binomial_tail(1, 10, 0.1) - (0.9 ** 10 + 10 * 0.1 * 0.9 ** 9)) < 1e-12
    assert quality_rules.strictest_cutoff({0: 5000}, 0.01, 0.01) == 1
    assert quality_rules.strictest_cutoff({0: 4000, 30: 1000}, 0.01, 0.01) == 31
    assert quality_rules.strictest_cutoff({0: 10}, 0.01, 0.01) is None


def test_learnt_cutoff_rejects_a_text(documents, spark):
    # Made-up texts of 60 different words, all without symbols but for the last three.
    words = [f"word{i}" for i in range(60)]
    texts = [(i, " ".join(words)) for i in range(4000)] + [(5000 + n, " ".join(w + "#" * (k < n) for k, w in enumerate(words))) for n in (0, 30, 60)]
    labels = spark.createDataFrame([(i, 1) for i in range(4000)], "doc_id long, quality int")
    for given, kept in ((labels, [True, False, False]), (labels.where("false"), [True] * 3)):
        found = quality_rules.apply_quality_rules(documents(texts), given).where("doc_id >= 5000").orderBy("doc_id").collect()
        assert [(r.base_failed, r.kept) for r in found] == [(False, k) for k in kept]


def test_empty_tables_give_no_rows(documents, spark, tokenizers):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    none, pieces = documents([]), os.path.join(tokenizers, "piece_bpe_32k.model")
    for found in (personal_data.find_personal_data(none), personal_data.mask_personal_data(none), quality_rules.apply_quality_rules(none, labels),
                  quality_ranking.quality_scores(none, labels), token_counts.count_tokens(none, os.path.join(tokenizers, "byte_bpe_50k.json")),
                  sentence_pieces.encode_and_check(none, pieces), licenses.scan_licenses(none)):
        assert found.count() == 0 and "doc_id" in found.columns


def test_quality_ranking_on_held_out_documents(documents, spark):
    rng = random.Random(3)
    good = [(i, " ".join(lorem(rng, 60)) + ".") for i in range(150)]
    poor = [(200 + i, " ".join(w + "$$$" for w in lorem(rng, 60))) for i in range(60)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in poor], "doc_id long, quality int")
    rows = quality_ranking.quality_scores(documents(good + poor + ODD), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert len(rows) == len(good + poor + ODD) and held
    assert all(r.predicted == (r.doc_id < 200) for r in held)
    assert all(0 <= r.score <= 1 for r in rows)
    no_labels = quality_ranking.good_documents(documents(good), labels.where("false"))
    assert no_labels.count() == len(good)


def test_contamination_survives_new_figures(documents, spark):
    item = "if a train leaves Paris at 7 and runs 90 km each hour when does it reach the coast"
    changed = item.replace("Paris", "Rome").replace("90", "1,250.5")
    torn = " ".join(reversed(item.split()))
    bench = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None)], "item_id long, text string")
    rows = [(1, f"so {item}? yes"), (2, f"well, {changed} and more"), (3, torn), (5, "a tiny item here"), *ODD]
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.contaminated_documents(documents(rows), bench).collect()}
    assert set(found) == {(1, 1), (2, 1), (5, 2)}
    assert found[1, 1] and not found[2, 1]
    assert decontamination.contaminated_documents(documents([]), bench).count() == 0


def test_contamination_whatever_the_place_and_case_of_names(documents, spark):
    tom = "Tom has 3 apples. Tom gives 2 away. How many does Tom have?"
    ann = tom.replace("Tom", "Ann").replace("3", "9").replace("2", "4")
    capital = "What is the capital of France?"
    bench = spark.createDataFrame([(1, tom), (2, capital), (3, "Paris")], "item_id long, text string")
    rows = [(1, ann), (2, ann.lower()), (3, ann.upper()), (4, capital.lower()), (5, capital.upper()), (6, "we saw Rome and Paris"),
            (7, "they met Ann in Oslo"), *ODD]
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.contaminated_documents(documents(rows), bench).collect()}
    assert found == {(1, 1): False, (2, 1): False, (3, 1): False, (4, 2): True, (5, 2): True, (6, 3): True}


def odd_texts() -> list[str]:
    rng = random.Random(8)
    signs = " \n\t\x1cab'sé　漢𝛀,.<|endoftext|>１"
    return ["", "<|endoftext|>", "it's  we'll \n\n x"] + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)]


def test_token_counts_equal_the_library(documents, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    rows = token_counts.count_tokens(documents(list(enumerate(texts)) + ODD), path).collect()
    counts = {r.doc_id: r.n_tokens for r in rows}
    assert [counts[i] for i in range(len(texts))] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counts[900] == 0 and [r.over_limit for r in rows if r.doc_id == 904] == [True]


def test_pieces_equal_the_library_and_decode(documents, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = odd_texts()
    encoded = sentence_pieces.encode_pieces(documents(list(enumerate(texts))), path)
    assert [r.pieces for r in encoded.orderBy("doc_id").collect()] == library.encode(texts)
    assert [r.text for r in sentence_pieces.decode_pieces(encoded, path).orderBy("doc_id").collect()] == texts
    assert all(r.restored for r in sentence_pieces.encode_and_check(documents(ODD), path).collect())


def test_writing_without_blanks_fills_no_memory(tokenizers):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    rng = random.Random(8)
    # Made-up sentences of common Chinese characters.
    texts = ["".join(rng.choices("的一是不了人我在有他这中大来上个国到说们", k=rng.randint(100, 300))) for _ in range(50)] + ["的一是"]
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    codec = sentence_pieces.PieceCodec(model)
    assert [codec.encode(t) for t in texts] == SentencePieceProcessor(model_proto=model).encode(texts)
    assert len(codec._words) == 1
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    counter = token_counts.TokenCounter(definition, token_counts.whole_tokens(library))
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert len(counter._runs) == 1


def test_best_scores_for_unigram_models(tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        codec = sentence_pieces.PieceCodec(f.read())
    codec._merges = False
    score = lambda parts: sum(codec._scores[codec._ids[p]] if p in codec._ids else codec._unknown for p in parts)
    for word in ("▁theing", "▁abcab", "▁x𝛀y"):
        cuts = [[word[i:j] for i, j in itertools.pairwise([0, *c, len(word)])]
                for n in range(len(word)) for c in itertools.combinations(range(1, len(word)), n)]
        best = max(score(c) for c in cuts if all(p in codec._ids or len(p) == 1 for p in c))
        assert score(codec._segment(word)) == pytest.approx(best)


def test_license_scan(documents):
    rows = [(1, "Under the MIT License; see GNU General-Public License"), (2, "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only"),
            (3, "permit license"), *ODD]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(rows)).collect()}
    r = found[1]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (9, 2, 2, 5, "gpl,mit", "gpl,mit")
    assert (found[2].base_labels, found[2].labels, found[2].strictness) == ("", "apache,gpl,mit", 0.9)
    assert (found[3].n_base, found[3].first_word, found[3].labels, found[3].score) == (0, None, "", 0.0)


def test_long_license_expressions_are_read_to_their_end():
    text = f"<!-- SPDX-License-Identifier: ({' OR '.join(['MIT'] * 400)} OR ISC) AND MPL-2.0--> GPL-2.0"
    assert licenses.LicenseScanner().scan(text)[5] == "isc,mit,mpl"


@pytest.mark.parametrize("expression, strictness", [
    ("mit or gpl-3.0 and apache-2.0", 0.1), ("(mit or gpl-3.0) and apache-2.0", 0.2),
    ("gpl-2.0 with classpath-exception-2.0", 0.6), ("and mit", None), ("(mit", None)])
def test_license_expressions(expression, strictness):
    terms = licenses.evaluate(expression)
    assert (terms and terms.strictness) == (strictness if strictness is None else pytest.approx(strictness))


@pytest.mark.parametrize("notice, labels", [
    ("see LICENSE file", ""), ("NONE", ""), ("CC-BY-NC-ND-4.0", "cc-by,cc-by-nc-nd"), ("CC-BY-4.0", "cc-by"), ("GPL-3.0+ AND Zlib", "gpl,zlib"),
    ("Apache-2.0 OR Custom-Terms", "apache"), ("python code", ""), ("0BSD", "bsd"),
])
def test_only_known_identifiers_give_labels(notice, labels):
    found = licenses.LicenseScanner().scan(f"# SPDX-License-Identifier: {notice}")
    assert (found[5], found[6]) == (labels, 1.0 if labels else 0.0)


def test_a_repeated_phrase_of_an_item_is_no_copy_of_it(documents, spark):
    item = "when two trains leave the same town at noon and one of them turns back which arrives first"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    phrase = " ".join(item.split()[:10])
    rows = [(1, " and so ".join([phrase] * 9)), (2, f"{phrase} yes {item}")]
    found = {r.doc_id: r.coverage for r in decontamination.contaminated_documents(documents(rows), bench).collect()}
    assert found == {2: 1.0}


# Made-up secrets for the test.
@pytest.mark.parametrize("text, masked", [
    ("Secret: never give up", None), ("The key: read more books", None), ("auth: required", None), ("token = None", None), ("key: 3 steps", None),
    ("password: hunter2", "password: <secret>"), ("pwd=Summer2024! ok", "pwd=<secret> ok"),
])
def test_ordinary_words_are_no_secrets(documents, text, masked):
    examples = [(i, f"token = {hashlib.sha1(str(i).encode()).hexdigest()}") for i in range(30)]
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents([(99, text), *examples])).collect()}
    assert found[99].replace("<secret>!", "<secret>") == (masked or text)
    assert found[3] == "token = <secret>"
