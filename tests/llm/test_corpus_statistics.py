"""Operators that count over the whole corpus, against plain versions of the same work."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracksmith.llm import collocations, language_model, quotient_filter, token_alignment

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Null, empty and blank texts, a repeated row, a null id and a very long text.
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (903, "one"), (None, "one"), (904, "word " * 30_000)]


def sentences(rng: random.Random, n: int) -> str:
    words = ["the", "cat", "Sat", "on", "mat", "über", "red", "dog", "ran", "to", "town"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "; "]
    return "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))


# Quotient filters.


@pytest.mark.parametrize("bits", [0, 1, 5])
@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_filters_lose_nothing(n, bits):
    rng = np.random.default_rng(n)
    packed = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    keys, counts = np.sort(quotient_filter.permute(packed)), rng.integers(0, 1 << 40, len(packed))
    parts = quotient_filter.filters(keys, counts, bits)
    assert (np.concatenate([p.keys(bits) for p in parts]) == keys).all()
    assert (np.concatenate([quotient_filter.unpack(p.counts, p.n) for p in parts]) == counts).all()
    assert (np.sort(quotient_filter.restore(keys)) == packed).all()


# The language model.


def plain_log10(texts: list[list], counted: list[list], weights: np.ndarray, order: int) -> list[float]:
    """The mixture written out with dictionaries, for texts as lists of tokens that close with an end."""
    grams = [Counter() for _ in range(order + 1)]
    for t in counted:
        padded = [None] * (order - 1) + t
        for i in range(len(t)):
            for n in range(1, order + 1):
                grams[n][tuple(padded[i + order - n: i + order])] += 1
    total, words = sum(map(len, counted)), len(grams[1])
    out = []
    for t in texts:
        padded, log = [None] * (order - 1) + t, 0.0
        for i in range(len(t)):
            shares, kind = [1 / (words + 1), grams[1][(t[i],)] / total], 0
            for k in range(1, order):
                context = tuple(padded[i + order - 1 - k: i + order - 1])
                seen = sum(c for g, c in grams[k + 1].items() if g[:k] == context)
                shares.append(grams[k + 1][(*context, t[i])] / seen if seen else 0.0)
                if seen:
                    kind = k * 64 + int(math.log2(seen))
            log += math.log10(sum(w * s for w, s in zip(weights[kind], shares)))
        out.append(log)
    return out


def test_scores_equal_a_plain_mixture(documents, monkeypatch):
    rng = random.Random(3)
    rows = [(i, sentences(rng, rng.randint(1, 12))) for i in range(40)] + [(90, None), (91, ""), (92, "Unseen words")]
    learned = {}
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *a: learned.setdefault("w", learn(*a)))
    training = F.col("doc_id") % 5 != 1
    found = {r.doc_id: r for r in language_model.score_texts(documents(rows), training).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), 0] for i, t in rows}
    trained = [t for i, t in tokens.items() if i % 5 != 1]
    counts = Counter(w for t in trained for w in t)
    total, words = sum(counts.values()), len(counts)
    expected = plain_log10(list(tokens.values()), trained, learned["w"], language_model.ORDER)
    for (i, t), score in zip(tokens.items(), expected):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (words + 1))) for w in t))
        assert r.score == pytest.approx(score)


def test_the_mixture_beats_single_tokens_on_held_out_texts(documents):
    rng = random.Random(8)
    following = {w: rng.sample("abcdefghijklmnop", 2) for w in "abcdefghijklmnop"}
    rows = []
    for i in range(300):
        text = ["a"]
        while len(text) < 30:
            text.append(rng.choice(following[text[-1]]))
        rows.append((i, " ".join(text)))
    held = F.col("doc_id") % 5 == 1
    r = language_model.score_texts(documents(rows), ~held).where(held).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # Two equally likely followers cost log10(2) each; single tokens know nothing of them.
    assert r[0] / r[2] > -0.36
    assert r[1] / r[2] < -0.8


def test_scores_of_odd_rows(documents):
    found = language_model.score_texts(documents(ODD), F.lit(True)).collect()
    assert len(found) == len(ODD)
    assert all(math.isfinite(r.score) and r.score <= 0 for r in found)
    untrained = language_model.score_texts(documents(ODD), F.lit(None).cast("boolean")).collect()
    assert all((r.n_known, r.train_tokens) == (0, 0) and math.isfinite(r.score) for r in untrained)
    assert language_model.score_texts(documents([]), F.lit(True)).count() == 0


# Collocations.


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i: i + n])] += 1
    out = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longest[p[i: i + n]] = max(longest[p[i: i + n]], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * longest[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_equal_plain_counts(spark, top):
    rng = random.Random(11)
    rows = [(rng.choice(["en", "de", None]), sentences(rng, rng.randint(1, 90))) for _ in range(60)]
    rows += [("en", None), ("fr", ""), ("fr", " . "), (None, "one two"), ("en", "red dog ran to town. " * 200)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, lang string, text string")
    found = sorted(tuple(r) for r in collocations.collocations(docs, min_count=8, top=top).collect())
    assert found == plain_collocations(rows, 8, top)


def test_collocations_of_odd_rows(documents):
    # Five thousand words in a row hold phrases of two, three and four words nearly as often as the word itself.
    found = collocations.collocations(documents(ODD)).collect()
    assert [(r.lang, r.phrase) for r in found] == [("und", "word word word word")]
    assert collocations.collocations(documents([])).count() == 0


# Alignment of two tokenizers.


def plain_alignments(rows: list[tuple], vocabulary: str, model: str) -> dict[int, tuple]:
    a, b = Tokenizer.from_file(vocabulary), SentencePieceProcessor(model_file=model)
    a.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    names = {i: t for t, i in a.get_vocab().items()}
    groups: dict[int, tuple] = {}
    for i, text in rows:
        data, found = (" " + text).encode() if text else b"", []
        left = a.encode(" " + text, add_special_tokens=False).ids if text else []
        right = b.encode(text or "")
        spelt_a = [bytes(alphabet[c] for c in names[t]) for t in left]
        spelt_b = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in right]
        if b"".join(spelt_a) != data or b"".join(spelt_b) != data:
            left, right = [], []
        ends_a, ends_b = (np.cumsum([len(s) for s in spelt]).tolist() for spelt in (spelt_a, spelt_b))
        i_a = i_b = 0
        for end in sorted(set(ends_a) & set(ends_b)) if left else []:
            j_a, j_b = ends_a.index(end, i_a) + 1, ends_b.index(end, i_b) + 1
            found.append((left[i_a:j_a], right[i_b:j_b]))
            i_a, i_b = j_a, j_b
        groups[i] = (len(left), len(right), found)
    links = {i: [(x, y) for ga, gb in g[2] for x in ga for y in gb] for i, g in groups.items()}
    counts = Counter(p for found in links.values() for p in set(found))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = {}
    for i, (n_a, n_b, found) in groups.items():
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found)
        out[i] = (n_a, n_b, len(found), len(links[i]), sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i]),
                  hashlib.sha256(text.encode()).hexdigest() if text else "")
    return out


def test_alignments_equal_a_plain_walk(documents, tokenizers):
    rng = random.Random(2)
    alphabet = "aeiou  \n\t\r.,'é中文ß😀  XYZ019<|>_"
    texts = [sentences(rng, 30), "code();\r\n  next {\r\n}\r\n\r\n", "a\r  b \r", "<|endoftext|> </s><0x41>", "▁lone block", "中文没有空格" * 40, " ", "\n", "\x00"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(300)]
    rows = [*enumerate(texts), (900, None), (901, ""), (904, "word " * 20_000)]
    files = (os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(documents(rows), *files).collect()}
    assert found == plain_alignments(rows, *files)


def test_alignments_of_odd_rows(documents, tokenizers):
    files = (os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    found = token_alignment.align_tokens(documents(ODD), *files).collect()
    assert len(found) == len(ODD)
    assert {r.n_a for r in found if r.doc_id in (900, 901)} == {0}
    assert token_alignment.align_tokens(documents([]), *files).count() == 0


def test_uneven_groups():
    a, b = np.array([1, 2, 3, 5, 8, 9, 10, 11, 12]), np.array([1, 2, 3, 6, 7, 8, 9, 11, 12])
    assert token_alignment.uneven_groups(a, b).tolist() == [[3, 5, 3, 6], [6, 8, 7, 8]]
