"""Token counts, spelling variants and ranked search against plain versions, on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from listinglake.llm import ranked_search, spelling, token_counts

ODD_TEXTS = [
    None, "", " ", "\n\n a", "a  b\t", "it's we'll 'sx ''s I'M", "x<|endoftext|>y <|endoftext|>  <|endoftext|>", "<|endof", "text|>",
    "aaaaaaaaaaaa", "ß é 日本語 🙂 \x1c　  ½ ٣٤", "日本語" * 3000, "word " * 50_000, "x" * 70_000,
]


def lower(text: str) -> str:
    return text.translate(str.maketrans(spelling.UPPER, spelling.LOWER))


def random_texts(seed: int, count: int, alphabet: str, longest: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randrange(longest))) for _ in range(count)]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + random_texts(1, 3000, "a b'sdrevmlt \n\t1é日!<|>🙂　.\r", 40)
    # Repeated ids and rows, a NULL id and a column named like an inner one.
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)] + [(None, "again", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, c0 string")
    vocabulary = token_counts.load_vocabulary(path)
    got = token_counts.count_tokens(docs, vocabulary, ["doc_id", "c0"])
    assert got.columns == ["doc_id", "c0", "n_bytes", "n_tokens"]
    plain = Tokenizer.from_file(path)
    want = Counter((i, c, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t, c in rows)
    assert Counter(map(tuple, got.collect())) == want
    assert token_counts.count_tokens(docs.limit(0), vocabulary, ["doc_id"]).collect() == []


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = defaultdict(set)
    for w in counts:
        places = range(len(w) + 1)
        letters = sorted(set("".join(counts)))
        edits = {w[:i] + w[i + 1 :] for i in places} | {w[:i] + c + w[j:] for i in places for c in letters for j in (i, i + 1)}
        near[w] = {v for v in edits if v in counts and v != w}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_spelling_variants_against_all_edits(spark):
    draw = random.Random(2)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(6, 10))): 5 ** draw.randrange(1, 6) + draw.randrange(3) for _ in range(700)}
    words |= {"a" * 6: 9, "a" * 7: 50, "a" * 8: 300, "ab" * 200: 7, "ab" * 199 + "a": 40}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(words) and set(rows) == plain_variants(words)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []


def test_words_and_dropped_letters(spark):
    texts = [None, "", "Straße, ÉTÉ déjà-vu ×÷ Ärger IT'S naïveĀx", "harbour window " * 300, "a"]
    docs = spark.createDataFrame([(i % 4, t, "x") for i, t in enumerate(texts)] + [(None, "lantern", "x")], "doc_id bigint, text string, run string")
    want = Counter()
    for r in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = lower(run)
            h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{run}".encode())
            want[run if h % 3 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = spelling.with_dropped_letters(spelling.word_runs(docs), every=3)
    assert Counter(r.word for r in words.collect()) == want
    counted = {r.word: r.n for r in spelling.word_counts(words).collect()}
    assert counted == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5} and counted


def plain_search(docs, items, k) -> list[tuple]:
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(d, Counter(term.findall(lower(t or "")))) for d, t in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    asked = defaultdict(set)
    for i, t in items:
        asked[i] |= set(term.findall(lower(t or "")))
    rows = []
    for i, terms in asked.items():
        scores = []
        for d, c in counts:
            m = 50 + (50 * sum(c.values()) * n_docs) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((1_000_000_000 * c[w]) // (1000 * c[w] + 20 * m))
                for w in terms & set(c)
            )
            scores += [(-score, d is None, d or 0)] if score else []
        rows += [(i, rank + 1, None if none else d, -s) for rank, (s, none, d) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("shard", [7, 1 << 15])
def test_ranked_search_against_scoring_all(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)  # several small indexes in a task
    monkeypatch.setattr(ranked_search, "FIRST_BLOCK", 2)  # so that searches end early on few rows
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 3)
    draw = random.Random(4)
    vocabulary = ["the", "of", "Zürich", "R2D2", "日本", *random_texts(5, 60, "abcde", 5)]
    made = lambda size: draw.choice([" ", ", "]).join(draw.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=size))
    docs = [(i, made(draw.randrange(1, 60))) for i in range(300)] + [(900, None), (901, ""), (902, "...")]
    docs += [(1000 - i, "equal score") for i in range(12)] + [(5, "the same id"), (None, "equal score"), (77, made(40_000))]
    items = [(i, made(8)) for i in range(9)] + [(20, "Equal"), (21, None), (22, "?"), (23, "unknownterm"), (1, "a second text"), (20, "Equal")]
    doc_rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, query int").repartition(5)
    item_rows = spark.createDataFrame(items, "item_id bigint, text string")
    got = ranked_search.ranked_search(doc_rows, item_rows, k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_search(docs, items, 10), key=str)
    assert ranked_search.ranked_search(doc_rows.limit(0), item_rows).collect() == []
    assert ranked_search.ranked_search(doc_rows, item_rows.limit(0)).collect() == []
