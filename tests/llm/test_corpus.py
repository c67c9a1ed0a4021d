"""The corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from listinglake.llm import exact_dedup, language_mix, lattice, mixing, packing, quality, simhash, toxicity, vectors, wrappers
from listinglake.llm.components import components
from listinglake.llm.tables import stored, without

WORDS = "the of and harbour window stone river quiet market lantern bridge cloud paper orange sentence".split()


def sentence(seed: int, length: int, words=WORDS) -> str:
    random = np.random.default_rng(seed)
    return " ".join(words[i] for i in random.integers(0, len(words), length))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: NULL, empty and blank texts, copies, near copies, one very long text, a clashing column."""
    texts = [None, "", " \n\t", "one", "Two  words", "Two words", " Twowords", sentence(1, 300), sentence(1, 300) + " end"]
    texts += [sentence(1, 300), "ß é 日本語 🙂 ▁ \x1c", sentence(2, 60_000)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, _key string")


def test_exact_duplicates(spark, docs):
    rows = docs.collect()
    squeezed = lambda t: "".join(c for c in t or "" if c not in " \t\n\x0b\f\r")
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(squeezed(r.text), []).append((-len(r.text or ""), r.doc_id))
    want = sorted((r.doc_id, min(groups[squeezed(r.text)])[1], len(groups[squeezed(r.text)])) for r in rows)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {min(g)[1] for g in groups.values()}
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs):
    rows = docs.where("doc_id < 11").collect()
    prints = {r.doc_id: fingerprint(r.text) for r in rows}
    got = simhash.near_duplicates(docs.where("doc_id < 11")).collect()
    assert all(r.bits % (1 << 64) == prints[r.doc_id] for r in got) and len(got) == len(rows)
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in got} == group


def test_close_pairs_against_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.integers(-(2**63), 2**63, 30)
    flips = [x ^ int(np.bitwise_or.reduce(np.int64(1) << random.integers(0, 63, k))) for x in base.tolist() for k in (1, 2, 4, 5)]
    bits = sorted({*base.tolist(), *flips})
    want = {(a, b) for i, a in enumerate(bits) for b in bits[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 4}
    got = simhash.close_pairs(stored(spark.createDataFrame([(b,) for b in bits], "bits bigint"), "bits")).collect()
    assert len(got) == len(want) and {(r.a, r.b) for r in got} == want


def test_growing_tables_are_not_broadcast(spark, docs, capsys):
    """Sixty-four rows of each fingerprint don't fit where its small file does."""
    prints = stored(spark.createDataFrame([(b,) for b in range(9)], "bits bigint"), "bits")
    simhash.close_pairs(prints).explain()
    simhash.near_duplicates(docs).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_dropped_documents_are_not_broadcast(spark, docs, capsys):
    without(docs, docs.select("doc_id").where("doc_id > 2"), "doc_id").explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_components_of_a_long_path(spark):
    order = np.random.default_rng(5).permutation(40).tolist()
    links = [*zip(order, order[1:]), (100, 101), (50, 50)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{n: 0 for n in order}, 100: 100, 101: 100}


def test_packing(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.token_pieces(docs.where("_key = 'x'").dropDuplicates(["doc_id"]), path)).collect()
    ids: dict[int, list] = {}
    filled: dict[int, list] = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert len(piece) == r.length and r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += piece
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        assert ids[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).collect() == []


def test_packing_patterns_hold_every_piece():
    histogram = {2048: 3, 1500: 4, 700: 1000, 100: 7, 1: 5000}
    patterns = packing.packing_patterns(histogram, 2048)
    held = Counter()
    for count, lengths in patterns:
        assert sum(lengths) <= 2048
        held.update({k: count * v for k, v in Counter(lengths).items()})
    assert held == histogram


def test_quality_grades_follow_ratings(spark):
    # Three made-up grades: junk, half junk, prose.
    rows = [(i, float(i % 3), " ".join(["%%%!! ##"] * (20 * (2 - i % 3)) + [sentence(i, 40 * (i % 3) + 5)])) for i in range(150)]
    data = spark.createDataFrame(rows, "doc_id bigint, grade double, text string")
    model = quality.fit_on_ratings(data.where("doc_id < 120"), data.select("doc_id", "grade"))
    assert model.thresholds[0] < model.thresholds[1]
    odd = spark.createDataFrame([(900, None, None), (901, None, "")], data.schema)
    got = {r.doc_id: r for r in quality.grade_documents(data.where("doc_id >= 120").union(odd), model, 2.0, ["doc_id"]).collect()}
    assert np.mean([abs(got[i].expected_grade - i % 3) < 0.5 for i in range(120, 150)]) > 0.9
    assert got[900].expected_grade == got[901].expected_grade and 0 <= got[900].tail_probability <= 1


def test_languages_and_mixtures(spark):
    other = "der die und nicht schiff fenster stein fluss ruhig markt laterne wolke papier satz".split()
    rows = [(i, "de" if i % 2 else "en", sentence(i, 60, other if i % 2 else WORDS)) for i in range(80)]
    model = language_mix.fit(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
    tests = [(1, sentence(500, 50)), (2, sentence(501, 50, other)), (3, None), (4, "12 -- 34"), (5, sentence(6, 60) + " " + sentence(7, 30, other))]
    got = {r.doc_id: r for r in language_mix.identify_languages(spark.createDataFrame(tests, "doc_id bigint, text string"), model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "en"]
    assert got[1].languages == ["en"] and got[5].languages == ["en", "de"]
    assert got[5].score == pytest.approx(2 / 3, abs=0.05)
    small = [(6, sentence(8, 20_000) + " " + sentence(9, 150, other))]
    found = language_mix.identify_languages(spark.createDataFrame(small, "doc_id bigint, text string"), model, ["doc_id"]).first()
    assert found.languages == ["en", "de"] and found.shares[1] == pytest.approx(150 / 20_150, rel=0.1)


def test_toxicity_held_out(spark):
    # Made-up insults mark the toxic class.
    rows = [(i, i % 3 == 0, sentence(i, 80) + (" grumblefool dolt" if i % 3 == 0 else "") + " " + sentence(i + 999, 40)) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id bigint, toxic boolean, text string")
    model = toxicity.fit(data, data.where("doc_id < 200").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(900, None, None), (901, None, "")], data.schema)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(data.union(odd), model).collect()}
    assert all((got[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300))
    assert got[900] == got[901] < 0.3


def test_vectors_against_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(60, 16))
    found = [v + random.normal(size=16) * 0.02 for v in base for _ in range(3)] + [base[0], base[0]] + [base[1] + random.normal(size=16) * 0.03 for _ in range(150)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if i < 180 else 0) for i, v in enumerate(found)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, rows[0][1], None)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[: len(found)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(found)]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    links = linked.sum(1) - 1
    seen = np.array([got[i].n_links for i in range(len(found))])
    assert (seen <= links).all() and seen.sum() >= 0.9 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 950))
    assert all(linked[i].any() and got[i].component_id <= i for i in range(len(found)))


def test_main_text(spark):
    page = (
        "<html><head><title>t</title><script>var a = '<p>no</p>';</script></head><body><nav><a href=/a>Menu</a></nav>"
        '<div class="cookie-notice">Cookies</div><article><h1>Title {0}</h1><p>First &amp; <b>bold\n text</b> {0}<br>next<p>Second {0}'
        '<div class="comments"><p>Reader {0}</div></article><aside>Side</aside><footer>Foot</footer></body></html>'
    )
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    rows += [(90, None, None), (91, "not a url", ""), (92, "https://b.example/", "<p>Only &lt;this&gt;</p><!-- x")]
    got = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\n\nFirst & bold text {i} next\n\nSecond {i}" for i in range(12))
    assert got[90] == got[91] == "" and got[92] == "Only <this>"


def texts_of(spark, page: str) -> list[str]:
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(8)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_main_text_without_article_element(spark):
    page = (
        "<body><div>Home</div><div id=c><h1>Title {0}</h1><div>Lead {0}</div><div class=text><p>A long paragraph about {0}</p>"
        "<h2>More</h2><ul><li>Item {0}</ul><p>Another long paragraph about {0}</p>loose {0}</div></div><div>Imprint</div></body>"
    )
    parts = "Title {0}|Lead {0}|A long paragraph about {0}|More|Item {0}|Another long paragraph about {0}|loose {0}"
    assert texts_of(spark, page) == [parts.format(i).replace("|", "\n\n") for i in range(8)]


@pytest.mark.parametrize("around", ["body class=right-sidebar", 'div class="layout with-sidebar"', "form"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_main_text_inside_a_marked_layout(spark, around, inner):
    page = f"<{around}><{inner}><h1>Title {{0}}</h1><p>Text {{0}}</p></{inner}><div class=sidebar>Side {{0}}</div></{around.split()[0]}>"
    assert texts_of(spark, page) == [f"Title {i}\n\nText {i}" for i in range(8)]


def test_sampled_pieces_decode_to_the_text(spark, docs):
    pieces = lattice.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encode = lambda d, seed=0: lattice.encode(d, pieces, ["doc_id"], seed=seed)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    first = {r.doc_id: r for r in lattice.decode(encode(docs), pieces).collect()}
    assert {i: r.decoded for i, r in first.items()} == texts
    again = {r.doc_id: r.piece_ids for r in encode(docs.repartition(5)).collect()}
    assert again == {i: r.piece_ids for i, r in first.items()}
    other = {r.doc_id: r.piece_ids for r in encode(docs, seed=1).collect()}
    assert other[7] != again[7]


def test_language_model_scores(spark):
    words = [a + b for a in ("ha", "lo", "mi", "tor", "ben") for b in WORDS]
    rows = [(i, sentence(i, 120, words)) for i in range(300)] + [(900, None), (901, ""), (902, "qzx qzx Qzx")]
    table = stored(spark.createDataFrame(rows, "doc_id bigint, text string"), "texts")
    got = {r.doc_id: r for r in mixing.score_texts(table, table.doc_id % 10 != 0).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 10 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in t)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(w in counts for w in t))
        assert got[i].score < 0
    held_out = [i for i in range(0, 300, 10)]
    assert sum(got[i].score for i in held_out) > 1.05 * sum(got[i].base_score for i in held_out)
    assert got[900].bits_per_byte is None


def test_language_model_learns_from_every_text(spark):
    # Made-up texts: "the" follows even words, rare words follow odd ones; held-out texts from 6000 on do the opposite.
    random = np.random.default_rng(4)

    def text(other: int) -> str:
        chosen = random.permutation(np.concatenate([2 * random.choice(200, 6, False), 2 * random.choice(200, 6, False) + 1]))
        return " ".join(f"k{i} {'the' if i % 2 == other else f'f{random.integers(400)}'}" for i in chosen)

    rows = [(i, text(i // 6000)) for i in (*range(1, 1000), *range(5000, 5020), *range(6000, 6020))]
    table = stored(spark.createDataFrame(rows, "doc_id bigint, text string"), "pairs")
    got = {r.doc_id: r.score / r.n_tokens for r in mixing.score_texts(table, table.doc_id < 5000).collect()}
    usual, opposite = (np.mean([got[i] for i in range(first, first + 20)]) for first in (5000, 6000))
    assert usual > opposite + 0.2


def test_next_token_probabilities_add_up_to_one_at_most(spark):
    # After the same beginning, every known word and the end are tried as the next token.
    rows = [(i, sentence(i, 40)) for i in range(200)]
    start = "market lantern stone market"
    tries = [(1000 + i, f"{start} {w}") for i, w in enumerate(WORDS)] + [(1900, f"{start} zzq"), (2000, start)]
    table = stored(spark.createDataFrame(rows + tries, "doc_id bigint, text string"), "next")
    got = {r.doc_id: 10**r.score for r in mixing.score_texts(table, table.doc_id < 1000).collect()}
    # Texts that go on with a word also hold the probability of their end, so each is a separate outcome.
    assert sum(got[i] for i, _ in tries) <= 1
    tokens = mixing.Tokens(next(mixing.slices(pa.array([t for _, t in tries[:-1]]))))
    counts = np.full(len(tokens.hashes), 1)
    masses = np.bincount(tokens.codes[tokens.at[1:] - 2][:-1], minlength=mixing.CODES) + 0.0
    end = tokens.codes[-1]
    masses[end] += 1
    masses[masses == 0] = 1
    usual = np.random.default_rng(0).normal(size=mixing.CODES + mixing.CONTEXTS * mixing.TABLE).astype(np.float32)
    model = mixing.Mixer(usual, masses, np.full((1 << mixing.SPELLING_BITS, 256), -np.log(256), np.float32), 100, 16, 0.1)
    counts[tokens.at[-1] - 2] = 0  # the word that the corpus lacks
    each = np.exp(mixing.log_probabilities(tokens, counts, model))
    following = each[tokens.at[1:] - 2]
    ended = mixing.Tokens(next(mixing.slices(pa.array([start]))))
    total = following.sum() + np.exp(mixing.log_probabilities(ended, np.ones(5, int), model))[-1]
    assert 0 < total <= 1 + 1e-6


def test_scores_of_odd_texts(spark, docs):
    table = stored(docs, "odd")
    got = mixing.score_texts(table, table.doc_id != 3).collect()
    assert len(got) == docs.count() and all(np.isfinite(r.score) and r.score < 0 for r in got)
    repeated = [r for r in got if r.doc_id == 7]
    assert len(repeated) == 2 and repeated[0].score == pytest.approx(repeated[1].score)
    empty = stored(docs.limit(0), "empty")
    assert mixing.score_texts(empty, empty.doc_id > 0).collect() == []
