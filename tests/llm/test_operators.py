"""Corpus operators against plain Python versions, on small rows made up for the tests."""

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import (bpe, exact_copies, main_text, near_copies, ngram_scores, packing, quality,
                           repeated_passages, shards, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, mark long, part int"
ASCII_LOWER = str.maketrans(exact_copies.UPPER, exact_copies.LOWER)


def _texts() -> list:
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(60))
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts = [None, "", " \t\n", "One", "one", "ONE two\x0bthree", "É é", "é É", passage, passage.upper(),
             "x " + passage + "\n y z", " ".join(["again"] * 90), "a b 　c", "a# b$ c|\na# b$ c|\nd",
             " ".join(f"u{i}" for i in range(9000))]
    for _ in range(40):
        near = list(base)
        for at in rng.sample(range(150), rng.randrange(1, 5)):
            near[at] = f"v{rng.randrange(9)}"
        texts.append(" ".join(near))
    return texts + texts[-3:]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns have names that the operators use inside.
    return spark.createDataFrame([(i, t, "en" if i % 5 else None, "s", "clash", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for operator in (exact_copies.exact_copies, near_copies.near_copies, ngram_scores.score_documents,
                     packing.pack_sequences, quality.judge_quality, repeated_passages.remove_repeated_passages,
                     shards.assign_shards, bpe.encode_and_decode):
        assert operator(none).count() == 0, operator.__name__


def test_exact_copies_group_by_text(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").translate(ASCII_LOWER)].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_copies.exact_copies(docs, block_bytes=16).collect()} == expected


def test_passages_that_repeat_are_removed(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    seen = collections.Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for n, w in enumerate(words):
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        expected[n] = (len(w), keep.count(False), " ".join(itertools.compress(w, keep)))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


def _components(texts) -> dict:
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(ASCII_LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("pivots", [(1, 3), ()])
def test_near_copies_find_every_link(docs, texts, monkeypatch, pivots):
    monkeypatch.setattr(near_copies, "PIVOTS", pivots)  # without pivots, all pairs meet in blocks
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 1000)
    assert {r[0]: tuple(r[1:]) for r in near_copies.near_copies(docs).collect()} == _components(texts)


@pytest.mark.parametrize("frequent", [ngram_scores.FREQUENT, 0])
def test_scores_follow_the_counts_of_other_documents(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(ngram_scores, "FREQUENT", frequent)  # 0: most n-grams are counted in their partitions
    words = [WORD.findall(t or "") for t in texts]
    total = collections.Counter(g for w in words for g in [*w, *zip(w, w[1:])])
    n = sum(map(len, words))
    for row in ngram_scores.score_documents(docs).collect():
        w = words[row.doc_id]
        own = collections.Counter([*w, *zip(w, w[1:])])
        score = 0.0
        for before, word in zip([None, *w], w):
            pair = total[before, word] - own[before, word]
            score += math.log(pair / (total[before] - own[before])) if pair else math.log(
                0.4 * max(total[word] - own[word], 0.5) / n)
        assert row.n_words == len(w) and row.log_score == pytest.approx(score)


def test_tokens_match_the_library_and_pack_without_gaps(docs, texts):
    library = Tokenizer.from_str(bpe.read_vocabulary())
    odd = ["THE<|endoftext|>it's", "\x1c a", "ab" * 200, "İΣ ß", "naïve—café 123 ½"]
    encoder = bpe.WordEncoder(bpe.read_vocabulary())
    assert [t.tolist() for t in encoder.encode(odd)] == [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for row in bpe.encode_and_decode(docs).collect():
        assert row.token_ids == ids[row.doc_id]
        assert row.decoded == library.decode(ids[row.doc_id], skip_special_tokens=False)
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for row in packing.pack_sequences(docs, sequence_tokens=256).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, np.frombuffer(row.tokens, "<u4").tolist()))
    assert {i: [t for _, p in sorted(ps) for t in p] for i, ps in pieces.items()} == {i: [*t, 2] for i, t in enumerate(ids)}
    for number, parts in sequences.items():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 256 or number == max(sequences))


def test_quality_counts_and_verdicts(spark, docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                      len(lines) - len(set(lines)), len(repeated))
    plain = [(i, " ".join(f"word{(i * k) % 997}" for k in range(1, 80)), "en", "s") for i in range(1, 200)]
    junk = [(1000 + i, " ".join(f"x{k}###" for k in range(80)), "en", "s") for i in range(5)]
    rows = quality.judge_quality(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in rows.collect() if not r.kept} == {r[0] for r in junk}


def test_shards_hold_every_document_and_respect_the_limit(docs, texts):
    rows = shards.assign_shards(docs, limit_bytes=3000).collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.shard_id] += r.n_bytes
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sizes[r.shard_id] == r.shard_bytes and (r.shard_bytes <= 3000 or r.shard_rows == 1) for r in rows)


def test_main_text_leaves_out_page_furniture(spark):
    # Made-up pages.
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies here</div><div><h1>News &amp; more</h1><p>The wo<b>rd</b>  is out.
    <aside>Buy this</aside><p>Second part<br>ends.</div><div id="comments"><p>first post!</p></div><footer>(c)</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "a < b")],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.main_text(pages).collect()} == {
        1: "News & more The word is out. Second part ends.", 2: "", 3: "", 4: "a < b"}


def test_main_text_reads_tags_of_any_length():
    # Made-up pages.
    image = "data:image/png;base64," + "iVBORw0KGgo" * 10_000
    page = f"""<body><div data-state="{image} a > b"><p>First words.</p><img src="{image}"><p>Last words.</p></div></body>"""
    assert main_text.extract(page, {}) == "First words. Last words."
    assert [kind for _, kind, _, _ in main_text.segments(f'<nav><div title="{image}">a</div>b</nav>')] == ["nav", "nav"]
    assert main_text.extract('<p class="a"">One</p><p title="b>Two</p>', {}) == "One Two"
    unfinished = '<a ="' + '<a " ="' * 100_000
    assert main_text.extract(unfinished, {}).startswith("<a")


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><p>Some text.</p></body>', "Some text."),
    ('<body class="sidebar"><main id="search"><p>Some text.</p></main></body>', "Some text."),
    ('<article class="post comments-open"><p>Some text.</p></article>', "Some text."),
    ('<div class="no-sidebar" data-role="menu"><p>Some text.</p></div>', "Some text."),
    ('<p>Some text.</p><figure><pre>x = 1</pre><figcaption>A caption.</figcaption></figure>', "Some text. x = 1 A caption."),
    ('<p>Some text.</p><div class="wide top-nav">Home</div><div id="ad-300x250">Buy</div>', "Some text."),
    *[(f'<p>Some text.</p><div class="{name}"><p>Not this, which is longer than the text.</p></div>', "Some text.")
      for name in ("reader-comments", "post-comments", "comment-thread", "ad-leaderboard", "gdpr-notice")],
])
def test_main_text_takes_names_as_a_whole(page, text):
    assert main_text.extract(page, {}) == text  # made-up pages


def test_main_text_keeps_lists_in_an_article():
    page = "<p>" + "Some text. " * 20 + "</p><ul><li>One</li><li>Two</li></ul><p>" + "More text. " * 20 + "</p>"  # made up
    assert "Some text. One Two More text." in main_text.extract(page, {"p": 1.0, "li": -0.4, "ul": -0.4})


def test_exact_copies_with_repeated_and_null_ids(spark):
    for ids in ((1, 1, 2, 3), (None, None, 2, 3), (None, None, None, None)):
        rows = spark.createDataFrame(list(zip(ids, ["text a", "text b", "text a", "text b"])), "doc_id long, text string")
        got = exact_copies.exact_copies(rows, block_bytes=4).collect()
        assert sorted((str(r.doc_id), r.group_size) for r in got) == sorted((str(i), 2) for i in ids)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labelled = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    grammar = toxicity.fit_grammar(labelled, labelled.where("doc_id % 5 <> 0"))
    held = labelled.where("doc_id % 5 = 0")
    rows = toxicity.score_toxicity(held, grammar).join(held.select("doc_id", "toxic"), "doc_id").collect()
    found = [r.predicted for r in rows if r.toxic]
    assert sum(found) >= 0.85 * len(found)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)
    assert 0 <= grammar.score("") < 0.5
    # Made-up sentences.
    for threat in ("I will find you and hurt you.", "We are going to break both of your legs!", "You will regret this.",
                   "I'll make you suffer.", "They will make you pay.", "Ich werde dich schlagen."):
        assert grammar.score(threat) >= 0.5, threat
    for harmless in ("I will find you a seat.", "I won't hurt you.", "You will hit the road at noon.", "They hurt.", "You will pay at the counter.",
                     "We will cut the cake, and you can have some."):
        assert grammar.score(harmless) < 0.5, harmless
    untaught = toxicity.Grammar(dict.fromkeys(toxicity.INSULTS, 3.0))
    aimed, alone = (untaught.evidence(untaught.matches(t)) for t in ("You are a clown", "There was a clown"))
    assert aimed > 2 * alone > 0


def test_toxicity_passes_over_texts_beyond_the_word_budget(spark):
    rows = [(f"zorgle number{i}" if i % 2 else f"kind number{i}", i % 2) for i in range(40)]  # made-up words
    rows += [(f"long{i} " * 1500, 0) for i in range(30)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    grammar = toxicity.fit_grammar(table, table, sample_words=1000)
    assert grammar.insult("zorgle") > 0
