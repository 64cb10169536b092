"""Corpus operators against brute force, other libraries and laws.  All texts are made up."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import without_near_duplicates
from tablewise.llm import jaccard, language, main_text, mixing, packing, quality, token_counts, topk, toxicity
from tablewise.llm.batches import tokenizer_path
from tablewise.llm.chunked_bpe import ChunkedEncoder, decode_texts, encode_texts, round_trip
from tablewise.llm.shingles import PIECE_BYTES, shingle_sets
from tablewise.llm.transducer import CountingTransducer

SCHEMA = "doc_id long, text string, source string, size string"
ODD = ["", " \n", "it's I'LL 'sabc ''s 12a3", "aaaa aaaaaaa" * 9, "<|endoftext|>ab <|endoftext|>", "É́ ΑΣ İ ß 漢字 🙂 ½",
       "th" * 3000, " \n\n  a  \n b \t\t c   ", "<|startoftext|> x"]


def random_texts(n, words=60, seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(1, 7))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, words))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = random_texts(120)
    texts += texts[:20] + [t + " and one more" for t in texts[20:60]] + ["", None, "one"]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_token_counts_equal_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), ODD + random_texts(200)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert CountingTransducer(path).count(texts).tolist() == expected
    assert CountingTransducer(path, max_states=50).count(texts).tolist() == expected


@pytest.mark.parametrize("text", ["a" * 50_001, "so " + "=" * 30_000 + " on", "abcde" * 9_000, "".join(random.Random(4).choices("aeinorst", k=20_000)),
                                  ("th" * 3_000 + " end. " + "z" * 4_000 + "\n" + "it is " * 900) * 2, "漢字仮名" * 4_000])
def test_chunk_maps_of_very_long_words_compose(text):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    assert token_counts.transducer(path).count(["one", text, "two"]).tolist() == [
        len(library.encode(t, add_special_tokens=False).ids) for t in ("one", text, "two")]


@pytest.mark.parametrize("bits, remembered", [(10, 10**6), (3, 500)])
def test_chunked_encoding_equals_the_library(bits, remembered):
    path = tokenizer_path("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), ChunkedEncoder(path, bits, remembered)
    for text in ODD + random_texts(200):
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text


def test_round_trip_equals_encoding_then_decoding(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    columns = ["doc_id", "size", "n_tokens", "token_ids", "decoded"]
    both = round_trip(docs, path).select(columns).orderBy("doc_id").collect()
    assert both == decode_texts(encode_texts(docs, path), path).select(columns).orderBy("doc_id").collect()


def test_shingles_of_long_texts_and_words():
    words = ["w%d" % i for i in range(PIECE_BYTES // 3)] + ["x" * (PIECE_BYTES + 5)] + list("abcdef")
    whole, tail = shingle_sets([" ".join(words), " ".join(words[-9:])])
    assert len(whole) == len(words) - 4 and np.isin(tail, whole).all() and len(tail) == 5


def test_token_columns_keep_other_columns(docs):
    counted = token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"), limit=5)
    assert counted.count() == docs.count() and counted.where("text is null").first().n_tokens == 0


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    by_source = {r.source: r for r in rows}
    assert sum(r.target for r in by_source.values()) == pytest.approx(sum(r.source_size for r in by_source.values()))
    for source, one in by_source.items():
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == one.source_size
        assert abs(sum(r.taken for r in own) - one.target) <= max(r["size"] for r in own)
        assert all(r.taken <= 3 * r["size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))


def test_water_fill_clamps_and_reshares(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    target = {r.source: r.target for r in mixing.water_fill(sources, 3).collect()}
    assert target == pytest.approx({"a": 30, "b": 120, "c": 60})


def test_best_fit_decreasing():
    rng = random.Random(2)
    sizes = [rng.randint(1, 1000) for _ in range(3000)]
    shards, count = packing.best_fit_decreasing(sizes, 1500)
    room, expected = [], []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        best = min((r, s) for s, r in enumerate([*room, 1500]) if r >= sizes[i])[1]
        if best == len(room):
            room.append(1500)
        room[best] -= sizes[i]
        expected.append((i, room[best]))
    assert count == len(room)
    loads = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    assert max(loads.values()) <= 1500 and sorted(1500 - x for x in loads.values()) == sorted(room)


@pytest.mark.parametrize("sizes", [[1000] + [1] * 4000, [1] * 4000 + [5000, 900, 1000], [7, 3], [50] * 16 + [1] * 100])
def test_large_groups_stand_alone_and_the_rest_is_even(sizes):
    shards, loads = packing.pack_evenly(sizes, 16), Counter({s: 0 for s in range(16)})
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    assert len(loads) == 16
    alone = {shards[i] for i, size in enumerate(sizes) if size > sum(sizes) / 16}
    others = [load for shard, load in loads.items() if shard not in alone]
    assert all(shards.count(s) == 1 for s in alone)
    assert len(sizes) < 16 or max(others) - min(others) <= 16


def test_shards_are_even_and_keep_copies_together(docs):
    rows = packing.shard_rows(docs, 4).collect()
    loads, slots, groups = Counter(), {}, {}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        loads[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        groups.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) <= 20
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (300, 6)) / 8
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, float("nan")] * 3), (902, [None] * 6)]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", topk.quantized(F.col("embedding"), 8).alias("vector"))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(table.where("id % 50 = 0"), table, 5).collect()}
    whole = np.floor(vectors * 8).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in order]
    assert len(found) == 30


def test_top_k_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    monkeypatch.setattr(topk, "VECTOR_ROWS", 20)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 3)
    vectors = np.random.default_rng(4).integers(-200, 70_000, (400, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>").repartition(6)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(table.where("id % 10 = 0"), table, 3).collect()}
    for q in range(0, 400, 10):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:3]
        assert [found[q, k + 1] for k in range(3)] == [(i, scores[i]) for i in order]
    assert len(found) == 120


def test_quality_measures_equal_brute_force(spark):
    texts = [*random_texts(60, 300, 4), "a b c a b c a b c", "x\nx\n \n\ny", "#1 & <b>", "", None, "one", "a b", "   \x0b"]
    rows = {r.i: r for r in quality.ledger(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert rows[i].word_chars == sum(map(len, words))
    counts = {r.rule: r for r in quality.ablations(spark.createDataFrame([(1,), (3,), (0,)], "failed int"), "base").collect()}
    assert (counts["few_words"].n_failed, counts["few_words"].n_only_this, counts["repeated_phrases"].n_only_this) == (2, 1, 0)


def test_parity_bitmaps_never_differ_in_more_places_than_the_sets():
    rng = np.random.default_rng(9)
    for size in (1, 5, 63, 64, 65, 700):
        grams = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
        for keep in range(0, size, max(1, size // 7)):
            x, y = grams[:size], grams[keep:keep + rng.integers(1, size + 1)]
            apart = len(np.setxor1d(x, y))
            assert jaccard.differing(jaccard.parity_bits(x), jaccard.parity_bits(y)) <= apart
    assert jaccard.differing(jaccard.parity_bits(grams[:700]), jaccard.parity_bits(grams[700:])) > 300


def test_near_duplicates_equal_brute_force(docs):
    sets, parent = {}, {}
    for r in docs.collect():
        words = (r.text or "").split()
        sets[r.doc_id] = set(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else {tuple(words)} - {()}
        parent[r.doc_id] = r.doc_id
    for _ in sets:
        links = 0
        for a, x in sets.items():
            for b, y in sets.items():
                if parent[a] < parent[b] and 100 * len(x & y) >= 75 * len(x | y) > 0:
                    parent[b] = parent[a]
                    links += 1
        if not links:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), parent[i]) for i, s in sets.items()}


def test_edited_copies_of_long_texts_equal_brute_force(spark):
    rng, rows = random.Random(10), []
    for text in random_texts(3, 400, 11):
        words = text.split()
        for _ in range(60):  # from hardly edited to quite different
            rows.append(" ".join(w if rng.random() > len(rows) % 20 / 150 else "new" + str(rng.randint(0, 99)) for w in words))
    sets = [set(shingle_sets([text])[0].tolist()) for text in rows]
    table = spark.createDataFrame(list(enumerate(rows)), "node long, gram string").repartition(6)  # names that the join uses too
    found = {r.node: r.component_id for r in jaccard.near_duplicates(table, text="gram", key="node").collect()}
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and 100 * len(x & y) >= 75 * len(x | y)]
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root)) > 5 and found == dict(enumerate(root))


def test_texts_with_one_phrase_in_common_are_not_compared(spark, monkeypatch):
    compared, compare = [], jaccard.perhaps_linked
    monkeypatch.setattr(jaccard, "perhaps_linked", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    # made-up texts: every three share five words in a row and nothing else
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(99)) + f" p{i // 3} q r s t") for i in range(300)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 300
    assert len(compared) == 2 and compared[-1] == 0  # the last pass compares all pairs that remain


def test_only_texts_of_wanted_sets_are_hashed_again(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of the few") for i in range(6)], "_id long, _text string")
    signed = jaccard.signatures(docs, "_text", 5, 75).select("_id", "_set.*").localCheckpoint()
    found = jaccard.texts_of(signed.where("_id < 2").select("node"), signed, docs, 5)
    assert {r._text for r in found.collect()} == {"text number 0 of the few", "text number 1 of the few"}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    same, other, third = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(1, same), (1, same), (2, same), (2, third), (None, other), (None, other), (None, None), (None, None)]
    kept = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, same), (2, third), (None, other), (None, None), (None, None)])


def test_toxicity_learns_from_text():
    texts = random_texts(200, 60, 5)
    labels = [i % 4 == 0 for i in range(200)]
    texts = [t + " blorgish grumpf blorgs" if bad else t for t, bad in zip(texts, labels, strict=True)]
    model = toxicity.fit(texts[:150], list(map(int, labels[:150])))
    assert [model.score(t) >= 0.5 for t in texts[150:]] == labels[150:]
    assert model.score("") == 0 and toxicity.fit([], []).score("x") == 0


@pytest.mark.parametrize("between, clean, bad", [(" ", "grumpelig", "grumpazzo"), (" ", "x" * 30 + "elig", "x" * 30 + "azzo"),
                                                 ("", "\u5c71\u5ddd\u6d77", "\u5c71\u706b\u7070")])
def test_toxicity_reads_words_to_their_end(between, clean, bad):
    rng = random.Random(7)  # the words are made up; toxic ones begin like ordinary ones
    letters = "\u4e00\u4e8c\u4e09\u56db\u4e94\u516d" if not between else ["ana", "bero", "cilu", "dota"]
    labels = [i % 4 == 0 for i in range(200)]
    texts = [between.join([*rng.choices(letters, k=rng.randint(5, 40)), bad if toxic else clean, *rng.choices(letters, k=9)])
             for toxic in labels]
    model = toxicity.fit(texts[:150], list(map(int, labels[:150])))
    assert [model.score(t) >= 0.5 for t in texts[150:]] == labels[150:]


def test_language_of_words_and_texts():
    rng = random.Random(6)
    words = {"aa": ["akka", "mokka", "takk", "okk"], "bb": ["lish", "shil", "shell", "lush"]}
    texts = [(" ".join(rng.choices(words[k], k=80)), k) for k in words for _ in range(20)]
    model = language.fit([t for t, _ in texts], [k for _, k in texts], rounds=40)
    assert [k for k, _ in model.identify(["takk mokka akka", "lush shell", "12 !", "", "漢字"])][:4] == ["aa", "bb", "und", "und"]
    found, _ = model.word_probabilities(["akka takk okk mokka shell lish lush shil"])
    assert found.argmax(axis=0 if len(found) == 2 else 1).tolist() == [0] * 4 + [1] * 4


@pytest.mark.parametrize("words", range(1, 7))
def test_word_probabilities_equal_full_enumeration(words):
    rng = np.random.default_rng(words)
    moves = np.exp(rng.normal(size=(3, 3)))
    scores = np.ones((8, 3, 2))
    scores[:words, :, 0], scores[:, :, 1] = rng.random((words, 3)), rng.random((8, 3))
    found, _ = language.forward_backward(scores, moves, np.array([words, 8]))
    expected = np.zeros((words, 3))
    for labels in itertools.product(range(3), repeat=words):
        weight = np.prod([scores[t, k, 0] for t, k in enumerate(labels)]) * np.prod([moves[a, b] for a, b in itertools.pairwise(labels)])
        expected[range(words), labels] += weight
    assert np.allclose(found[:words, :, 0], expected / expected.sum(axis=1, keepdims=True))


def test_main_text_without_site_furniture(spark):
    page = ('<html><head><title>t</title><script>a="<p>"</script></head><body class="has-sidebar"><header>Top</header><nav>Menu</nav>'
            '<div class="box">Join our club today</div><div class="story"><p>Story {0} &amp; <b>bo</b>ld<br>line {0}{0}'
            '<p>Second {0}</div><div id="comments">Reader {0}</div><form>Send</form></body></html>')
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(30)] + [(90, None, None), (91, "x", "plain &lt; text")]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7].text == "Story 7 & bold line 77 Second 7" and found[7].n_chars == len(found[7].text)
    assert found[90].text == "" and found[91].text == "plain < text"


@pytest.mark.parametrize("page, text", [
    ('<form id="aspnetForm"><div><p>Story</div></form>', "Story"),
    ('<div class="content has-sidebar"><p>Story</div>', "Story"),
    ('<div class="sidebar"><article><p>Story</article>More</div>', "Story"),
    ('<article><h2 id="search-algorithm">Search</h2><section id="social-history">Past</section></article>', "Search Past"),
    ('<article><p>Story</article><aside><article>Teaser</article></aside><div class="comments"><article>Reply</article></div>', "Story"),
    ('<form id="aspnetForm"><label>Find</label><input><article><p>Story</article></form>', "Story"),
    ('<div><p>Story</div><form action="/join"><label>Mail</label><div>Never miss a post</div><input></form>', "Story"),
    ('<article><p>Story</p><form><p>Rate it</p><label>Stars</label></form><p>End</article>', "Story End"),
    ('<article><pre>x = 1 <span class="comment"># one</span></pre></article>', "x = 1 # one"),
    ('<article class="has-comments"><div class="no-sidebar">Story</div></article>', "Story"),
    ('<article><p>Story</article><article class="comment-body"><p>Reply</article>', "Story"),
    *[(f"<article><p>Story</p><div {name}><p>Other</p></div><p>End</p></article>", "Story End") for name in (
        'class="comment"', 'class="commentlist"', 'class="comments-area"', 'class="user-comments"', 'class="ad-banner"',
        'id="cookie-bar"', 'id="comments"', 'class="ad_slot_3"')],
])
def test_articles_stay_without_what_is_not_theirs(page, text):
    assert main_text.article(page, set()) == text


def texts_of_pages(spark, pages):
    rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_small_sites_lose_their_notices(spark):
    page = '<div class="box">Join our club today</div><div class="story"><p>Story {0}</div>'
    sites = [("two.example", 2), ("eleven.example", 11), ("twelve.example", 12)]
    pages = [(host, page.format(f"{i} of {host}")) for host, n in sites for i in range(n)]
    assert texts_of_pages(spark, pages) == [f"Story {i} of {host}" for host, n in sites for i in range(n)]


@pytest.mark.parametrize("element", ["article", "div"])
def test_copies_do_not_make_text_furniture(spark, element):
    page = "<{0}><h1>Title {1}</h1><p>First {2}</p><p>Second {2}</p></{0}>"
    pages = [("a.example", page.format(element, i, max(i, 80))) for i in range(100)]
    assert texts_of_pages(spark, pages) == [f"Title {i} First {max(i, 80)} Second {max(i, 80)}" for i in range(100)]


def test_recurring_subheadings_stay_in_articles(spark):
    page = '<article><h2>Ingredients</h2><p>Flour {0}</p><div class="box"><p>Join our club</p></div></article>'
    assert texts_of_pages(spark, [("a.example", page.format(i)) for i in range(20)]) == [f"Ingredients Flour {i}" for i in range(20)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert os.environ["TOKENIZER_DIR"]
    for result in (mixing.mix_sources(empty), packing.shard_rows(empty), jaccard.near_duplicates(empty), quality.ledger(empty),
                   topk.top_k(spark.createDataFrame([], "id long, vector array<long>"), spark.createDataFrame([], "id long, vector array<long>"))):
        assert result.count() == 0
