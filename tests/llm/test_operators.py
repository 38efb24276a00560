"""Corpus operators against plain versions, on small made-up rows with odd ones among them."""

import collections
import hashlib
import os
import random
import re
import string
import tracemalloc
import zlib

import numpy as np
import pytest

from typoclock.llm import (
    credentials,
    decontamination,
    exact_copies,
    html_text,
    language_model,
    near_copies,
    packing,
    personal_data,
    quality,
    repeated_passages,
)

WORDS = [a + b for a in "ba ke li mo nu ra si to ve zu".split() for b in "ban kel lim mor nus rat sil tov".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts, clash=""):
    """Rows with ids from 0 and, if asked for, a further column of a clashing name."""
    if not clash:
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], f"doc_id long, text string, {clash} string")


def test_exact_copies(spark):
    texts = ["a  b", "a\tb", None, "", "a b ", prose(1, 30), prose(1, 30), "c"] + [f"only {k}" for k in range(200)]
    got = {r.doc_id: r for r in exact_copies.mark_copies(frame(spark, texts, "kept")).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for k, t in enumerate(plain):
        r = got[k]
        assert (r.keep_id, r.group_size, r.kept) == (plain.index(t), plain.count(t), plain.index(t) == k)
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert exact_copies.mark_copies(frame(spark, [])).count() == 0


def test_near_copies(spark):
    base = prose(2, 200).split()
    one, two = list(base), list(base)
    one[50], two[150] = "changed", "other"
    texts = [" ".join(base), " ".join(one), " ".join(two), " ".join(base[100:] + base[:100]), None, "", "...", "hi", "hi", prose(3, 200)]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(frame(spark, texts, "a")).collect()}
    # Swapping the halves keeps the words but not their order.
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert near_copies.near_copies(frame(spark, [])).count() == 0


def plain_similarity(a, b, size=5):
    """Common runs of words in order, as a share of all, by the textbook table of longest common subsequences."""
    x, y = ([tuple(w[k : k + size]) for k in range(len(w) - size + 1)] for w in (a.split(), b.split()))
    row = [0] * (len(y) + 1)
    for p in x:
        new = [0]
        for k, q in enumerate(y):
            new.append(row[k] + 1 if p == q else max(row[k + 1], new[-1]))
        row = new
    return row[-1] / (len(x) + len(y) - row[-1])


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for family in range(8):
        base = prose(100 + family, 120).split()
        for _ in range(5):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(text))
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if want[a] != want[b] and plain_similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == want


def test_near_copies_among_texts_with_one_template(spark):
    """Each pair of copies shares 254 of 304 words with every other text."""
    template, texts = [f"t{k}" for k in range(254)], []
    for pair in range(150):
        text = template + [f"own{pair}x{k}" for k in range(50)]
        copy = list(text)
        for k in range(5):
            copy[10 + 45 * k] = f"new{pair}x{k}"
        texts += [" ".join(text), " ".join(copy)]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert got == {k: k - k % 2 for k in range(len(texts))}


def test_leaders_lose_no_near_copies(spark):
    """After one level of leaders, too, all texts left in one bucket are compared."""
    template, texts = [f"t{k}" for k in range(254)], []
    for pair in range(300):
        text = template + [f"own{pair}x{k}" for k in range(50)]
        copy = list(text)
        for at in (30, 90, 150, 260, 280, 295):
            copy[at] = f"new{pair}x{at}"
        texts += [" ".join(text), " ".join(copy)]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(frame(spark, texts), levels=1).collect()}
    assert got == {k: k - k % 2 for k in range(len(texts))}


def test_near_copies_in_another_order(spark):
    """Texts with the leader's words in another order are not linked to it, but to each other."""
    words = prose(9, 200).split()
    texts = [" ".join(order[:at] + [f"new{at}"] + order[at + 1 :]) for order in (words, words[100:] + words[:100]) for at in range(5, 200, 10)]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert got == {k: k - k % 20 for k in range(len(texts))}


def test_connected_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(12)] + [(20, 21)], "a long, b long")
    assert {r.id: r.class_id for r in near_copies.connected(links).collect()} == {**{k: 0 for k in range(13)}, 20: 20, 21: 20}


def test_passages_are_removed_as_by_brute_force(spark):
    shared, size = prose(4, 60), 60
    texts = [shared, prose(5, 30) + shared[50:200] + prose(6, 9), "é" * 70, shared[:39], None, "", prose(7, 40), "ab" * 60]
    raw = [(t or "").encode() for t in texts]
    count = collections.Counter(b[k : k + size] for b in raw for k in range(len(b) - size + 1))
    want = {}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - size + 1):
            gone[at : at + size] |= count[b[at : at + size]] > 1
        want[k] = (len(b), int(gone.sum()), bytes(x for x, g in zip(b, gone) if not g))
    for hot in (1, 1000):  # with and without chunks
        left = repeated_passages.remove_repeats(frame(spark, texts, "start"), size=size, hot_segments=hot).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in left} == want


def test_sorted_suffixes_and_segments_agree_with_counting():
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(97, 99, n).astype(np.uint8)) for n in (300, 0, 5, 90)] + [b"x" * 60, b"abc" * 40]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    for size in (8, 13, 20):
        count = collections.Counter(t[k : k + size] for t in texts for k in range(len(t) - size + 1))
        want = [int(o) + k for o, t in zip(offsets, texts) for k in range(len(t) - size + 1) if count[t[k : k + size]] > 1]
        assert repeated_passages.repeated_starts(data, offsets, size).tolist() == want
        _, start, number, _, _ = repeated_passages.segments(data, offsets, size, 4)
        assert number.sum() == sum(max(0, len(t) - size + 1) for t in texts)


def test_credentials(spark):
    # Made-up values that only look like credentials.
    texts = ['é token = "' + "0123456789abcdef" * 2 + '" x', "secret: short", "AKIA" + "B" * 14, None, "", "q7Zx9Lm2Kp4Vt8Rw1Ns6Yd3 " + prose(8, 20)]
    docs = frame(spark, texts, "secrets")
    ratios = credentials.train_markov(spark.createDataFrame(
        [("".join(random.Random(k).choices(string.ascii_letters + string.digits, k=30)), True) for k in range(2000)] + [(w, False) for w in WORDS],
        "value string, is_random boolean"))
    found = credentials.find_secrets(docs, ratios)
    rows = {r.doc_id: [(credentials.KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert rows[0] == [("assign", 2, 43), ("hex", 11, 43)]
    assert rows[1] == rows[3] == rows[4] == []
    assert rows[2] == [("access", 0, 18)]
    assert rows[5] == [("random", 0, 23)]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["ü mail a.b@mail.example.com now", "ip 10.0.0.300 and 10.0.0.30", "card 4111 1111 1111 1111.", "call +1 (017) 555-7713 x", None, "", prose(9, 30)]
    docs = frame(spark, texts * 5, "found")
    model = personal_data.fit_chains(personal_data.labelled_chains(docs))
    rows = {r.doc_id: [(personal_data.KINDS[s.kind], texts[r.doc_id % 7][s.start : s.end]) for s in r.found] for r in personal_data.find_personal_data(docs, model).collect()}
    assert rows[0] == [("email", "a.b@mail.example.com")] and rows[1] == [("ip", "10.0.0.30")]
    assert rows[2] == [("card", "4111 1111 1111 1111")] and rows[3] == [("phone", "+1 (017) 555-7713")]
    assert rows[4] == rows[5] == rows[6] == []
    assert personal_data.fit_chains(personal_data.labelled_chains(frame(spark, []))).decode([[[1, 2, 3, 4]]])[0].tolist() == [0]


def test_features_see_the_end_of_a_long_word():
    # Made-up addresses.
    found = []
    for end in ("4111-1111", "7@x"):
        word = f"https://example.com/{'page/' * 20}{end}"
        found.append(personal_data.features(word, personal_data.chains(word)[0]))
    assert found[0] != found[1]


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(5)
    n = len(personal_data.LABELS)
    model = personal_data.ChainModel(rng.normal(size=(personal_data.SHAPES, n)), rng.normal(size=(n, n)))
    rows = [[rng.integers(0, 50, 4).tolist() for _ in range(length)] for length in (3, 1, 2, 3)]
    for row, got in zip(rows, model.decode(rows)):
        score = lambda path: sum(model.emit[f, y].sum() for f, y in zip(row, path)) + sum(model.step[a, b] for a, b in zip(path, path[1:]))
        paths = np.array(np.meshgrid(*[range(n)] * len(row))).reshape(len(row), -1).T
        assert max(paths.tolist(), key=score) == got.tolist()


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [prose(k, 40 * k) for k in range(12)] + [None, "", "It's DON'T... ΟΔΟΣ. (é) x--y\n\nZ", prose(50, 3000)]
    # A symbol or mark before the punctuation belongs to it.
    texts += ["5€.", "wow🙂!", "brand™,", "20°.", "की,", "\u0958.", "\u0130.", "e\u0301.", "... €, a.€. ²."]
    pieces = packing.pack(frame(spark, texts, "ids")).collect()
    back, rows = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        back[p.doc_id].append((p.start, bytes(p.ids)))
        rows[p.sequence_id].append((p.offset, p.length))
    for k, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        assert zlib.crc32(b"".join(b for _, b in sorted(back[k]))) == zlib.crc32(ids.tobytes())
    for parts in rows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_benchmark_leaks_survive_reordering(spark):
    items = [prose(60, 40), prose(61, 40), None, "too short"]
    first, second = items[0].split()[:20], items[0].split()[20:]
    texts = [" ".join([prose(62, 50), *second, "between", *first]), items[1].upper() + "!", prose(63, 90), None, "", items[0][:60]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block_bytes in (10, 1_000_000):
        got = decontamination.contaminated(frame(spark, texts, "item_id"), benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id, r.covered_words, r.tiles) for r in got) == [(0, 0, 40, 2), (1, 1, 40, 1)]


def test_tiles_do_not_overlap_and_are_longest_first():
    words = lambda text: np.array([ord(c) for c in text], np.uint64)
    assert decontamination.tile(words("xxabcdefgyyhijklmzz"), words("hijklmabcdefg"), 3) == [(2, 6, 7), (11, 0, 6)]
    assert decontamination.tile(words("abcabc"), words("abc"), 3) == [(0, 0, 3)]


def test_quality_on_unseen_rows(spark):
    good, bad = [prose(k, 60) for k in range(150)], [" ".join(w.upper() + "!!" for w in prose(k, 60).split()) for k in range(150)]
    docs = frame(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""], "score")
    labels = spark.createDataFrame([(k, (k + 1) % 2) for k in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[k] > 0.5) == (k % 2 == 0) for k in range(200, 300))
    assert scores[300] == scores[301] and 0 <= scores[300] <= 1
    untrained = quality.fit_quality(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_language_models_prefer_their_own_words(spark):
    texts = [prose(k, 80) for k in range(30)] + [prose(k, 80)[::-1] for k in range(30)] + [None, ""]
    docs = frame(spark, texts, "n_words")
    models = language_model.fit_models(docs.selectExpr("text", "doc_id < 20 as is_target"))
    rows = {r.doc_id: r for r in language_model.score_documents(docs, models).collect()}
    assert max(rows[k].loss_difference for k in range(20, 30)) < min(rows[k].loss_difference for k in range(30, 60))
    assert (rows[60].n_words, rows[61].target_loss) == (0, 0.0)


def test_distinct_entries_need_less_memory_than_all_occurrences():
    occurrences = np.arange(100_000, dtype=np.uint64) % np.uint64(1000)
    slices = [(occurrences, occurrences, None)] * 30
    tracemalloc.start()
    distinct = language_model._distinct(slices)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert distinct.tolist() == list(range(1000))
    assert peak < 30 * 2 * occurrences.nbytes / 4


def test_losses_are_those_of_models_without_the_document(spark):
    rng = random.Random(7)
    texts = [[f"w{int(rng.expovariate(0.001))}" for _ in range(2_000)] for _ in range(20)]
    new = texts[0][:50] + ["never"] + texts[7][:50]
    rows = [(k, " ".join(t), k < 5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (20, " ".join(new), None)], "doc_id long, text string, is_target boolean")
    models = language_model.fit_models(docs.where("doc_id < 20"))
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in language_model.score_documents(docs, models, target_col="is_target").collect()}
    distinct = len({w for t in texts for w in t})
    pairs = lambda t: list(zip(t, t[1:]))
    once = {x for count in (collections.Counter(w for t in texts for w in t), collections.Counter(p for t in texts for p in pairs(t))) for x, n in count.items() if n == 1}
    for k, text in enumerate([*texts, new]):
        used = [[t for j, t in enumerate(texts[:end]) if j != k] for end in (5, 20)]
        size = sum(map(len, used[0]))
        for model, part in enumerate(used):
            word, pair = (collections.Counter(x for t in part for x in split(t) if x not in once) for split in (list, pairs))
            scale = size / sum(map(len, part))

            def probability(before, w):
                seen = word[before] * scale
                weight = 0.5 * seen / (seen + 5)
                return weight * min(pair[before, w] * scale / max(seen, 1), 1) + (1 - weight) * (word[w] * scale + 0.01) / (size + 0.01 * (distinct + 1))

            assert got[k][model] == pytest.approx(-sum(np.log(probability(a, b)) for a, b in zip([None, *text], text)) / len(text), rel=1e-9)


def test_target_texts_score_like_others_of_their_kind(spark):
    texts = [prose(k, 60) for k in range(80)] + [prose(k, 60)[::-1] for k in range(80)]
    docs = frame(spark, texts).selectExpr("*", "doc_id < 40 as is_target")
    rows = language_model.score_documents(docs, language_model.fit_models(docs), target_col="is_target").collect()
    used, unused, other = (np.mean([r.loss_difference for r in rows if a <= r.doc_id < b]) for a, b in ((0, 40), (40, 80), (80, 160)))
    assert abs(used - unused) < 0.05 * (other - unused)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""),
    ("<nav><a href='/'>Home</a></nav><article><h1>T &amp; t</h1><p>One,  two, three\nand some more words here.<p>Second <b>part</b>, long enough to count.</article><div class='comments'><p>Nice article, thanks, really a good one.</p></div><footer>x</footer>",
     "T & t\nOne, two, three and some more words here.\nSecond part, long enough to count."),
    ("<div id=side class='sidebar'><p>Buy this, now, it is cheap and very good.</p></div><div><p>Real text, with commas, that goes on for a while.</p><p>More of it, also long, so that it scores.</p></div><script>var a='<p>no</p>'</script>",
     "Real text, with commas, that goes on for a while.\nMore of it, also long, so that it scores."),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("start, end", [
    ("<div class='content-sidebar-wrap'><article>", "</article></div>"), ("<article><div class='has-sidebar'>", "</div></article>"),
    ("<div id='page' class='no-comments'>", "</div>"), ("<form action='./page.aspx'><div>", "</div></form>"),
])
def test_elements_around_the_whole_article_stay(start, end):
    article = "<p>Real text, with commas, that goes on for a while.</p><p>More of it, also long, so that it scores.</p>"
    page = f"{start}{article}<div class='sidebar'><p>Buy this, now, it is cheap and very good.</p></div>{end}<div class='comments'><article><p>Nice, thanks.</p></article></div>"
    assert html_text.main_text(page) == "Real text, with commas, that goes on for a while.\nMore of it, also long, so that it scores."


@pytest.mark.parametrize("start, end", [("<section>", "</section>"), ("<section><div>", "</div></section>"), ("<section><h2>Part</h2><div>", "</div></section>")])
def test_short_parts_of_an_article_stay(start, end):
    long = "<p>Real text, with commas, that goes on, and on, for a while.</p>" * 10
    short = "<p>One paragraph only.</p>"
    rest = "<ul><li>first</li><li>second</li></ul><table><tr><td>cell</td></tr></table><h4>Last</h4>loose end"
    page = f"<body><div>{start}{long}{end}{start}{short}{end}{rest}<div><a href='/'>Other pages of this site</a></div></div></body>"
    lines = html_text.main_text(page).split("\n")
    assert [x for x in lines if x != "Part"][10:] == ["One paragraph only.", "first", "second", "cell", "Last", "loose end"]
