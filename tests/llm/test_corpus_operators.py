"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import os
import random
import time
import re
import string

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs, decontamination, languages, pages, shingle_join, substrings, suffix_tree, toxicity, url_rules, vector_search
from tillroll.llm.jobs import SITE_RULES, read_codec

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts of random words with copies, near copies, shared passages and odd rows, and a column named row."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 250))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    for at in range(25):
        old = texts[at].split(" ")
        for _ in range(at % 4):
            old[draw.randrange(len(old))] = "Changed"
        texts.append("\n".join(old))
        texts.append(f"{' '.join(draw.choices(vocabulary, k=30))}\t{passage}  {' '.join(draw.choices(vocabulary, k=9))} ")
    texts += [None, "", " \n\t", "one", "One", "a b c", "la " * 300, "x" * 5000, "word joined by other spaces"]
    rows = [(at, text, "x", at) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, hash int").repartition(3), dict(enumerate(texts))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_similar_groups_equal_brute_force(corpus, size, percent):
    documents, texts = corpus
    sets = {}
    for key, text in texts.items():
        words = words_of((text or "").translate(LOWER))
        sets[key] = {tuple(words[at : at + size]) for at in range(max(len(words) - size + 1, 1))} if words else set()
    root = {key: key for key in sets}
    for one in sets:
        for two in range(one):
            if sets[one] and 100 * len(sets[one] & sets[two]) >= percent * len(sets[one] | sets[two]):
                low, high = sorted((root[one], root[two]))
                root = {key: low if value == high else value for key, value in root.items()}
    found = shingle_join.group_similar(documents, size=size, percent=percent).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {key: (len(sets[key]), root[key]) for key in sets}


def test_repeated_windows_equal_brute_force(corpus):
    documents, texts = corpus
    seen, want = set(), {}
    for key, text in texts.items():
        words = words_of(text)
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        want[key] = [word for at, word in enumerate(words) if at not in gone], len(words), len(gone)
    cleaned = substrings.remove_repeats(documents)
    assert cleaned.columns == ["doc_id", "text", "row", "hash", "n_words", "n_removed", "factors"]
    found = cleaned.collect()
    assert {x.doc_id: (words_of(x.text), x.n_words, x.n_removed) for x in found} == want
    for row in found:
        for factor in row.factors:
            own, source = words_of(texts[row.doc_id]), words_of(texts[factor.source_id])
            assert own[factor.start :][: factor.words] == source[factor.source_start :][: factor.words]


def test_tokens_equal_the_reference_encoder_and_decode(corpus):
    documents, texts = corpus
    codec = read_codec()
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    found = byte_pairs.decode_tokens(byte_pairs.encode_texts(documents, codec), codec).collect()
    assert sorted(found) == sorted(byte_pairs.encode_texts(documents, codec, decode=True).collect())
    assert all(x.tokens == known.encode_ordinary(x.text or "") and bytes(x.decoded).decode() == (x.text or "") for x in found)
    assert len(found) == len(texts)


def test_best_products_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [(at, [float(x) for x in draw.integers(-2, 3, 6) / 8]) for at in range(150)]
    vectors += [(150, None), (151, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (152, [float("nan")] * 6), (153, [float("inf")] * 6), (None, [0.0] * 6)]
    rows = vector_search.quantize_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    found = vector_search.top_inner_products(rows.where("id % 10 = 0"), rows, k=7, shards=3).collect()
    cells = {key: np.floor(64 * np.array(vector)).astype(int) for key, vector in vectors[:150]}
    want = set()
    for query in range(0, 150, 10):
        best = sorted((-int(cells[query] @ other), key) for key, other in cells.items() if key != query)[:7]
        want |= {(query, rank, key, -score) for rank, (score, key) in enumerate(best, 1)}
    assert {tuple(x) for x in found} == want


def test_vectors_without_components_and_repeated_ids(spark):
    vectors = spark.createDataFrame([(1, []), (2, []), (3, [1.0]), (4, [2.0]), (4, [2.0])], "vec_id long, embedding array<float>")
    rows = vector_search.quantize_vectors(vectors)
    found = vector_search.top_inner_products(rows.where("id < 4"), rows, k=3, shards=2).collect()
    assert sorted(tuple(x) for x in found) == [(1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 4, 8192), (3, 2, 4, 8192)]
    assert vector_search.top_inner_products(rows, rows.limit(0)).count() == 0


def test_scores_of_an_item_do_not_depend_on_its_block(spark):
    words = [f"w{at}" for at in range(40)]
    draw = random.Random(4)
    asked = [(at, " ".join(draw.choices(words, k=12)) + f" only{at} word{at}") for at in range(60)]
    items = spark.createDataFrame(asked, "item_id long, text string")
    texts = spark.createDataFrame([(at, " ".join(text.split()[2:])) for at, text in asked], "doc_id long, text string")
    found = [sorted(tuple(x) for x in decontamination.find_contamination(texts, items, threshold=limit, overlap=0.3, block_items=size).collect()) for limit in (0.5, 0.2) for size in (100, 7)]
    rounded = [[(*x[:2], round(x[2], 9), *x[3:]) for x in rows] for rows in found]
    assert rounded[0] == rounded[1] and rounded[2] == rounded[3] and len(rounded[2]) >= len(rounded[0]) > 0


def test_benchmark_items_are_found_whatever_surrounds_them(spark, corpus):
    documents, texts = corpus
    items = spark.createDataFrame([(1, "Which of the old towers leans, and why did its builders stop at the third floor for years?"), (2, None), (3, "")], "item_id long, text string")
    leak = items.first().text
    more = spark.createDataFrame([(900, f"{texts[0]} {leak.upper()} {texts[1]}"), (901, leak), (902, " ".join(leak.split()[:8])), (903, None)], "doc_id long, text string")
    found = decontamination.find_contamination(documents.select("doc_id", "text").unionByName(more), items)
    assert sorted((x.doc_id, x.item_id) for x in found.collect()) == [(900, 1), (901, 1)]
    assert decontamination.find_contamination(more, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    names = [[f"{letter}{at}" for at in range(size)] for size, letter in enumerate("abcdefghijkl", 1)]
    items = spark.createDataFrame([(len(x), " ".join(x)) for x in names], "item_id long, text string")
    documents = spark.createDataFrame([(len(x), f"some words {' '.join(x)} and more") for x in names] + [(90, "b1 b0 some words c2 c1 c0")], "doc_id long, text string")
    found = decontamination.find_contamination(documents, items).collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [(size, size) for size in range(1, 13)]
    asked = spark.createDataFrame([(1, "Who leans there now", "Pisa"), (2, "Who sleeps there now", "Old Tom")], "item_id long, text string, answer string")
    texts = spark.createDataFrame([(1, "who leans there now? Pisa!"), (2, "Who sleeps there now: old Tom."), (3, "Who sleeps there now: Tom, old")], "doc_id long, text string")
    found = decontamination.find_contamination(texts, asked, answer="answer").collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [(1, 1), (2, 2)]


def test_text_scores_prefer_familiar_texts(spark, corpus):
    documents, texts = corpus
    scores = suffix_tree.score_texts(documents, F.col("doc_id") % 5 != 0)
    found = {x.doc_id: x for x in scores.collect()}
    training = [words_of((text or "").translate(LOWER)) + [" "] for key, text in texts.items() if key % 5]
    counts = {}
    for word in (word for text in training for word in text):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for key, text in texts.items():
        words = words_of((text or "").translate(LOWER)) + [" "]
        base = sum(np.log10((counts.get(word, 0) + 1) / (total + len(counts) + 1)) for word in words)
        row = found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in counts for word in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_next_symbol_chances_sum_to_one(spark, corpus):
    symbols = [x for x in range(256) if not (65 <= x <= 90 or x in (9, 11, 12, 13))]
    counts = {}
    for text in corpus[1].values():
        data = b"\n" * 5 + " ".join(words_of((text or "").translate(LOWER))).encode() + b"\n"
        for at in range(5, len(data)):
            key = int.from_bytes(data[at - 5 : at + 1], "big")
            counts[key] = counts.get(key, 0) + 1
    contexts = sorted({key >> 8 for key in counts}, key=lambda x: (-sum(counts.get(x << 8 | s, 0) for s in symbols), x))[:300]
    seen = {**{context << 8 | symbol: 0 for context in contexts for symbol in symbols}, **counts}
    chances = suffix_tree.run_chances(spark.createDataFrame([(key, n, n) for key, n in seen.items()], "key long, n long, uses long"))
    sums = {context: 0.0 for context in contexts}
    for row in chances.collect():
        if row.key >> 8 in sums:
            sums[row.key >> 8] += 10.0**row.chance
    assert np.allclose(list(sums.values()), 1, atol=1e-4)


def test_contexts_stay_known_in_a_large_corpus(spark):
    filler = spark.range(400).select(F.expr("repeat('la ', 10000)").alias("text"))
    phrase = spark.range(40).select(F.lit("qxjzkvwy").alias("text"))
    documents = filler.union(phrase).select(F.lit(0).alias("doc_id"), "text").union(spark.createDataFrame([(1, "qxjzkvwy")], "doc_id int, text string"))
    found = suffix_tree.score_texts(documents, F.col("doc_id") == 0).where("doc_id = 1").first()
    assert found.score > -8


def test_letters_of_a_less_common_script_are_told_apart(spark):
    latin = [(0, string.ascii_lowercase + string.digits + string.punctuation)] * 50
    documents = spark.createDataFrame([*latin, (0, "ααα " * 10), (0, "ω"), (1, "ααα"), (2, "ωωω")], "doc_id int, text string")
    found = {x.doc_id: x.score for x in suffix_tree.score_texts(documents, F.col("doc_id") == 0).where("doc_id > 0").collect()}
    assert found[1] > found[2] + 1


def page(body):
    return f"<!doctype html><html><head><title>No</title><script>x='</p>'</script></head><body>{body}</body></html>"


def test_main_text_of_articles_and_of_pages_from_one_template(spark):
    frame = "<nav><a href=/>Home</a></nav><div class='cookie notice'>We use cookies</div>{}<footer>&copy; us</footer>"
    story = "<article><h1>A &amp; B</h1><p>First  line<p>Second <b>li</b>ne<section id='comments'><p>Nice!</p></section></article>"
    plain = "<div>Daily paper</div><p>{}</p><div>Call us</div>"
    rows = [(1, "http://a.b/x", page(frame.format(story))), (2, "http://c.d/1", page(plain.format("Rain today"))),
            (3, "http://c.d/2", page(plain.format("Sun today"))), (4, None, None), (5, "no url", "")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ranges=1).collect()
    assert {x.page_id: x.text for x in found} == {1: "A & B\nFirst line\nSecond line", 2: "Rain today", 3: "Sun today", 4: "", 5: ""}
    assert all(x.n_chars == len(x.text) for x in found)


def test_copies_of_a_page_keep_their_text(spark):
    plain = page("<div>Daily paper</div><p>{}</p><div>Call us</div>")
    urls = ["http://c.d/1", "https://c.d/1", "http://c.d/1?ref=x", "http://c.d/1#top", "http://c.d/1"]
    rows = [(at, url, plain.replace("{}", "Rain today")) for at, url in enumerate(urls)] + [(4, "http://c.d/1", plain.replace("{}", "Rain today")), (9, "http://c.d/2", plain.replace("{}", "Sun today"))]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ranges=1).collect()
    assert sorted((x.page_id, x.url, x.text) for x in found) == sorted((at, url, "Sun today" if at == 9 else "Rain today") for at, url, _ in rows)


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(6)
    for _ in range(400):
        one, two = ([draw.choice("abcd") for _ in range(draw.randint(0, 14))] for _ in range(2))
        table = [[0] * (len(two) + 1)]
        for left in one:
            row = [0]
            for at, right in enumerate(two):
                row.append(table[-1][at] + 1 if left == right else max(table[-1][at + 1], row[-1]))
            table.append(row)
        places = pages.shared_lines(one, two)
        rest = iter(two)
        assert len(places) == table[-1][-1] and all(one[at] in rest for at in sorted(places))


def test_a_line_that_comes_very_often_and_an_open_tag_take_no_time():
    begin = time.monotonic()
    assert len(pages.shared_lines(["same"] * 20_000, ["same"] * 19_999 + ["other"])) == 19_999
    assert pages.page_lines("<a " * 3_000)
    assert time.monotonic() - begin < 20


def test_an_article_keeps_its_own_headline():
    lines = pages.page_lines("<header>Site</header><article><header><h1>Title</h1></header><p>Body</p><footer>By</footer></article>")
    assert pages.main_text(lines, []) == "Title\nBody"


def test_scripts_do_not_swallow_the_text_after_them():
    codes = ["for(i=0;i<n;i++){x()}", "if(a<b)s='<!--'", "s='</p>'; // don't", "a<b&&c"]
    for name in ("script", "STYLE"):
        for code in codes:
            for html in (f"<p>One<{name}>{code}</{name}><p>Two", f"<p>One<svg><{name}>{code}</{name}></svg><p>Two's"):
                assert [x.text[:3] for x in pages.page_lines(html)] == ["One", "Two"]
    assert [x.text for x in pages.page_lines("<p>One<script>i<n;i++")] == ["One"]


def test_url_rules_and_mined_rules(spark):
    urls = ["http://X.Net/a?b", "http://www.example.net/en/1", "https://example.com/de/", "ftp://a.org/fr/#x", "http://inet/a", "//x", None, "http://x.net?/"]
    rows = spark.createDataFrame([(at, url, "kept") for at, url in enumerate(urls)], "page_id long, url string, tokens string")
    found = {x.page_id: x for x in url_rules.judge_urls(rows, SITE_RULES).collect()}
    assert [found[at].rule for at in range(8)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert (found[0].host, found[0].path, found[0].tokens, found[6].host) == ("x.net", "/a", "kept", "")
    many = spark.createDataFrame([(f"http://pills{at}-shop.{zone}/buy/{at}",) for at in range(40) for zone in ("net", "com")][:79], "url string")
    rules = url_rules.mine_rules(many.select(F.array(F.lit("shop"), F.when(F.col("url").contains(".net"), "n").otherwise("c")).alias("tokens"), F.when(F.col("url").contains(".net"), "block").alias("verdict")))
    assert [(x.tokens, x.verdict) for x in rules] == [(("n",), "block")]


def test_mined_rules_judge_urls_without_a_stated_rule(spark):
    urls = [f"http://{word}{at}.{zone}/{word}/{at}" for at in range(20) for word, zone in (("pills", "net"), ("pills", "info"), ("news", "org"), ("news", "info"))]
    stated = [url_rules.StatedRule("block", "net", "/"), url_rules.StatedRule("allow", "org", "/")]
    found = url_rules.judge_urls(spark.createDataFrame([(x,) for x in [*urls, "http://inet/a"]], "url string"), stated, otherwise="unknown").collect()
    assert {(x.path.split("/")[1], x.rule, x.verdict) for x in found} == {
        ("pills", "net/", "block"), ("pills", None, "block"), ("news", "org/", "allow"), ("news", None, "allow"), ("a", None, "unknown")}


def test_folder_words_that_always_come_together_are_mined_as_one(spark):
    fixed = "/".join(f"word{chr(97 + at)}" for at in range(24))
    urls = [(f"http://h{at}.{zone}/{fixed}/{kind}",) for at in range(15) for zone, kind in (("net", "pills"), ("org", "news"), ("info", "pills"))]
    stated = [url_rules.StatedRule("block", "net", "/"), url_rules.StatedRule("allow", "org", "/")]
    found = url_rules.judge_urls(spark.createDataFrame(urls, "url string"), stated, otherwise="unknown")
    assert {x.verdict for x in found.where("host like '%.info'").collect()} == {"block"}


def test_languages_of_unseen_texts(spark):
    draw = random.Random(2)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["esch", "ung", "ver"], "cc": ["ção", "lho", "nde"]}
    rows = [(at, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(12)), lang) for at, lang in enumerate(["aa", "bb", "cc"] * 100)]
    rows += [(900, None, "aa"), (901, "12 34 !", None), (902, "", "bb")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(documents, F.col("doc_id") % 4 != 2)
    found = {x.doc_id: x for x in languages.identify_languages(documents, model).collect()}
    assert np.mean([found[at].lang_pred == found[at].lang for at in range(2, 300, 4)]) > 0.97
    assert all((found[at].lang_pred, found[at].lang_accepted) == ("und", False) for at in (900, 901, 902))
    nothing = languages.fit_languages(documents, F.lit(False))
    assert {x.lang_pred for x in languages.identify_languages(documents, nothing).collect()} == {"und"}


def test_group_mentions_do_not_make_a_text_toxic(spark):
    draw = random.Random(4)
    neutral = ["tree", "river", "music", "bread", "street", "window", "garden", "train"]
    rows = []
    for at in range(600):
        toxic = at % 3 == 0
        group = "muslims" if draw.random() < (0.8 if toxic else 0.1) else "christians"
        rows.append((at, " ".join([*draw.choices(neutral, k=8), group, *(["vermin"] if toxic and at % 4 else [])]), int(toxic)))
    labelled = spark.createDataFrame([*rows, (600, None, 1), (601, "x", None), (None, "y", 1)], "doc_id long, text string, toxic int")
    tests = spark.createDataFrame([("tree muslims river",), ("tree christians river",), ("vermin tree",), (None,)], "text string")

    def scores(fairness):
        model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"), F.lit(True), fairness=fairness)
        return [x.toxicity for x in toxicity.score_toxicity(tests, model).collect()]

    biased, fair = scores(0.0), scores(20.0)
    assert abs(fair[0] - fair[1]) < 0.2 * abs(biased[0] - biased[1])
    assert fair[2] > 0.5 > fair[1] and len(fair) == 4


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    codec = read_codec()
    results = [shingle_join.group_similar(empty), substrings.remove_repeats(empty), byte_pairs.encode_texts(empty, codec), suffix_tree.score_texts(empty, F.lit(True)),
               languages.identify_languages(empty, languages.fit_languages(empty, F.lit(True))), toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, empty, F.lit(True))),
               url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), SITE_RULES), pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [x.count() for x in results] == [0] * 8
    assert os.environ["TOKENIZER_DIR"]


def test_short_texts_that_share_a_phrase_lose_no_link(spark, monkeypatch):
    """Thousands of short texts repeat one phrase and differ otherwise, but for pairs that must be found."""
    monkeypatch.setattr(shingle_join, "_CROWD", 10)
    draw = random.Random(12)
    phrase = "all of these made up texts have this phrase in common"
    texts = [f"{' '.join(str(draw.random()) for _ in range(draw.randint(3, 20)))} {phrase}" for _ in range(3000)]
    pairs = [(at, 3000 + at // 7) for at in range(0, 3000, 7)]
    texts += [texts[at] + " end" for at, _ in pairs]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x.component_id for x in shingle_join.group_similar(documents, size=2, percent=85).collect()}
    assert found == {**{at: at for at in range(3000)}, **{copy: at for at, copy in pairs}}
