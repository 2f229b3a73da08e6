"""Operators on texts against brute force, exact round trips and held-out labels.

All texts here are made up for the test.
"""

import hashlib
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skewer.llm import (boosted_trees, byte_pairs, byte_repeats, jobs, mixing, near_duplicates,
                        page_text, quality, repeats, shards, top_k, toxicity, word_repeats)
from skewer.llm.ship import ship_package
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def documents(spark, texts, schema=DOCS):
    """Documents 0, 1, ... with clashing extra columns."""
    rows = [(i, text, "en", "s" if i % 3 else None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit("x") for name in ("kept", "size", "words", "group", "n", "spans", "shard")})


def odd_texts(seed=5, n=60):
    """Copies, near copies, shared passages, and empty, null, blank and very long texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    prose = lambda size: " ".join(rng.choices(vocabulary, k=size))
    passage, texts = prose(70), [None, "", " \n\t ", "one", "one two", "One Two", "ab" * 300, "the " * 400]
    for i in range(n):
        text = prose(rng.choice((3, 60, 130, 400)))
        texts += [text, text.upper()] if i % 9 == 0 else [text]
        if i % 5 == 0:
            words = text.split()
            words[len(words) // 2] = "edited"
            texts.append(" ".join(words))
        if i % 6 == 0:
            texts.append(f"{prose(20)}\n{passage}\n{text[:40]}")
    return [*texts, prose(30_000), texts[-1]]


def test_encoding_joined_from_small_leaves_equals_the_library():
    codec = byte_pairs.Codec(byte_pairs.read_ranks(), leaf_chars=20)
    rng = random.Random(1)
    pieces = ["a", "é", " ", "  ", "\n", "'s", "'", "12", "%", "日本", "😀", " the", "ll"]
    for _ in range(2000):
        text = "".join(rng.choices(rng.sample(pieces, rng.randint(1, 6)), k=rng.randint(0, 150)))
        ids = codec.encode(text)
        assert ids.tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_survive_the_round_trip(spark):
    texts = odd_texts()
    rows = byte_pairs.encode_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in rows)


def sets_of(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [(text or "").translate(lower).encode().split() for text in texts]
    return [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]


@pytest.mark.parametrize("group_texts,deals,percent", [
    (4000, 12, 85), (12, 12, 85), (16, 1, 85), (4000, 12, 80)])
def test_near_duplicate_classes_equal_brute_force(spark, monkeypatch, group_texts, deals, percent):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", group_texts)
    monkeypatch.setattr(near_duplicates, "DEALS", deals)
    texts = odd_texts()
    base = texts[8].split() + [f"x{i}" for i in range(200)]
    for i in range(40):  # a group of near copies that is larger than the small limit
        texts.append(" ".join([*base[:i * 4], f"new{i}", *base[i * 4 + 1:]]))
        # like many of the above, linked with few of them
        texts.append(" ".join([*base[:i * 3], *(f"y{i // 2}-{k}" for k in range(12)), *base[i * 3 + 12:]]))
    sets = sets_of(texts)
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = near_duplicates.group_near_duplicates(documents(spark, texts), percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), label[i], label[i] == i) for i in range(len(texts))]


def test_groups_of_long_texts_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 100)
    words = [f"word{i}" for i in range(5_000)]
    texts = [" ".join([*words[:i * 100], "new", *words[i * 100 + 1:]]) for i in range(40)]
    sizes, links = [], near_duplicates._links

    def watched(docs, groups, percent):
        sizes.extend(r.n for r in docs.join(groups, "doc_id").groupBy(groups["group"]).agg(
            F.sum(F.length("text")).alias("n")).collect())
        return links(docs, groups, percent)

    monkeypatch.setattr(near_duplicates, "_links", watched)
    docs = documents(spark, texts).drop("group")
    rows = near_duplicates.group_near_duplicates(docs).collect()
    assert {r.component_id for r in rows} == {0}
    assert max(sizes) < sum(map(len, texts)) / 2


def test_long_texts_are_compared_in_little_memory():
    words = [f"w{i}" for i in range(150_000)]
    texts = [" ".join([*words[:i], "new", *words[i + 1:]]).encode() for i in range(12)]
    tracemalloc.start()
    assert not near_duplicates.links_within(texts, 85).any()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * sum(map(len, texts))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for shared in (300, 800, 950):
        a, b = pool[:1000], np.concatenate((pool[:shared], pool[1000:2000 - shared]))
        one, two = near_duplicates.signatures(np.concatenate((a, b)), np.array([0, 1000, 2000]))
        assert abs((one == two).mean() - shared / (2000 - shared)) < 0.12


@pytest.mark.parametrize("gathered", [1000, 1])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GATHERED", gathered)
    texts, seen = odd_texts(), set()
    rows = {r.doc_id: r for r in byte_repeats.remove_repeats(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(x for x, mark in zip(data, gone) if not mark)
        runs = len(bytes(gone).replace(b"\0", b" ").split())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (
            len(data), sum(gone), runs, kept)


@pytest.mark.parametrize("gathered", [1000, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GATHERED", gathered)
    texts, first = odd_texts(), {}
    rows = {r.doc_id: r for r in word_repeats.passage_digests(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                gone[at:at + 50] = [True] * 50
        kept = b" ".join(word for word, mark in zip(words, gone) if not mark)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == (
            len(words), sum(gone), hashlib.sha256(kept).hexdigest())


def test_phrases_around_a_common_line_are_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GATHERED", 20)
    line, rng = "this one line stands in each of the documents, whatever else they say", random.Random(2)
    noise = lambda: "".join(rng.choices("abcdefghij ", k=150))
    docs = documents(spark, [f"{noise()}{line}{noise()}" for _ in range(60)])
    unit = repeats.Unit(100, 37, words=False, across=False)

    def resolve(rows):
        assert max(Counter(row["anchor"] for row in rows).values()) <= 20
        return []

    assert repeats.covered_spans(docs, unit, resolve).count() == 0


def test_automaton_gives_matching_statistics():
    automaton = word_repeats.SuffixAutomaton()
    automaton.add(list("abcbc"))
    automaton.add(list("xbca"))
    assert list(automaton.matches(list("zbcbcaab"))) == [0, 1, 2, 3, 4, 3, 1, 2]


def test_text_counts_and_monotone_trees(spark):
    text = "A b c\n\nx% a b c x% a\nA b c\n"
    counts = dict(zip(quality.COUNTS, quality.text_counts([text.encode(), b""])[0]))
    assert [counts[name] for name in quality.COUNTS[:5]] == [12, 14, 2, 1, 12]
    rng = np.random.default_rng(0)
    x = rng.random((4000, 2))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 0]) + 0.2 * rng.random(4000) > 0.6).astype(float)
    trees = boosted_trees.fit(x, y, np.array([1, 0]))
    grid = np.stack([np.linspace(0, 1, 500), np.full(500, 0.4)], axis=1)
    assert (np.diff(trees.probability(grid)) >= -1e-12).all()
    best_cut = max(((x[:, 0] > cut) == y).mean() for cut in np.linspace(0, 1, 101))
    assert ((trees.probability(x) > 0.5) == y).mean() > best_cut - 0.01


def test_models_on_labels_held_out(spark):
    data_dir = sf_dir("sf0.1")
    docs, labels = (jobs.read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    verdicts = quality.judge(docs, labels.where(~held_out)).where("not base_failed")
    right = verdicts.join(labels.where(held_out), "doc_id").agg(
        F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    toxic = jobs.toxicity_scores(spark, data_dir).join(labels, "doc_id").where("held_out")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95


def test_models_without_labels_or_documents(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.judge(docs, labels).where("kept = base_failed").count() == 0
    assert 0 < toxicity.score_documents(docs, labels).agg(F.max("score")).first()[0] <= 0.5


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 5, 50, 500])) for i in range(5000)]
    mixed = mixing.allocate(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    by_source = mixed.assign(taken=mixed.copies * mixed["size"]).groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first"})
    assert len(mixed) == 5000 and mixed.copies.between(0, 2).all()
    assert ((by_source.taken - by_source.target).abs() <= 250).all()
    assert abs(by_source.target.sum() - 1.5 * by_source.source_size.sum()) < 1
    assert (by_source.target <= 2 * by_source.source_size + 1e-6).all()
    # the null source stops at twice its size, empty texts included; longer texts are taken more often
    assert set(mixed[mixed.source.isna()].copies) == {2}
    often = mixed[mixed.source == "a"].groupby("size").copies.mean()
    assert often[500] > often[50] > often[5]


def test_shards_are_even_and_keep_copies_together(spark):
    texts = odd_texts(n=400)
    rows = shards.assign(documents(spark, texts), shards=4).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    sizes = rows[rows["size"] < 100_000].groupby("shard")["size"].sum()
    assert sorted(rows["shard"].unique()) == [0, 1, 2, 3] and sizes.min() > 0
    for _, part in rows.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_search_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-2, 3, 12) for i in range(300)}
    rows = [(i, [float(x) / 64 for x in v]) for i, v in vectors.items()]
    rows += [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", top_k.quantised(F.col("embedding")).alias("values"))
    found = top_k.search(table, table.where("vec_id % 20 = 0"), k=7, shard_rows=90, block_rows=6)
    want = []
    for i in range(0, 300, 20):
        scores = sorted((-int(vectors[i] @ v), j) for j, v in vectors.items() if j != i)[:7]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_page_text(spark):
    marked = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav>menu</nav>
      <div class="cookie-notice">accept</div><article><header><h1>Head &amp; line</h1></header>
      <p>one<br>two <b>th</b>ree&nbsp; 3 &lt; 4<p>last<form>name</form><div class="comments"><p>first!</div>
      </article><footer>end</footer></body></html>"""
    page = lambda body: f"<body><p>Our site<p>Sections<div>{body}</div><p>All rights</body>"
    rows = [(1, "http://a.org/x/1", marked), (2, "http://b.org/n/1", page("<p>alpha<p>beta")),
            (3, "http://b.org/n/2", page("gamma")), (4, None, None), (5, "http://c.org/", "just text")]
    got = {r.page_id: r.text for r in page_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "Head & line\none two three 3 < 4\nlast"
    assert got[4] == "" and got[5] == "just text"
    assert (got[2], got[3]) == ("alpha\nbeta", "gamma")


def test_articles_are_found_by_their_elements():
    story = "The whole story of the page, told at some length."
    text = lambda html: "\n".join(page_text.blocks(html)[0])
    assert text(f"<!-- <article> --><p>{story}") == story
    assert text(f"<script>x = '<main >'</script><p>{story}") == story
    assert text(f"<article><p class='share-price'>{story}<p id=search-results>5") == f"{story}\n5"
    assert text(f"<article>Next</article><div>{story}</div>") == f"Next\n{story}"
    assert text(f"<main>{story}<div class='x comment-list'>no</div><ul id=share-2>no</ul></main><b>no") == story
    assert text('a<b class="x > y">b</b>c < d') == "abc < d"


@pytest.mark.parametrize("piece", ["<a ", "<!", "<a '", '<script>"', "</", "<p><", "<!--", "&", "<div class=\""])
def test_broken_pages_take_linear_time(piece):
    begin = time.monotonic()
    page_text.blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begin < 10  # quadratic time would take hours


@pytest.mark.parametrize("tasks", ["1", "7"])
def test_shared_lines_go_beside_copies_and_at_edges(spark, tasks):
    page = lambda body: f"<body><p>Our site<p>Sections<div>{body}</div><p>All rights</body>"
    bodies = ["one", "two", "two", "two", "two", "three", "four", "four", "four", "five"]
    rows = [(i, f"http://b.org/n/{i}", page(body)) for i, body in enumerate(bodies)]
    rows.append((99, "http://alone.org/", page("six")))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        got = {r.page_id: r.text for r in page_text.extract(
            spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == dict(enumerate(bodies)) | {99: "Our site\nSections\nsix\nAll rights"}


def test_marked_pages_are_compared_too(spark):
    page = lambda body, own: (f"<nav>Menu</nav><div>{'What all pages of this site begin with. ' * 9}</div>"
                              f"<article><p>A quotation.<p>{body}</article><p>{own}")
    rows = [(i, f"http://b.org/n/{i}", page(f"Story {i}.", f"Next {i}")) for i in range(4)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    # the template is longer than the article, which keeps what another article quotes too
    assert {r.page_id: (r.text, r.n_shared) for r in got} == {i: (f"A quotation.\nStory {i}.", 3) for i in range(4)}
    # all pages here have a marked article, and some share menus or notices with a neighbour
    assert jobs.page_texts(spark, sf_dir("sf0.01")).where("n_shared > 0").count() > 0


def test_empty_tables(spark):
    docs = documents(spark, odd_texts()).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [near_duplicates.group_near_duplicates(docs), byte_repeats.remove_repeats(docs),
               word_repeats.remove_passages(docs), byte_pairs.encode_documents(docs),
               quality.judge(docs, labels), toxicity.score_documents(docs, labels), shards.assign(docs),
               mixing.allocate(docs.select("doc_id", "source", F.lit(0).cast("long").alias("size"))),
               page_text.extract(docs.selectExpr("doc_id page_id", "source url", "text html")),
               top_k.search(*[docs.selectExpr("doc_id vec_id", "array(1L) values")] * 2)]
    assert [table.count() for table in results] == [0] * len(results)


def test_pipeline_stages(spark):
    import corpus_pipeline
    data_dir = sf_dir("sf0.01")
    documents_ = jobs.read_table(spark, data_dir, "documents")
    docs = documents_
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = jobs.stored(stage(spark, docs, data_dir), "stage")
        assert docs.columns == documents_.columns and docs.count() > 500, name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert last.count() == docs.count()


def test_pipeline_keeps_columns_of_any_name(spark):
    import corpus_pipeline
    names = ("kept n_words score base_failed n_removed spans copies id from copy mix_size ids decoded "
             "round_trip others words group n_rows size").split()
    base = jobs.read_table(spark, sf_dir("sf0.001"), "documents")
    docs = base.select("*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = jobs.stored(stage(spark, docs, sf_dir("sf0.001")), "stage")
        assert docs.columns == [*base.columns, *names], name
        wrong = [F.col(name) != F.concat(F.lit(name), F.col("doc_id")) for name in names]
        assert docs.count() and docs.where(F.array_contains(F.array(*wrong), True)).isEmpty(), name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir("sf0.001"))
    assert last.count() == docs.count()


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    import corpus_pipeline
    words = [f"w{i}" for i in range(104)]
    # 100 shingles each, 90 of them shared: 90 of 110 are 82%
    near = [*words[:94], *(f"other{i}" for i in range(10))]
    docs = documents(spark, [" ".join(words), " ".join(near), "something else altogether, not a copy"])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_pipeline_takes_repeated_rows_and_rows_without_id(spark):
    import corpus_pipeline
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a"))] * 3 + [(2, text("b")), (None, text("c")), (None, text("c")),
                                  (None, text("d")), (None, text("a")), (None, None)]
    docs = spark.createDataFrame([(i, x, "en", "s", None) for i, x in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    want = sorted([text("a"), text("b"), text("c"), text("d"), ""])
    assert sorted(r.text or "" for r in kept.collect()) == want
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.where("text is not null"), "")
    assert {r.text for r in cut.collect()} == set(want) - {""}
    # one source of equal rows: each is taken once or twice, never once for each of the others
    mixed = corpus_pipeline.mix_sources(spark, docs.where("text is not null"), "").collect()
    taken = Counter(r.text for r in mixed)
    assert set(taken) == set(want) - {""} and taken[text("a")] <= 2 * 4 and taken[text("b")] <= 2
