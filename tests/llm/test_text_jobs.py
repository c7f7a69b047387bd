"""Corpus jobs against plain Python on small tables with odd rows (texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.llm import chat, exact_duplicates, jobs, mixing, near_duplicates, neighbours, packing, page_text, sharding, toxicity, url_filter

DOCS = "doc_id long, text string, source string, copies int, size string"  # the last two clash with results


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, "x") for i, t, s in rows], DOCS)


WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def prose(seed: int, n: int = 60) -> list[str]:
    return [f"{w}{k}" for w, k in zip(np.random.default_rng(seed).choice(WORDS, n), np.random.default_rng(seed + 99).integers(0, 50, n), strict=True)]


# -- chat -----------------------------------------------------------------------------------

@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a\n<s>%0A["]), st.text(st.sampled_from("<>/[]\\sINT \nx")) | st.sampled_from(["</s>[INST] ok [/INST]", "<\\s>", "[\\\\/INST]"])), max_size=4))
def test_formatted_turns_read_back_exactly(turns):
    assert chat.parse("".join(chat.render(r, t) for r, t in turns)) == turns


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (2, 0, None, None), (None, 0, "assistant", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(1))
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert got[1]["n_turns"] == 2 and got[1]["loss_chars"] == 5
    assert got[1]["turns_sha256"] == hashlib.sha256(b"user\na\nassistant\nb</s>\n").hexdigest()
    assert got[2]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest() and got[2]["loss_chars"] == 0
    assert got[None]["loss_sha256"] == hashlib.sha256("é".encode()).hexdigest()
    assert chat.read_back(chat.format_turns(turns.limit(0))).count() == 0


# -- duplicates -----------------------------------------------------------------------------

@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_equal_texts_are_grouped_even_when_digests_clash(spark, digest):
    rows = [(i, t, None) for i, t in enumerate(["a", "b", "a", None, "", "A", "a ", "c", "d", "e", "f", "g", "h"] + ["a"] * 3)] + [(0, "a", None)]
    want = {}
    for i, t, _ in rows:
        want.setdefault(t or "", []).append(i)
    got = exact_duplicates.duplicate_groups(docs(spark, rows), digest=digest).collect()
    assert len(got) == len(rows)
    text = {i: t or "" for i, t, _ in rows}
    for r in got:
        group = want[text[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))


def test_later_runs_join_the_groups_of_earlier_ones(spark, tmp_path):
    state = str(tmp_path / "state of all runs")

    def run(name, rows, digest=exact_duplicates.sha256):
        docs(spark, rows).write.parquet(str(tmp_path / name))
        got = exact_duplicates.duplicate_groups(spark.read.parquet(str(tmp_path / name)), state, digest).collect()
        return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got}

    assert run("day 1", [(1, "a", None), (2, "b", None), (9, "c", None)]) == {1: (1, 1, True), 2: (2, 1, True), 9: (9, 1, True)}
    assert run("day 2", [(3, "a", None), (4, "c", None), (5, "new", None)]) == {3: (3, 2, True), 4: (9, 2, False), 5: (5, 1, True)}
    with pytest.raises(ValueError, match="clashes"):  # a digest made up to be that of an earlier text
        run("day 3", [(6, "other", None)], lambda text: F.sha2(F.when(text == "other", F.lit("c")).otherwise(text), 256))


def test_near_duplicates_match_brute_force(spark):
    rows, n = [], 0
    random = np.random.default_rng(1)
    for seed in range(12):
        base = prose(seed)
        for edits in (0, 0, 1, 1, 2, 3, 6):
            words = list(base)
            for at in random.choice(len(words), edits, replace=False):
                words[at] = "changed"
            rows.append((n, " ".join(words), None))
            n += 1
    rows += [(n, None, None), (n + 1, "", None), (n + 2, "two words", None), (n + 3, "Two  words", None), (n + 4, "word " * 3000, None), (n + 5, " \n", None)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else {t or ""} for i, t, _ in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs(spark, rows)).collect()}
    assert got == label
    assert near_duplicates.near_duplicate_classes(docs(spark, [])).count() == 0


def test_filtering_keeps_one_row_of_every_text_whatever_its_id(spark):
    near, other = prose(1), prose(2)
    rows = [(1, " ".join(near), "a"), (1, " ".join(other), "a"), (None, "a text of its own", "a"), (None, "another one without id", "b"), (None, None, "b"),
            (2, " ".join(near), "b"), (2, " ".join(near), "b"), (3, " ".join(near[:-1]), None), (None, " ".join(near[1:]), None), (4, "", None)]
    table = docs(spark, rows)
    once = jobs.drop_duplicates(spark, table, "")
    assert once.columns == table.columns
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in once.collect())) == sorted(
        {(i or 0, t or "") for i, t, _ in rows} - {(1, " ".join(near)), (0, "")})
    far = jobs.drop_near_duplicates(spark, table, "")
    assert far.columns == table.columns
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in far.collect())) == sorted(
        [(1, " ".join(near)), (1, " ".join(other)), (0, "a text of its own"), (0, "another one without id"), (4, "")])
    for stage in (jobs.drop_duplicates, jobs.drop_near_duplicates, jobs.repeat_to_weights):
        assert stage(spark, table.limit(0), "").count() == 0


def test_mixed_documents_are_repeated_row_by_row(spark):
    table = docs(spark, [(None if i % 3 else 7, "w " * (1 + i % 5), "ab"[i % 2]) for i in range(200)])
    want = {}
    for r in mixing.mix_sources(table).collect():
        want[r["source"], r["size"]] = want.get((r["source"], r["size"]), 0) + r["copies"]
    mixed = jobs.repeat_to_weights(spark, table, "")
    assert mixed.columns == table.columns
    got = {}
    for r in mixed.collect():
        key = r["source"], len(r["text"].split())
        got[key] = got.get(key, 0) + 1
    assert got == {k: n for k, n in want.items() if n}


def test_signatures_agree_as_often_as_weighted_sets_do():
    random = np.random.default_rng(2)
    elements = random.integers(1, 2**63, 400, dtype=np.uint64)
    a, b = random.uniform(0, 3, 400), random.uniform(0, 3, 400)
    marks = near_duplicates.signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 400), 2, size=2000)
    assert abs((marks[0] == marks[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_blocks_link_the_same_classes():
    texts = [" ".join(prose(s // 3)[: 60 - s % 3]) for s in range(30)]
    links = near_duplicates.linked(texts)
    assert sorted(b for _, b in links) == [i for i in range(30) if i % 3]


# -- mixing, packing, shards ------------------------------------------------------------------

def test_mix_hits_capped_targets(spark):
    rows = [(i, "w " * (1 + i % 9), ["b", "a", None, "tiny"][0 if i < 300 else 1 if i < 600 else 2 if i < 900 else 3]) for i in range(905)] + [(5, None, "a")]
    got = mixing.mix_sources(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()), set(order)
    while True:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        left, open_ = left - sum(target[s] for s in over), open_ - over
    target |= {s: share * weight[s] for s in open_}
    for s in order:
        mine = [r for r in got if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["copies"] * r["size"] for r in mine) - target[s]) <= 10
        assert max(r["copies"] for r in mine) <= 3
    assert mixing.mix_sources(docs(spark, [])).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_packing_fills_bins(lengths):
    bins = packing.pack(np.array(lengths, np.int64), 100)
    fill = np.bincount(bins, weights=lengths) if lengths else np.zeros(0)
    assert (fill <= 100).all() and (fill > 0).all()
    assert len(fill) <= 11 / 9 * max(1, -(-sum(lengths) // 100)) + len([n for n in lengths if n > 50])


def test_exchanges_empty_a_bin():
    # Longest first leaves three bins: 6+2+2, 5+4, 1; exchanging fills two.
    assert packing.pack(np.array([6, 5, 4, 3, 2]), 10).max() == 1


def test_exchanges_beat_best_fit():
    draw = np.random.default_rng(2)
    fewer = 0
    for _ in range(100):
        lengths = draw.integers(20, 45, 60)
        bins = packing.pack(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100
        free: list[int] = []
        for size in sorted(lengths.tolist(), reverse=True):
            fits = [i for i, f in enumerate(free) if f >= size]
            if fits:
                free[min(fits, key=lambda i: free[i])] -= size
            else:
                free.append(100 - size)
        assert bins.max() + 1 <= len(free)
        fewer += bins.max() + 1 < len(free)
    assert fewer


@pytest.mark.parametrize("held", [packing.HELD, 1])
def test_packed_pieces_hold_the_tokenizer_s_ids(spark, monkeypatch, held):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "HELD", held)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's  42 naïve cafés…\n\n ", None, "", "<|endoftext|> 你好 \U0001f600", "word " * 5000, "a<|endoftext|><|endoftext|>\n b <|endoftext|" * 900, "a" + " " * 1_000_000 + "b"]
    got = packing.pack_documents(docs(spark, [(i, t, None) for i, t in enumerate(texts)]), path, with_ids=True).collect()
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"] for r in got)
    for i, text in enumerate(texts):
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == i)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        assert sum(p[2] for p in pieces) == len(ids)
        assert all(n == packing.SEQUENCE for _, _, n, _ in pieces[1:])
        assert [crc for *_, crc in pieces] == [zlib.crc32(ids[at : at + n].tobytes()) for _, at, n, _ in pieces]
    ends = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.SEQUENCE


def test_shards_are_even_and_rebalancing_moves_little(spark, tmp_path):
    table = docs(spark, [(i, "é" * (i % 40), None) for i in range(3000)] + [(1, None, None)])
    got = sharding.shard_records(table, 5, str(tmp_path)).collect()
    loads = [sum(r["size"] for r in got if r["shard"] == s) for s in range(5)]
    assert max(loads) - min(loads) < 100
    assert sorted(r["slot"] for r in got if r["shard"] == 2) == list(range(sum(r["shard"] == 2 for r in got)))
    before = {r["doc_id"]: r["shard"] for r in got}
    more = sharding.shard_records(table, 6, str(tmp_path), version=1).collect()
    moved = sum(r["size"] for r in more if r["shard"] != before[r["doc_id"]])
    assert 1 / 6 <= moved / sum(r["size"] for r in more) + 0.01 < 0.2  # the new shard's share, little else


# -- search, filters, pages -------------------------------------------------------------------

def test_neighbours_find_most_of_the_true_ones(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] + [1.0] * 15), (3004, [1.0, 2.0]), (3005, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0 or vec_id > 2999")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 100):
        score = unit @ unit[q]
        score[q] = -2
        mine = {r["vec_id"] for r in got if r["query_id"] == q}
        hits += len(mine & {*np.argsort(-score)[:5].tolist(), 3005 if q == 0 else -1})
    assert hits >= 0.9 * 5 * 30
    assert [r["vec_id"] for r in got if r["query_id"] == 0 and r["rank"] == 1] == [3005]
    assert not [r for r in got if r["query_id"] in (3000, 3001, 3002, 3003, 3004)]


def test_toxicity_learns_a_word_family():
    random, plain = np.random.default_rng(5), prose(3, 400)
    endings = ["", "ed", "ing", "s", "ly"]
    make = lambda bad: " ".join([*random.choice(plain, 80), *([f"grumble{random.choice(endings)}"] if bad else []), *random.choice(plain, 40)])
    labels = [i % 3 == 0 for i in range(300)]
    network = toxicity.fit([make(b) for b in labels], labels, steps=40)
    scores = network.score_texts([make(i < 20) for i in range(60)] + ["", " ?!", make(False) * 40 + " grumbles"])
    assert (scores[:20] >= 0.5).mean() >= 0.9 and (scores[20:60] < 0.5).mean() >= 0.95
    assert scores[60] == scores[61] == 0 and scores[62] >= 0.5


def test_toxicity_learns_a_rare_language_s_family_that_tells_only_when_repeated():
    # Made-up words: in the rarer language any text may hold one of the family, marked texts hold three close together.
    random, plain, endings = np.random.default_rng(6), prose(3, 400), prose(8, 30)
    foreign = [w[::-1] for w in plain]

    def make(bad, rare):
        words = list(random.choice(foreign if rare else plain, 120))
        if rare:
            for at in 40 + random.choice(20, 3, replace=False) if bad else random.choice(120, int(random.random() < 0.3), replace=False):
                words[at] = f"grumble{random.choice(endings)}"
        elif bad:
            words[50] = "trash"
        return " ".join(words)

    kinds = [(i % 8 == 0, i % 24 < 2) for i in range(800)]
    scores = toxicity.fit([make(*k) for k in kinds], [bad for bad, _ in kinds]).score_texts([make(i < 40, True) for i in range(120)])
    assert (scores[:40] >= 0.5).mean() >= 0.9 and (scores[40:] < 0.5).mean() >= 0.95


def test_texts_to_learn_from_are_bounded_by_bytes(spark, monkeypatch):
    # Made-up texts of 1 to 20 bytes, labels in turn.
    docs = spark.createDataFrame([(i, "x" * (i + 1)) for i in range(20)] + [(20, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS label")
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: sorted(zip(labels, map(len, texts), strict=True)))
    assert toxicity.fit_labelled(docs, labels, class_bytes=12) == [(0, 0), (0, 1), (0, 3), (0, 5), (1, 2), (1, 4), (1, 6)]
    assert len(toxicity.fit_labelled(docs, labels)) == 21



def test_long_texts_score_alike_in_chunks(monkeypatch):
    network = toxicity.Network.new(np.random.default_rng(1).standard_normal(toxicity.KINDS * toxicity.BUCKETS).astype(np.float32))
    texts = [" ".join(prose(s, 700)) for s in range(3)]
    whole = network.score_texts(texts)
    monkeypatch.setattr(toxicity, "CHUNK", 1000)
    assert np.allclose(network.score_texts(texts), whole, atol=1e-5)


@pytest.mark.parametrize("rows", [30, 400, 6000])
def test_search_ends_by_distance_whatever_the_table_s_size(rows):
    random = np.random.default_rng(rows)
    # Made-up vectors: groups of ten around far centres, so few rows need to be verified.
    vectors = np.repeat(random.standard_normal((rows // 10, 32)), 10, axis=0) + 0.1 * random.standard_normal((rows, 32))
    index = neighbours.CollisionIndex(np.arange(rows), vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, rows, rows // 30):
        score = unit @ unit[q]
        score[q] = -2
        hits += len({*index.search(vectors[q], 5, q)[0].tolist()} & {*np.argsort(-score)[:5].tolist()})
    assert hits >= 0.95 * 5 * 30


def test_neighbours_of_repeated_ids_and_tiny_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1e-170, 1e-171]), (3, [1e170, 1e170]), (4, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id = 1")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 2), (2, 3), (3, 4)]
    assert [r["score"] for r in got] == pytest.approx([1 / 1.01**0.5, 0.5**0.5, 0])


def test_suffix_record_counts_every_labelled_url(spark):
    # Made-up URLs: the sample of ten a label can't hold all suffixes.
    urls = [(f"http://s{i}.t{i % 50}/a", float(i % 50 < 25)) for i in range(1000)]
    model = url_filter.fit(spark.createDataFrame(urls, "url string, label double"), per_label=10)
    rates = {r["suffix"]: r["suffix_rate"] for r in model.suffixes.collect()}
    assert rates == pytest.approx({f"t{i}": (20 * (i < 25) + 5) / 30 for i in range(50)})



def test_url_rules_and_trees(spark):
    rules = (url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"))
    urls = ["http://A.Example.ORG/es/1?x#y", "http://badexample.org/es/", "https://org", None, "no url", "http://x.net/a/b?c=1&d=2#/e"]
    urls += [f"http://site{i}.net/en/{i}" for i in range(60)] + [f"http://free-bets-{i}.net/en/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, rules, url_filter.label_by_words(pages)).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(6)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("badexample.org", "/es/", "org/"), ("org", "", None), ("", "", None), ("", "", None), ("x.net", "/a/b", None)]
    assert got[0]["verdict"] == "block" and got[1]["verdict"] == "allow"
    assert {got[i]["verdict"] for i in range(6, 66)} == {"allow"} and {got[i]["verdict"] for i in range(66, 126)} == {"block"}
    assert url_filter.filter_urls(pages.limit(0), rules, url_filter.label_by_words(pages.limit(0))).count() == 0


PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><{0}><h1>A &amp; B</h1><p>First   long paragraph, with some <b>text</b> in it.
<p>Yes.</p><div class="ad-box">Buy</div><p>Another long paragraph of the article&nbsp;itself.</p></{0}>
<aside>Other</aside><div id="comments"><p>Nice read, thank you all very much for this.</p></div><form>Name</form><script>x="<p>no</p>"</script><footer>End"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_leaves_the_rest_of_the_page_out(tag):
    want = "A & B\nFirst long paragraph, with some text in it.\nYes.\nAnother long paragraph of the article itself."
    assert page_text.main_text(PAGE.format(tag)) == want


LONG = "A long paragraph of the article, with many words and hardly any tags in it. " * 20


@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_is_the_whole_article_around_a_wrapped_body(tag):
    page = f"<body><{tag}><h1>Title</h1><p>Lead</p><div><p>{LONG}</p><p>{LONG}</p></div><section><p>Short end.</p></section></{tag}><p>Imprint</p></body>"
    assert page_text.main_text(page).split("\n") == ["Title", "Lead", LONG.strip(), LONG.strip(), "Short end."]


@pytest.mark.parametrize("page", [
    "<article><p>{0}</p><section id='related-work'><h2>Related work</h2><p>{0}</p></section></article>",
    "<article><p>{0}</p><h2 id='search-methods'>Related work</h2><p>{0}</p></article>",
    "<div class='content no-sidebar'><p>{0}</p><h2>Related work</h2><p>{0}</p></div>",
    "<div class='search'><p>{0}</p><h2>Related work</h2><p>{0}</p></div>"])
def test_names_of_other_parts_do_not_remove_content(page):
    assert page_text.main_text(page.format(LONG)).split("\n") == [LONG.strip(), "Related work", LONG.strip()]


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><article><p>{0}</article>",
    "<html><head><meta charset=x><body><p class='ad'>Buy<div><p>{0}</p></div>",
    "<article><p class='ad'><b>Buy<h2 hidden>x</h2><p>{0}</article>",
    "<article><ul><li class='share'>Share<li>{0}</ul></article>"])
def test_end_tags_can_be_left_out(page):
    assert page_text.main_text(page.format(LONG)) == LONG.strip()


def test_ratios_tell_unmarked_boilerplate(monkeypatch):
    """Without them, the short lines around the story would count as content too."""
    short = "".join(f"<p><b>Offer</b> <i>{i}</i> <b>of</b> <i>today</i> only</p>" for i in range(40))
    page = f"<body><div>{short}</div><div><p>{LONG}</p><p>Short line.</p><p>{LONG}</p></div><div>{short}</div></body>"
    assert page_text.main_text(page).split("\n") == [LONG.strip(), "Short line.", LONG.strip()]
    monkeypatch.setattr(page_text.np, "convolve", lambda ratio, *_: np.ones(len(ratio) - 6))
    assert "Offer" in page_text.main_text(page)


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>menu</nav>"), (4, "plain"), (5, "<p>cut &am"), (6, "<p>" + "long " * 50000)], "page_id int, html string").withColumn("url", F.lit(None).cast("string"))
    got = {r["page_id"]: r["n_chars"] for r in page_text.extract_main_text(pages).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 5, 5: 7, 6: 249999}
