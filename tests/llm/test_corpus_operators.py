"""Corpus operators against brute force, exact round trips and held-out accuracy, on small and odd rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from auditlens.llm import (
    divergence, exact_dedup, html_text, language_id, length_histogram, mixing, ngram_join, packing, pii, weak_quality,
)
from auditlens.llm.tokens import tokenizer_file


SCHEMA = "doc_id long, text string, lang string, source string, kept int, digest string"


@pytest.fixture
def documents(spark):
    def make(texts, lang="en", source="web1"):
        rows = [(n, text, lang, source, 0, "x") for n, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def odd_documents(spark):
    """Nulls in every column, repeated rows and ids, blank and very long texts, clashing column names."""
    rows = [
        (None, None, None, None, None, None), (1, "", "en", "a1", 1, ""), (1, "", "en", "a1", 1, ""),
        (2, "one two three", None, "a2", 1, "x"), (2, "other words here", "en", None, 1, "x"), (3, " \t\n ", "de", "b", 1, "x"),
        (4, "word " * 60_000, "en", "a1", 1, "x"), (5, "x" * 300_000, "en", "a1", 1, "x"), (None, "one two three", "en", "a1", 1, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def real(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


@pytest.fixture(scope="module")
def texts(real):
    return {row["doc_id"]: row["text"] or "" for row in real.collect()}


OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "near": ngram_join.near_duplicates,
    "quality": weak_quality.score_quality,
    "divergence": divergence.quality_by_divergence,
    "pii": pii.find_personal_data,
    "language": lambda docs: language_id.identify_language(docs, language_id.learn_languages(docs)),
    "mixing": lambda docs: mixing.mix_sources(docs, [F.col("source"), F.col("lang")]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_rows(name, odd_documents):
    answered = OPERATORS[name](odd_documents).count()
    assert answered == odd_documents.count() or name == "mixing" and 0 < answered <= odd_documents.count()
    assert OPERATORS[name](odd_documents.limit(0)).count() == 0


def test_exact_duplicates(documents):
    docs = documents(["a", "b", "a", None, "", "a "] + ["hot"] * 300)
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert (rows[0]["keep_id"], rows[0]["group_size"], rows[0]["kept"], rows[2]["kept"]) == (2, 2, False, True)
    assert rows[3]["keep_id"] == 4 and rows[5]["group_size"] == 1
    assert rows[7]["keep_id"] == 305 and rows[7]["group_size"] == 300
    assert rows[0]["text_sha256"] == hashlib.sha256(b"a").hexdigest()
    assert sorted(r["doc_id"] for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [1, 2, 4, 5, 305]


def test_dropping_copies_leaves_one_of_repeated_rows(odd_documents):
    for drop in (exact_dedup.drop_exact_duplicates, ngram_join.drop_near_duplicates):
        left = drop(odd_documents)
        assert left.columns == odd_documents.columns
        assert left.where("text = ''").count() <= 1 and left.where("text = 'one two three'").count() == 1


def test_near_duplicates_match_brute_force(real, texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := t.split()) else set() for i, t in texts.items()}
    holders = collections.defaultdict(list)
    for i in sorted(sets):
        for gram in sets[i]:
            holders[gram].append(i)
    links, parent = collections.Counter(), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j, n in collections.Counter(j for gram in sets[i] for j in holders[gram] if j > i).items():
            if n >= 0.8 * (len(sets[i]) + len(sets[j]) - n) - 1e-9:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    for row in ngram_join.near_duplicates(real).collect():
        assert (row["class_id"], row["links"]) == (root(row["doc_id"]), links[row["doc_id"]])


def test_large_groups_are_verified_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 7)
    words = [f"w{n}" for n in range(200)]
    copies = [" ".join(words[:n] + ["changed"] + words[n + 1 :]) for n in range(0, 200, 5)]
    rows = ngram_join.near_duplicates(documents(copies)).collect()
    assert {(r["class_id"], r["class_size"], r["links"]) for r in rows} == {(0, 40, 39)}


def test_a_chain_costs_work_in_proportion_to_its_length(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 10)
    work = []
    groups_to_verify = ngram_join.groups_to_verify

    def measured(*args):
        groups = groups_to_verify(*args)
        work.append(groups.agg(F.sum("blocks")).first()[0])
        return groups

    monkeypatch.setattr(ngram_join, "groups_to_verify", measured)
    for length in (400, 800):
        # Each text shares 81 of 99 runs of five words with the next one, and too few with others.
        texts = [" ".join(f"w{n}" for n in range(9 * k, 9 * k + 94)) for k in range(length)]
        rows = {row["doc_id"]: row for row in ngram_join.near_duplicates(documents(texts)).collect()}
        assert {row["class_id"] for row in rows.values()} == {0}
        assert [rows[k]["links"] for k in range(length)] == [1, *[2] * (length - 2), 1]
    assert work[1] < 2.2 * work[0] and work[0] < 400 * 400 / 10


def test_packing_is_an_exact_round_trip(real, texts):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(real, tokenizer_file()).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(tokenizer_file()), collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for piece in sorted(pieces[i], key=lambda r: r["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(ids[at : at + piece["length"]].tobytes())
            at += piece["length"]
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    used = sum(r["length"] for r in rows)
    assert 2048 * len(sequences) - used < 2048


def test_fill_window_finds_the_closest_sum():
    random.seed(3)
    for _ in range(200):
        counts = {random.randint(1, 40): random.randint(1, 4) for _ in range(4)}
        sums = {0}
        for length, count in counts.items():
            sums = {s + k * length for s in sums for k in range(count + 1)}
        chosen = packing.fill_window(counts, 60)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= 60)
        assert all(c <= counts[n] for n, c in chosen.items())


def test_copies_and_lengths_match_brute_force(real, texts):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    for row in exact_dedup.exact_duplicates(real, min_copies=2).collect():
        same = groups[texts[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), row["doc_id"] == max(same))

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    counts = collections.Counter(len(e.ids) for e in tokenizer.encode_batch(list(texts.values()), add_special_tokens=False))
    found = length_histogram.token_length_histogram(real, tokenizer_file()).collect()
    assert {r["n_tokens"]: r["documents"] for r in found} == counts


def test_odd_and_empty_rows_of_packing_lengths_and_pages(spark, odd_documents):
    lengths = length_histogram.token_length_histogram(odd_documents, tokenizer_file()).collect()
    assert sum(r["documents"] for r in lengths) == odd_documents.count()
    pieces = packing.pack_documents(odd_documents, tokenizer_file()).agg(F.sum("length")).first()[0]
    assert pieces == sum(r["n_tokens"] * r["documents"] for r in lengths) + odd_documents.count()
    pages = odd_documents.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"), "text")
    assert html_text.extract_main_text(pages).count() == odd_documents.count()
    nothing = odd_documents.limit(0)
    assert length_histogram.token_length_histogram(nothing, tokenizer_file()).count() == packing.pack_documents(nothing, tokenizer_file()).count() == 0
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 2000, 2001, 9000]
    rows = length_histogram.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    rows.sort(key=lambda r: r["n_tokens"])
    for limit in (0, 1, 3, 4, 1500, 2001, 8999, 10_000):
        row = [r for r in rows if r["n_tokens"] <= limit][-1]
        assert row["truncated_total"] + (limit - row["n_tokens"]) * row["documents_over"] == sum(min(n, limit) for n in lengths)


def plain_share_out(total, weights, room):
    """Split ``total`` by ``weights``; what a member has no room for goes to the others."""
    given, open_ = {k: 0.0 for k in weights}, {k for k in weights if weights[k] > 0 and room[k] > 0}
    left = min(total, sum(room[k] for k in open_))
    while open_ and left > 1e-9:
        scale = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if given[k] + weights[k] * scale >= room[k]}
        for k in full or open_:
            more = room[k] - given[k] if k in full else weights[k] * scale
            given[k] += more
            left -= more
        if not full:
            break
        open_ -= full
    return given


def plain_leaf_budgets(tokens, total, weights=None, smoothing=0.7, max_epochs=1):
    """Tokens to take from each leaf of the tree.

    A node's weight is given in ``weights`` by its path, or else its tokens to
    the power ``smoothing``, which lifts small sources.  A node holds
    ``max_epochs`` times its tokens.  Budgets run from the root down, and each
    node asks its children for no more than they hold: a leaf's shortage falls
    to its siblings, and to its parent's siblings only when those are full too.
    """
    held = collections.defaultdict(float)
    children = collections.defaultdict(set)
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            held[leaf[:depth]] += n
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    budgets, level = {}, {(): min(total, held[()] * max_epochs)}
    while level:
        below = {}
        for node, budget in level.items():
            if node not in children:
                budgets[node] = budget
                continue
            own = sorted(children[node])
            wanted = {k: (weights or {}).get(k, held[k] ** smoothing) for k in own}
            below |= plain_share_out(budget, wanted, {k: held[k] * max_epochs for k in own})
        level = below
    return {leaf: budgets.get(leaf, 0.0) for leaf in tokens}


@pytest.fixture
def leaf_budgets(spark):
    def budgets(tokens, total, weights=None, **options):
        leaves = spark.createDataFrame([(list(path), n) for path, n in tokens.items()], "leaf array<string>, tokens long")
        depth = len(next(iter(tokens)))
        return {tuple(r["leaf"]): r["budget"] for r in mixing.leaf_budgets(leaves, depth, total, weights, **options).collect()}

    return budgets


def test_shortages_go_to_siblings_first(leaf_budgets):
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("b", "z"): 1}
    assert leaf_budgets(tokens, 400, weights) == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200})
    assert leaf_budgets({("a", "x"): 50, ("b", "z"): 900}, 400, {("a",): 1, ("b",): 1}) == pytest.approx({("a", "x"): 50, ("b", "z"): 350})


def test_budgets_match_a_plain_division(leaf_budgets):
    draw = random.Random(5)
    tokens = {(f"d{n % 4}", f"l{n % 7}", f"s{n}"): draw.choice([0, 3, 50, 1000, 20_000]) for n in range(300)}
    weights = {("d1",): 0, ("d2",): 5000, ("d3", "l3"): 10**6}
    for share, epochs in ((0.3, 1), (1.5, 2), (1, 1)):
        total = share * sum(tokens.values())
        assert leaf_budgets(tokens, total, weights, max_epochs=epochs) == pytest.approx(plain_leaf_budgets(tokens, total, weights, max_epochs=epochs), abs=1e-6)


def test_more_leaves_than_a_task_is_sent(documents, monkeypatch):
    docs = documents(["two words"] * 300).withColumn("source", F.concat(F.lit("s"), "doc_id"))
    every = mixing.mix_sources(docs, [F.lit("d"), F.col("source")])
    monkeypatch.setattr(mixing, "SENT_LEAVES", 10)
    assert every.count() == mixing.mix_sources(docs, [F.lit("d"), F.col("source")]).count() == 300


def test_mixture_meets_its_budgets(documents):
    docs = documents(["w " * (1 + n % 7) for n in range(400)], source="a1").unionByName(documents(["w " * 5] * 20, source="b1"))
    mixed = mixing.mix_sources(docs, [F.col("source")], weights={("a1",): 1, ("b1",): 1}, share=0.3, max_epochs=3)
    got = {r["leaf"][0]: r["n"] for r in mixed.groupBy("leaf").agg(F.sum("tokens").alias("n")).collect()}
    total = 0.3 * (sum(1 + n % 7 for n in range(400)) + 100)
    assert total / 2 <= got["a1"] < total / 2 + 7 and total / 2 <= got["b1"] < total / 2 + 5


def test_languages_of_held_out_documents(real):
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 1
    prototypes = language_id.learn_languages(real.where(~held_out))
    found = language_id.identify_language(real.where(held_out), prototypes).join(real.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_more_languages_than_a_task_holds(spark, documents, monkeypatch):
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", 600)
    monkeypatch.setattr(divergence, "SENT_LANGUAGES", 600)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(n, f"{letters[n % 26]}{letters[n // 26 % 26]}{letters[n // 676]} " * 120, f"lang{n}", "s", 0, "x") for n in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    prototypes = language_id.learn_languages(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, prototypes).collect()}
    assert len(prototypes) == 1500 and sum(found[n] == f"lang{n}" for n in range(1500)) > 1400
    assert divergence.quality_by_divergence(docs).count() == 1500


def test_quality_agrees_with_labels_it_never_saw(spark, real):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = weak_quality.score_quality(real).join(labels, "doc_id")
    assert judged.select(F.avg((F.col("kept") == (F.col("label") == 1)).cast("int"))).first()[0] > 0.98


def test_divergence_counts_match_brute_force(real, texts):
    for row in divergence.quality_by_divergence(real).collect():
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"], row["n_symbols"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), len(re.findall(r"[#*$%&|<>]", text)))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_repeated_words_are_compared_when_hashes_are_equal(documents, monkeypatch):
    # Only the highest two bits count, so each text has many different windows with equal hashes.
    monkeypatch.setattr(divergence, "WINDOW_HASH", "-4611686018427387904L & xxhash64")
    random.seed(5)
    texts = [" ".join(random.choices("abcdefgh"[:letters], k=200)) for letters in (1, 3, 6, 8)] + [" ".join(f"w{n}" for n in range(200)), "a b", ""]
    for row in divergence.text_measures(documents(texts)).collect():
        words = texts[row["doc_id"]].split()
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        assert row["n_repeat_words"] == len({k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(3)})


def _luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_matches_plain_patterns(real, documents, texts):
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    )
    # Made-up addresses and numbers, a public test card number and an example account number.
    made_up = ["a@b.co_x@y.com 1.2.3.4.5 256.1.1.1 0001.2.3.255 10.0.0.1 0.0.0.0 1.000.0256.1 é😀 +1 (555) 123-4567 4111 1111 1111 1111",
               "account GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32", "b" * 100_000 + "@" + "c." * 20_000 + "d"]
    rows = [(texts[r["doc_id"]], r) for r in pii.find_personal_data(real).collect()]
    rows += [(made_up[r["doc_id"]], r) for r in pii.find_personal_data(documents(made_up)).collect()]
    for text, row in rows:
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, rx, ok) in enumerate(kinds)
                       for m in re.finditer(rx, text) if ok(m.group()))
        assert row["base_sha256"] == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
    assert sum(row["n_iban"] for _, row in rows[-3:]) == 1


def test_very_many_findings_take_hardly_longer_each(documents):
    def seconds(n):
        docs = documents([" ".join(f"a{k}@b.org" for k in range(n))]).repartition(1).cache()
        docs.count()
        began = time.perf_counter()
        assert pii.find_personal_data(docs).first()["n_email"] == n
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(200_000) < 30 * max(seconds(20_000), 0.2)


def test_account_numbers_end_where_their_country_ends_them(documents):
    # Example account numbers from public documentation, in made-up sentences.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    cases = {
        f"{german} BIC: COBADEFFXXX": [german], f"Paid to {german} 12 May": [german], f"({norwegian} OSLO 2024 A B C)": [norwegian],
        f"{german} {british} {norwegian}": [german, british, norwegian], f"SE12 {german} 00 11 22": [german],
        f"{german}0 and {german[:-1]}1 and X{german}": [], f"{german}": [german],
    }
    for row in pii.find_personal_data(documents(list(cases))).collect():
        text = list(cases)[row["doc_id"]]
        assert [text[s["start"] : s["end"]] for s in row["findings"] if s["kind"] == "iban"] == cases[text]


def test_page_text_without_menus_and_templates(spark):
    page = (
        "<html><body class='has-sidebar'><nav>menu {n}</nav><div class='ad'>buy {n}</div><article><h1>T {n} &amp; co</h1>"
        "<p><b>one\n two<br><p>three {n}</p><div>Follow us everywhere</div><p>Licence</p></article>"
        "<section class=comments><article>a long reader comment, longer than all the rest of this page {n}</article></section>"
        "<footer>end</footer>"
    )
    rows = [(n, f"http://Host/{n}", page.replace("{n}", str(n)), 1) for n in range(30)]
    rows += [(30, None, None, 1), (31, "x", "plain <i>te</i>xt<script>no()</script> &amp", 1), (32, "http://host/", "", 1)]
    found = {r["page_id"]: r for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert found[7]["text"] == "T 7 & co\none two\nthree 7\nLicence" and found[7]["n_chars"] == 32
    assert (found[30]["text"], found[31]["text"], found[32]["text"]) == ("", "plain text &", "")


@pytest.mark.parametrize("html, text", [
    ("<article><p>one</article><div><article><p>two, longer</article></div><article class=promo>buy</article>", "one\ntwo, longer"),
    ("<main><h1>News</h1><article>first story</article><article>second</article></main>", "first story\nsecond"),
    ("<main><p>the whole body</p><p>goes on</p></main><article>a teaser</article>", "the whole body\ngoes on"),
    ("<main><p>the whole body</p><p>goes on</p><article>a teaser</article></main>", "the whole body\ngoes on\na teaser"),
    ("<main>top</main><article>an article much longer than that</article>", "top\nan article much longer than that"),
    ("<div>a body in no named element</div><div class=comments><article>I agree</article></div>", "a body in no named element"),
    ("<article class=topic-social>one</article><article class=topic-social>two</article>", "one\ntwo"),
])
def test_page_text_is_read_from_all_its_contents(html, text):
    assert html_text.main_text(html_text.parse(html), frozenset()) == text


def test_ids_made_from_headings_rule_nothing_out():
    slugs = "<section id=related-work><h2 id=search-results>Results</h2><p id=share>of it</p></section><div id=social_impact>Impact</div>"
    words = "<section id=search><h3><span id=Comments>Comments</span></h3></section><div class=section id=sharing>Sharing</div>"
    layout = "<div id=comments>me too</div><div id=share-buttons>share</div><ul id=related_posts><li>more</ul><section class=related>more</section>"
    for page, text in (
        (f"<div id=site-footer>end</div><article>{slugs}{words}{layout}</article>", "Results\nof it\nImpact\nComments\nSharing"),
        (f"<main>{slugs}{layout}<section id=comments>me too</section></main>", "Results\nof it\nImpact"),
        (f"<div id=site-footer>end</div>{slugs}{layout}", "Results\nof it\nImpact"),
    ):
        assert html_text.main_text(html_text.parse(page), frozenset()) == text


def test_classes_of_an_articles_own_parts_rule_nothing_out():
    page = (
        "<article><h2 class=related-work>Related work</h2><p class=social-history>He smokes</p><pre>x = 1 <span class='hljs-comment'># one</span>"
        " <span class='token comment'># two</span></pre><figure class=share-of-gdp>GDP</figure><div class='share-buttons'>Post it</div></article>"
    )
    assert html_text.main_text(html_text.parse(page), frozenset()) == "Related work\nHe smokes\nx = 1 # one # two\nGDP"


def test_template_is_known_by_its_shape(spark):
    # No name or class says what the boxes are, and their words differ on every page.
    page = "<div class=k1><i>{a}</i></div><div><article><p>Story {a}</p><div class=k2>Read on: 10{n}</div></article></div><div class=k3><p>{a}<p>{b}</div>"
    rows = [(n, f"http://host/{n}", page.format(n=n, a=f"word{chr(97 + n)}", b="more " * n)) for n in range(20)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {n: f"Story word{chr(97 + n)}" for n in range(20)}
    root = html_text.parse(rows[3][2])
    html_text.hash_subtrees(root)
    assert html_text.main_text(root, {1}) == "wordd\nStory wordd\nRead on: 103\nwordd\nmore more more"


def test_an_article_on_every_page_is_template(spark):
    page = "<article>Story {n}</article><article><p>Join our club</p></article>"
    rows = [(n, f"http://host/{n}", page.replace("{n}", str(n))) for n in range(20)]
    rows.append((20, "http://host/club", "<article><p>Join our club</p></article>"))
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {n: f"Story {n}" for n in range(20)} | {20: "Join our club"}


def test_pipeline_stages_keep_the_document_columns(spark, real):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert pieces.count() > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, real, "").columns == real.columns
