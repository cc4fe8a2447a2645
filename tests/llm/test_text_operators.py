"""Operators that judge or convert one text at a time."""

import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from stockflow.llm import byte_bpe, html_text, language, queries, repetition, toxicity, url_filter

ODD_TEXTS = [None, "", " \n ", "x", "don't  stop\n\n\n", "12345 €uro 漢字 🙂🙂", "a" * 3000, " " * 3000, "ab 12 " * 900]


@pytest.fixture(scope="module")
def whole():
    ranks = byte_bpe.TreeCodec(byte_bpe.default_ranks())
    known = {token: rank for rank, token in ranks.tokens.items()}
    return tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})


@pytest.mark.parametrize("leaf", [1, 7, 100])
def test_tree_encoding_equals_encoding_the_whole_text(whole, leaf):
    tree = byte_bpe.TreeCodec(byte_bpe.default_ranks(), leaf_chars=leaf, leaf_ids=leaf)
    rng = random.Random(leaf)
    mixed = ["".join(rng.choice("ab é漢1'st \n\t🙂.") for _ in range(rng.randint(0, 400))) for _ in range(80)]
    for text in [t or "" for t in ODD_TEXTS] + mixed:
        ids = tree.encode(text)
        assert ids == whole.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_encoding_columns_round_trip(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "i int, text string")
    ids = texts.withColumn("ids", byte_bpe.encode_column(F.col("text")))
    back = ids.withColumn("back", byte_bpe.decode_column(F.col("ids"))).orderBy("i").collect()
    assert [bytes(r.back).decode() for r in back] == [t or "" for t in ODD_TEXTS]


def test_repetition_counts_match_a_plain_search():
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcde") for _ in range(rng.randint(0, 60))) for _ in range(150)] + ODD_TEXTS
    for text in texts:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + d for i, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(words) < 100 else None
        longest = max(
            (n for n in range(1, len(words)) if len({tuple(words[i : i + n]) for i in range(len(words) - n + 1)}) < len(words) - n + 1), default=0
        ) if len(words) < 100 else None
        found = repetition.measure(text)
        assert found["n_words"] == len(words)
        if inside is not None:
            assert (found["n_repeat_words"], found["longest_passage"]) == (len(inside), longest)


def test_repetition_verdicts():
    rng = random.Random(3)
    words = ["w%d" % rng.randrange(10**6) for _ in range(200)]
    assert repetition.measure(" ".join(words))["kept"]
    assert not repetition.measure(" ".join(words[:40]))["kept"]
    # Half of the text stands twice: under the limit of the base rule, but one long passage.
    assert not repetition.measure(" ".join(words[:150] + words[:75]))["kept"]


def test_globs_match_like_regular_expressions():
    rng = random.Random(4)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    found = url_filter.GlobSet(globs).matches([t.encode() for t in texts])
    for column, glob in enumerate(globs):
        parts = re.split(r"(\*+)", glob)
        # Three or more stars read as pairs and a rest; any pair matches everything.
        pattern = "".join((".*" if len(p) > 1 else "[^/]*") if p.startswith("*") else re.escape(p) for p in parts)
        assert [bool(re.fullmatch(pattern, t)) for t in texts] == found[:, column].tolist(), glob


def test_url_rules(spark):
    expected = {
        "http://Shop.EXAMPLE.net/en/1?x=/de/": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "https://a.org/fr/#x": ("a.org", "/fr/", "org/fr/", "allow"),
        "https://www.casino-win.com/a": ("www.casino-win.com", "/a", None, "block"),
        "https://a.com/casino": ("a.com", "/casino", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "taken") for u in expected], "url string, host string")
    rows = urls.select("url", url_filter.judge_url(F.col("url")).alias("r")).collect()
    assert {r.url: tuple(r.r) for r in rows} == expected
    assert urls.limit(0).select(url_filter.judge_url(F.col("url"))).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    prose = "Some words, and more of them, make up a paragraph that is long enough to count. " * 3
    page = f"""<html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body>
      <header><a href=/>Home</a></header><div id="cookie-notice"><p>{prose}</p></div>
      <div class="layout"><div class="content"><h1>Head &amp; line</h1><p>First,\n  {prose}<p>Second <b>bold</b>ly&nbsp;so. {prose}
      <form><input><label>Mail</label></form><ul><li>one<li>two</ul></div>
      <div class="sidebar"><p>{prose}</p></div><div class="comments"><p>{prose}</p></div></div>
      <footer>&copy; all</footer>"""
    line = prose.strip()
    assert html_text.main_text(page).split("\n") == ["Head & line", f"First, {line}", f"Second boldly so. {line}", "one", "two"]
    assert [html_text.main_text(p) for p in (None, "", "<nav>x</nav>", "plain", "<p>a<br>b")] == ["", "", "", "plain", "a\nb"]
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("around", ["<article><div class=entry>{}</div></article>", "<main><div><div>{}</div></div></main>", "<div><div>{}</div></div>"])
@pytest.mark.parametrize("part", ["<blockquote><p>{}</p></blockquote>", "<ul><li>{}</ul>", "<section><p>{}</p></section>", "<div><div><p>{}</p></div></div>"])
def test_main_text_keeps_what_stands_beside_a_long_part(around, part):
    first, last = "The first paragraph is short.", "So is the last one."
    long = ("Some words, and more of them, make up a part that is far longer than the rest. " * 20).strip()
    page = around.format(f"<p>{first}</p>{part.format(long)}<p>{last}</p>")
    menu = "<div><a href=/a>One page of many</a> <a href=/b>Another page of many</a></div>"
    assert html_text.main_text(f"<body>{menu}{page}</body>").split("\n") == [first, long, last]


@pytest.mark.parametrize("part, text", [
    ("<p>See <a class=share>the full table</a> for more.</p>", "See the full table for more."),
    ("<p>Then <em><span id=search>look</span></em> again.</p>", "Then look again."),
    ('<pre><code><span class="token comment"># add</span>\n<span>x += 1</span></code></pre>', "# add x += 1"),
    ("<h2 id=related>Related work</h2><p>Others did it.</p>", "Related work\nOthers did it."),
    ("<h2 id=comments>Comments on the law</h2><p>It is short.</p>", "Comments on the law\nIt is short."),
    (f"<div id=search><h2>Search</h2><p>{'A word on finding things. ' * 5}</p></div>", "Search\n" + ("A word on finding things. " * 5).strip()),
    # What only looks like a part of the text still goes.
    ("<h3 class=comments-title>Two comments</h3><div id=comments><p>First! I was here before all of you, really.</p></div>", ""),
    (f"<div class=notice><p>{'We have changed our terms. ' * 5}</p></div>", ""),
    ("<div id=search><form>Find</form></div><ul class=menu><li><a>Home</a></li></ul><a class=share>Share</a>", ""),
])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>"])
def test_main_text_judges_parts_of_the_article_by_their_place(part, text, around):
    first, last = "The first paragraph, of some length, comes here. " * 4, "The last one, as long as the first, ends it. " * 4
    page = around.format(f"<p>{first}</p>{part}<p>{last}</p>")
    assert html_text.main_text(f"<body>{page}</body>") == "\n".join(filter(None, [first.strip(), text, last.strip()]))


def test_main_text_keeps_short_sections():
    long = ("Some words, and more of them, make up a section. " * 40).strip()
    page = f"<div><section><p>{long}</p></section><section><h2>Note</h2><p>Short</p></section></div>"
    assert html_text.main_text(page).split("\n") == [long, "Note", "Short"]


@pytest.mark.parametrize("body", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
@pytest.mark.parametrize("wrapper", ["div class='site no-sidebar'", "div class='post has-comments'", "form id=page", "div class=sidebar-wrapper", "div id=comments"])
def test_main_text_keeps_articles_in_wrappers(wrapper, body):
    text = ("Some words, and more of them, make up an article. " * 9).strip()
    extra = "<div class=sidebar><p>Other words stand here.</p></div><nav><a href=/>Home</a></nav>"
    page = f"<body><{wrapper}>{extra}{body.format(f'<p>{text}</p>')}</{wrapper.split()[0]}>"
    assert html_text.main_text(page) == text
    beside = "Much more text stands outside of the main element. " * 18
    assert html_text.main_text(f"<main>{page}</main><div><p>{beside}</p></div>").split("\n")[0] == text


@pytest.mark.parametrize("body", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_main_text_leaves_out_long_comments_and_teasers(body):
    long = "Some words, and more of them, make up a comment or a teaser. " * 9
    around = f"<div id=comments><ol class=comment-list><li><article class=comment-body><p>{long}</p></article></ol></div>"
    teasers = "<aside><article class=card><p>Another article.</p></article></aside>"
    assert html_text.main_text(f"<body>{body.format('<p>A short article of a few words.</p>')}{around}{teasers}") == "A short article of a few words."


def toxic_examples(spark, size):
    """Made-up texts for the test; the toxic ones hold one of three invented insults."""
    rng = random.Random(size)
    rows = []
    for i in range(size):
        words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(3, 5))) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = words[rng.randrange(40)] = rng.choice(["zorkel", "blimpf", "quaddle"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_is_learned_from_labels(spark):
    grammar = toxicity.learn(toxic_examples(spark, 400))
    assert {"zorkel", "blimpf", "quaddle"} <= grammar.insults and len(grammar.insults) < 6
    held_out = toxic_examples(spark, 201).withColumn("score", toxicity.toxicity_score(F.col("text"), grammar)).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == r.toxic for r in held_out) >= 198
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(toxicity.toxicity_score(F.col("text"), grammar))
    assert all(0 <= r[0] < toxicity.THRESHOLD for r in odd.collect())


def test_clauses_tell_how_an_insult_is_meant():
    symbols = toxicity.Grammar(frozenset(["zorkel"])).symbols()
    count = lambda text: dict(zip(toxicity.KINDS, toxicity.count_clauses(text, symbols)))
    assert count("what a zorkel.") == {"I": 1, "n": 0, "t": 0, "r": 0, "h": 0}
    assert count("you zorkel!")["t"] == 1
    assert count("not a zorkel")["n"] == 1
    assert count("they said zorkel")["r"] == 1
    assert count("i will kill you")["h"] == 1 and count("kill. you")["h"] == 0


def test_toxicity_without_labels(spark):
    none = toxicity.learn(toxic_examples(spark, 8).limit(0))
    assert not none.insults and none.score(toxicity.np.zeros((1, 5)))[0] < 0.1


def test_languages_weigh_all_evidence(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    names, table = language.learn_languages(docs)
    assert names == ["de", "en", "es", "fr"]
    known = [("fr", "fr", "net/fr", "a.example.net", r.text) for r in docs.where("lang = 'fr'").limit(20).collect()]
    rows = [*known, (None, "fr", "net/fr", "a.example.net", ""), (None, None, None, None, None)]
    texts = spark.createDataFrame(rows, "known string, declared string, suffix string, host string, text string")
    found = language.identify_languages(texts, ["known"], names, table).collect()
    assert len(found) == 22 and {r.lang for r in found} == {"fr"}
    assert all(0 < r.certainty <= 1 for r in found)
    assert language.identify_languages(texts.limit(0), ["known"], names, table).count() == 0


def test_rare_languages_are_known(spark):
    """Two texts in each of 250 made-up languages among many texts of one language."""
    rng = random.Random(5)
    letters = {f"x{i:03}": rng.sample("abcdefghijklmnopqrstuvwxyz", 6) for i in range(250)}
    write = lambda name: " ".join("".join(rng.choices(letters[name], k=5)) for _ in range(60))
    rare = [(i, write(name), name) for i, name in enumerate(2 * list(letters))]
    common = spark.range(1000, 41000).selectExpr("id as doc_id", "concat('the words of number ', id) as text", "'en' as lang")
    names, table = language.learn_languages(common.unionByName(spark.createDataFrame(rare, "doc_id long, text string, lang string")))
    assert names == ["en", *letters]
    texts = spark.createDataFrame([(name, write(name)) for name in letters], "known string, text string")
    texts = texts.selectExpr("*", "string(null) as declared", "string(null) as suffix", "'a.example.net' as host")
    found = language.identify_languages(texts, ["known"], names, table).collect()
    assert len(found) == 250 and sum(r.known == r.lang for r in found) > 240


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_cover_every_row(spark, folder):
    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    docs, pages = (spark.read.parquet(f"{root}/{t}.parquet").count() for t in ("documents", "pages"))
    per_document = (queries.byte_bpe_round_trip, queries.toxicity_scores, queries.repetition_quality, queries.document_fingerprints)
    for query in (*per_document, queries.near_duplicate_documents, queries.documents_without_repeated_lines):
        assert query(spark, root).count() == docs, query.__name__
    for query in (queries.judged_urls, queries.main_texts):
        assert query(spark, root).count() == pages, query.__name__
    assert queries.languages(spark, root).count() == docs + pages
    assert queries.packed_documents(spark, root).select("doc_id").distinct().count() <= docs
