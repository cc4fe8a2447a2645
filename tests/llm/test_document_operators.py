"""Operators that compare or pack documents, against plain rebuilds on small tables."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stockflow.llm import edited_copies, line_runs, packing, simhash, weighted_sampling
from stockflow.llm.staging import Staging

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "a\n\na\n\nb", "Ünïcödé ß " * 40, "word " * 30_000, "x" * 50_000]


def table(spark, texts, first_id=0):
    rows = [(first_id + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented_text(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count():
    rng = random.Random(1)
    for text in [*ODD_TEXTS, "Ab aB AB", *(invented_text(rng, n) for n in (2, 3, 4, 50, 900))]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("key_size", [64, 3])
def test_links_connect_what_lies_within_two_bits(spark, monkeypatch, key_size):
    """With few fingerprints allowed under a key, the finer keys give the same groups."""
    monkeypatch.setattr(simhash, "PAIRWISE_KEY_SIZE", key_size)
    rng = random.Random(key_size)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        prints.add(base)
        for _ in range(25):
            flipped = base
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                flipped ^= 1 << bit
            prints.add(flipped)
    prints = sorted(prints)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    expected = {frozenset(q for q in prints if root(q) == root(p)) for p in prints if sum(root(q) == root(p) for q in prints) > 1}

    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), Staging(spark, "test"))
    assert all((r.a ^ r.b & (1 << 64) - 1).bit_count() <= 2 or ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in links.collect())
    found: dict[int, set] = {}
    for r in simhash.components_of_links(links).collect():
        found.setdefault(r.component, set()).add(r.node & (1 << 64) - 1)
    assert {frozenset(s) for s in found.values()} == expected


def test_near_duplicate_groups_of_odd_rows(spark):
    docs = table(spark, [*ODD_TEXTS, "one", "two words"]).withColumn("fp", F.lit("taken")).withColumn("component", F.lit(1))
    docs = docs.unionByName(docs.where("doc_id = 3"))
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(rows) == len(ODD_TEXTS) + 2
    assert [rows[i].component_id for i in (0, 1, 2)] == [0, 0, 0] and rows[0].fingerprint == "0" * 16
    assert rows[9].component_id == 3 and rows[10].component_id == 4
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.component_id == i}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def plain_line_dedup(texts, min_words):
    seen, kept = set(), []
    for text in texts:
        lines = [line for line in (text or "").split("\n") if line.split()]
        gone = set()
        for i in range(len(lines)):
            words = 0
            for j in range(i, len(lines)):
                words += len(lines[j].split())
                run = tuple(lines[i : j + 1])
                if words >= min_words and run in seen:
                    gone.update(range(i, j + 1))
                seen.add(run)
        kept.append([line for i, line in enumerate(lines) if i not in gone])
    return kept


@pytest.mark.parametrize("min_words", [1, 6, 20])
def test_repeated_runs_match_a_search_of_all_runs(spark, min_words):
    rng = random.Random(min_words)
    pool = [invented_text(rng, rng.randint(1, 6)) for _ in range(12)]
    texts = ["\n".join(rng.choice([*pool, "", invented_text(rng, 3)]) for _ in range(rng.randint(0, 14))) for _ in range(60)]
    texts += [texts[5], None, "same\nsame\nsame\nsame"]
    docs = table(spark, texts).withColumn("line", F.lit("taken"))
    cut = line_runs.drop_repeated_runs(docs, min_words=min_words)
    assert cut.columns == docs.columns
    got = {r.doc_id: r.text for r in cut.collect()}
    assert [[line for line in (got[i] or "").split("\n") if line.split()] for i in range(len(texts))] == plain_line_dedup(texts, min_words)
    assert got[61] is None


def test_line_dedup_of_odd_rows(spark):
    docs = table(spark, ODD_TEXTS)
    docs = docs.unionByName(docs)  # repeated rows are one document
    cut = line_runs.drop_repeated_runs(docs)
    assert sorted(map(str, cut.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    no_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert line_runs.drop_repeated_runs(no_id).count() == docs.count()
    assert line_runs.drop_repeated_runs(docs.limit(0)).count() == 0


def test_sampling_estimates_weighted_similarity():
    rng = random.Random(3)
    errors = []
    for _ in range(60):
        a, b = ([invented_text(rng, 1) for _ in range(150)] for _ in range(2))
        share = rng.random()
        one, other = a * 2, a[: int(150 * share)] * 3 + b
        pairs = [{}, {}]
        for bag, words in zip(pairs, (one, other)):
            for pair in zip(words, words[1:]):
                bag[pair] = bag.get(pair, 0) + 1
        every = pairs[0].keys() | pairs[1].keys()
        low = sum(min(pairs[0].get(k, 0), pairs[1].get(k, 0)) for k in every)
        high = sum(max(pairs[0].get(k, 0), pairs[1].get(k, 0)) for k in every)
        errors.append(weighted_sampling.likeness(*(weighted_sampling.samples(" ".join(w)) for w in (one, other))) - low / high)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_edited_copies(spark):
    rng = random.Random(4)
    texts = {i * 7: t for i, t in enumerate([*ODD_TEXTS, *(invented_text(rng, 120) for _ in range(40))])}
    docs = spark.createDataFrame([(i, t, "taken") for i, t in texts.items()], "doc_id long, text string, range string")
    rows = {r.doc_id: r for r in edited_copies.compare_edited(docs).collect()}
    order = sorted(texts, reverse=True)
    assert len(rows) == len(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        own, after = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(own)
        assert rows[i].near_next == weighted_sampling.likeness(*map(weighted_sampling.samples, (own, after)))
    assert edited_copies.compare_edited(docs.limit(0)).count() == 0
    assert edited_copies.compare_edited(docs.where("doc_id = 70")).first().near_next == 1.0


def test_best_fit_fills_the_fullest_bin():
    assert sorted(map(sorted, packing.best_fit([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]
    assert packing.best_fit([], 10) == []


@pytest.mark.parametrize("items_per_task", [50_000, 7])
def test_packing_places_every_token_once(spark, monkeypatch, items_per_task):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", items_per_task)
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "it's we'LL <|endoftext|> 12 a+b Ça İ ǅ ́x a b\x1cc", *(invented_text(rng, rng.randint(1, 300)) for _ in range(60))]
    docs = table(spark, texts).withColumn("length", F.lit("taken"))
    rows = packing.pack_documents(docs, capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = set()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = [(s, ids[s : s + 256]) for s in range(0, len(ids), 256)]
        expected |= {(i, n, s, len(p), zlib.crc32(p.tobytes())) for n, (s, p) in enumerate(parts)}
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.05 * sum(filled.values()) / 256 + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_mixes_long_and_short_documents(spark):
    """Nine short documents fit beside each long one, also if they come from other files."""
    long, short = table(spark, ["a " * 1099] * 100), table(spark, ["a " * 99] * 900, first_id=100)
    packed = packing.pack_documents(long.unionByName(short))
    assert packed.agg(F.sum("length")).first()[0] == 200_000
    assert packed.select("sequence_id").distinct().count() == 100


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch_dir):
    rng = random.Random(6)
    clean = [invented_text(rng, 200) for _ in range(30)]
    texts = [*clean, clean[3], "spam spam eggs " * 80, None, "short"]
    docs = table(spark, texts)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # The copy has lost all its lines to the first place where they stand.
    assert packed == set(range(30))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns, name
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
