"""Conversation repair, chat formatting and the alignment of two tokenizations."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.llm import chat_format, conversation_repair, token_alignment

TURNS = "conv_id long, turn long, role string, text string"


# --- conversation repair -------------------------------------------------------------


def _cheapest_by_trying_all(kinds):
    """Cost and audit over every edit of every turn and one insertion at most in every gap."""
    edits = []
    for kind in kinds:
        stays = 5 * kind.isupper()
        keep = [] if kind == "d" else [("K", stays, kind.lower()), ("R", stays + 1, "u"), ("R", stays + 1, "a")]
        edits.append([("D", 2, ""), *keep])
    gaps = [("", 0, ""), ("I", 5, "u"), ("I", 5, "a")]
    found = []
    for chosen in itertools.product(*itertools.chain.from_iterable((gaps, e) for e in edits), gaps):
        if re.fullmatch("(s?(ua)+)?", "".join(roles for _, _, roles in chosen)):
            found.append((sum(cost for _, cost, _ in chosen), "".join(letter for letter, _, _ in chosen)))
    return min(found)


def test_lightest_repair_equals_trying_all_edits():
    rng = random.Random(5)
    for length in range(5):
        for _ in range(40 if length < 4 else 10):
            kinds = "".join(rng.choice("suaxSUAXduaua") for _ in range(length))
            assert conversation_repair.lightest_repair(kinds) == _cheapest_by_trying_all(kinds), kinds


def test_repair_in_stretches_equals_repair_at_once(monkeypatch):
    rng = random.Random(6)
    monkeypatch.setattr(conversation_repair, "STRETCH_TURNS", 3)
    for _ in range(100):
        kinds = "".join(rng.choice("suaxSUAXduaua") for _ in range(rng.randint(4, 14)))
        assert conversation_repair.lightest_repair(kinds) == conversation_repair._short_repair(kinds), kinds


# Made-up chat turns with faults put in on purpose.
FAULTY = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
    (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "Well?"), (2, 5, "assistant", "It broke off"), (2, 6, "assistant", "Yes! \n"),
    (3, 1, "user", " \n"), (3, None, None, None),
    (None, 4, "tool", "Result."), (None, None, "user", "Go on."),
]


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame(FAULTY, TURNS).withColumn("place", F.lit("clash")).withColumn("digest", F.lit(1))
    report = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    faults = lambda i: tuple(report[i])[1:6]
    assert (faults(1), report[1].cost, report[1].audit) == ((0, 0, 0, 0, 0), 0, "KKK")
    # The repeated greeting and the broken answer go, and one question too many.
    assert (faults(2), report[2].cost, report[2].audit) == ((3, 0, 1, 1, 3), 6, "DDKDK")
    assert (faults(3), report[3].cost, report[3].audit) == ((0, 2, 0, 0, 1), 4, "DD")
    assert report[3].repaired_sha256 == hashlib.sha256().hexdigest()
    assert (faults(None), report[None].cost, report[None].audit) == ((0, 0, 0, 0, 1), 1, "KR")
    rows = conversation_repair.repaired_turns(turns).orderBy("conv_id", "place").collect()
    by_conversation = {i: [r for r in rows if r.conv_id == i] for i in report}
    assert [(r.role, r.text, r.edit) for r in by_conversation[None]] == [("user", "Go on.", "K"), ("assistant", "Result.", "R")]
    for i, r in report.items():
        said = "\n".join(f"{x.role}:{x.text}" for x in by_conversation[i])
        assert hashlib.sha256(said.encode()).hexdigest() == r.repaired_sha256
    assert conversation_repair.repair_report(turns.limit(0)).collect() == []
    assert conversation_repair.repaired_turns(turns.limit(0)).collect() == []


def test_long_conversation_with_an_insertion(spark):
    # Made-up turns: 3,000 in turn, then a system message that has to be followed by a pair.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i != 1501]
    report = conversation_repair.repair_report(spark.createDataFrame(rows, TURNS)).first()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert Counter(report.audit) == {"K": 2998, "D": 1}


# --- chat formatting -----------------------------------------------------------------


def test_escaped_texts_hold_no_control_string_and_come_back():
    rng = random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choice(["<", "|", "\\", "|>", "a", "\n", "<|end|>"]) for _ in range(rng.randint(0, 12)))
        assert "<|" not in chat_format.escape(text)
        assert chat_format.unescape(chat_format.escape(text)) == text


def _part(kind, **values):
    return {"type": kind, "text": None, "uri": None, "width": None, "height": None, "seconds": None, "pages": None, **values}


def test_parts_become_ordered_placeholders(spark):
    # Made-up chat turns; the texts imitate control strings.
    user = [
        _part("text", text="See <"), _part(None, text="|image|> "), _part("image", uri="a.png", width=56, height=29),
        _part("audio", uri="b.wav", seconds=2.01), _part("text", text="and"), _part("document", uri="c.pdf", pages=2), _part("spreadsheet", uri="d"), None,
    ]
    answer = [_part("text", text="A <|end|>"), _part("image", uri="e.png"), _part("text", text="done")]
    turns = spark.createDataFrame([(1, 1, "assistant", answer), (1, 0, "user", user), (2, None, None, None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    first, second = chat_format.format_conversations(turns).orderBy("conv_id").collect()
    assert [(a.kind, a.uri, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 4), ("audio", "b.wav", 51), ("document", "c.pdf", 2048), ("file", "d", 1), ("image", "e.png", 1)
    ]
    assert all(first.text.startswith(f"<|{a.kind}|>", a.start) for a in first.attachments)
    assert [chat_format.unescape(first.text[s.start : s.end]) for s in first.loss] == ["A <|end|>", "done"]
    (role, parts), (_, said) = chat_format.read_turns(first.text)
    assert (role, parts) == ("user", [("text", "See <|image|> "), ("image", ""), ("audio", ""), ("text", "and"), ("document", ""), ("file", "")])
    assert said == [("text", "A <|end|>"), ("image", ""), ("text", "done")]
    assert (second.text, second.loss, second.attachments) == ("<|turn|><|text|><|end|>", [], [])


@pytest.mark.parametrize("piece_chars", [1, 60, 1 << 20])
def test_conversations_read_back_whole(spark, piece_chars):
    # Made-up chat turns that quote control strings.
    texts = ["<|end|>", "", None, "a<\\|b\\", "é漢🙂<", "|turn|>\n", "x" * 5000]
    rows = [(i % 3, i, ["user", "assistant", None][i % 5 % 3], t) for i, t in enumerate(texts * 3)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("parts", chat_format.text_part(F.col("text")))
    formatted = chat_format.format_conversations(turns, piece_chars=piece_chars)
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    for i in range(3):
        mine = [(role or "", text or "") for conv, _, role, text in rows if conv == i]
        learned = "".join(text for role, text in mine if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert found[i].n_turns == len(mine)
        assert found[i].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in mine))
        assert (found[i].loss_chars, found[i].loss_sha256) == (len(learned), digest(learned))
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0))).collect() == []


# --- alignment of two tokenizations --------------------------------------------------

ODD_TEXTS = [
    None, "", " ", "x", "don't  stop\n\n\n", "12345 €uro 漢字 🙂🙂", "a" * 3000, " " * 1000, "<s></s><|endoftext|> <unk>",
    "a\x00b", "▁x", "the same words here", "the same words here", "other words there " * 40,
]


def _spans(ids, tokens):
    end = 0
    for i in ids:
        end += len(tokens[i])
        yield i, end - len(tokens[i]), end


def _compared(pair, text):
    """Ids, linked places and cuts of one text, by comparing all tokens with each other."""
    if not text:
        return [], [], [], []
    a, b = list(_spans(pair.encode_a(" " + text), pair.bytes_a)), list(_spans(pair.model_b.encode(text), pair.bytes_b))
    if not b"".join(pair.bytes_a[i] for i, *_ in a) == b"".join(pair.bytes_b[i] for i, *_ in b) == (" " + text).encode():
        return [], [], [], []
    links = [(i, j) for i, (_, s, e) in enumerate(a) for j, (_, u, v) in enumerate(b) if s < v and u < e]
    ends_a, ends_b = [e for *_, e in a], [e for *_, e in b]
    cuts = [(ends_a.index(e) + 1, ends_b.index(e) + 1) for e in ends_a if e in set(ends_b)]
    return [i for i, *_ in a], [i for i, *_ in b], links, cuts


def test_alignment_equals_comparing_all_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("pairs", F.lit("clash"))
    pair = token_alignment.tokenizer_pair(*token_alignment.default_vocabularies())
    aligned = {r.doc_id: r for r in token_alignment.align_documents(docs).collect()}
    expected = {i: _compared(pair, text) for i, text in enumerate(ODD_TEXTS)}
    for i, (a, b, links, cuts) in expected.items():
        r = aligned[i]
        assert (r.a_ids, r.b_ids, [tuple(x) for x in r.links], [tuple(x) for x in r.cuts]) == (a, b, links, cuts)

    holds = Counter(p for a, b, links, _ in expected.values() for p in {(a[i], b[j]) for i, j in links})
    highest = {}
    for (a, _), n in holds.items():
        highest[a] = max(n, highest.get(a, 0))
    for block_pairs in (1, 100, 10**6):
        found = {r.doc_id: r for r in token_alignment.alignment_statistics(docs, block_pairs=block_pairs).collect()}
        assert len(found) == len(ODD_TEXTS)
        for i, (a, b, links, cuts) in expected.items():
            counts = [(holds[a[x], b[y]], highest[a[x]]) for x, y in links]
            groups = [
                ",".join(map(str, a[s:e])) + "|" + ",".join(map(str, b[u:v])) for (s, u), (e, v) in zip([(0, 0), *cuts], cuts)
            ]
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
            assert tuple(found[i]) == (
                i, len(a), len(b), len(cuts), len(links), sum(n == top for n, top in counts), sum(n for n, _ in counts), digest
            )
    assert token_alignment.alignment_statistics(docs.limit(0)).collect() == []
