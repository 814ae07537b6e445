"""Periodic runs, conversation tries and packed sequences against plain versions of their rules."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import packing, periodic_runs, prefix_trie, token_pieces
from tests.llm.frames import SCHEMA, documents, odd_texts


def plain_lyndon_lengths(word, reverse):
    keys = [-x if reverse else x for x in word]
    ends = [next((j for j in range(i + 1, len(word)) if keys[j:] < keys[i:]), len(word)) for i in range(len(word))]
    return [end - i for i, end in enumerate(ends)]


def plain_runs(word, exponent, least):
    """All maximal stretches with a period that is the smallest of the stretch."""
    found = []
    for period in range(1, len(word) // exponent + 1):
        start = 0
        while start + period < len(word):
            end = start
            while end + period < len(word) and word[end] == word[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n for s, n, p in found if period % p == 0)
            if length >= max(least, exponent * period) and not inside:
                found.append((start, length, period))
            start = end + 1
    return set(found)


def repetitive(rng):
    word = []
    while len(word) < 90:
        unit = [rng.randrange(5) for _ in range(rng.randint(1, 6))]
        word += unit * rng.choice((1, 1, 2, 4, 6)) + unit[: rng.randint(0, len(unit))]
    return word


def test_lyndon_words_and_runs_equal_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        word = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(0, 25))]
        for reverse in (False, True):
            assert periodic_runs.lyndon_lengths(word, reverse) == plain_lyndon_lengths(word, reverse)
        assert periodic_runs.runs_of(word, 2, 2) == plain_runs(word, 2, 2)
        word = repetitive(rng)
        assert set(periodic_runs.text_runs([b"%d" % x for x in word])) == plain_runs(word, 4, 6)


def test_runs_are_cut_to_their_first_period(spark):
    texts = [*odd_texts(), "a b " * 4 + "a c", "x  " * 50_000, "one two\tone two one two one", " ".join(["p q r"] * 4) + " p q s"]
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert [([tuple(r) for r in found[i].runs], found[i].rest) for i in range(len(texts) - 4, len(texts))] == [
        ([(0, 9, 2)], "a b c"),
        ([(0, 50_000, 1)], "x"),
        ([], "one two one two one two one"),
        ([(0, 14, 3)], "p q r s"),
    ]
    assert all(not found[i].runs and found[i].rest == " ".join((texts[i] or "").split()) for i in range(4))
    assert periodic_runs.periodic_runs(spark.createDataFrame([], SCHEMA)).isEmpty()


def plain_trie(conversations):
    """Node -> conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_chars and the ends."""
    members, children = defaultdict(list), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else -1,
            len(convs),
            children[node],
            leaves[node],
            saved[node],
            sorted(c for c in convs if conversations[c] == node),
        )
        for node, convs in members.items()
    )


@pytest.mark.parametrize("range_bytes", [prefix_trie.RANGE_BYTES, 700])
def test_trie_equals_grouping_by_every_beginning(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(prefix_trie, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(prefix_trie, "ENDS", 4)
    rng = random.Random(8)
    # Made-up chat turns; many conversations are equal or begin alike.
    turns = [("user", "hi"), ("bot", "hello 😀"), ("user", ""), ("", "user"), ("us", "erhi"), ("bot", "x" * 3_000)]
    conversations = {i: tuple(rng.choices(turns, [9, 4, 1, 1, 1, 1], k=rng.choice((1, 2, 3, 3, 9)))) for i in range(300)}
    conversations |= {i: tuple(turns[:3]) for i in range(300, 420)} | {i: () for i in range(420, 430)}
    rows = [(c, k or None, role or None, text or None, 1, b"") for c, at in conversations.items() for k, (role, text) in enumerate(at)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node binary")
    trie = prefix_trie.conversation_trie(frame, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    ends = defaultdict(list)
    for node, ids in trie.ends.collect():
        assert len(ids) <= 4
        ends[bytes(node)] += ids
    found = sorted(
        (r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, sorted(ends[bytes(r.node)]))
        for r in trie.nodes.collect()
    )
    assert found == plain_trie(conversations)


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.isEmpty() and ends.isEmpty()


def test_pieces_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_pieces.default_tokenizer())
    rng = random.Random(2)
    alphabet = [*"aAbßÀÿþÞ×÷ .,'s-1²½İıΣσς\x0b\x1c\x85 ́é 中😀ſK\n", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", ", "]
    texts = odd_texts() + ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(400)]
    rows = token_pieces.token_pieces(documents(spark, texts), token_pieces.default_tokenizer(), length=50).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert (r.piece, r.start) == (len(found[r.doc_id]) // 50, len(found[r.doc_id]))
        found[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    encoded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [found[i] for i in range(len(texts))] == [[*e.ids, 1] for e in encoded]


def packed(items, capacity):
    """Sequences as lists of (offset, size), checked to be without gaps."""
    sequences = defaultdict(list)
    for r in packing.pack(items, "size", capacity).collect():
        sequences[r.sequence_id].append((r.offset, r["size"]))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(size for _, size in places[:k]) for k in range(len(places))]
        assert sum(size for _, size in places) <= capacity
    return sequences


@pytest.mark.parametrize("tasks,items,excess", [(1, packing.ITEMS, 0.002), (7, packing.ITEMS, 0.005), (5, 40, 0.03)])
def test_sequences_are_nearly_full(spark, monkeypatch, tasks, items, excess):
    monkeypatch.setattr(packing, "ITEMS", items)
    rng = random.Random(tasks)
    sizes = [min(1_000, int(rng.expovariate(1 / 150)) + 1) for _ in range(4_000)] + [7] * 900
    frame = spark.createDataFrame([(i % 9, s, "x") for i, s in enumerate(sizes)], "items long, size int, used string").repartition(tasks)
    sequences = packed(frame, 1_000)
    assert sorted(size for places in sequences.values() for _, size in places) == sorted(sizes)
    assert len(sequences) <= (1 + excess) * sum(sizes) / 1_000 + 1


def test_items_that_never_fit_together_end_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS", 50)
    frame = spark.range(400).select(F.lit(600).alias("size"))
    assert len(packed(frame, 1_000)) == 400
    assert not packed(frame.limit(0), 1_000)
    with pytest.raises(Exception, match="sizes must be from 1 to 500"):
        packing.pack(frame, "size", 500).collect()
