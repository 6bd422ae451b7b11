"""Packing as an exact round trip: the pieces of every document join to its tokens."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.lexical_shards import ShardTree, TermStatistics, document_vectors, term_directions
from strata.llm.packing import LexicalIndex, Packing, WordIds, fill_windows, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_cover_every_document(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "It's 12 o'clock now, café <|endoftext|> x́!", "word " * 9000]
    texts += [" ".join(rng.choices(["alpha", "Beta,", "g4mma", "été", "the", "x"], k=rng.randint(1, 900))) for _ in range(90)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    rows = pack_documents(docs, TOKENIZER, Packing(shard_documents=30)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = expected[row.doc_id]
        part = ids[row.start : row.start + row.length]
        assert row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc, ids in expected.items():
        at = 0
        for start, length in sorted(pieces[doc]):
            assert start == at and length > 0
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096 and at & (at - 1) == 0


def test_neighbours_share_a_window():
    rng = np.random.default_rng(0)
    topics = [rng.integers(1000 * k, 1000 * k + 60, (20, 100)) for k in range(8)]
    order = rng.permutation(160)
    documents = [np.concatenate(topics)[i] for i in order]
    mixed = [len({order[d] // 20 for d, _, _ in window}) for window in fill_windows(documents, Packing(window=500))]
    assert np.mean(mixed) < 2


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "none")], "doc_id long, text string")
    assert sum(r.length for r in pack_documents(docs, TOKENIZER).collect()) == 6
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_common_terms_rank_what_rare_terms_do_not_reach():
    seed, twin = np.arange(100), np.arange(60)
    others = [np.arange(200 + 60 * k, 260 + 60 * k) for k in range(5)]
    related = np.arange(60, 100)
    index = LexicalIndex([seed, *others, related, twin, twin], Packing(query_terms=40))
    order = list(index.order(seed))
    assert set(order[:2]) == {0, 6} and order[2:4] == [7, 8] and sorted(order) == list(range(9))


def test_neighbours_meet_however_many_shards(spark):
    """Each topic has its own words; a window of two documents should hold one topic."""
    rng = random.Random(5)
    words = [w for w in Tokenizer.from_file(TOKENIZER).get_vocab() if w.isalpha() and len(w) > 3][:4800]
    topics = [words[60 * k : 60 * k + 60] for k in range(80)]
    rows = [(i, " ".join(rng.choices(topics[i % 80], k=60))) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_documents(docs, TOKENIZER, Packing(window=256, shard_documents=50)).collect()
    found = defaultdict(set)
    for row in packed:
        found[row.sequence_id].add(row.doc_id % 80)
    assert len({row.sequence_id >> 32 for row in packed}) > 25
    assert np.mean([len(topics) for topics in found.values()]) < 2


def test_shards_stay_even_with_many_copies():
    rng = np.random.default_rng(2)
    documents = [np.arange(50)] * 3000 + [rng.integers(0, 900, 50) for _ in range(1000)]
    corpus = TermStatistics(4000, 50, np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=900))
    vectors = document_vectors(documents, rng.random(4000), term_directions(corpus))
    sizes = np.bincount(ShardTree(vectors[::4], 10).shards_of(vectors), minlength=10)
    assert sizes.min() > 250 and sizes.max() < 600


def test_word_ids_equal_the_tokenizer():
    """Also while words are forgotten, and where a special token forbids folding case."""
    rng = random.Random(8)
    words = ["The", "the", "THE,", "end.", "x́", "<|endoftext|>", "<|EndOfText|>", "a<|endoftext|>b", "12,5", "\u00a0y", "Ünï"]
    words += ["".join(rng.choices("abcXYZ.,'9", k=rng.randint(1, 9))) for _ in range(3000)]
    texts = [None, "", "\t\n"] + [rng.choice(" \n\t").join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(600)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for remembered in (100, 100_000):
        known = WordIds(TOKENIZER, Packing(remembered_words=remembered))
        for first in range(0, len(texts), 50):
            part = texts[first : first + 50]
            found = [ids.tolist() for ids in known.of(pa.array(part, pa.string()))]
            assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in part]
    assert list(known.of(pa.array([], pa.string()))) == []


def test_scores_equal_a_plain_computation():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, 40, rng.integers(1, 60)) for _ in range(30)]
    settings, mean = Packing(query_terms=1000), np.mean([len(d) for d in documents])
    index = LexicalIndex(documents, settings)
    for seed in documents[:5]:
        for found, document in zip(index.scores(seed, slice(None)), documents):
            score = 0
            for term in set(seed.tolist()):
                holders = sum(term in d for d in documents)
                often = int((document == term).sum())
                norm = 1 - settings.length_weight + settings.length_weight * len(document) / mean
                rarity = np.log(1 + (30 - holders + 0.5) / (holders + 0.5))
                if holders > 1:
                    score += rarity * often * (settings.saturation + 1) / (often + settings.saturation * norm)
            assert np.isclose(found, score)


def test_few_leaves_still_bring_neighbours_together():
    """The tree stays small while the corpus grows; the order inside its leaves does part of the rest."""
    rng = np.random.default_rng(4)
    topic = np.arange(4000) % 80
    documents = [rng.integers(60 * k, 60 * k + 60, 60) for k in topic]
    corpus = TermStatistics(4000, 60, np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=4800))
    vectors = document_vectors(documents, rng.random(4000), term_directions(corpus))
    tree = ShardTree(vectors[rng.permutation(4000)[:400]], 4)
    topics = lambda order: np.mean([len(set(topic[order[first : first + 50]])) for first in range(0, 4000, 50)])
    leaves_alone = topics(np.lexsort((rng.random(4000), tree.shards_of(vectors))))
    assert topics(np.argsort(tree.places_of(vectors), kind="stable")) < 0.75 * leaves_alone
