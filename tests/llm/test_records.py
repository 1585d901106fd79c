"""Near-duplicates, tokens, archives, preference pairs and shards over small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken

from farebox.llm import bpe, preferences, shards, simhash, warc
from farebox.session import scratch_path


def plain_groups(prints):
    """Smallest index reachable from each fingerprint, by comparing all pairs."""
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    return group


@pytest.mark.parametrize("long_list", [2500, 3])
def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(f,) for f in rng.sample(signed, len(signed))], "f long")
    roots = {r["f"]: r["root"] for r in simhash.components(simhash.fingerprint_links(frame)).collect()}
    groups = {}
    for f, g in zip(signed, plain_groups(prints)):
        groups.setdefault(g, set()).add(roots.get(f, f))
    assert all(len(found) == 1 for found in groups.values())
    assert len({min(x) for x in groups.values()}) == len(groups)


def test_long_lists_link_members_in_any_order():
    rng = random.Random(3)
    members = np.array(rng.sample(range(1 << 63, (1 << 63) + (1 << 12)), 600) + rng.sample(range(1 << 12), 600), np.uint64)
    rng.shuffle(members)
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= simhash.MAX_BITS
    expected = simhash.spanning_forest(len(members), *np.nonzero(near))
    found = simhash.spanning_forest(len(members), *simhash.long_list_links(members))
    assert found.tolist() == expected.tolist()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text, "x"), (3, text, "y"), (3, text, "y"), (None, text, "z"), (9, None, "n"), (8, "", "n"), (7, "other words", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_match_the_reference_encoder(ranks):
    known = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    codec, rng = bpe.Codec(ranks), random.Random(2)
    parts = ["a", "th", "ing", " ", "\n", "é", "漢", "🙂", "0", "!!", "'ll", "A", "\t", "-----", "<|endoftext|>"]
    texts = ["", "x" * 20_000, " " * 999] + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(800)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert "".join(bpe.decode_stream(codec.decode_bytes(ids))) == text


def test_a_dropped_encoder_frees_its_states(ranks):
    codec = bpe.Codec(ranks)
    codec.encode("some words to read")
    start = codec.transducer.start
    assert start
    del codec
    assert not start


def test_decoding_in_chunks_that_cut_characters():
    data = "né漢🙂".encode()
    assert "".join(bpe.decode_stream(data[i:i + 1] for i in range(len(data)))) == "né漢🙂"
    assert "".join(bpe.decode_stream([b"a\xf0\x9f"])) == "a\ufffd"


def test_token_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 7), (2, None, 7)], "doc_id long, text string, n_tokens int")
    added = bpe.with_tokens(docs)
    rows = added.select("*", bpe.text_of(added["token_ids"]).alias("again")).orderBy("doc_id").collect()
    assert [(r["n_tokens_"], r["exact"], r["again"]) for r in rows] == [(2, True, "one two"), (0, True, "")]


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    long, short = "x\r\n\r\n" * 900, "é" * 60
    rows = [(4, "http://a b", long), (2, None, long), (3, "u", short), (3, "u", short), (None, "u", short), (7, "u", "tiny"),
            (8, "u", "tiny"), (9, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = scratch_path(spark, "warc-test")
    chunks = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    ends = [c for c in chunks if c["last"]]
    assert len(ends) == len(rows)
    payload = {4: long, 2: long, 3: short, None: short, 7: "tiny", 8: "tiny", 9: ""}
    for c in ends:
        data = payload[c["page_id"]].encode()
        assert (c["bytes_so_far"], c["digest_so_far"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert {c["page_id"]: c["refers_to"] for c in ends} == {4: 2, 2: None, 3: None, None: 3, 7: None, 8: None, 9: None}
    assert b"".join(bytes(c["data"]) for c in sorted(chunks, key=lambda c: c["chunk"]) if c["page_id"] == 2) == long.encode()


def test_preference_pairs(spark):
    # Invented conversations.
    ask, good, bad = ("user", "Why?"), ("assistant", "So."), ("assistant", "No <|im_end|>")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, [ask], [ask, good]), (4, None, [(None, None)])]
    pairs = spark.createDataFrame(rows, f"id long, chosen array<{preferences.TURN}>, rejected array<{preferences.TURN}>")
    got = {r["id"]: r for r in preferences.format_preferences(pairs, "id").collect()}
    assert got[1]["prompt"] == got[3]["prompt"] == "<|im_start|>user\nWhy?<|im_end|>\n"
    assert got[1]["chosen"] == "<|im_start|>assistant\nSo.<|im_end|>\n"
    assert [got[1]["chosen"][m["start"]:m["end"]] for m in got[1]["chosen_mask"]] == ["So.<|im_end|>"]
    assert got[1]["rejected"].count("<|im_end|>") == 1
    assert (got[2]["prompt_turns"], got[2]["chosen"], got[2]["rejected_mask"]) == (2, "", [])
    assert (got[3]["chosen"], got[4]["prompt_turns"], got[4]["rejected_mask"]) == ("", 0, [])


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (None, 0, "user", "lost"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in preferences.gather_turns(turns).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_shards_hold_every_record_once(spark):
    rows = [(i, f"text {i}" * (i % 30), i) for i in range(400)] + [(7, "again", 1), (7, "again", 1), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    write = lambda: shards.write_shards(docs, scratch_path(spark, "shard-test"), shards=4, bucket_bytes=2000)
    first, again = write().collect(), write().collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in first) == sorted((a or 0, b or "") for a, b, _ in rows)
    places = {}
    for r in first:
        places.setdefault((r["shard"], r["bucket"]), []).append(r["slot_"])
    assert len(places) > 8 and all(sorted(p) == list(range(len(p))) for p in places.values())
    order = [r["doc_id"] or 0 for r in sorted(first, key=lambda r: (r["shard"], r["bucket"], r["slot_"]))]
    assert order != sorted(order)


def test_a_new_shard_takes_records_only_into_itself(spark):
    ids = spark.range(2000)
    moved = ids.select(shards.shard_of(ids["id"], 8).alias("a"), shards.shard_of(ids["id"], 9).alias("b")).collect()
    assert all(r["b"] in (r["a"], 8) for r in moved) and 120 < sum(r["b"] == 8 for r in moved) < 330


def test_document_shards_are_gapless(spark, tables_dir):
    rows = shards.document_shards(spark, tables_dir).collect()
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in docs.items()}
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_tokens_of_malformed_text_and_of_columns_with_the_same_names(spark):
    rank_file = bpe.default_rank_file()
    docs = spark.createDataFrame([(1, bytearray(b"ab\xff c"), "mine"), (2, None, "mine")], "doc_id long, text binary, n_tokens string")
    docs = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text", "n_tokens")
    rows = {r["doc_id"]: r for r in bpe.with_tokens(docs, rank_file=rank_file).drop("text").collect()}
    assert (rows[1]["n_tokens"], rows[1]["exact"], rows[2]["n_tokens_"], rows[2]["exact"]) == ("mine", False, 0, True)
    known = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})
    assert list(rows[1]["token_ids"]) == known.encode_ordinary("ab� c")
