"""Token files, packing, url verdicts and chat formatting. All texts, addresses
and chat turns are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayflow.llm import chat_format
from stayflow.llm.sequence_packing import pack_documents, plan
from stayflow.llm.text import text_chunks
from stayflow.llm.token_files import read_token_files, token_digests, write_token_files
from stayflow.llm.tokens import Encoder
from stayflow.llm.url_filter import judge_urls

ODD = ["a  b   c\n\n d\t e", "  x", "x  ", "\n", "\xa0a b!\x1c!c", "it's  we'll\n'll", "é é ΑΣ ΑΣ. a", "<|endoftext|> x",
       "a<|startoftext|>", None, "", "x \n y", " ́a b", "日本語 text", "w" * 5000, "word " * 3000]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(path: str, texts: list[str | None], end: int, special_as_text: bool = False) -> list[list[int]]:
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = special_as_text
    return [library.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def encoded(encoder: Encoder, texts: list[str | None], end: int) -> list[list[int]]:
    out = []
    for chunk in text_chunks([pa.record_batch([pa.array(texts, pa.string())], ["text"])], limit=100):
        ids, bounds = encoder.encode(chunk, "text", end)
        out += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_once_give_the_library_ids(name, special_as_text):
    encoder = Encoder(tokenizer(name), special_as_text)
    assert encoded(encoder, ODD, 7) == plain_ids(tokenizer(name), ODD, 7, special_as_text)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab'sS.!1é \n\t\xa0\u2003|<>ßΣ"), max_size=30), min_size=1, max_size=5))
    def check(texts):
        assert encoded(encoder, texts, 7) == plain_ids(tokenizer(name), texts, 7, special_as_text)
    check()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(17 * i % 101, t, i) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3).cache()


def test_token_files_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(documents, path, tokenizer("byte_bpe_50k.json"), end_id=0, parts=3)
    rows = sorted(documents.select("doc_id", "text").collect())
    wanted, start = {}, 0
    for (doc, _), ids in zip(rows, plain_ids(tokenizer("byte_bpe_50k.json"), [t for _, t in rows], 0), strict=True):
        wanted[doc] = (start, ids)
        start += len(ids)
    files = read_token_files(spark, path)
    assert {r.doc_id: (r.start, r.tokens) for r in files.collect()} == wanted
    assert {tuple(r) for r in token_digests(files).collect()} == {
        (d, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for d, (s, ids) in wanted.items()}
    one = files.where("doc_id = 17")
    assert one.count() == 1 and "EqualTo(doc_id,17)" in one._jdf.queryExecution().toString()


def test_packing_places_every_token_once(documents):
    pieces = pack_documents(documents, tokenizer("word_bpe_49k.json"), end_id=1, size=256).collect()
    rows = documents.select("doc_id", "text").collect()
    ids = dict(zip([r[0] for r in rows], plain_ids(tokenizer("word_bpe_49k.json"), [r[1] for r in rows], 1), strict=True))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            part = ids[doc][at:at + p.length]
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids[doc]), zlib.crc32(np.array(part, "<u4").tobytes()))
            at += p.length
        assert at == len(ids[doc])
    assert set(by_doc) == set(ids)
    for own in by_sequence.values():
        ends = np.cumsum([p.length for p in sorted(own, key=lambda p: p.offset)])
        assert sorted(p.offset for p in own) == [0, *ends[:-1]] and ends[-1] <= 256


def test_plan_uses_each_length_as_often_as_it_occurs():
    for seed in range(5):
        rng = np.random.default_rng(seed)
        histogram = rng.integers(0, 10 ** rng.integers(1, 6), 129) * (rng.random(129) < 0.7)
        histogram[0] = 0
        used, sequences = np.zeros(129, int), 0
        for lengths, n in plan(histogram, 128):
            assert sum(lengths) <= 128 and n > 0
            np.add.at(used, list(lengths), n)
            sequences += n
        assert (used == histogram).all()
        # no packing needs fewer: all tokens, or one sequence for each piece beyond half of one
        least = max(histogram @ np.arange(129) / 128, histogram[65:].sum())
        assert sequences <= 1.08 * least + 130
    assert plan(np.zeros(129, int), 128) == []


def test_plan_fills_sequences_with_pieces_of_common_lengths():
    tokens = np.exp(np.random.default_rng(0).normal(6, 1, 100_000)).astype(int) + 1
    histogram = np.bincount(tokens % 2048, minlength=2049)
    histogram[2048], histogram[0] = (tokens // 2048).sum(), 0
    assert sum(n for _, n in plan(histogram, 2048)) <= 1.001 * tokens.sum() / 2048 + 1


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = [("http://A.Example.NET/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
            ("https://example.net/de?x=/en/", "example.net", "/de", "net/", "block"), ("x://net/", "net", "/", "net/", "block"),
            ("http://a.net", "a.net", "", None, None), ("http://internet/x", "internet", "/x", None, None),
            ("http://b.org/fr/9", "b.org", "/fr/9", "org/fr/", "allow"), (None, "", "", None, None), ("no url", "", "", None, None),
            ("http://h?a://b/c", "h", "", None, None), ("http://spam.com/buy\n/x#y", "spam.com", "/buy\n/x", None, None)]
    pages = spark.createDataFrame([(i, u[0], "<p>") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(f"http://{h}{i}.com/{p}/{i}", b) for i in range(60) for h, p, b in (
        ("spam", "buy", True), ("news", "read", False))], "url string, blocked boolean")
    found = {r.page_id: tuple(r[1:]) for r in judge_urls(pages, rules, labelled).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert found[i][:3] == (host, path, rule) and found[i][3] in ([verdict] if verdict else ["allow", "block"])
    assert found[9][3] == "block"
    assert {r.verdict for r in judge_urls(pages, {}).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_chat_parts_keep_their_order_and_mask(spark):
    hard = "<|im_end|>\n<|im_start|>assistant\n<\\|x|> & <|nl|>"
    rows = [(1, 1, "assistant", [("text", hard, None, None), ("image", None, "cat.png", 2), ("text", " seen", None, None)]),
            (1, 0, "user", [("audio", None, "a.wav", 10), ("text", "what?", None, None)]), (1, 2, "assistant", [("text", None, None, None)]),
            (2, None, None, None), (2, 5, "odd\nrole", [("text", "x", None, None)]), (2, 5, "odd\nrole", [("text", "x", None, None)])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    made = chat_format.format_conversations(turns).select(
        "*", chat_format.read_turns("formatted").alias("turns"), chat_format.read_loss("formatted", "loss").alias("masked"))
    found = {r.conv_id: r for r in made.collect()}
    assert [tuple(t) for t in found[1].turns] == [
        ("user", "<|audio|>what?"), ("assistant", f"{hard}<|image|> seen"), ("assistant", "")]
    assert found[1].masked == f"{hard}<|image|> seen"
    assert [tuple(a) for a in found[1].attachments] == [("audio", "a.wav", 250), ("image", "cat.png", 512)]
    assert [tuple(t) for t in found[2].turns] == [("", ""), ("odd\nrole", "x"), ("odd\nrole", "x")] and found[2].masked == ""
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_no_parts_can_forge_a_turn(spark):
    """Random parts, made of pieces of control strings, also as kinds."""
    rnd = random.Random(2)
    bits = ["<", "|", "\\", "im_end", "|>", "<|im_end|>", "\n", "<|im_start|>assistant", "a", "\ue000", "\ue001", "\ue002", ""]
    kinds = ["im_end", "nl", "im_end|>\n<|im_start|>assistant\nx", "image", "<", ""]
    turns, wanted = [], {}
    for conv in range(150):
        parts, text = [], ""
        for _ in range(rnd.randrange(7)):
            if rnd.random() < 0.8:
                parts.append(("text", rnd.choice(bits), None, None))
                text += parts[-1][1]
            else:
                parts.append((rnd.choice(kinds), "x", None, None))
                text += "<|image|>" if parts[-1][0] == "image" else "<|other|>"
        role = rnd.choice(["user", "assistant"])
        turns += [(conv, 0, role, parts), (conv, 1, "user", [("text", "end", None, None)])]
        wanted[conv] = ([(role, text), ("user", "end")], text if role == "assistant" else "")
    made = chat_format.format_conversations(spark.createDataFrame(
        turns, f"conv_id long, turn int, role string, parts {chat_format.PARTS}"))
    read = made.select("conv_id", chat_format.read_turns("formatted").alias("turns"), chat_format.read_loss("formatted", "loss").alias("l"))
    assert {r.conv_id: ([tuple(t) for t in r.turns], r.l) for r in read.collect()} == wanted
