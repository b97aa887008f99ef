"""Ids, packed sequences and counts equal what the tokenizer libraries give."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from hostelry.llm import bpe, packing, token_counts

ODD = [
    None, "", "  ", "aaaaaaaa AAAA aaa", "a<|endoftext|>b <|EndOfText|> <|startoftext|>", "don't WE'LL '' x's'll",
    "İstanbul ΑΣ. ß", "é soft­hy", "日本 ٣ ½ ²", "a\x1cb\x85c\xa0d", "banana" * 500,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_file())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aabbcdeèßs'tl ,.!1\n\tÉ日<|>", max_size=40), min_size=1, max_size=8))
def test_ids_equal_the_library(texts):
    coder = bpe.encoder(bpe.vocabulary_file())
    library = coder.tokenizer
    for text, ids in zip(texts, coder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert bpe.decode(ids, bpe.token_names(bpe.vocabulary_file())) == library.decode(want, skip_special_tokens=False)


def test_columns_of_ids_and_texts(spark, library):
    path = bpe.vocabulary_file()
    texts = [*ODD, "A long text, " * 50_000]
    docs = spark.createDataFrame([(t, "kept apart") for t in texts], "text string, ids string")
    rows = docs.select(bpe.round_trip_column("text", path).alias("c")).select("c.*", bpe.decode_column("c.ids", path).alias("again")).collect()
    for text, row in zip(texts, rows, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == row.again == library.decode(want, skip_special_tokens=False)
    assert docs.limit(0).select(bpe.round_trip_column("text", path)).count() == 0


def test_packed_pieces_join_to_the_documents_ids(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD + ["word, and " * 3000])), "doc_id long, text string")
    rows = packing.pack(docs, bpe.vocabulary_file()).orderBy("doc_id", "start").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for number, text in enumerate(ODD + ["word, and " * 3000]):
        own = [r for r in rows if r.doc_id == number]
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        assert all(r.length.bit_count() == 1 and r.length <= 2048 and r.doc_tokens == len(want) for r in own)
    assert packing.pack(docs.limit(0), bpe.vocabulary_file()).count() == 0


def test_counts_equal_a_unigram_tokenizer(spark):
    path = bpe.vocabulary_file("piece_bpe_32k.model")
    scores = token_counts.piece_scores(path)
    as_bytes = [(f"<0x{i:02X}>", min(scores.values())) for i in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *as_bytes, *scores.items()], 0, True))
    texts = [None, "", " a", "a  b", "a \n b\n\nc ", "日本 😀x", " \n", "Hello World  !\n  x", "tie breaking words " * 50]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in docs.select(token_counts.token_count_column("text", path)).collect()]
    want = [len(library.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in texts]
    assert got == want
