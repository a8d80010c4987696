"""Token files against the tokenizer itself, and the format's round trip."""

import io
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchside.llm import token_files
from pitchside.llm.token_files import Encoder, PlaneWriter, read_planes, read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BY_WORD, BY_BYTE = f"{FOLDER}/word_bpe_49k.json", f"{FOLDER}/byte_bpe_50k.json"
TEXTS = ["", None, "Hello, World.  it's 42.,  x;, #", "ÀÉ né́e so on, ÉA.", "<|endoftext|>Ab <|x C.", "\x1fa\x0bb\x1c.", "a." * 3000, "'S 're,. 1,000. Iİ."]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=40), max_size=12), st.sampled_from([1, 7, 64]))
def test_planes_round_trip(documents, block):
    before, token_files.BLOCK = token_files.BLOCK, block
    try:
        out = io.BytesIO()
        writer = PlaneWriter(out)
        data = [np.array(d, "<u4").tobytes() for d in documents]
        for d in data:
            writer.add(d)
        writer.close()
        assert list(read_planes(out)) == data
    finally:
        token_files.BLOCK = before


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aZé.,;' \n ́1Ἀß<|>s"), max_size=25))
def test_words_apart_give_the_same_ids(text):
    encoder = test_words_apart_give_the_same_ids.__dict__.setdefault("encoder", Encoder(open(BY_WORD).read(), True))
    ids = np.frombuffer(next(encoder.encode([text.encode()])), "<u4").tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_white_space_outside_ascii_leaves_other_words_their_ids():
    encoder = Encoder(open(BY_WORD).read(), True)
    words = ["\xa0", "café", "naïve", "12", "10\xa0km", "\u3000", "é\u2009é", "7."]
    encoder.learn({w.encode() for w in words})
    for word in words:
        assert np.frombuffer(encoder.known[word.encode()], "<u4").tolist() == encoder.tokenizer.encode(word, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark):
    rows = [(i * 37 % 101 - 5, TEXTS[i % len(TEXTS)], i) for i in range(101)] + [(None, "b", 0), (7, "b", 0), (7, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    for path, by_word in ((BY_WORD, True), (BY_BYTE, False)):
        tokenizer = Tokenizer.from_file(path)
        got = read_token_files(write_token_files(docs, path, 2, by_word=by_word, files=4)).orderBy("start").collect()
        start = 0
        for row, (doc_id, text, _) in zip(got, order, strict=True):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
            start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), BY_BYTE, 2), tokens=False).count() == 0
