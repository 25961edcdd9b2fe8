"""Token files return what the tokenizer gives for whole texts."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from enrichlab.llm import token_files
from enrichlab.llm.tables import read
from enrichlab.llm.token_files import Encoder, compress, decode, expansions, summarize_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tools():
    return Encoder(Path(PATH).read_text()), Tokenizer.from_file(PATH)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab1 \n\t.'sé!  \x1c\r漢"), max_size=30))
def test_pieces_give_the_ids_of_the_whole_text(tools, text):
    encoder, plain = tools
    assert list(np.frombuffer(encoder.encode([text])[0], "<u4")) == plain.encode(text, add_special_tokens=False).ids


def test_ids_stay_right_when_pieces_are_forgotten(tools, monkeypatch):
    monkeypatch.setattr(token_files, "MOST_CACHED", 6)
    encoder, plain = Encoder(Path(PATH).read_text()), tools[1]
    for texts in (["one two three", None, "two  two\n"], ["four five six seven", "", " one"], ["seven eight two three", "x\n y \n", "six one"]):
        ids, bounds = encoder.encode_together(pa.array(texts, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_a_word_is_encoded_once_whatever_follows_it(tools):
    encoder, plain = Encoder(Path(PATH).read_text()), tools[1]
    text = "A word word, word. word's word\nword2 größe größe! e\u0301, 漢字, a漢 x<|endoftext|>y 5th -- <|endoftext|> слово; ß"
    ids, _ = encoder.encode_together(pa.array([text, text]))
    assert ids.tolist() == 2 * plain.encode(text, add_special_tokens=False).ids
    assert sorted(encoder.words.known) == sorted(["word", "größe", "x", "слово", "ß"])


@pytest.mark.parametrize("seed", range(5))
def test_compression_round_trip(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 400, 30)
    ids = rng.integers(0, 2 + seed * 3, sizes.sum()).astype("<u4")
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    sequence, places, rules, first = compress(ids, bounds)
    expanded, lengths = expansions(rules, first)
    assert len(sequence) < len(ids) and len(places) == len(bounds)
    assert (decode(sequence, expanded, lengths, first) == ids).all()
    for i in (0, 7, 29):  # any document alone
        assert (decode(sequence[places[i] : places[i + 1]], expanded, lengths, first) == ids[bounds[i] : bounds[i + 1]]).all()


def expected(rows):
    plain, start, out = Tokenizer.from_file(PATH), 0, []
    for doc, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_of_all_documents(spark, sf001, tmp_path):
    docs = read(spark, sf001, "documents")
    write_token_files(docs.repartition(7), f"{tmp_path}/tokens", PATH)
    got = sorted(tuple(r) for r in summarize_token_files(spark, f"{tmp_path}/tokens").collect())
    assert got == expected(sorted((r.doc_id, r.text) for r in docs.collect()))


def test_odd_rows(spark, tmp_path):
    rows = [(None, "null id"), (1, None), (2, ""), (3, "same"), (3, "same")]
    write_token_files(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int"), f"{tmp_path}/odd", PATH)
    assert sorted((tuple(r) for r in summarize_token_files(spark, f"{tmp_path}/odd").collect()), key=lambda r: r[1]) == expected(rows)
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", PATH)
    assert summarize_token_files(spark, f"{tmp_path}/none").collect() == []
