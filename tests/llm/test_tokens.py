"""Token ids, packing, token files and section counts against the tokenizer itself."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revcast.io import read_table
from revcast.llm import packing, section_tokens, token_files
from revcast.llm.tokens import TextEncoder, default_tokenizer, load_tokenizer

#: Made up for the test: odd white space, special names, several alphabets, nothing at all.
ODD_TEXTS = [
    None, "", " ", "a", "a  b", " lead", "trail ", "x\n y\n", "x\n", "q x\n", "a\tb c", "a  b", "　 c  d",
    "it's <|endoftext|> we'll", "<|endoftext|>", "a <|endoftext|>b<|endoftext|> <|endoftext|>", "é ü 你好 🙂 🙂", "1 22 333", "\x00 \x1f x", "same", "same",
]


#: Loaded here, so that the library's own settings can't hide a difference.
PLAIN = Tokenizer.from_file(default_tokenizer())


def ids_of(text):
    return np.array(PLAIN.encode(text or "", add_special_tokens=False).ids, "<u4")


@pytest.fixture(scope="module")
def docs(spark, small_folder):
    real = read_table(spark, small_folder, "documents").select("doc_id", "text")
    odd = [(1_000_000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id"), (7_000_000, "word " * 6000)]
    return real.unionByName(spark.createDataFrame(odd, "doc_id bigint, text string")).cache()


@pytest.fixture(scope="module")
def expected(docs):
    return {row["doc_id"]: ids_of(row["text"]) for row in docs.collect()}


def test_remembered_pieces_give_the_same_ids():
    texts = [text or "" for text in ODD_TEXTS]
    encoder = TextEncoder(load_tokenizer(default_tokenizer()), remembered=5)
    for order in (texts, texts[::-1], texts):
        assert encoder.encode(order) == [ids_of(text).tobytes() for text in order]


def test_new_pieces_keep_their_own_tokens():
    """Pieces that are encoded together: made-up words, symbols, other alphabets and names of special tokens."""
    rng = np.random.default_rng(6)
    letters = list("abcXYZ019.,'-_#éß你🙂\n\t\u00a0\u3000") + ["<|endoftext|>"]
    texts = [" ".join("".join(rng.choice(letters, rng.integers(1, 9))) for _ in range(400)) for _ in range(20)]
    assert TextEncoder(load_tokenizer(default_tokenizer())).encode(texts) == [ids_of(text).tobytes() for text in texts]


def test_spans_are_those_of_the_tokenizer():
    texts = [text or "" for text in ODD_TEXTS]
    encoder = TextEncoder(load_tokenizer(default_tokenizer()), spans=True)
    for text, found in zip(texts * 2, encoder.encode_spans(texts) + encoder.encode_spans(texts), strict=True):
        plain = PLAIN.encode(text, add_special_tokens=False)
        assert found.tolist() == [[i, *span] for i, span in zip(plain.ids, plain.offsets, strict=True)]


def test_packing_places_every_piece_once(docs, expected):
    rows = packing.pack_documents(docs, default_tokenizer()).toPandas()
    assert rows["length"].between(1, 2048).all()
    for doc_id, pieces in rows.groupby("doc_id", dropna=False):
        pieces = pieces.sort_values("piece")
        ids = np.append(expected[None if np.isnan(doc_id) else doc_id], np.uint32(0)).astype("<u4")
        assert pieces["piece"].tolist() == list(range(-(-len(ids) // 2048)))
        assert (pieces["length"].iloc[1:] == 2048).all() and pieces["length"].sum() == len(ids)
        for _, piece in pieces.iterrows():
            assert zlib.crc32(ids[int(piece["start"]) : int(piece["start"] + piece["length"])].tobytes()) == piece["ids_crc32"]
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert rows["sequence_id"].nunique() <= packing.least_sequences(rows["length"].to_numpy(), 2048) + 1


def test_partitions_exchange_what_they_cannot_certify(spark, tmp_path):
    lengths = np.random.default_rng(1).integers(1, 70, 3000)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id bigint, piece int, length bigint")
    rows = packing.pack_pieces(pieces, str(tmp_path), capacity=100, partition_pieces=200).toPandas()
    assert len(rows) == 3000 and rows.groupby("sequence_id")["length"].sum().max() <= 100
    assert rows["sequence_id"].nunique() <= 1.01 * packing.least_sequences(lengths, 100)


def test_lower_bound_never_exceeds_the_optimum():
    assert packing.least_sequences(np.array([51, 51, 51, 49]), 100) == 3
    assert packing.least_sequences(np.array([34] * 6), 100) == 3
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 31, 20)
        sequences, _ = packing.best_fit_decreasing(lengths, 30)
        assert packing.least_sequences(lengths, 30) <= sequences.max() + 1


def test_token_files_round_trip(docs, expected):
    rows = sorted(token_files.token_file_index(docs, default_tokenizer()).collect(), key=lambda row: (row["start"],))
    assert [row["doc_id"] for row in rows] == sorted(expected, key=lambda x: (x is not None, x))
    start = 0
    for row in rows:
        ids = np.append(expected[row["doc_id"]], 2).astype("<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("ids", [[0], [2**32 - 1, 0], [7] * 1024, [5] * 1023 + [2**31], list(range(3000))])
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    blocks = token_files.encode_blocks(ids)
    read = [token_files.decode_block(block, min(1024, len(ids) - 1024 * i)) for i, block in enumerate(blocks)]
    assert np.concatenate(read).tolist() == ids.tolist()


def test_a_cut_token_file_is_refused():
    file = io.BytesIO()
    file.close = lambda: None
    writer = token_files.TokenFileWriter(file)
    writer.add(1, np.arange(5000, dtype="<u4").tobytes())
    writer.close()
    whole = file.getvalue()
    (found,) = token_files.read_documents(pa.BufferReader(whole))
    assert found[0] == 1 and found[1].tolist() == list(range(5000))
    with pytest.raises(ValueError):
        list(token_files.read_documents(pa.BufferReader(whole[:-40])))


def test_section_counts_add_up(docs, expected):
    rows = section_tokens.count_section_tokens(docs, default_tokenizer()).toPandas()
    totals = rows.groupby("doc_id", dropna=False)["n_tokens"].sum()
    for row in docs.collect():
        found = rows[rows["doc_id"].isna()] if row["doc_id"] is None else rows[rows["doc_id"] == row["doc_id"]]
        text = row["text"] or ""
        assert found["n_tokens"].sum() == len(expected[row["doc_id"]])
        assert "".join(text[a:b] for a, b in zip(found["char_start"], found["char_end"], strict=True)) == text
    assert len(totals) == docs.select("doc_id").distinct().count()


def test_crossing_tokens_go_to_the_larger_share():
    counts, crossing = section_tokens.attribute_tokens(np.array([0, 2, 6]), np.array([2, 5, 8]), np.array([0, 3, 7, 8]))
    assert counts.tolist() == [1, 2, 0] and crossing.tolist() == [0, 2, 0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert token_files.token_file_index(none, default_tokenizer()).count() == 0
    assert section_tokens.count_section_tokens(none, default_tokenizer()).count() == 0
