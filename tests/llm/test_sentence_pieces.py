"""Sentence pieces against the library that defines them, and their source places."""

from __future__ import annotations

import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm.sentence_pieces import Decoder, Encoder, Model, Normaliser, _fields, decode_ids, encode_texts, model_file, read_model

PARTS = ["▁", " ", "  ", "a", "the", " the", "é", "é", "日", "🦄", "\n", "\t", "1", "99", "<s>", "<0x41>", "\0", "zz", "aaaa", "ing",
         "​", "Ａ", "ﬁ", "     ", " " * 17, "ｶﾞ", "한", "　"]


def _texts(count, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(count)]


def test_ids_and_texts_are_those_of_the_library(spark):
    library, model = sentencepiece.SentencePieceProcessor(model_file=model_file()), read_model(model_file())
    texts = _texts(400) + ["", None, "long" * 20_000, "a b " * 20_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, encoded string")
    done = decode_ids(encode_texts(docs, model), model)
    assert done.columns == ["doc_id", "text", "encoded", "piece_ids", "piece_ends", "decoded"]
    for row in done.collect():
        want = library.encode(row.text or "")
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want)
    assert encode_texts(docs.where(F.lit(False)), model).isEmpty()


def test_pieces_end_where_their_source_ends():
    model = Model.parse(read_model(model_file()))
    for text in ["hola  mundo", "日本語 🦄 x", " a", "▁b é"]:
        (ids, ends), = Encoder(model).encode([text])
        source, begin = text.encode(), 0
        for i, end in zip(np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4")):
            piece, _, kind = model.pieces[i]
            surface = source[begin:end]
            if kind == 6:
                assert surface == bytes([int(piece[3:5], 16)])
            else:
                # The mark before the first word has no source.
                assert surface.decode().replace(" ", "▁") in (piece, piece[1:])
            begin = end
        assert begin == len(source)


def test_character_map_normalises_like_the_library():
    for tidy in (False, True):
        library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=tidy, remove_extra_whitespaces=tidy, escape_whitespaces=True)
        compiled = dict(_fields(dict(_fields(library.serialized_model_proto()))[3]))[2]
        normalise = Normaliser(Model([], compiled, tidy, tidy))
        for text in _texts(3000, 2):
            normal, places = normalise(text)
            assert normal == library.normalize(text)
            assert len(places) == len(normal.encode()) + 1 and places[-1] == len(text.encode()) and (np.diff(places) >= 0).all()


def test_broken_bytes_become_replacement_characters():
    library, decoder = sentencepiece.SentencePieceProcessor(model_file=model_file()), Decoder(Model.parse(read_model(model_file())))
    bytes_of = {i: library.id_to_piece(i) for i in range(library.get_piece_size()) if library.is_byte(i)}
    draw = random.Random(5)
    for _ in range(500):
        ids = draw.choices([*bytes_of, 1, 2, 0, 300, 28705, 29142], k=draw.randint(0, 6))
        assert decoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids
