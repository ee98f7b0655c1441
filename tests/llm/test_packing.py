import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import packing
from tests.llm.rows import corpus, documents, sentence


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


TEXTS = [None, "", "\n \n", "Don't STOP 123, é́ ΑΣ ΑΣ. 日本 😀", "a\x1cb\tc\r\nd <|endoftext|>x", sentence(1, 4000), *(sentence(i, 3 * i) for i in range(60))]


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(spark, tmp_path):
    got = packing.packed_documents(spark, corpus(spark, tmp_path, [*enumerate(TEXTS), (3, TEXTS[3])])).toPandas()
    for doc_id, pieces in got[got.doc_id != 3].groupby("doc_id"):
        ids = np.array(ids_of(TEXTS[doc_id]), "<u4")
        pieces = pieces.sort_values("start")
        assert (pieces.doc_tokens == len(ids)).all() and pieces.length.sum() == len(ids)
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
        assert list(pieces.ids_crc32) == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)]
    assert len(got[got.doc_id == 3]) == 2
    laid = got.sort_values(["sequence_id", "offset"])
    assert (laid.offset == laid.groupby("sequence_id").length.cumsum() - laid.length).all()
    assert laid.groupby("sequence_id").length.sum().max() <= 4096


def test_placing_takes_the_cheapest_sequence_with_room():
    sequence, offset = packing.place(np.array([6, 5, 4, 3, 2]), capacity=10)
    assert (sequence.tolist(), offset.tolist()) == ([0, 1, 1, 0, 2], [0, 0, 5, 6, 0])
    lengths = np.sort(np.random.default_rng(0).integers(1, 4096, 4000))[::-1]
    sequence, offset = packing.place(lengths)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 4096 and used.sum() / (4096 * len(used)) > 0.97


def test_no_documents(spark):
    assert packing.packed(documents(spark, []), packing.default_tokenizer()).count() == 0


def test_new_words_are_encoded_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(packing, "STEP_WORDS", 50)
    encoder, sizes = packing.WordEncoder(packing.default_tokenizer()), []
    learn = encoder.learn
    encoder.learn = lambda words: sizes.append(len(words)) or learn(words)
    texts = [" ".join(f"w{i * k}x" for i in range(90)) for k in (1, 7)]
    ids, counts = encoder.encode(pa.array(texts))
    assert max(sizes) <= 50 < sum(sizes)
    assert ids.tolist() == [i for t in texts for i in ids_of(t)[:-1]] and counts.tolist() == [len(ids_of(t)) - 1 for t in texts]
