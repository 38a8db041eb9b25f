"""Packing against the tokenizer itself and the rules that sequences keep, on texts made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from grocerlens.llm.packing import lay_out, pack_documents
from tests.llm.test_text_operators import DOCS, made_up_texts


def sequences_of(rows) -> dict[int, list]:
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        found.setdefault(row.sequence_id, []).append(row)
    return found


@pytest.mark.parametrize("room", [64, 4096])
def test_every_id_lies_in_one_piece_of_a_gapless_sequence(spark, room):
    texts = [*made_up_texts(), *((100 + i, "It's  a\tword, naïve Ω" * (i % 7), "en", None) for i in range(200)), (5, "5", None, None)]
    rows = pack_documents(spark.createDataFrame(texts, DOCS).repartition(5), sequence_tokens=room).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    model.encode_special_tokens = True
    wanted = {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in texts}
    found: dict = {}
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == len(found.setdefault(row.doc_id, [])) and row.doc_tokens == len(wanted[row.doc_id])
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        assert len(row.ids) == 4 * row.length
    assert found == wanted
    packed = sequences_of(rows)
    assert sorted(packed) == list(range(len(packed)))
    for pieces in packed.values():
        ends = np.cumsum([p.length for p in pieces])
        assert [p.offset for p in pieces] == [0, *ends[:-1]] and ends[-1] <= room


def test_equal_texts_fill_sequences_together(spark):
    rows = pack_documents(spark.createDataFrame([(None, None, "en", 0)] * 1000, DOCS).repartition(3), sequence_tokens=64).collect()
    assert sorted(len(s) for s in sequences_of(rows).values()) == [40] + [64] * 15


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_layout_places_every_piece_once_with_little_left_over():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(np.minimum(rng.lognormal(6, 1.2, 200_000).astype(int) + 1, 4096), return_counts=True)
    runs = lay_out(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 4096)
    held: dict[int, int] = {}
    ranks: dict[int, int] = {}
    for run in runs:
        assert run.first_rank == ranks.get(run.length, 0)
        ranks[run.length] = run.first_rank + run.copies * run.packs
        for sequence in range(run.first_sequence, run.first_sequence + run.packs):
            assert held.get(sequence, 0) == run.offset
            held[sequence] = run.offset + run.copies * run.length
    assert ranks == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert sorted(held) == list(range(len(held))) and max(held.values()) <= 4096
    assert len(held) * 4096 < 1.002 * int((lengths * counts).sum())
    assert len(runs) < 20 * 4096
