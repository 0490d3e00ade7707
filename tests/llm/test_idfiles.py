"""Token-id files: exact round trips of planes, chunks, documents and whole tables."""

from __future__ import annotations

import io
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelspark.llm import idfiles
from panelspark.llm.tokens import tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")


class Source(io.BytesIO):
    def size(self):
        return len(self.getvalue())


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("sizes", [[], [0], [5, 0, 0, 3], [100], [7] * 50, [64, 64, 1]])
def test_file_round_trip(bits, sizes):
    rng, stream = np.random.default_rng(1), Source()
    writer = idfiles.IdWriter(stream, chunk_ids=32, bits=bits)
    expected, start = [], 0
    for i, n in enumerate(sizes):
        ids = rng.integers(0, 2**32, n, dtype=np.uint32)
        writer.add(i * 3 - 4, ids)
        expected.append((i * 3 - 4, start, ids.tolist()))
        start += n
    writer.close()
    reader = idfiles.IdReader(stream)
    assert [(a, b, c.tolist()) for a, b, c in reader.documents()] == expected
    flat = [x for _, _, ids in expected for x in ids]
    assert [reader.chunk(k).tolist() for k in range(len(reader.index["ends"]))] == [flat[i:i + 32] for i in range(0, len(flat), 32)]


def test_table_round_trip(spark, scratch):
    rng = random.Random(8)
    rows = [(rng.randrange(10**9), " ".join(rng.choice(["alpha", "Beta,", "é"]) for _ in range(rng.randrange(300))), "x")
            for _ in range(200)]
    rows += [(-5, None, ""), (7, "", ""), (7, "", ""), (None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(6)
    files = idfiles.write_ids(docs, PATH, f"file:{scratch}/ids", chunk_ids=500)
    got = sorted(idfiles.read_ids(files).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(PATH), 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, expected)
        start += len(expected)
    assert idfiles.read_ids(idfiles.write_ids(docs.limit(0), PATH, f"{scratch}/none")).count() == 0
