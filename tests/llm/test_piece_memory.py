"""Memory that the sampled segmentation of many different words takes."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pagesignals.llm import piece_sampling


def test_the_lattice_is_held_for_a_part_of_the_words(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_sampling.Pieces(file.read())
    words = pa.array([f" international{k}".encode() for k in range(60_000)], pa.large_binary())
    places = np.random.default_rng(1).permutation(len(words))
    seeds = np.arange(len(words)).astype(np.uint64)
    tracemalloc.start()
    ids, count = pieces.sample(words, places, seeds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces.decode(ids).tobytes() == b"".join(words[int(k)].as_py() for k in places)
    assert peak < 80 << 20
    monkeypatch.setattr(piece_sampling, "PART", 1 << 30)
    whole = pieces.sample(words, places, seeds)
    assert (whole[0] == ids).all() and (whole[1] == count).all()
