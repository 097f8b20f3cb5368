"""The toxicity grammar on sentences made up for the test."""

import itertools

import pytest

from pagesignals.llm import toxicity


@pytest.mark.parametrize("text", ["You are an idiot", "you clown", "I will kill you", "He wrote that. You are scum", "trash! clown! trash!", "They are idiots"])
def test_insults_and_threats(text):
    assert toxicity._Grammar({}).score(text) > 0.5


@pytest.mark.parametrize("text", [
    "He is not an idiot", "They never kill animals", "The police said he will kill her", "They called him an idiot",
    "Take out the trash", "clownfish live here", "we will kill the process", "", "..."])
def test_harmless_denied_and_reported_words(text):
    assert toxicity._Grammar({}).score(text) < 0.5


def test_composed_transducer_equals_its_parts_in_a_row():
    machines = [toxicity.denied, toxicity.reported, toxicity.aimed]
    moves = toxicity.compose(*machines)
    for symbols in itertools.product("ITNRVx", repeat=5):
        state, out, wanted = 0, [], symbols
        for symbol in symbols:
            state, found = moves[state][symbol]
            out.append(found)
        for machine in machines:
            at, read = 0, []
            for symbol in wanted:
                at, found = machine(at, symbol)
                read.append(found)
            wanted = read
        assert out == wanted
