"""Speaker roles and canonical turns of made-up transcripts."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from triplake.llm import transcripts


@pytest.fixture(scope="module")
def model():
    """Counted in made-up labelled chats."""
    rows = []
    for conv in range(40):
        for role, lines in (("system", ["System: be kind"]), ("user", ["User: why is it so?", "tell me?"]),
                            ("assistant", ["Assistant: because", "of a long reason " * 5]), ("user", ["User: ok?"])):
            rows += [(conv, line, role, i == 0) for i, line in enumerate(lines)]
    return transcripts.learn(pd.DataFrame(rows, columns=["conv_id", "line", "role", "begins"]))


def test_markers():
    assert transcripts.marker("### Human: hi") == ("user", "hi")
    assert transcripts.marker("[assistant] x") == ("assistant", "x")
    assert transcripts.marker("a user: x") == (None, "a user: x")


def test_states_are_the_likeliest(model):
    """Against every possible sequence of states."""
    lines = ["User: a?", "b " * 60, "more", "ok?"]
    seen = model.scores(lines)

    def worth(states):
        return model.start[states[0]] + sum(seen[i, s] for i, s in enumerate(states)) + sum(
            model.follow[a, b] for a, b in zip(states, states[1:]))

    best = max(itertools.product(range(6), repeat=len(lines)), key=worth)
    scores = transcripts.block_scores(model, lines, True)
    assert scores.max() == pytest.approx(worth(best))
    assert transcripts.block_states(model, lines, None, int(scores[0].argmax())).tolist() == list(best)


def test_blocks_do_not_change_the_result(spark, model):
    chat = ["System: be kind", "User: why?", "really?", "Assistant: as " * 9, "", "HUMAN: and now?", None, "Bot: since", "of reasons " * 20]
    rows = [(c, i, line, "x") for c in (1, 2, None) for i, line in enumerate(chat * (c or 3))]
    lines = spark.createDataFrame(rows, "conv_id long, position long, line string, text string").repartition(3)

    def texts(size):
        found = transcripts.render(lines, model, size).toPandas().sort_values("part")
        return {c: "".join(g.text) for c, g in found.groupby(found.conv_id.fillna(-1))}

    whole = texts(1000)
    assert whole == texts(3) and len(whole) == 3
    assert whole[1].startswith("<|system|>\nbe kind\n<|user|>\nwhy?\nreally?\n<|assistant|>\n")
    assert transcripts.render(lines.limit(0), model).count() == 0
    assert np.isfinite(model.start).sum() == 3
