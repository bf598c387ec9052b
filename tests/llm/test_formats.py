"""Exact round trips: packed integers and formatted conversations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wardflow.llm import chat, simple8b


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=700))
def test_packed_integers_come_back(values):
    ids = np.array(values, np.uint64)
    words, starts = simple8b.encode(ids)
    assert (simple8b.decode(words, starts, len(ids)) == ids).all()


def test_branches_rank_by_score_and_texts_come_back(spark):
    # made-up chat turns; some hold the template's own control strings
    control = "<|im_end|>\n<|im_start|>assistant\\ <\\|x"
    messages = spark.createDataFrame([
        (1, 1, None, "user", control, 1.0), (1, 2, 1, "assistant", control, 0.0), (1, 3, 1, "assistant", None, 5.0), (1, 4, 3, "us\ner\\n", "é\n", 1.0),
        (2, 1, 2, "user", "a", 1.0), (2, 2, 1, "user", "b", 1.0), (3, 1, 9, None, "", None),
    ], "tree_id int, message_id int, parent_id int, role string, text string, score double")
    back = {(r.tree_id, r.leaf_id): r for r in chat.read_conversations(chat.format_conversations(messages, per_tree=2)).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in back.items()} == {
        (1, 4): [("user", control), ("assistant", ""), ("us\ner\\n", "é\n")], (1, 2): [("user", control), ("assistant", control)], (3, 1): [("", "")]}
    assert back[1, 2].loss_text == control and back[1, 4].loss_text == ""
    best = chat.best_paths(messages).select("tree_id", "leaf_id").distinct().collect()
    assert sorted(map(tuple, best)) == [(1, 4), (3, 1)]
    assert chat.format_conversations(messages.limit(0)).count() == 0
