"""All test messages are synthetic."""

import random

from hireledger.llm.quotations import build_chat_records, link_conversations
from hireledger.runtime.literals import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import sorted_rows

MESSAGE_SCHEMA = "message_id long, sent_at long, role string, text string"


def make_messages(spark, texts):
    return create_local_df(
        spark,
        [(n, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)],
        MESSAGE_SCHEMA,
    )


def test_reconstructs_threads_from_quotes(spark, checked_plans):
    texts = [
        "How do I resize the pool?\n\nIt holds: ten workers now.",
        "An unrelated note.",
        "On Monday, Kim wrote:\r\n> HOW do I\r\n> resize the pool\r\n\r\nEdit the settings.",
        "Thanks!\n\n> > How do I resize the pool?\n>\n> Edit the settings.",
        "> It holds: ten workers now.\nTen is plenty.\n> never said\nReally.",
        "> An unrelated note.\nThanks!",
        ">> Edit the settings.\n> Thanks!\nYou are welcome.",
        "> > Ten is plenty.\n> A message that was lost.\nAgreed.",
    ]
    linked_df = link_conversations(make_messages(spark, texts))
    assert sorted_rows(
        linked_df, "conversation_id", "turn", "depth", "message_id", "parent_id", "text"
    ) == [
        (0, 0, 0, 0, None, texts[0]),
        (0, 1, 1, 2, 0, "Edit the settings."),
        (0, 2, 1, 4, 0, "Ten is plenty.\n\nReally."),
        (0, 3, 2, 3, 2, "Thanks!"),
        (0, 4, 2, 7, 4, "Agreed."),
        (0, 5, 3, 6, 3, "You are welcome."),
        (1, 0, 0, 1, None, texts[1]),
        (1, 1, 1, 5, 1, "Thanks!"),
    ]
    chats = sorted_rows(build_chat_records(linked_df, turns_per_part=4))
    assert [(chat_id, part, len(messages)) for chat_id, part, messages in chats] == [
        (0, 0, 4),
        (0, 1, 2),
        (1, 0, 2),
    ]
    assert chats[1][2] == [("assistant", "Agreed."), ("user", "You are welcome.")]


def test_quote_blocks_split_on_nesting_level_not_marker_spacing(spark):
    texts = [
        "One two three four.",
        "> > one two\n \t>>three four\n> lost\nSo 5 > 4, as Kim wrote:\nplainly.",
        "> one two\n> > three four\nNo.",
        "> one two\n> \n> three four\nBut this.",
    ]
    assert sorted_rows(
        link_conversations(make_messages(spark, texts)),
        "message_id",
        "parent_id",
        "text",
    ) == [
        (0, None, texts[0]),
        (1, 0, "So 5 > 4, as Kim wrote:\nplainly."),
        (2, None, "No."),
        (3, 0, "But this."),
    ]


def test_trimmed_and_split_quotes_link_to_parent(spark):
    texts = [
        "The pool is full. Can we add\nten workers? Thanks! It is urgent.\n\nred pens\nblue pens\n\n池は満杯。増やせますか？",
        "> Can we\n> add ten workers?\nYes.",
        "> blue pens\nOrdered.",
        "> The pool is full.\nSo I see.\n> It is urgent.\nOn it.",
        "> The pool\nWhich one?\n> is full.\nAgain?",
        "> 増やせますか？\nはい。",
        "Thanks! That is all for today.",
        "> Thanks! It is urgent.\nUnderstood.",
        "> A message that was lost. Thanks!\nNo parent.",
        "> > Ordered.\n> Another one that was lost. Thanks!\nAn ancestor.",
    ]
    links = sorted_rows(
        link_conversations(make_messages(spark, texts)), "message_id", "parent_id"
    )
    assert [parent_id for _, parent_id in links] == [
        None,
        0,
        0,
        0,
        0,
        0,
        None,
        0,
        None,
        2,
    ]


def test_repeated_phrases_and_deep_threads_match_sequential_reference(
    spark, many_partitions
):
    rng = random.Random(0)
    texts = []
    latest_id_by_body = {}
    expected = []
    for message_id in range(900):
        body, quote = (rng.choice(["hello"] * 5 + list("abcdefghij")) for _ in range(2))
        parent_id = latest_id_by_body.get(quote)
        root_id, depth = (
            (message_id, -1) if parent_id is None else expected[parent_id][2:]
        )
        expected.append((message_id, parent_id, root_id, depth + 1))
        texts.append(f"> {quote}\n{body}")
        latest_id_by_body[body] = message_id
    linked_df = link_conversations(make_messages(spark, texts))
    assert max(depth for *_, depth in expected) > 32
    assert (
        sorted_rows(linked_df, "message_id", "parent_id", "conversation_id", "depth")
        == expected
    )


def test_handles_edge_case_rows_and_scopes(spark):
    records = [
        (None, None, None, None),
        (1, 1, "user", ""),
        (2, 2, "user", LONG_TEXT),
        (3, 2, "user", f"> {LONG_TEXT}\nToo long."),
        (3, 2, "user", f"> {LONG_TEXT}\nToo long."),
        (4, 4, "user", "> Said later.\n" + ">" * 5000 + " deep"),
        (5, 5, "user", "> Said later.\nSaid later."),
        (6, 6, None, "> Said later.\nIn another scope."),
    ]
    linked_df = link_conversations(
        with_conflicting_columns(create_local_df(spark, records, MESSAGE_SCHEMA)),
        scope="role",
    )
    assert sorted_rows(linked_df, "message_id", "turn", "parent_id", "text") == [
        (None, 0, None, None),
        (1, 0, None, ""),
        (2, 0, None, LONG_TEXT),
        (3, 1, 2, "Too long."),
        (3, 2, 2, "Too long."),
        (4, 0, None, ""),
        (5, 0, None, "Said later."),
        (6, 0, None, "In another scope."),
    ]
    assert_conflicting_columns_preserved(linked_df.collect())


def test_empty_input_produces_no_chat_records(spark):
    assert build_chat_records(link_conversations(make_messages(spark, []))).count() == 0
