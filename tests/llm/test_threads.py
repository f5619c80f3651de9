"""Tests for reconstructing conversation threads from quoted text. All messages here are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tallymill.llm.kernels.quotes import hash_passages, quote_levels
from tallymill.llm.threads import format_conversations, link_replies
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.samples import make_df
from tests.support import assert_same_rows, collect_rows

SCHEMA = "message_id bigint, sent_at bigint, role string, text string"


@pytest.mark.parametrize(
    ("text", "levels"),
    [
        (
            "Ann wrote:\r\n> Bo wrote:\r\n>> deep\r\n> near\r\n\r\nmine",
            {0: "mine", 1: "near", 2: "deep"},
        ),
        ("yes\n> first\nno\n > > second", {0: "yes\n\nno", 1: "first", 2: "second"}),
        ("```\n>>> 1 > 0\n```", {0: "```\n>>> 1 > 0\n```"}),
        ("The author wrote:\nnothing", {0: "The author wrote:\nnothing"}),
    ],
)
def test_quote_levels(text, levels):
    assert quote_levels(text) == levels


def test_passage_hashes_ignore_line_wrapping_and_case():
    assert hash_passages("Is it “safe”?  I\nwonder.") == hash_passages(
        'is it\n"SAFE"? I wonder'
    )


def test_links_replies_to_quoted_messages(spark):
    messages = [
        (10, 1, "user", "How do I boil an egg? It keeps cracking."),
        (11, 2, "user", "Which train goes north?"),
        (12, 3, "assistant", "> it keeps\n> cracking\nStart in cold water."),
        (
            13,
            4,
            "user",
            "Thanks!\n\nSam wrote:\n>> It keeps cracking.\n> Start in cold water.",
        ),
        (
            14,
            5,
            "user",
            ">> Which train goes north?\n> A reply that was lost.\nThat one is slow.",
        ),
        (15, 6, "user", "> Nobody said this.\nAlone."),
        (16, 7, "assistant", "> How do I boil an egg?\n\n> Alone.\nUse a pin."),
        (17, 0, "user", "> Which train goes north?\nToo early to be a reply."),
    ]
    assert_same_rows(
        link_replies(with_conflicting_columns(make_df(spark, messages, SCHEMA))).drop(
            "conversation_key", "role"
        ),
        [
            (10, 0, 10, None, None, messages[0][3]),
            (10, 1, 12, 10, 1, "Start in cold water."),
            (10, 2, 13, 12, 1, "Thanks!"),
            (10, 3, 16, 10, 1, "Use a pin."),
            (11, 0, 11, None, None, messages[1][3]),
            (11, 1, 14, 11, 2, "That one is slow."),
            (15, 0, 15, None, None, "Alone."),
            (17, 0, 17, None, None, "Too early to be a reply."),
        ],
    )


def test_frequent_passage_links_to_latest_occurrence_in_same_forum(spark, tiny_limits):
    messages = [
        (n, n, "user", "> Any news?\nNo." if n % 4 > 1 else "Any news?")
        for n in range(120)
    ]
    linked_df = link_replies(
        make_df(spark, messages, SCHEMA).withColumn("forum", col("message_id") % 2),
        ["forum"],
    )
    expected = [(n, n - 2 if n % 4 > 1 else None) for n in range(120)]
    assert_same_rows(linked_df.select("message_id", "parent_id"), expected)


def reference_parents(messages):
    """Return each message's ID, parent ID and quote level by comparing it with every earlier message."""

    def compute_overlap(quoted_passages, candidate_passages):
        return sum(
            weight
            for passage, weight in quoted_passages.items()
            if passage in candidate_passages
        )

    earlier_messages, links = [], []
    for _, message_id, text in sorted({(row[1], row[0], row[3]) for row in messages}):
        levels, candidates = {
            level: hash_passages(part) for level, part in quote_levels(text).items()
        }, []
        for position, (candidate_id, candidate_levels) in enumerate(earlier_messages):
            for level in levels.keys() - {0}:
                if body_overlap := compute_overlap(
                    levels[level], candidate_levels.get(0, {})
                ):
                    nested_overlap = sum(
                        compute_overlap(
                            levels[depth], candidate_levels.get(depth - level, {})
                        )
                        for depth in levels
                        if depth > level
                    )
                    candidates.append(
                        (-level, body_overlap, nested_overlap, position, candidate_id)
                    )
        links.append(
            (message_id, max(candidates)[-1], -max(candidates)[0])
            if candidates
            else (message_id, None, None)
        )
        earlier_messages.append((message_id, levels))
    return links


def test_links_correct_parent_despite_repeated_sentences_and_turns(spark):
    texts = [
        "Thank you for asking. Use a pin. Then boil it.",
        "Thank you for asking. The train is late.",
        "Use a pin. The map is on the wall.",
        "> Thank you for asking. Use a pin.\nI will.",
        "Is the egg done?",
        "Is the train gone?",
        "> Is the egg done?\nYes.",
        "> Is the train gone?\nYes.",
        "> Is the egg done?\nNo.",
        ">> Is the egg done?\n> Yes.\nThen peel it.",
        ">> Is the train gone?\n> Yes.\nThen walk.",
    ]
    linked_df = link_replies(
        make_df(spark, [(n, n, "user", text) for n, text in enumerate(texts)], SCHEMA)
    )
    expected = [(3, 0), (6, 4), (7, 5), (8, 4), (9, 6), (10, 7)]
    assert_same_rows(linked_df.select("message_id", "parent_id").dropna(), expected)


def test_links_match_reference_when_every_sentence_is_frequent(spark):
    rng = random.Random(7)

    def make_text():
        depths = sorted(
            rng.choices([0, 0, 1, 1, 2, 3], k=rng.randint(1, 9)), reverse=True
        )
        return "\n".join(
            f"{'> ' * depth}Remark {7 ** rng.randrange(8)}." for depth in depths
        )

    texts = [make_text() for _ in range(250)]
    messages = [(n, rng.randrange(100), "user", rng.choice(texts)) for n in range(400)]
    linked_df = link_replies(make_df(spark, messages, SCHEMA))
    assert_same_rows(
        linked_df.select("message_id", "parent_id", "quote_level"),
        reference_parents(messages),
    )


def test_links_match_reference_with_hot_parent_key_and_many_duplicates(
    spark, tiny_limits
):
    rng = random.Random(5)

    def make_text(*depths):
        return "\n".join(
            f"{'> ' * depth}Remark {rng.randrange(150)}." for depth in depths
        )

    messages = [
        (n, rng.randrange(1, 40), "user", make_text(2, 1, 1, 0, 0)) for n in range(150)
    ]
    messages += [(1_000, 0, "user", "Who is there?")] * 80
    messages += [
        (n, rng.randrange(1, 40), "user", "> Who is there?\nMe.")
        for n in range(200, 280)
    ]
    rng.shuffle(messages)
    linked_df = link_replies(make_df(spark, messages, SCHEMA))
    assert_same_rows(
        linked_df.select("message_id", "parent_id", "quote_level"),
        reference_parents(messages),
    )


def test_splits_long_conversation_into_parts(spark, tiny_limits):
    messages = [(n, 0, "ab"[n % 2], f"> turn {n - 1}\nturn {n}") for n in range(25)]
    parts_df = format_conversations(
        link_replies(make_df(spark, messages[::-1], SCHEMA)),
        "%s: %s\n",
        turns_per_part=10,
    )
    expected_chats = [
        "".join(f"{'ab'[n % 2]}: turn {n}\n" for n in range(start, min(start + 10, 25)))
        for start in (0, 10, 20)
    ]
    assert_same_rows(
        parts_df.select("conversation_id", "part", "chat"),
        [(0, *part) for part in enumerate(expected_chats)],
    )


def test_thread_reconstruction_handles_edge_cases(spark):
    long_text = generate_text(40_000, 1)
    duplicate_row = (2, 2, "user", "> no name\nanswer")
    messages = [
        (None, None, None, "no name"),
        duplicate_row,
        duplicate_row,
        (2, 3, "user", None),
    ]
    messages += [(4, 4, "user", long_text), (5, 5, "user", f"> {long_text}")]
    chats_df = format_conversations(
        link_replies(make_df(spark, messages, SCHEMA)), "%s: %s;"
    )
    expected = [
        (None, 2, "unknown: no name;user: answer;"),
        (2, 1, ""),
        (4, 2, f"user: {long_text};"),
    ]
    assert_same_rows(chats_df.select("conversation_id", "n_turns", "chat"), expected)


def test_handles_empty_input(spark):
    assert (
        collect_rows(format_conversations(link_replies(make_df(spark, [], SCHEMA))))
        == []
    )
