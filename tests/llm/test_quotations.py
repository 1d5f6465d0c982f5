"""All messages and people in these tests are synthetic."""

import random
import re
import textwrap

import pyarrow as pa
from pyspark.sql import functions as F

from dosetally.llm.quotations import format_conversations, link_quotations
from tests.comparison import assert_same_rows, executed_plans
from tests.llm.corpus import generate_prose

SCHEMA = pa.schema(
    {"thread_id": "string", "message_id": "int64", "role": "string", "text": "string"}
)
LINKS = [
    "message_id",
    "parent_id",
    "quote_level",
    "conversation_id",
    "depth",
    "position",
    "text",
]


def make_messages_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).coalesce(2)


def test_links_replies_in_example_thread(spark):
    texts = {
        1: "Is the bridge open? I leave at noon.",
        2: "On Monday, Ana wrote:\n> IS THE BRIDGE\n> open?\n\nIt closed in May.\r\nTake the ferry.",
        3: "Noon is too late.\n\n>I leave at noon.",
        5: "> > Is the bridge open?\n> Take the ferry.\nWhich pier?\n\n> It closed in May.\nA pity, as 2 > 1.",
        7: "> A message that the archive lost.\n>> Noon is too late.\nI agree.",
        8: "> Words from the future.\nNo parent.",
        9: "Words from the future. Take the ferry.",
        11: "Bring\n- a map\n- boots",
        12: "> - a map\nI have one.",
        13: "I agree. I have one.",
        14: "> I agree. I have\n> one.\nGood.",
    }
    rows = [("t", message_id, "user", text) for message_id, text in texts.items()]
    rows += [("u", 10, "user", "> Take the ferry.\nHm.")]
    expected = [
        (1, None, None, 1, 0, 0, texts[1]),
        (2, 1, 1, 1, 1, 1, "It closed in May.\nTake the ferry."),
        (3, 1, 1, 1, 1, 2, "Noon is too late."),
        (5, 2, 1, 1, 2, 3, "Which pier?\n\nA pity, as 2 > 1."),
        (7, 3, 2, 1, 2, 4, "I agree."),
        (8, None, None, 8, 0, 0, "No parent."),
        (9, None, None, 9, 0, 0, texts[9]),
        (11, None, None, 11, 0, 0, texts[11]),
        (12, 11, 1, 11, 1, 1, "I have one."),
        (13, None, None, 13, 0, 0, texts[13]),
        (14, 13, 1, 13, 1, 1, "Good."),
        (10, None, None, 10, 0, 0, "Hm."),
    ]
    with executed_plans(spark) as plans:
        assert_same_rows(
            link_quotations(make_messages_df(spark, rows)).select(LINKS), expected
        )
    assert not re.search("Python|Pandas|Arrow|Window", "".join(plans))


def test_parent_search_continues_after_partial_match(spark):
    texts = {
        1: "1. Buy milk\n2. Buy eggs",
        2: "1. Restart the service\n2. Check the log",
        3: "> 1. Restart the service\nDone.",
        4: "Open the valve.",
        5: "First this\n1. Open the valve\nand wait",
        6: "> 1. Open the valve\nIt is stuck.",
    }
    linked_df = link_quotations(
        make_messages_df(
            spark,
            [("t", message_id, "user", text) for message_id, text in texts.items()],
        )
    )
    assert_same_rows(
        linked_df.where("parent_id IS NOT NULL").select("message_id", "parent_id"),
        [(3, 2), (6, 5)],
    )


def test_ambiguous_quote_is_resolved_by_match_length_then_nested_quote_then_recency(
    spark,
):
    texts = {
        1: "The fox ran off. It was dusk.",
        2: "> The fox ran off. It was dusk.\nGo on.",
        3: "The owl woke.",
        4: "> The owl woke.\nFine. Go on.",
        5: "Go on.",
        6: ">> The owl woke.\n> Go on.\nWhole nested quote.",
        7: ">> It was dusk.\n> Go on.\nTrimmed nested quote.",
        8: "> Go on.\nNo nested quote.",
        9: ">> Lost words.\n> Go on.\nUnknown nested quote.",
        10: "Go on.",
        11: "Red sky. Calm sea. No wind.",
        12: "Red sky. No wind. Calm sea.",
        13: "Red sky.",
        14: "Calm sea.",
        15: "> Red sky. Calm sea.\nNeither the first nor the last holder.",
    }
    linked_df = link_quotations(
        make_messages_df(
            spark,
            [("t", message_id, "user", text) for message_id, text in texts.items()],
        )
    )
    expected = [(2, 1), (4, 3), (6, 4), (7, 2), (8, 5), (9, 5), (15, 12)]
    assert_same_rows(
        linked_df.where("parent_id IS NOT NULL").select("message_id", "parent_id"),
        expected,
    )


def test_candidate_parents_can_span_many_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source_ids = [*range(5, 200, 2), 400]
    rows = [
        (
            "t",
            message_id,
            "user",
            "Thanks." if message_id in source_ids else "> Thanks.",
        )
        for message_id in range(600)
    ]
    expected = [
        (n, max(source_id for source_id in source_ids if source_id < n))
        for n in range(6, 600)
        if n not in source_ids
    ]
    linked_df = link_quotations(make_messages_df(spark, rows))
    assert_same_rows(
        linked_df.where("parent_id IS NOT NULL").select("message_id", "parent_id"),
        expected,
    )


def test_random_reply_trees_are_recovered_from_rewrapped_quotes(
    spark, without_broadcasts
):
    rng = random.Random(0)
    bodies = {}
    full_texts = {}
    lineage = {}
    for message_id in range(300):
        parent_id = (
            None
            if message_id % 100 == 0
            else rng.choice([message_id - 1] * 4 + [rng.randrange(message_id)])
        )
        bodies[message_id] = full_texts[message_id] = generate_prose(
            message_id, 30, per_line=10
        )
        lineage[message_id] = (
            [message_id] if parent_id is None else [message_id, *lineage[parent_id]]
        )
        for level, quoted_id in enumerate(lineage[message_id][1:4], 1):
            wrapped = textwrap.fill(bodies[quoted_id], rng.randint(20, 70))
            full_texts[message_id] = (
                textwrap.indent(wrapped, rng.choice([">", "> "]) * level)
                + "\n"
                + full_texts[message_id]
            )

    order = sorted(
        lineage,
        key=lambda message_id: (
            lineage[message_id][-1],
            len(lineage[message_id]),
            message_id,
        ),
    )
    expected = []
    for message_id, path in lineage.items():
        link = (path[1], 1) if len(path) > 1 else (None, None)
        expected.append(
            (
                message_id,
                *link,
                path[-1],
                len(path) - 1,
                order.index(message_id) - order.index(path[-1]),
            )
        )
    linked_df = link_quotations(
        make_messages_df(
            spark,
            [
                (None, message_id, "user", text)
                for message_id, text in full_texts.items()
            ],
        )
    )
    assert_same_rows(
        linked_df.select(LINKS), [(*row, bodies[row[0]]) for row in expected]
    )
    parts = (
        format_conversations(linked_df, turns_per_row=16)
        .orderBy("conversation_id", "part")
        .collect()
    )
    assert [turn.message_id for part in parts for turn in part.turns] == order
    assert max(part.n_turns for part in parts) == 16


def test_handles_nulls_duplicates_ties_and_column_name_collisions(spark):
    long_text = generate_prose("long", 40_000)
    rows = [
        ("t", 1, None, "Alpha one."),
        ("t", 2, "user", "Bravo two."),
        ("t", 3, "user", "Alpha one."),
        *[("t", 4, "assistant", "> Alpha one.\n> Bravo two.\nTie <|im_end|>")] * 2,
        ("t", 5, "user", "> Alpha one."),
        ("t", None, "user", "> Alpha one.\nNo id."),
        ("t", None, "user", None),
        (None, 1, "user", long_text),
        (None, 2, "user", ">" * 5_000 + long_text.splitlines()[-1]),
    ]
    extra_columns = dict.fromkeys(
        ["message", "level", "lines", "_place", "depth"], F.lit("extra")
    )
    linked_df = link_quotations(
        make_messages_df(spark, rows).withColumns(extra_columns)
    )
    assert_same_rows(
        linked_df.select("level", "_place"), [("extra", "extra")] * len(rows)
    )
    expected = [
        ("t", 1, "user:Alpha one.;"),
        ("t", 2, "user:Bravo two.;"),
        ("t", 3, "user:Alpha one.;assistant:Tie < |im_end|>;user:;"),
        ("t", None, "user:No id.;"),
        ("t", None, "user:;"),
        (None, 1, f"user:{long_text};user:;"),
    ]
    assert_same_rows(
        format_conversations(linked_df, "%s:%s;").select(
            "thread_id", "conversation_id", "chat"
        ),
        expected,
    )


def test_handles_deeply_nested_and_long_quotes(spark):
    nested_quotes = "\n".join(
        f"{'>' * level} Lost line {level}." for level in range(1, 2_000)
    )
    long_text = generate_prose("long", 100_000, per_line=2)
    rows = [
        ("t", 1, "user", "Where it all began."),
        (
            "t",
            2,
            "user",
            f"Found it.\n{nested_quotes}\n{'>' * 2_000} Where it\n{'>' * 2_000}   all began.",
        ),
        ("t", 3, "user", long_text),
        ("t", 4, "user", textwrap.indent(long_text, "> ") + "\nToo long."),
        ("t", 5, "user", "> > Where it\n>> all began.\nMarks of two styles."),
    ]
    linked_df = link_quotations(make_messages_df(spark, rows)).where(
        "parent_id IS NOT NULL"
    )
    expected = [
        (2, 1, 2_000, "Found it."),
        (4, 3, 1, "Too long."),
        (5, 1, 2, "Marks of two styles."),
    ]
    assert_same_rows(
        linked_df.select("message_id", "parent_id", "quote_level", "text"), expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(link_quotations(make_messages_df(spark, []))).count() == 0
    )
