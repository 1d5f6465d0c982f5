"""Reconstruct chat conversations from the quotes in mail and forum messages, using built-in Spark functions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.llm.frames import unique_column_name, sanitize_text, with_lookup_struct
from dosetally.operators.joins import (
    MeasuredCheckpoint,
    as_lookup,
    broadcast_if_small,
    checkpoint_measured,
)
from dosetally.operators.numbering import number_rows
from dosetally.workspace import checkpoint, checkpoint_as_table

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX = r"^(?:[ \t]*+>)*+"
# Consecutive lines with the same quote prefix, which may be empty.
_QUOTE_BLOCK = rf"(?dm)({_QUOTE_PREFIX}).*+(?:\n\1(?![ \t]*+>).*+)*+"
_ATTRIBUTION = r"(?dm)^.*+(?<=(?:wrote|writes|schrieb|a écrit ?|escribió|escreveu):[ \t]{0,3})\n(?=\s*+>)"
_QUOTED_LINE = r"(?dm)^[ \t]*+>.*+\n*+"
_SPLIT_MARKER = "\x1e"
# A sentence terminator or blank line. The leading character class avoids trying three branches at every character.
_SENTENCE_BREAK = r"[.!?\n。！？](?:(?<=[.!?])\s|(?<=\n)[ \t>]*+\n|(?<=[。！？]))"


def link_quotations(messages: DataFrame, min_passage_chars: int = 1) -> DataFrame:
    """Infer each message's parent from the text it quotes, and strip the quotes from ``text``.

    ``messages`` has ``thread_id``, ``message_id`` and ``text``. Quotes are matched within a thread, which may span
    a whole archive, and message ids must increase over time. A line's quote level is its number of leading ``>``.
    Passages are normalised to lower-case letters and digits and hashed, so trimmed or rewrapped quotes still match;
    passages shorter than ``min_passage_chars`` are ignored. Any earlier message that contains a passage unquoted
    is a candidate parent. Candidates are ranked by lowest quote level, then longest match, then greatest overlap
    between their own quote and the message's next level, then recency. A message takes a fast path if a candidate
    contains its entire lowest level as one passage and quotes exactly its next level, if it has one. Otherwise,
    all levels are matched by block, by sentence and by line.
    The added columns are:

    - ``parent_id`` and ``quote_level``, null without a parent. A level above 1 means a message in between is missing;
    - ``conversation_id``, the id of the root message, and ``depth``, the distance from that root;
    - ``position``, the zero-based index in the conversation by depth and then id, so a reply follows its parent.

    Attribution lines like "Ann wrote:" are removed with their quote. Null text is treated as empty, and null thread
    ids form one thread. Rows that share both ids are parts of one message and get the same links. Rows without a
    message id are not linked. No step collects a thread, a conversation or all matches for a passage in one task.
    """
    text = F.regexp_replace(
        F.replace(sanitize_text(), F.lit("\r\n"), F.lit("\n")), _ATTRIBUTION, ""
    )
    messages_with_id = messages.filter(F.col("message_id").isNotNull())
    parsed = messages_with_id.select(
        _message_key().alias("message"), _split_quote_blocks(text).alias("runs")
    )
    links = _with_reply_positions(
        _resolve_ancestors(_find_parents(parsed, max(min_passage_chars, 1)))
    )

    temp_col = unique_column_name(messages, "_place")
    link = F.col(temp_col)
    output_cols = {
        "text": F.btrim(F.regexp_replace(text, _QUOTED_LINE, ""), F.lit(" \t\n")),
        "parent_id": link["parent"]["id"],
        "quote_level": link["level"],
        "conversation_id": F.coalesce(link["ancestor"]["id"], "message_id"),
        "depth": F.coalesce(link["depth"], F.lit(0)),
        "position": F.coalesce(link["position"], F.lit(0)),
    }
    return (
        with_lookup_struct(messages, _message_key(), links, temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def format_conversations(
    linked: DataFrame, template: str = CHAT_TEMPLATE, turns_per_row: int = 256
) -> DataFrame:
    """Group the output of :func:`link_quotations`, plus a ``role`` column, into conversations in reply order.

    Returns ``thread_id, conversation_id, part, n_turns, turns, chat``. ``turns`` lists each message's position, id,
    parent, role and text, and ``chat`` renders them with ``template``. Conversations longer than ``turns_per_row``
    messages are split into parts, which bounds row size without dropping data. Duplicate rows produce one turn, and
    a null role defaults to ``user``. In ``chat``, ``<|`` within a turn is escaped to prevent special-token injection.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role")
    turn = F.struct("position", "message_id", "parent_id", role, "text").alias("turn")
    # Rows without a message id all have a null conversation id, so an extra key keeps them in separate groups.
    standalone_key = F.when(F.col("message_id").isNull(), F.xxhash64(turn)).alias(
        "alone"
    )
    keys = [
        "thread_id",
        "conversation_id",
        F.expr(f"position div {int(turns_per_row)}").alias("part"),
        standalone_key,
    ]

    def render_turn(entry: Column) -> Column:
        return F.format_string(
            template,
            *(
                F.replace(entry[key], F.lit("<|"), F.lit("< |"))
                for key in ("role", "text")
            ),
        )

    grouped = linked.groupBy(*keys).agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )
    chat = F.array_join(F.transform("turns", render_turn), "").alias("chat")
    return grouped.select(
        "thread_id",
        "conversation_id",
        "part",
        F.size("turns").alias("n_turns"),
        "turns",
        chat,
    )


def _message_key() -> Column:
    """Build a message's composite key, as a struct so that null thread ids compare equal."""
    return F.struct(F.col("thread_id").alias("thread"), F.col("message_id").alias("id"))


def _split_quote_blocks(text: Column) -> Column:
    """Split text into ``(level, block)`` structs of consecutive lines at one quote level, keeping their prefixes."""

    def parse_block(block: Column) -> Column:
        prefix = F.regexp_extract(block, _QUOTE_PREFIX, 0)
        return F.struct(
            F.regexp_count(prefix, F.lit(">")).alias("level"), block.alias("block")
        )

    return F.transform(F.regexp_extract_all(text, F.lit(_QUOTE_BLOCK), 0), parse_block)


def _find_parents(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Return ``(message, parent, level)`` for each message that quotes an earlier one."""
    summaries = checkpoint_as_table(_summarise_messages(parsed))
    unquoted = summaries.select(
        "message", F.col("passage").alias("quote"), F.explode("own").alias("passage")
    )
    quotes = summaries.filter("level > 0").drop("own")
    long_enough = F.col("chars") >= min_chars
    matches = checkpoint_measured(
        _find_full_matches(quotes.filter(long_enough), unquoted)
    )
    unmatched = quotes.withColumn("key", _quote_join_key(F.col("nested"))).join(
        matches.lookup, ["message", "key"], "left_anti"
    )
    unresolved = checkpoint_measured(unmatched.select("message").distinct())
    resolved = _select_top_candidate(
        matches.rows.join(unresolved.lookup, "message", "left_anti"), "chars"
    )
    if not unresolved.count:
        return resolved

    thread = F.struct("message.thread").alias("scope")
    threads = as_lookup(unresolved.rows.select(thread).distinct())
    thread_messages, full_quotes = (
        df.withColumn("scope", thread).join(threads, "scope", "left_semi")
        for df in (parsed, quotes)
    )
    full_quotes = full_quotes.select(
        "message", "level", F.lit(True).alias("is_lowest"), "passage", "chars"
    )
    passages = checkpoint_as_table(
        _extract_quoted_passages(thread_messages, unresolved.lookup)
        .union(full_quotes)
        .filter(long_enough)
    )
    quoted = (
        passages.join(unresolved.lookup, "message", "left_semi")
        .drop("is_lowest")
        .distinct()
    )
    source_passages = unquoted.select(
        "message", "passage", F.lit(False).alias("nested")
    ).union(passages.filter("is_lowest").select("message", "passage", F.lit(True)))
    sources = (
        _filter_to_quoted_passages(source_passages, quoted)
        .select(_quote_join_key(F.col("nested")), "message.id")
        .distinct()
    )
    return resolved.union(_find_best_parents(quoted, checkpoint_measured(sources)))


def _words(text: Column) -> Column:
    """Split lower-case ``text`` on ``_SPLIT_MARKER``, keeping only letters and digits."""
    # Most of the removed characters are spaces, and a literal replace strips them much faster than a regex.
    return F.split(
        F.regexp_replace(
            F.replace(text, F.lit(" ")), rf"[^\p{{L}}\p{{N}}{_SPLIT_MARKER}]+", ""
        ),
        _SPLIT_MARKER,
    )


def _segment_block(block: Column) -> Column:
    """Split a block into a struct of normalised ``sentences`` and ``lines``."""
    separators = {"sentences": _SENTENCE_BREAK, "lines": "\n"}
    return F.struct(
        *(
            _words(F.regexp_replace(F.lower(block), sep, _SPLIT_MARKER)).alias(name)
            for name, sep in separators.items()
        )
    )


def _block_passages(cut: Column) -> Column:
    """Return the passages of a segmented block: its sentences, its lines and its full text."""
    return F.array_append(
        F.array_union(cut["sentences"], cut["lines"]),
        F.array_join(cut["sentences"], ""),
    )


def _hash_passage(words: Column) -> Column:
    return F.xxhash64("message.thread", words)


def _quote_join_key(nested: Column) -> Column:
    """Build the key that joins a quote to its candidate source messages."""
    return F.struct("message.thread", "passage", nested.alias("nested")).alias("key")


def _summarise_messages(parsed: DataFrame) -> DataFrame:
    """Hash each message's unquoted passages (``own``) and its lowest quote ``level`` (``passage``, of length ``chars``).

    ``nested`` is the hash of the next quote level, or null if there is none.
    """

    def get_blocks(level: Column) -> Column:
        return F.filter("runs", lambda block: block["level"] == level)["block"]

    levels = F.sort_array(F.array_distinct(F.array_remove("runs.level", 0)))
    outer_quote, inner_quote = (
        F.array_join(_words(F.lower(F.array_join(get_blocks(F.col(name)), "\n"))), "")
        for name in ("level", "next")
    )
    segmented = parsed.withColumns(
        {"level": F.get(levels, 0), "next": F.get(levels, 1)}
    ).withColumns(
        {
            "cuts": F.transform(get_blocks(F.lit(0)), _segment_block),
            "outer": outer_quote,
            "inner": inner_quote,
        }
    )
    unquoted = F.array_append(
        F.flatten(F.transform("cuts", _block_passages)),
        F.array_join(F.flatten("cuts.sentences"), ""),
    )
    return segmented.select(
        "message",
        "level",
        F.array_distinct(F.transform(unquoted, _hash_passage)).alias("own"),
        _hash_passage(F.col("outer")).alias("passage"),
        F.length("outer").alias("chars"),
        F.when(F.col("next").isNotNull(), _hash_passage(F.col("inner"))).alias(
            "nested"
        ),
    )


def _extract_quoted_passages(parsed: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Return ``(message, level, is_lowest, passage, chars)`` for the lowest quote level, or all levels if unresolved."""
    lowest_level = F.array_min(F.array_remove("runs.level", 0))
    blocks = parsed.withColumn("lowest", lowest_level).select(
        "message", "lowest", F.inline_outer("runs")
    )
    blocks = blocks.withColumn("is_lowest", F.col("level") == F.col("lowest")).filter(
        "level > 0"
    )
    selected = with_lookup_struct(blocks, F.col("message"), unresolved, "open").filter(
        "is_lowest OR open IS NOT NULL"
    )
    exploded = selected.withColumn("cut", _segment_block(F.col("block"))).withColumn(
        "words", F.explode(_block_passages(F.col("cut")))
    )
    passage = _hash_passage(F.col("words")).alias("passage")
    chars = F.length("words").alias("chars")
    return exploded.select("message", "level", "is_lowest", passage, chars)


def _filter_to_quoted_passages(
    source_passages: DataFrame, quotes: DataFrame
) -> DataFrame:
    return source_passages.join(
        as_lookup(quotes.select("passage").distinct()), "passage", "left_semi"
    )


def _find_full_matches(quotes: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Return the quotes found in full in an earlier message, including any nested quote, with the latest match's ``id``."""
    sources = _filter_to_quoted_passages(unquoted, quotes).withColumn(
        "nested", F.explode(F.array_distinct(F.array("quote", F.lit(None))))
    )
    key = _quote_join_key(F.col("nested"))
    return _with_latest_prior_match(
        quotes.select("message", "level", "chars", key),
        sources.select(key, "message.id"),
    )


def _with_latest_prior_match(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """As-of join each quote to the ``id`` of the latest earlier source with its ``key``, dropping unmatched quotes.

    Quotes and sources are sorted together into balanced range partitions, which spreads a skewed key over several.
    A quote preceded by n sources is then joined to the nth. Only one count per partition is collected to the driver.
    """
    quote_rows = quotes.withColumns({"id": F.col("message.id"), "held": F.lit(False)})
    combined = quote_rows.unionByName(
        sources.withColumn("held", F.lit(True)), allowMissingColumns=True
    )
    # The lower 33 bits are the row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = checkpoint(
        combined.sort("key", "id", "held").withColumns(
            {"range": F.spark_partition_id(), "row": row_index}
        )
    )
    counts = dict(sorted_df.groupBy("range").agg(F.count_if("held")).collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    offset = F.get(F.lit(list(offsets)), "range")
    numbered_sources = sorted_df.filter("held").select(
        "key", (offset + row_index + 1).alias("nth"), "id"
    )
    numbered_quotes = sorted_df.filter("NOT held").select(
        *quotes.columns, (offset + F.col("row") - row_index).alias("nth")
    )
    return numbered_quotes.join(numbered_sources.hint("merge"), ["key", "nth"]).drop(
        "nth"
    )


def _collect_matched_passages(quoted: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(message, level, clues)``: the matched passages at the lowest level with a source and the next level.

    ``clues`` is sorted by descending frequency. Entries at ``level`` include the ``id`` of their latest source.
    """
    direct, nested = (
        quoted.select("message", "level", "chars", _quote_join_key(F.lit(flag)))
        for flag in (False, True)
    )
    passages = _with_latest_prior_match(direct, sources).unionByName(
        nested, allowMissingColumns=True
    )
    with_counts = passages.join(
        as_lookup(sources.groupBy("key").count()), "key", "left"
    )
    grouped = with_counts.groupBy("message").agg(
        F.min(F.when(~F.col("key.nested"), F.col("level"))).alias("level"),
        F.collect_list(F.struct("count", "key", "level", "chars", "id")).alias("clues"),
    )

    def is_relevant(passage: Column) -> Column:
        level = F.when(passage["key"]["nested"], F.col("next")).otherwise(
            F.col("level")
        )
        return passage["count"].isNotNull() & (passage["level"] == level)

    next_level = F.array_min(
        F.filter("clues.level", lambda level: level > F.col("level"))
    )
    matched_passages = F.sort_array(F.filter("clues", is_relevant), asc=False).alias(
        "clues"
    )
    return (
        grouped.dropna(subset="level")
        .withColumn("next", next_level)
        .select("message", "level", matched_passages)
    )


def _find_best_parents(quoted: DataFrame, sources: MeasuredCheckpoint) -> DataFrame:
    """Return ``(message, parent, level)``, equivalent to scoring every source of every quoted passage.

    The latest source of a message's rarest passage is scored first as a baseline. The most frequent passages that
    together cannot beat the baseline are pruned, so only sources of the remaining passages need to be scored.
    """
    matches = checkpoint_as_table(_collect_matched_passages(quoted, sources.rows))
    passages = matches.select(
        "message", "level", F.explode("clues").alias("clue")
    ).withColumn("key", F.col("clue.key"))

    def get_weights(passage: Column) -> dict[str, Column]:
        nested_chars = F.when(passage["key"]["nested"], passage["chars"]).otherwise(0)
        return {"chars": passage["chars"] - nested_chars, "nested_chars": nested_chars}

    def score_candidates(candidates: DataFrame) -> DataFrame:
        shared = candidates.join(passages, "message").join(
            sources.lookup, ["key", "id"]
        )
        sums = (
            F.sum(weight).alias(name)
            for name, weight in get_weights(F.col("clue")).items()
        )
        return shared.groupBy("message", "level", "id").agg(*sums)

    def count_prunable(acc: Column, passage: Column) -> Column:
        sums = [
            (acc[name] + weight).alias(name)
            for name, weight in get_weights(passage).items()
        ]
        upper_bound = F.struct(*sums)
        threshold = F.struct("chars", "nested_chars")
        loses_tie = acc["loses_tie"] | (passage["id"] <= F.col("id")).eqNullSafe(True)
        n_prunable = acc["short"] + (
            (upper_bound < threshold) | ((upper_bound == threshold) & loses_tie)
        ).cast("int")
        return F.struct(*sums, loses_tie.alias("loses_tie"), n_prunable.alias("short"))

    baseline_id = F.element_at(F.array_compact("clues.id"), -1).alias("id")
    baseline = checkpoint_as_table(
        score_candidates(matches.select("message", baseline_id))
    )
    initial = F.expr(
        "struct(0L AS chars, 0L AS nested_chars, false AS loses_tie, 0 AS short)"
    )
    remaining_keys = F.slice(
        "clues.key",
        F.aggregate("clues", initial, count_prunable)["short"] + 1,
        F.size("clues"),
    )
    keys = matches.join(baseline, "message").select(
        "message", F.explode(remaining_keys).alias("key")
    )
    alternatives = (
        keys.join(sources.lookup, "key")
        .filter(F.col("id") < F.col("message.id"))
        .select("message", "id")
    )
    return _select_top_candidate(
        baseline.union(score_candidates(alternatives.distinct())),
        "chars",
        "nested_chars",
    )


def _select_top_candidate(candidates: DataFrame, *score_cols: str) -> DataFrame:
    rank = F.struct(-F.col("level"), *score_cols, "id", "level")
    best = candidates.groupBy("message").agg(F.max(rank).alias("best"))
    return best.select(
        "message", F.struct("message.thread", "best.id").alias("parent"), "best.level"
    )


def _resolve_ancestors(parents: DataFrame) -> DataFrame:
    """Add each reply's root ``ancestor`` and ``depth`` by pointer jumping, doubling the distance each iteration."""
    initial_cols = {
        "ancestor": F.col("parent"),
        "depth": F.lit(1).cast("long"),
        "arrived": F.lit(False),
    }
    replies = checkpoint_as_table(parents.withColumns(initial_cols))
    while not (pending := replies.filter(~F.col("arrived"))).isEmpty():
        ancestor_row = F.col("above")
        updates = {
            "ancestor": F.coalesce(ancestor_row["ancestor"], "ancestor"),
            "depth": F.col("depth") + F.coalesce(ancestor_row["depth"], F.lit(0)),
            "arrived": F.coalesce(ancestor_row["arrived"], F.lit(True)),
        }
        updated = with_lookup_struct(
            pending, F.col("ancestor"), broadcast_if_small(replies), "above"
        ).withColumns(updates)
        replies = checkpoint_as_table(
            updated.drop("above").unionByName(replies.filter("arrived"))
        )
    return replies.drop("arrived")


def _with_reply_positions(replies: DataFrame) -> DataFrame:
    """Add a one-based ``position`` by numbering replies globally and subtracting each conversation's offset."""
    numbered = number_rows(replies, ["ancestor", "depth", "message"], "number")
    offsets = as_lookup(
        numbered.groupBy("ancestor").agg(F.min("number").alias("first"))
    )
    position = (F.col("number") - F.col("first") + 1).alias("position")
    return as_lookup(
        numbered.join(offsets, "ancestor").select(*replies.columns, position)
    )
